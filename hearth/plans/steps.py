"""Single preparation steps run over the whole listings table.

Each job reads the listings (and, where needed, the boundary and density
tables) and applies one step, returning the columns that step produces.
They let a data team inspect one rule of the cleaning in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.columns import blank_to_null, point_from_text, prefix_before, title_case, trim_ws
from hearth.operators import cleaning as C
from hearth.operators import dedup as D
from hearth.operators.geo import add_point, within_join
from hearth.operators.lookup import cast_join_keys as add_code
from hearth.operators.lookup import fill_sentinel as sentinel_code
from hearth.operators.lookup import lookup_join as density_join
from hearth.schema import CONDITION_CODES, KITCHEN_CODES, DATE_COLUMNS, DOUBLE_COLUMNS, LISTING_COLUMNS, LISTING_TYPES, ORDER_COL, ROUNDED_LONG_COLUMNS, TEXT_COLUMNS, ZERO_FILL_COLUMNS
from hearth.sources.tables import read_listings, read_municipalities, read_pop_density, table_path


def _listings(spark: SparkSession, base: str, ordered: bool = False) -> DataFrame:
    return read_listings(spark, table_path(base, "listings"), ordered=ordered)


def _full(df: DataFrame) -> DataFrame:
    return df.select(*LISTING_COLUMNS)


def make_points(spark: SparkSession, base: str) -> DataFrame:
    """ID with the WGS 84 point (x = longitude, y = latitude) of each listing."""
    p = point_from_text("Longitude", "Latitude")
    return _listings(spark, base).select("ID", p["x"].alias("x"), p["y"].alias("y"))


def cast_double(spark: SparkSession, base: str, strict: bool = True) -> DataFrame:
    """Price, areas and energy use as doubles, missing as NULL."""
    df = _listings(spark, base)
    return C.cast_double(df, DOUBLE_COLUMNS, strict).select("ID", *DOUBLE_COLUMNS)


def cast_rounded_long(spark: SparkSession, base: str, strict: bool = True) -> DataFrame:
    """Ids, postal code, counts, year and flags rounded half to even to bigint."""
    df = _listings(spark, base)
    return C.cast_rounded_long(df, ROUNDED_LONG_COLUMNS, strict).select(*ROUNDED_LONG_COLUMNS)


def null_future_year(spark: SparkSession, base: str, as_of_year: int | None = None) -> DataFrame:
    """Construction year as bigint, blanked when more than ten years after ``as_of_year`` (default: this year)."""
    return C.null_future_year(_listings(spark, base), "ConstructionYear", as_of_year).select("ID", "ConstructionYear")


def clamp_negative(spark: SparkSession, base: str) -> DataFrame:
    """Energy consumption with negative values set to 0 and missing kept NULL."""
    return C.clamp_negative(_listings(spark, base)).select("ID", "EnergyConsumptionPerSqm")


def normalize_missing(spark: SparkSession, base: str) -> DataFrame:
    """Energy consumption with NaN turned into NULL."""
    return C.normalize_missing(_listings(spark, base)).select("ID", "EnergyConsumptionPerSqm")


def fill_zero(spark: SparkSession, base: str) -> DataFrame:
    """Amenity flags, outdoor areas, bid flag and counters with missing as 0."""
    return C.fill_zero(_listings(spark, base)).select("ID", *ZERO_FILL_COLUMNS)


def title_case_text(spark: SparkSession, base: str) -> DataFrame:
    """Place and category texts title-cased piece by piece."""
    df = _listings(spark, base)
    return df.select("ID", *[title_case(c).alias(c) for c in TEXT_COLUMNS])


def trim_text(spark: SparkSession, base: str) -> DataFrame:
    """Place and category texts with outer Unicode white space removed."""
    df = _listings(spark, base)
    return df.select("ID", *[trim_ws(c).alias(c) for c in TEXT_COLUMNS])


def repair_text_all(spark: SparkSession, base: str) -> DataFrame:
    """Every listing text column with U+FFFD replaced by 'e'."""
    return C.repair_text_columns(_full(_listings(spark, base)))


def epc_prefix(spark: SparkSession, base: str) -> DataFrame:
    """Energy score cut before its first underscore."""
    return _listings(spark, base).select("ID", prefix_before("EPCScore").alias("EPCScore"))


def parse_iso_dates(spark: SparkSession, base: str, strict: bool = True) -> DataFrame:
    """The three listing dates as calendar dates, the day as written."""
    return C.parse_dates(_listings(spark, base), DATE_COLUMNS, strict).select("ID", *DATE_COLUMNS)


def total_area(spark: SparkSession, base: str) -> DataFrame:
    """Living plus garden plus terrace area."""
    return _listings(spark, base).select("ID", C.total_area_expr().alias("TotalArea"))


def price_per_living_sqm(spark: SparkSession, base: str, strict: bool = True) -> DataFrame:
    """Price per m² of living area, rounded half to even."""
    return C.add_price_per_living_sqm(_listings(spark, base), strict).select("ID", "PricePerLivingSquareMeter")


def price_per_total_sqm(spark: SparkSession, base: str, strict: bool = True) -> DataFrame:
    """Price per m² of total area, rounded half to even."""
    return C.add_price_per_total_sqm(_listings(spark, base), strict).select("ID", "PricePerTotalSquareMeter")


def encode_condition(spark: SparkSession, base: str) -> DataFrame:
    """Title-cased building condition with its ordinal code (NULL when unknown)."""
    df = _listings(spark, base).select("ID", title_case("Condition").alias("Condition"))
    return df.withColumn("Condition#", C.code_lookup("Condition", CONDITION_CODES))


def encode_kitchen(spark: SparkSession, base: str) -> DataFrame:
    """Title-cased kitchen label with 1 when installed, 0 when not (NULL when unknown)."""
    df = _listings(spark, base).select("ID", title_case("KitchenType").alias("KitchenType"))
    return df.withColumn("KitchenType#", C.code_lookup("KitchenType", KITCHEN_CODES))


def merge_url_columns(spark: SparkSession, base: str) -> DataFrame:
    """One listing URL from the current or the older scraper's column, naming the source."""
    df = _listings(spark, base)
    new, old = blank_to_null("PropertyUrl"), blank_to_null("PropertyUrlOld")
    return df.select(
        "ID",
        F.coalesce(new, old).alias("url"),
        F.when(new.isNotNull(), F.lit("PropertyUrl")).when(old.isNotNull(), F.lit("PropertyUrlOld")).alias("source"),
    )


def drop_missing(spark: SparkSession, base: str) -> DataFrame:
    """Listings with both a price and a living area."""
    return _full(C.drop_missing(_listings(spark, base)))


def filter_residential(spark: SparkSession, base: str) -> DataFrame:
    """Residential sales not priced by bidding."""
    return _full(C.filter_residential(_listings(spark, base)))


def drop_columns(spark: SparkSession, base: str) -> DataFrame:
    """Listings without the address, URL and sale-type columns."""
    return C.drop_columns(_full(_listings(spark, base)))


def dedup_by_key(spark: SparkSession, base: str) -> DataFrame:
    """First complete row per listing ID in file order."""
    df = C.drop_missing(_listings(spark, base, ordered=True))
    return _full(D.dedup_by_key(df))


def dedup_by_content(spark: SparkSession, base: str) -> DataFrame:
    """Listings without relistings (rows equal in all but ID), keeping the first."""
    df = _listings(spark, base, ordered=True).select(*LISTING_COLUMNS, ORDER_COL)
    return _full(D.dedup_by_content(df))


def cast_join_keys(spark: SparkSession, base: str, strict: bool = True) -> DataFrame:
    """Boundary codes with their integer form for the density join."""
    m = read_municipalities(spark, table_path(base, "municipalities"))
    return add_code(m, "cd_munty_refnis", "code", strict).select("cd_munty_refnis", "code")


def lookup_join(spark: SparkSession, base: str) -> DataFrame:
    """Boundary codes (-1 when missing) with their density row, both keys kept."""
    m = read_municipalities(spark, table_path(base, "municipalities"))
    d = read_pop_density(spark, table_path(base, "pop_density"))
    left = m.select(sentinel_code(F.col("cd_munty_refnis")).alias("cd_munty_refnis"))
    return density_join(left, d).select("cd_munty_refnis", "Refnis", "Municipality", "Population", "AreaKm2", "PopDensity")


def fill_sentinel(spark: SparkSession, base: str) -> DataFrame:
    """Each listing's municipality code, -1 when it falls in none."""
    pts = add_point(_listings(spark, base).select("ID", "Latitude", "Longitude"))
    m = read_municipalities(spark, table_path(base, "municipalities"))
    placed = within_join(pts, m, keep=["cd_munty_refnis"])
    return placed.select("ID", sentinel_code(F.col("cd_munty_refnis")).alias("cd_munty_refnis"))


# The same rules as DuckDB SQL over tables named as the inputs, used to test the steps above.
# Text is trimmed with a regex; a decimal is matched before it is cast, so
# 'NaN', 'inf' and words give NULL as in the Spark jobs.

_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_DEC = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _parse_sql(c: str) -> str:
    t = _TRIM.format(c=c)
    return f"CASE WHEN regexp_full_match({t}, {_DEC}) THEN CAST({t} AS DOUBLE) END"


POINTS_SQL = f"""
WITH p AS (SELECT ID, {_parse_sql('Longitude')} AS x, {_parse_sql('Latitude')} AS y FROM listings)
SELECT ID,
       CASE WHEN isfinite(x) AND isfinite(y) THEN x END AS x,
       CASE WHEN isfinite(x) AND isfinite(y) THEN y END AS y
FROM p
"""

MEASURES_AS_DOUBLE_SQL = """
SELECT ID,
       CASE WHEN NOT isnan(Price) THEN Price END AS Price,
       CASE WHEN NOT isnan(LivingArea) THEN LivingArea END AS LivingArea,
       CASE WHEN NOT isnan(TerraceArea) THEN TerraceArea END AS TerraceArea,
       CASE WHEN NOT isnan(GardenArea) THEN GardenArea END AS GardenArea,
       CASE WHEN NOT isnan(EnergyConsumptionPerSqm) THEN EnergyConsumptionPerSqm END AS EnergyConsumptionPerSqm
FROM listings
"""


def _round_sql(c: str) -> str:
    return f"CAST(round_even(CASE WHEN NOT isnan({c}) THEN {c} END, 0) AS BIGINT)"


ROUNDED_LONGS_SQL = f"""
SELECT ID,
       CAST(round_even({_parse_sql('PostalCode')}, 0) AS BIGINT) AS PostalCode,
       {_round_sql('ConstructionYear')} AS ConstructionYear, {_round_sql('BedroomCount')} AS BedroomCount,
       {_round_sql('Furnished')} AS Furnished, {_round_sql('Fireplace')} AS Fireplace, {_round_sql('Terrace')} AS Terrace,
       {_round_sql('Garden')} AS Garden, {_round_sql('Facades')} AS Facades, {_round_sql('SwimmingPool')} AS SwimmingPool,
       {_round_sql('bookmarkCount')} AS bookmarkCount, {_round_sql('ViewCount')} AS ViewCount
FROM listings
"""

FUTURE_YEAR_BLANKED_SQL = f"""
SELECT ID, CASE WHEN {_round_sql('ConstructionYear')} <= 2034 THEN {_round_sql('ConstructionYear')} END AS ConstructionYear
FROM listings
"""

NEGATIVE_ENERGY_CLAMPED_SQL = """
SELECT ID, CASE WHEN isnan(EnergyConsumptionPerSqm) THEN NULL
                WHEN EnergyConsumptionPerSqm < 0 THEN 0.0 ELSE EnergyConsumptionPerSqm END AS EnergyConsumptionPerSqm
FROM listings
"""

ENERGY_NAN_AS_NULL_SQL = """
SELECT ID, CASE WHEN NOT isnan(EnergyConsumptionPerSqm) THEN EnergyConsumptionPerSqm END AS EnergyConsumptionPerSqm
FROM listings
"""


def _zero_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}"


ZERO_FILLED_SQL = "SELECT ID, " + ", ".join(_zero_sql(c) for c in ZERO_FILL_COLUMNS) + " FROM listings"

EPC_PREFIX_SQL = "SELECT ID, split_part(EPCScore, '_', 1) AS EPCScore FROM listings"

_NUM = "CASE WHEN NOT isnan({c}) THEN {c} END"

TOTAL_AREA_SQL = f"""
SELECT ID, {_NUM.format(c='LivingArea')} + coalesce({_NUM.format(c='GardenArea')}, 0) + coalesce({_NUM.format(c='TerraceArea')}, 0) AS TotalArea
FROM listings
"""

PRICE_PER_LIVING_SQM_SQL = f"""
SELECT ID, CASE WHEN {_NUM.format(c='LivingArea')} <> 0
                THEN CAST(round_even({_NUM.format(c='Price')} / {_NUM.format(c='LivingArea')}, 0) AS BIGINT) END
           AS PricePerLivingSquareMeter
FROM listings
"""

_TOTAL = f"({_NUM.format(c='LivingArea')} + coalesce({_NUM.format(c='GardenArea')}, 0) + coalesce({_NUM.format(c='TerraceArea')}, 0))"
PRICE_PER_TOTAL_SQM_SQL = f"""
SELECT ID, CASE WHEN {_TOTAL} <> 0 THEN CAST(round_even({_NUM.format(c='Price')} / {_TOTAL}, 0) AS BIGINT) END
           AS PricePerTotalSquareMeter
FROM listings
"""

_BLANK = "CASE WHEN length(" + _TRIM + ") > 0 THEN {c} END"
MERGED_URL_SQL = f"""
SELECT ID,
       coalesce({_BLANK.format(c='PropertyUrl')}, {_BLANK.format(c='PropertyUrlOld')}) AS url,
       CASE WHEN {_BLANK.format(c='PropertyUrl')} IS NOT NULL THEN 'PropertyUrl'
            WHEN {_BLANK.format(c='PropertyUrlOld')} IS NOT NULL THEN 'PropertyUrlOld' END AS source
FROM listings
"""

COMPLETE_LISTINGS_SQL = """
SELECT * FROM listings
WHERE Price IS NOT NULL AND NOT isnan(Price) AND LivingArea IS NOT NULL AND NOT isnan(LivingArea)
"""

RESIDENTIAL_SALES_SQL = """
SELECT * FROM listings
WHERE SaleType = 'residential_sale' AND (BidStylePricing IS NULL OR isnan(BidStylePricing) OR BidStylePricing = 0)
"""

UNUSED_COLUMNS_DROPPED_SQL = """
SELECT * EXCLUDE (PropertyUrl, Street, HouseNumber, Box, Floor, SaleType, BidStylePricing, PropertyUrlOld) FROM listings
"""

BOUNDARY_CODES_SQL = f"""
SELECT cd_munty_refnis, CASE WHEN isfinite({_parse_sql('cd_munty_refnis')}) THEN CAST(trunc({_parse_sql('cd_munty_refnis')}) AS BIGINT) END AS code
FROM municipalities
"""

CODE_DENSITY_SQL = f"""
WITH m AS (
  SELECT coalesce(CASE WHEN isfinite({_parse_sql('cd_munty_refnis')}) THEN CAST(trunc({_parse_sql('cd_munty_refnis')}) AS BIGINT) END, -1) AS cd_munty_refnis
  FROM municipalities)
SELECT m.cd_munty_refnis, d.Refnis, d.Municipality, d.Population, d.AreaKm2, d.PopDensity
FROM m LEFT JOIN pop_density d ON d.Refnis = m.cd_munty_refnis
"""

_TEXT = ["City", "Region", "District", "Province", "PropertyType", "PropertySubType", "KitchenType", "Condition", "EPCScore"]

TRIMMED_TEXT_SQL = "SELECT ID, " + ", ".join(
    f"regexp_replace({c}, '^[\\s\\x{{0b}}\\x{{a0}}\\x{{2000}}-\\x{{200a}}\\x{{3000}}\\x{{85}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{1680}}]+|[\\s\\x{{0b}}\\x{{a0}}\\x{{2000}}-\\x{{200a}}\\x{{3000}}\\x{{85}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{1680}}]+$', '', 'g') AS {c}"
    for c in _TEXT) + " FROM listings"

TITLE_CASED_TEXT_SQL = "SELECT ID, " + ", ".join(
    f"CASE WHEN {c} IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all({c}, '(\\p{{L}}+|\\P{{L}}+)'), "
    f"lambda p: upper(p[1]) || lower(p[2:])), '') END AS {c}"
    for c in _TEXT) + " FROM listings"

REPAIRED_TEXT_SQL = "SELECT " + ", ".join(
    f"replace({c}, '�', 'e') AS {c}" if k == "string" else c for c, k in
    LISTING_TYPES) + " FROM listings"


def _date_sql(c: str) -> str:
    iso = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?'"
    return (f"CASE WHEN regexp_full_match({c}, {iso}) THEN try_strptime(substr({c}, 1, 10), '%Y-%m-%d')::DATE "
            f"WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN try_strptime({c}, '%Y%m%d')::DATE END AS {c}")


ISO_DATES_SQL = "SELECT ID, " + ", ".join(_date_sql(c) for c in DATE_COLUMNS) + " FROM listings"


def _title_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all({c}, '(\\p{{L}}+|\\P{{L}}+)'), "
            f"lambda p: upper(p[1]) || lower(p[2:])), '') END")


def _codes_sql(column: str, codes: dict) -> str:
    cases = " ".join(f"WHEN '{k}' THEN {v}" for k, v in codes.items())
    return f"SELECT ID, t AS {column}, CAST(CASE t {cases} END AS BIGINT) AS \"{column}#\" FROM (SELECT ID, {_title_sql(column)} AS t FROM listings)"


CONDITION_CODES_SQL = _codes_sql("Condition", CONDITION_CODES)
KITCHEN_CODES_SQL = _codes_sql("KitchenType", KITCHEN_CODES)
