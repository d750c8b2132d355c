"""Market and data-quality reports over the listing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.columns import COMPACT_DATE_PATTERN, ISO_DATE_PATTERN, day_written, decimal_text, point_from_text, trim_ws, truncate_long
from hearth.operators import cleaning as C
from hearth.operators import dedup as D
from hearth.operators.geo import geometry_polygons
from hearth.operators.quantiles import group_fences, iqr_filter as keep_within_fences
from hearth.schema import DATE_COLUMNS, LISTING_COLUMNS, ORDER_COL, RESIDENTIAL_SALE
from hearth.sources.tables import read_listings, read_municipalities, read_pop_density, table_path


def _listings(spark: SparkSession, base: str, ordered: bool = False) -> DataFrame:
    return read_listings(spark, table_path(base, "listings"), ordered=ordered)


def _with_ppsm(df: DataFrame, name: str = "ppsm") -> DataFrame:
    """Add price per living m² (half-to-even) and keep rows where it exists."""
    out = df.withColumn(name, C.ratio_long(F.col("Price"), F.col("LivingArea"), False, name))
    return out.where(F.col(name).isNotNull())


def _upper_trim(c: str) -> Column:
    return F.upper(trim_ws(c))


# Price distribution per postal code and subtype ------------------------------

def group_quartiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact quartiles and IQR fences of price per living m² per postal code and subtype."""
    df = _with_ppsm(_listings(spark, base).select("PostalCode", "PropertySubType", "Price", "LivingArea"))
    return group_fences(df, "ppsm", ["PostalCode", "PropertySubType"]).select(
        "PostalCode", "PropertySubType", "n", "q1", "q3", "iqr", "lower", "upper"
    )


def iqr_filter(spark: SparkSession, base: str) -> DataFrame:
    """Listings whose price per living m² is within their postal code and subtype fences."""
    df = _with_ppsm(_listings(spark, base).select("ID", "PostalCode", "PropertySubType", "Price", "LivingArea"),
                    "PricePerLivingSquareMeter")
    out = keep_within_fences(df, "PricePerLivingSquareMeter", ["PostalCode", "PropertySubType"])
    return out.select("ID", "PostalCode", "PropertySubType", "PricePerLivingSquareMeter")


def approx_group_quartiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of price per living m² per postal code and subtype.

    ``percentile_approx`` keeps a bounded summary per group, so its memory does
    not grow with the group; the rank error is at most n / ``accuracy``.
    """
    df = _with_ppsm(_listings(spark, base).select("PostalCode", "PropertySubType", "Price", "LivingArea"))
    df = df.where(F.col("PostalCode").isNotNull() & F.col("PropertySubType").isNotNull())
    q = F.percentile_approx("ppsm", [0.25, 0.5, 0.75], accuracy)
    return df.groupBy("PostalCode", "PropertySubType").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "PostalCode", "PropertySubType", "n",
        F.col("_q")[0].cast("long").alias("q1"), F.col("_q")[1].cast("long").alias("median"), F.col("_q")[2].cast("long").alias("q3"),
    )


def approx_distinct_listings(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Rows and estimated distinct listing IDs per postal code.

    Uses the DataSketches HLL sketch: it keeps exact coupon lists for small
    groups and 2**lg_k registers beyond (relative standard error about
    1.04 / sqrt(2**lg_k), 0.8% at lg_k = 14), merged from per-task partials.
    """
    df = _listings(spark, base).select("PostalCode", "ID")
    return df.groupBy("PostalCode").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("ID", lg_k)).cast("double").alias("distinct_ids"),
    )


# Deduplication accounting -----------------------------------------------------

def duplicate_summary(spark: SparkSession, base: str) -> DataFrame:
    """How many rows the completeness filter and the two deduplications remove.

    Both deduplications keep one row per group in each task before their
    shuffle, so a group of copies holding a large share of the rows never
    lands whole in one task. The key-deduplicated rows are checkpointed once
    and counted before and after the content deduplication.
    """
    from hearth.runtime import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    df = _listings(spark, base, ordered=True).select(*LISTING_COLUMNS, ORDER_COL)
    by_key = D.dedup_by_key(C.drop_missing(df)).checkpoint(eager=True)
    by_content = D.dedup_by_content(by_key)
    zero = F.lit(0).cast("long")
    names = ["rows", "complete_rows", "key_unique_rows", "content_unique_rows", "distinct_ids"]

    def part(frame: DataFrame, **measures: Column) -> DataFrame:
        return frame.agg(*[measures.get(n, zero).alias(n) for n in names])

    pieces = [
        part(df.select("Price", "LivingArea"), rows=F.count(F.lit(1)),
             complete_rows=F.count_if(C.present("Price") & C.present("LivingArea"))),
        part(by_key, key_unique_rows=F.count(F.lit(1))),
        part(by_content, content_unique_rows=F.count(F.lit(1))),
        part(df.select("ID").distinct(), distinct_ids=F.count(F.lit(1))),
    ]
    u = pieces[0]
    for p in pieces[1:]:
        u = u.unionByName(p)
    return u.agg(*[F.sum(c).cast("long").alias(c) for c in names])


# Distributions ----------------------------------------------------------------

def epc_score_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Share of each energy score class among listings (first row per ID) per region."""
    df = D.dedup_by_key(_listings(spark, base, ordered=True).select("ID", "Region", "EPCScore", ORDER_COL))
    score = F.substring_index(_upper_trim("EPCScore"), "_", 1)
    counts = df.select(_upper_trim("Region").alias("region"), F.when(score != "", score).alias("score")).groupBy(
        "region", "score"
    ).agg(F.count(F.lit(1)).alias("listings"))
    total = F.sum("listings").over(Window.partitionBy("region"))
    return counts.withColumn("share", F.col("listings") / total)


def hotspot_grid_counts(spark: SparkSession, base: str, cell: float = 0.01) -> DataFrame:
    """Listings (first row per ID) per 0.01-degree grid cell, and how many are residential sales."""
    df = D.dedup_by_key(_listings(spark, base, ordered=True).select("ID", "Latitude", "Longitude", "SaleType", ORDER_COL))
    p = point_from_text("Longitude", "Latitude")
    cells = df.select(
        F.floor(p["x"] / cell).cast("long").alias("cell_x"),
        F.floor(p["y"] / cell).cast("long").alias("cell_y"),
        (F.col("SaleType") == RESIDENTIAL_SALE).alias("res"),
        p.isNotNull().alias("has_point"),
    ).where("has_point")
    return cells.groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(F.coalesce(F.col("res"), F.lit(False))).alias("residential")
    )


def days_on_market(spark: SparkSession, base: str) -> DataFrame:
    """Closed listings (first row per ID) per postal code: count, median and max days listed."""
    df = D.dedup_by_key(_listings(spark, base, ordered=True).select(
        "ID", "PostalCode", "ListingCreateDate", "ListingCloseDate", ORDER_COL))
    days = F.datediff(day_written("ListingCloseDate"), day_written("ListingCreateDate"))
    d = df.select("PostalCode", days.alias("days")).where(F.col("days").isNotNull() & (F.col("days") >= 0))
    return d.groupBy("PostalCode").agg(
        F.count(F.lit(1)).alias("closed"),
        F.percentile(F.col("days").cast("double"), F.lit(0.5)).alias("median_days"),
        F.max("days").cast("long").alias("max_days"),
    )


def expired_active_listings(spark: SparkSession, base: str, as_of: str = "2024-07-01") -> DataFrame:
    """Listings (first row per ID) past their expiration date and never closed."""
    df = D.dedup_by_key(_listings(spark, base, ordered=True).select(
        "ID", "ListingExpirationDate", "ListingCloseDate", ORDER_COL))
    exp = day_written("ListingExpirationDate")
    return df.where((exp < F.to_date(F.lit(as_of))) & day_written("ListingCloseDate").isNull()).select(
        "ID", exp.alias("ListingExpirationDate")
    )


def monthly_price_index(spark: SparkSession, base: str) -> DataFrame:
    """Monthly median price per living m² of residential sales per region."""
    df = _listings(spark, base, ordered=True).select(
        "ID", "SaleType", "Price", "LivingArea", "Region", "ListingCreateDate", ORDER_COL)
    df = D.dedup_by_key(_with_ppsm(df.where(F.col("SaleType") == RESIDENTIAL_SALE)))
    month = F.trunc(day_written("ListingCreateDate"), "month")
    m = df.select(_upper_trim("Region").alias("region"), month.alias("month"), "ppsm").where(F.col("month").isNotNull())
    return m.groupBy("region", "month").agg(
        F.count(F.lit(1)).alias("listings"), F.percentile(F.col("ppsm").cast("double"), F.lit(0.5)).alias("median")
    )


def price_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Residential sale count, median and max price per province and property
    type, with province subtotals and a grand total (``level``)."""
    df = _listings(spark, base, ordered=True).select("ID", "SaleType", "Price", "Province", "PropertyType", ORDER_COL)
    df = df.where((F.col("SaleType") == RESIDENTIAL_SALE) & C.present("Price"))
    df = D.dedup_by_key(df).select(_upper_trim("Province").alias("province"), F.col("PropertyType").alias("property_type"), "Price")
    g = df.rollup("province", "property_type").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("listings"),
        F.percentile("Price", F.lit(0.5)).alias("median_price"),
        F.max("Price").alias("max_price"),
    )
    level = F.when(F.col("_g") == 0, "pair").when(F.col("_g") == 1, "province").otherwise("all")
    return g.select("province", "property_type", level.alias("level"), "listings", "median_price", "max_price")


# Boundary and density table quality --------------------------------------------------------

def lookup_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Codes that the boundaries and the density sheet do not share one to one."""
    m = read_municipalities(spark, table_path(base, "municipalities"))
    d = read_pop_density(spark, table_path(base, "pop_density"))
    b = m.select(truncate_long("cd_munty_refnis").alias("code")).where(F.col("code").isNotNull()).groupBy("code").agg(
        F.count(F.lit(1)).alias("nb"))
    s = d.select(F.col("Refnis").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("nd"))
    j = b.join(s, "code", "full")
    issue = F.struct
    issues = F.array(
        F.when(F.col("nd").isNull(), issue(F.lit("no_density").alias("issue"), F.col("nb").alias("rows"))),
        F.when(F.col("nb").isNull(), issue(F.lit("no_boundary").alias("issue"), F.col("nd").alias("rows"))),
        F.when(F.col("nd") > 1, issue(F.lit("repeated_density").alias("issue"), F.col("nd").alias("rows"))),
        F.when(F.col("nb") > 1, issue(F.lit("repeated_boundary").alias("issue"), F.col("nb").alias("rows"))),
    )
    return j.select("code", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("i")).select(
        "code", "i.issue", F.col("i.rows").cast("long").alias("rows"))


def boundary_validation(spark: SparkSession, base: str) -> DataFrame:
    """Per boundary feature: does the geometry parse, its part/ring/vertex
    counts, whether rings are closed, and whether the code is well formed and unique."""
    m = read_municipalities(spark, table_path(base, "municipalities"))
    polys = geometry_polygons(F.col("geometry"))
    rings = F.flatten(polys)
    ring_ok = F.forall(
        rings,
        lambda r: (F.size(r) >= 4)
        & F.coalesce(
            (F.get(F.get(r, 0), 0) == F.get(F.element_at(r, -1), 0)) & (F.get(F.get(r, 0), 1) == F.get(F.element_at(r, -1), 1))
            & (F.size(F.get(r, 0)) == F.size(F.element_at(r, -1))),
            F.lit(False),
        ),
    )
    vertex_ok = F.forall(F.flatten(rings), lambda v: (F.size(v) >= 2) & F.forall(v, lambda c: c.isNotNull()))
    parsed = polys.isNotNull() & (F.size(polys) > 0) & vertex_ok
    code = F.col("cd_munty_refnis")
    repeated = m.where(code.isNotNull()).groupBy("cd_munty_refnis").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    flagged = m.select(
        code,
        parsed.alias("parsed"),
        polys.alias("_p"),
        rings.alias("_r"),
        ring_ok.alias("_closed"),
    ).join(repeated.withColumn("code_repeated", F.lit(True)).drop("_n"), "cd_munty_refnis", "left").withColumn(
        "code_repeated", F.coalesce("code_repeated", F.lit(False)))
    return flagged.select(
        "cd_munty_refnis",
        F.coalesce(F.col("parsed"), F.lit(False)).alias("parsed"),
        F.when(F.col("parsed"), F.size("_p").cast("long")).alias("polygons"),
        F.when(F.col("parsed"), F.size("_r").cast("long")).alias("rings"),
        F.when(F.col("parsed"), F.aggregate(F.col("_r"), F.lit(0).cast("long"), lambda acc, r: acc + F.size(r))).alias("vertices"),
        F.when(F.col("parsed"), F.col("_closed")).alias("closed"),
        F.coalesce(code.rlike(r"^[0-9]{5}$"), F.lit(False)).alias("code_ok"),
        "code_repeated",
    )


def listing_failures(df: DataFrame) -> DataFrame:
    """One row per (listing row, column) whose value a strict cleaning run rejects."""
    price_present = C.present("Price")
    checks = [
        ("PostalCode", F.col("PostalCode").isNotNull() & ~decimal_text("PostalCode"), F.col("PostalCode")),
        ("LivingArea", price_present & (F.col("LivingArea") == 0), F.col("LivingArea").cast("string")),
    ]
    for c in DATE_COLUMNS:
        well = F.col(c).rlike(ISO_DATE_PATTERN) | F.col(c).rlike(COMPACT_DATE_PATTERN)
        bad = F.col(c).isNotNull() & ~(well & day_written(c).isNotNull())
        checks.append((c, bad, F.col(c)))
    failures = F.array(*[
        F.when(bad, F.struct(F.lit(name).alias("column"), value.alias("value"))) for name, bad, value in checks
    ])
    return df.select("ID", F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("f")).select(
        "ID", "f.column", "f.value")


def validate_listings(spark: SparkSession, base: str, quarantine_dir: str | None = None) -> DataFrame:
    """Listing values a strict cleaning run would fail on, written as a
    quarantine table (parquet, in a fresh shared work folder unless
    ``quarantine_dir`` is given) and returned from it."""
    from hearth.runtime import job_dir

    target = quarantine_dir or job_dir(spark, "quarantine")
    listing_failures(_listings(spark, base)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# The same rules as DuckDB SQL for the reports above that do not depend on file order.

_PPSM = ("CASE WHEN NOT isnan(LivingArea) AND NOT isnan(Price) AND LivingArea <> 0 "
         "THEN CAST(round_even(Price / LivingArea, 0) AS BIGINT) END")

POSTAL_SUBTYPE_FENCES_SQL = f"""
WITH r AS (SELECT PostalCode, PropertySubType, {_PPSM} AS ppsm FROM listings),
g AS (
  SELECT PostalCode, PropertySubType, count(*) AS n,
         quantile_cont(ppsm, 0.25) AS q1, quantile_cont(ppsm, 0.75) AS q3
  FROM r WHERE ppsm IS NOT NULL AND PostalCode IS NOT NULL AND PropertySubType IS NOT NULL
  GROUP BY PostalCode, PropertySubType)
SELECT PostalCode, PropertySubType, n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM g
"""

WITHIN_POSTAL_FENCES_SQL = f"""
WITH r AS (SELECT ID, PostalCode, PropertySubType, {_PPSM} AS ppsm FROM listings),
k AS (SELECT * FROM r WHERE ppsm IS NOT NULL AND PostalCode IS NOT NULL AND PropertySubType IS NOT NULL),
g AS (SELECT PostalCode, PropertySubType, quantile_cont(ppsm, 0.25) AS q1, quantile_cont(ppsm, 0.75) AS q3
      FROM k GROUP BY PostalCode, PropertySubType)
SELECT k.ID, k.PostalCode, k.PropertySubType, k.ppsm AS PricePerLivingSquareMeter
FROM k JOIN g USING (PostalCode, PropertySubType)
WHERE k.ppsm BETWEEN g.q1 - 1.5 * (g.q3 - g.q1) AND g.q3 + 1.5 * (g.q3 - g.q1)
"""

_CODE = (r"CASE WHEN regexp_full_match(regexp_replace(cd_munty_refnis, '^\s+|\s+$', '', 'g'), "
         r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
         r"THEN CAST(trunc(CAST(regexp_replace(cd_munty_refnis, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT) END")

CODE_COVERAGE_SQL = f"""
WITH b AS (SELECT {_CODE} AS code, count(*) AS nb FROM municipalities WHERE {_CODE} IS NOT NULL GROUP BY 1),
d AS (SELECT Refnis AS code, count(*) AS nd FROM pop_density GROUP BY 1),
j AS (SELECT coalesce(b.code, d.code) AS code, nb, nd FROM b FULL JOIN d ON b.code = d.code)
SELECT code, 'no_density' AS issue, nb AS rows FROM j WHERE nd IS NULL
UNION ALL SELECT code, 'no_boundary', nd FROM j WHERE nb IS NULL
UNION ALL SELECT code, 'repeated_density', nd FROM j WHERE nd > 1
UNION ALL SELECT code, 'repeated_boundary', nb FROM j WHERE nb > 1
"""

_ISO = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?'"


def _bad_date(c: str) -> str:
    ok = (f"((regexp_full_match({c}, {_ISO}) AND try_strptime(substr({c}, 1, 10), '%Y-%m-%d') IS NOT NULL) OR "
          f"(regexp_full_match({c}, '[0-9]{{8}}') AND try_strptime({c}, '%Y%m%d') IS NOT NULL))")
    return f"SELECT ID, '{c}' AS \"column\", {c} AS value FROM listings WHERE {c} IS NOT NULL AND NOT {ok}"


STRICT_FAILURES_SQL = (
    "SELECT ID, 'PostalCode' AS \"column\", PostalCode AS value FROM listings WHERE PostalCode IS NOT NULL AND NOT "
    r"regexp_full_match(regexp_replace(PostalCode, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    "\nUNION ALL SELECT ID, 'LivingArea', CAST(LivingArea AS VARCHAR) FROM listings "
    "WHERE Price IS NOT NULL AND NOT isnan(Price) AND LivingArea = 0\n"
    + "\n".join("UNION ALL " + _bad_date(c) for c in DATE_COLUMNS)
)


# Column profile ------------------------------------------------------------------

def listing_quality_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per listing column: rows, NULLs, NaNs, blank texts, texts that are not
    numbers (for the numeric-as-text columns) and negative values.

    One pass: every row is unpivoted into (column, flags) records with ``inline``
    and summed per column, with partial aggregation before the shuffle.
    """
    from hearth.schema import LISTING_TYPE_OF

    df = _listings(spark, base)
    numeric_text = {"Latitude", "Longitude", "PostalCode"}
    parts = []
    for c in LISTING_COLUMNS:
        kind = LISTING_TYPE_OF[c]
        col = F.col(c)
        nan = F.isnan(col) if kind == "double" else F.lit(False)
        blank = (F.length(trim_ws(col)) == 0) if kind == "string" else F.lit(False)
        bad = (col.isNotNull() & (F.length(trim_ws(col)) > 0) & ~decimal_text(col)) if c in numeric_text else F.lit(False)
        negative = (col < 0) if kind in ("double", "bigint") else F.lit(False)
        parts.append(F.struct(
            F.lit(c).alias("column"),
            col.isNull().cast("long").alias("nulls"),
            F.coalesce(nan, F.lit(False)).cast("long").alias("nans"),
            F.coalesce(blank, F.lit(False)).cast("long").alias("blanks"),
            F.coalesce(bad, F.lit(False)).cast("long").alias("not_numbers"),
            F.coalesce(negative, F.lit(False)).cast("long").alias("negatives"),
        ))
    flags = df.select(F.inline(F.array(*parts)))
    return flags.groupBy("column").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(m).alias(m) for m in ("nulls", "nans", "blanks", "not_numbers", "negatives")],
    )


