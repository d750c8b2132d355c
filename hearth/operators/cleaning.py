"""Row filters, fills, casts, text and date normalisation, derived measures.

Each function takes and returns a DataFrame and names its columns through
arguments with the listing defaults. Functions that can meet a value the
pipeline cannot handle take ``strict``: when true the job fails on such a
value, when false the value becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions.columns import (
    decimal_text,
    iso_date,
    missing_to_null,
    parse_decimal,
    prefix_before,
    repair_text,
    round_half_even_long,
    strict_or_null,
    title_case,
    trim_ws,
)
from hearth.schema import (
    CONDITION_CODES,
    DATE_COLUMNS,
    DOUBLE_COLUMNS,
    KITCHEN_CODES,
    RESIDENTIAL_SALE,
    ROUNDED_LONG_COLUMNS,
    TEXT_COLUMNS,
    UNUSED_COLUMNS,
    ZERO_FILL_COLUMNS,
)
from hearth.sources.tables import require_columns


def _is_string(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def _is_fractional(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def present(c) -> Column:
    """True when a value is neither NULL nor NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


def drop_missing(df: DataFrame, cols=("Price", "LivingArea")) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL or NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (present(c) if _is_fractional(df, c) else F.col(c).isNotNull())
    return df.where(cond)


def fill_zero(df: DataFrame, cols=tuple(ZERO_FILL_COLUMNS)) -> DataFrame:
    """Missing (NULL or NaN) -> 0 in ``cols``; other values unchanged."""
    return df.withColumns({c: F.when(present(c), F.col(c)).otherwise(F.lit(0).cast(df.schema[c].dataType)) for c in cols})


def filter_residential(df: DataFrame) -> DataFrame:
    """Keep residential sales (exact 'residential_sale') not priced by bidding
    (BidStylePricing 0 or missing)."""
    bid = F.col("BidStylePricing")
    return df.where((F.col("SaleType") == RESIDENTIAL_SALE) & (~present(bid) | (bid == 0)))


def drop_columns(df: DataFrame, cols=tuple(UNUSED_COLUMNS)) -> DataFrame:
    """Remove ``cols``; fails when one of them is absent."""
    require_columns(df, cols, "drop_columns input")
    return df.drop(*cols)


def normalize_missing(df: DataFrame, cols=("EnergyConsumptionPerSqm",)) -> DataFrame:
    """NaN -> NULL in ``cols``."""
    return df.withColumns({c: missing_to_null(c) for c in cols})


def to_double(df: DataFrame, name: str, strict: bool = True) -> Column:
    """Column ``name`` as double: text read as a decimal, NaN as NULL."""
    if _is_string(df, name):
        text = F.col(name)
        value = parse_decimal(text)
        bad = text.isNotNull() & (F.length(trim_ws(text)) > 0) & ~decimal_text(text)
        return missing_to_null(strict_or_null(value, bad, f"{name}: not a decimal number", strict))
    return missing_to_null(F.col(name).cast("double"))


def cast_double(df: DataFrame, cols=tuple(DOUBLE_COLUMNS), strict: bool = True) -> DataFrame:
    """Cast ``cols`` to double; missing (NULL or NaN) gives NULL."""
    return df.withColumns({c: to_double(df, c, strict) for c in cols})


def to_rounded_long(df: DataFrame, name: str, strict: bool = True) -> Column:
    """Column ``name`` rounded half to even to a nullable bigint."""
    if isinstance(df.schema[name].dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.col(name).cast("long")
    return round_half_even_long(to_double(df, name, strict))


def cast_rounded_long(df: DataFrame, cols=tuple(ROUNDED_LONG_COLUMNS), strict: bool = True) -> DataFrame:
    """Round ``cols`` half to even to nullable bigint; text must be a decimal number."""
    return df.withColumns({c: to_rounded_long(df, c, strict) for c in cols})


def current_year() -> Column:
    return F.year(F.current_date())


def null_future_year(df: DataFrame, col: str = "ConstructionYear", as_of_year: int | None = None, horizon: int = 10) -> DataFrame:
    """Round ``col`` to bigint and blank it when above ``as_of_year + horizon``."""
    year = to_rounded_long(df, col, strict=False)
    limit = (F.lit(as_of_year) if as_of_year is not None else current_year()) + horizon
    return df.withColumn(col, F.when(year <= limit, year))


def clamp_negative(df: DataFrame, cols=("EnergyConsumptionPerSqm",)) -> DataFrame:
    """Negative -> 0; missing stays missing (never 0)."""
    return df.withColumns({c: F.when(F.col(c) < 0, F.lit(0.0)).otherwise(missing_to_null(c)) for c in cols})


def title_case_columns(df: DataFrame, cols=tuple(TEXT_COLUMNS)) -> DataFrame:
    """Title-case ``cols`` (word pieces restart after every non-letter)."""
    return df.withColumns({c: title_case(c) for c in cols})


def trim_columns(df: DataFrame, cols=tuple(TEXT_COLUMNS)) -> DataFrame:
    """Strip leading and trailing Unicode white space from ``cols``."""
    return df.withColumns({c: trim_ws(c) for c in cols})


def repair_text_columns(df: DataFrame) -> DataFrame:
    """Replace U+FFFD by 'e' in every string column."""
    return df.withColumns({f.name: repair_text(f.name) for f in df.schema.fields if isinstance(f.dataType, T.StringType)})


def epc_prefix(df: DataFrame, col: str = "EPCScore") -> DataFrame:
    """Keep the part of the energy score before the first underscore."""
    return df.withColumn(col, prefix_before(col))


def parse_dates(df: DataFrame, cols=tuple(DATE_COLUMNS), strict: bool = True) -> DataFrame:
    """ISO 8601 text -> date, keeping the day as written."""
    return df.withColumns({c: iso_date(c, strict) for c in cols})


def total_area_expr(living="LivingArea", garden="GardenArea", terrace="TerraceArea") -> Column:
    """Living + garden + terrace area, a missing garden or terrace counting as 0."""
    return (
        missing_to_null(living)
        + F.coalesce(missing_to_null(garden), F.lit(0.0))
        + F.coalesce(missing_to_null(terrace), F.lit(0.0))
    )


def ratio_long(num: Column, den: Column, strict: bool, what: str) -> Column:
    """num / den rounded half to even to bigint; den 0 fails (strict) or gives NULL."""
    num, den = missing_to_null(num), missing_to_null(den)
    value = round_half_even_long(F.try_divide(num, den))
    bad = num.isNotNull() & (den == 0)
    return strict_or_null(F.when(den != 0, value), bad, f"{what}: division by zero area", strict)


def add_total_area(df: DataFrame, name: str = "TotalArea") -> DataFrame:
    return df.withColumn(name, total_area_expr())


def add_price_per_living_sqm(df: DataFrame, strict: bool = True, name: str = "PricePerLivingSquareMeter") -> DataFrame:
    return df.withColumn(name, ratio_long(F.col("Price"), F.col("LivingArea"), strict, name))


def add_price_per_total_sqm(df: DataFrame, strict: bool = True, name: str = "PricePerTotalSquareMeter") -> DataFrame:
    total = F.col("TotalArea") if "TotalArea" in df.columns else total_area_expr()
    return df.withColumn(name, ratio_long(F.col("Price"), total, strict, name))


def code_lookup(c, codes: dict[str, int]) -> Column:
    """Dictionary lookup as a literal map; unknown labels give NULL."""
    pairs = []
    for k, v in codes.items():
        pairs += [F.lit(k), F.lit(v).cast("long")]
    return F.try_element_at(F.create_map(*pairs), F.col(c) if isinstance(c, str) else c)


def encode_categories(df: DataFrame) -> DataFrame:
    """Add ``Condition#`` and ``KitchenType#`` codes; the label columns stay."""
    return df.withColumn("Condition#", code_lookup("Condition", CONDITION_CODES)).withColumn(
        "KitchenType#", code_lookup("KitchenType", KITCHEN_CODES)
    )
