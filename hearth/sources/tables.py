"""Readers for the four input tables.

Row order matters for "keep the first row" rules, so every listing reader
captures it at the scan as ``_row_order = struct(file path, row index)``:
files sort by name, rows by their position inside the file. This is exact on
split files too, unlike ``monotonically_increasing_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.schema import LISTING_COLUMNS, ORDER_COL


def with_row_order(df: DataFrame) -> DataFrame:
    """Add the file-order column to a DataFrame fresh from a file scan."""
    return df.withColumn(
        ORDER_COL,
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")),
    )


def require_columns(df: DataFrame, names, what: str = "input") -> None:
    """Fail with a clear message when any named column is absent."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {missing}")


def read_listings(spark: SparkSession, path: str, ordered: bool = True) -> DataFrame:
    """Listings table (parquet file or folder); adds ``_row_order`` when ``ordered``."""
    df = spark.read.parquet(path)
    require_columns(df, LISTING_COLUMNS, "listings")
    return with_row_order(df) if ordered else df


def read_updates(spark: SparkSession, path: str, ordered: bool = True) -> DataFrame:
    """Later scrape: the listing columns plus ScrapedAt."""
    df = spark.read.parquet(path)
    require_columns(df, LISTING_COLUMNS + ["ScrapedAt"], "listing_updates")
    return with_row_order(df) if ordered else df


def read_municipalities(spark: SparkSession, path: str, ordered: bool = False) -> DataFrame:
    """Boundary features: code, names, district code and GeoJSON geometry text."""
    df = spark.read.parquet(path)
    require_columns(df, ["cd_munty_refnis", "geometry"], "municipalities")
    return with_row_order(df) if ordered else df


def read_pop_density(spark: SparkSession, path: str, ordered: bool = False) -> DataFrame:
    """Population density sheet keyed by Refnis."""
    df = spark.read.parquet(path)
    require_columns(df, ["Refnis"], "pop_density")
    return with_row_order(df) if ordered else df


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"
