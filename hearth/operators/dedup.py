"""Keep-the-first deduplication in file order.

Both operators rank rows inside a window partitioned by the duplicate key and
ordered by the scan's row order, keeping rank 1. Spark plans ``rank == 1`` as a
``WindowGroupLimit`` before the shuffle, so each map task sends at most one row
per key: a key holding a large share of the rows does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.schema import ORDER_COL


def first_per_key(df: DataFrame, keys: list[str], order_col: str = ORDER_COL) -> DataFrame:
    """Keep, per value of ``keys`` (NULL equals NULL, NaN equals NaN), the row
    first in ``order_col``; other columns are unchanged."""
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col(order_col))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def last_per_key(df: DataFrame, keys: list[str], order_cols: list) -> DataFrame:
    """Keep, per key, the row last in the given ordering (latest wins).

    ``order_cols`` holds names (sorted descending) or ready sort expressions.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*[F.col(c).desc() if isinstance(c, str) else c for c in order_cols])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedup_by_key(df: DataFrame, key: str = "ID", order_col: str = ORDER_COL) -> DataFrame:
    """Keep the first row per listing ID in file order."""
    return first_per_key(df, [key], order_col)


def content_columns(df: DataFrame, exclude=("ID",), order_col: str = ORDER_COL) -> list[str]:
    """Columns compared by content deduplication: all but the excluded and the order column."""
    return [c for c in df.columns if c not in set(exclude) and c != order_col]


def dedup_by_content(df: DataFrame, exclude=("ID",), order_col: str = ORDER_COL) -> DataFrame:
    """Drop rows equal to an earlier row in every column but ``exclude``.

    Text compares exactly, NULL equals NULL and NaN equals NaN. The kept row is
    the first in file order and keeps its own ID. Complex columns (structs,
    arrays) compare by value too.
    """
    return first_per_key(df, content_columns(df, exclude, order_col), order_col)
