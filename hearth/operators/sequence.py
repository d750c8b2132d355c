"""Neighbours and running totals in order within a key, safe for keys holding many rows.

A window partitioned by the key gathers each key's rows in one task. Here the
rows are range-partitioned by (key, order) instead and stored, so a key with a
large share of the rows spreads over several contiguous chunks. Windows work
inside each (key, chunk); what they need from other chunks comes from
summaries with at most a few rows per chunk, which are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.runtime import stored

CHUNK = "_chunk"


def in_chunks(df: DataFrame, key: str, order: list[str], chunks: int | None = None) -> DataFrame:
    """``df`` cut into contiguous chunks of (key, order), numbered by ``_chunk`` and stored once."""
    n = chunks or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = df.repartitionByRange(n, F.col(key), *[F.col(c) for c in order])
    return ranged.withColumn(CHUNK, F.spark_partition_id()).transform(stored, "chunks")


def neighbour(chunked: DataFrame, key: str, order: list[str], value: str, out: str, following: bool = False) -> DataFrame:
    """Add ``out`` = ``value`` of the row before (or ``following``) in ``order`` with the same ``key``, else NULL.

    ``chunked`` comes from ``in_chunks``, rows may have been filtered since;
    ``order`` must be unique per key.
    """
    edge = F.struct(F.col(key).alias("key"), F.col(value).alias("value"))
    place = F.struct(key, *order)
    edges = chunked.groupBy(CHUNK).agg((F.min_by if following else F.max_by)(edge, place).alias("_edge"))
    by_chunk = Window.orderBy(F.desc(CHUNK) if following else F.asc(CHUNK))
    carried = edges.select(CHUNK, F.lag("_edge").over(by_chunk).alias("_carried"))  # one row per chunk
    w = Window.partitionBy(key, CHUNK).orderBy(*order)
    shift = F.lead if following else F.lag
    inside = chunked.withColumn(out, shift(value).over(w)).withColumn("_last", shift(F.lit(True)).over(w).isNull())
    joined = inside.join(F.broadcast(carried), CHUNK, "left")
    from_edge = F.when(F.col("_carried")["key"].eqNullSafe(F.col(key)), F.col("_carried")["value"])
    return joined.withColumn(out, F.when(F.col("_last"), from_edge).otherwise(F.col(out))).drop("_last", "_carried")


def running_totals(chunked: DataFrame, key: str, order: list[str], totals: dict[str, str]) -> DataFrame:
    """Add, per ``out: value`` of ``totals``, the sum of ``value`` up to and including each row of its ``key``.

    ``chunked`` comes from ``in_chunks``; ``key`` must not be NULL, ``order`` must be
    unique per key. Sums of earlier chunks are needed only for the keys at the
    edges of chunks, at most two per chunk.
    """
    edges = chunked.groupBy(CHUNK).agg(F.min(key).alias("a"), F.max(key).alias("b"))
    edge_keys = edges.select(F.explode(F.array("a", "b")).alias(key)).distinct()
    sums = chunked.join(F.broadcast(edge_keys), key, "left_semi").groupBy(key, CHUNK).agg(*[F.sum(v).alias(o) for o, v in totals.items()])
    earlier = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(key, CHUNK, *[F.sum(o).over(earlier).alias(f"_before_{o}") for o in totals])
    w = Window.partitionBy(key, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = chunked.withColumns({o: F.sum(v).over(w) for o, v in totals.items()})
    joined = inside.join(F.broadcast(before), [key, CHUNK], "left")
    return joined.withColumns({o: F.col(o) + F.coalesce(F.col(f"_before_{o}"), F.lit(0)) for o in totals}).drop(*[f"_before_{o}" for o in totals])


def previous_in_order(df: DataFrame, key: str, order: list[str], value: str, out: str, chunks: int | None = None) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the same ``key`` in ``order``
    (NULL for the first row of each key). ``order`` must be unique per key."""
    return neighbour(in_chunks(df, key, order, chunks), key, order, value, out).drop(CHUNK)
