"""Shards of a corpus by jump consistent hashing: stable when the number of shards grows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.common import read_table, stored, text_or_empty, unused


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of each 64-bit key.

    A key jumps from shard to later shards, each time by a pseudo-random factor that
    only the key decides, and stays where the next jump would leave the ``shards``
    there are. One more shard thus takes its share of keys from all others, and no
    key moves elsewhere. The number of jumps grows with the logarithm of ``shards``.
    """
    state, shard = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    moving, target = np.arange(len(keys)), np.zeros(len(keys), np.int64)
    while len(moving):
        shard[moving] = target
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        target = ((target + 1) * (2.0**31 / ((state[moving] >> np.uint64(33)) + np.uint64(1)))).astype(np.int64)
        moving, target = moving[target < shards], target[target < shards]
    return shard


def shard_of(key: str | Column, shards: int) -> Column:
    """The shard of a key column of any simple type; equal values, null too, share a shard whatever their type."""
    if shards < 1:
        raise ValueError("there must be a shard at least")

    @F.pandas_udf("int")
    def shard(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(), shards))

    return shard(F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string")))


def with_slots(rows: DataFrame, group: str, order: list[str], slot: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 in ``order``, without a gap and without gathering a group.

    The sorted rows are stored; each row's place in its part of the data, less that
    of the group's first row there, is its slot after the rows of earlier parts.
    Only (part, group) pairs, at most parts + groups, are summed up and broadcast.
    """
    place = unused(rows, "place")
    placed = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn(place, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(place), 33).alias("part")
    parts = placed.groupBy(F.col(group).alias("own"), part).agg(F.count("*").alias("n"), F.min(place).alias("first"))
    before = F.sum("n").over(Window.partitionBy("own").orderBy("part")) - F.col("n")
    parts = parts.select("own", "part", (before - F.col("first")).alias("shift"))
    placed, parts = placed.alias("placed"), F.broadcast(parts).alias("parts")
    same = (F.col(f"placed.{group}") == F.col("parts.own")) & (F.shiftright(F.col(f"placed.{place}"), 33) == F.col("parts.part"))
    return placed.join(parts, same).select(
        *[F.col(f"placed.`{c}`") for c in rows.columns if c != slot], (F.col(f"placed.{place}") + F.col("parts.shift")).alias(slot))


def assign_shards(rows: DataFrame, shards: int, *, key_column: str = "doc_id", shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``rows`` with the ``shard`` of their key and their ``slot`` in it, both from 0.

    Only the key and ``shards`` decide on the shard. Slots follow the keys' order,
    null first; rows with equal keys are neighbours. Columns already called like the
    two new ones are replaced. All columns of ``rows`` are shuffled, so leave out
    texts that aren't needed.
    """
    return with_slots(rows.withColumn(shard, shard_of(key_column, shards)), shard, [key_column], slot)


def write_shards(rows: DataFrame, path: str, shards: int, *, key_column: str = "doc_id", rows_per_file: int = 1_000_000) -> None:
    """Write ``rows`` to ``path``, a folder ``shard=N`` for each shard, sorted by key within its files.

    A shard may span several tasks, so none has to hold a whole one.
    """
    placed = rows.withColumn("shard", shard_of(key_column, shards))
    placed = placed.repartitionByRange("shard", key_column).sortWithinPartitions("shard", key_column)
    placed.write.partitionBy("shard").option("maxRecordsPerFile", rows_per_file).parquet(path)


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Size, checksum, shard and slot of every document, and the shard it would have if there were one more."""
    text = text_or_empty().cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of("doc_id", shards + 1).alias("grown_shard"))
    return assign_shards(docs, shards).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
