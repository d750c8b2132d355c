"""Helpers shared by the training-data operators: the word pattern, shared folders, Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearth.runtime import ensure_checkpoint_dir

#: A word is a run of characters other than space, tab and line breaks.
WORD = r"[^\x20\x09-\x0D]+"
#: Tables of findings are broadcast up to this size.
BROADCAST_BYTES = 64 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """The text, with null counted as an empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, where a lost executor cannot take it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def with_small(rows: DataFrame, found: DataFrame, on: str | Column, how: str) -> DataFrame:
    """Join what was found for some rows to the rows with their texts.

    ``found`` is a stored table. It is broadcast if it is small, after a look at its
    size, so that the texts stay where they are; otherwise both sides are shuffled.
    """
    size = F.lit(24 * len(found.columns))
    for name, kind in found.dtypes:
        if kind in {"binary", "string"}:
            size = size + F.coalesce(F.octet_length(name), F.lit(0))
        elif kind == "array<bigint>":
            size = size + 8 * F.coalesce(F.size(name), F.lit(0))
    small = (found.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES
    return rows.join(F.broadcast(found) if small else found, on, how)


def unused(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(docs: DataFrame, id_column: str, text_column: str, place: str = "_place") -> tuple[DataFrame, int]:
    """``docs`` with ``place``, a unique number in the order of the ids, and the bytes of all texts.

    Unique whole numbers are their own places. Otherwise the rows are sorted by id
    (null first) and text, numbered and stored, at the cost of one more shuffle.
    """
    text = text_or_empty(text_column)
    per_id = docs.groupBy(F.col(id_column).alias("id")).agg(F.count("*").alias("n"), F.sum(F.octet_length(text)).alias("bytes"))
    most, total, missing = per_id.agg(F.max("n"), F.sum("bytes"), F.max(F.col("id").isNull().cast("int"))).first()
    if (most or 0) <= 1 and not missing and dict(docs.dtypes)[id_column] in {"bigint", "int", "smallint", "tinyint"}:
        return docs.withColumn(place, F.col(id_column).cast("long")), total or 0
    ordered = docs.repartitionByRange(id_column, text).sortWithinPartitions(id_column, text)
    return stored(ordered.withColumn(place, F.monotonically_increasing_id())), total or 0


def with_fields(df: DataFrame, fields: str) -> StructType:
    """The schema of ``df`` followed by ``fields``, written as in a table definition."""
    return StructType([*df.schema.fields, *StructType.fromDDL(fields).fields])


def release_memory() -> None:
    """Give freed memory back to the system, so that a reused worker does not keep the peak of its earlier tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch whose ``column`` texts hold about ``most_bytes`` each.

    Array work in a task then needs memory for one slice, however many rows the
    batch has. A single text above the size is a slice of its own.
    """
    first = size = 0
    for i, n in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        if size and size + n > most_bytes:
            yield batch.slice(first, i - first)
            first, size = i, 0
        size += n
    if first < batch.num_rows:
        yield batch.slice(first)
    release_memory()
