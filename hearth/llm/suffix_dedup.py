"""Remove long byte strings that also start earlier, found by comparing texts at anchors with hashed bucket ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import numbered, read_table, slices, text_or_empty
from hearth.llm.grams import gram_ids, ids_at, minimal_places
from hearth.llm.repeats import Block, Scheme, clean_runs, kept_between, repeated_runs

#: A byte that UTF-8 never uses separates the texts of a block.
GAP = b"\xff"


def bucket_scheme(length: int) -> Scheme:
    """How texts are read, and where they are compared, to find repeats of ``length`` bytes.

    Places with equal 8-grams share a bucket id. Ids of longer grams are hashed from
    the ids at a place and at a later one, so 8 bytes become 16, 32 and so on; nothing is
    sorted and no suffix array is built. Only anchors, the places with the smallest id
    around them (about one in 25), are compared across texts. Every stretch of ``length``
    bytes holds one, so no repeat is missed.
    """
    if length < 32:
        raise ValueError("length must be at least 32 bytes")
    gram = length // 2 + 2
    shifts = length - gram + 1

    def read(texts: list[str], seed: int) -> Block:
        parts = [t.encode("utf-8", "surrogatepass") for t in texts]
        sizes = np.array([len(p) for p in parts], np.int64)
        gap = GAP * length
        data = gap + b"".join(x for p in parts for x in (p, gap)) + gap
        starts = length + np.concatenate([[0], np.cumsum(sizes + length)[:-1]]).astype(np.int64)
        grams = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
        return Block(grams ^ np.uint64(seed * 0x5851F42D4C957F2D), 8, starts, sizes)

    def anchors(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shallow = gram_ids(block.ids, block.depth, 16)
        deep = gram_ids(shallow, 16, gram)
        n = len(deep) - shifts + 1
        inside = np.where(block.holds(gram, 0, len(deep)), deep | np.uint64(1), np.uint64(0xFFFFFFFFFFFFFFFF))
        at = minimal_places(inside, shifts, block.holds(length, 0, n))
        return at, deep[at], ids_at(shallow, 16, at - shifts + 1, length + shifts - 1)

    return Scheme(length, shifts, read, anchors, lambda block: gram_ids(block.ids, block.depth, length))


def drop_repeated_bytes(docs: DataFrame, *, length: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text without the bytes covered by a string of ``length`` bytes that starts earlier.

    Earlier means at a smaller id, or further ahead in the same text. Strings are
    judged on the input, may overlap and never cross texts. Returns one row per
    input row: the id, ``n_bytes``, ``removed`` (runs of byte offsets) and ``kept``
    (the remaining bytes; a cut may split a character). A null text counts as
    empty; texts shorter than ``length`` stay whole. Rows that share an id are
    ordered by their text, null ids come first.
    """
    placed, size = numbered(docs, id_column, text_column)
    rows = placed.select(F.col(id_column).alias("id"), F.col("_place").alias("place"), text_or_empty(text_column).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, removed, kept = [], [], []
                for text, packed in zip(part.column("text").to_pylist(), part.column("runs").to_pylist()):
                    data = text.encode("utf-8", "surrogatepass")
                    runs = clean_runs(packed, len(data))
                    sizes.append(len(data))
                    removed.append([{"begin": a, "end": b} for a, b in runs])
                    kept.append(b"".join(data[a:b] for a, b in kept_between(runs, len(data))))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
                     pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])

    found = repeated_runs(rows, bucket_scheme(length), size).select("id", "text", "runs")
    kind = dict(found.dtypes)["id"]
    return found.mapInArrow(cut, f"id {kind}, n_bytes long, removed array<struct<begin:bigint,end:bigint>>, kept binary").withColumnRenamed("id", id_column)


def document_byte_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier strings of 100 bytes, with a digest of what is left."""
    kept = drop_repeated_bytes(read_table(spark, folder, "documents"), length=100)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["begin"])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
