"""Remove passages of words that also occur earlier, found by anchors at difference-cover places."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import numbered, read_table, slices, text_or_empty
from hearth.llm.grams import gram_ids, ids_at
from hearth.llm.repeats import Block, Scheme, clean_runs, kept_between, repeated_runs

#: Period and cover: any difference modulo the period is one between two members of the cover.
COVERS = {13: (0, 1, 3, 9), 7: (0, 1, 3), 3: (0, 1), 1: (0,)}
#: Keys of the two word hashes, whose ids together tell windows apart.
HASH_KEYS = ("0123456789abcdef", "fedcba9876543210")


def cover_scheme(length: int) -> Scheme:
    """Anchors at the places of a text whose word number, modulo a period, is in a difference cover.

    For any two places some shift below the period brings both into the cover. So two
    equal windows share an anchor at the same distance from their starts, whatever
    their places are, if the anchor's gram and the largest shift fit into a window.
    """
    period = next(p for p in COVERS if p <= length and 2 * p <= length + 7)
    gram = length - period + 1

    def read(texts: list[str], seed: int) -> Block:
        words = [t.encode("utf-8", "surrogatepass").split() for t in texts]
        sizes = np.array([len(w) for w in words], np.int64)
        flat = np.array([w for ws in words for w in ws] or [b""], object)
        hashed = pd.util.hash_array(flat, hash_key=HASH_KEYS[seed], categorize=False)[:int(sizes.sum())] | np.uint64(1)
        starts = length + np.concatenate([[0], np.cumsum(sizes + length)[:-1]]).astype(np.int64)
        ids = np.zeros(int(sizes.sum()) + (len(texts) + 2) * length, np.uint64)
        ids[np.arange(len(hashed)) + np.repeat(np.arange(1, len(texts) + 1) * length, sizes)] = hashed
        return Block(ids, 1, starts, sizes)

    def anchors(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        grams = gram_ids(block.ids, 1, gram)
        inside = np.flatnonzero(block.holds(gram, length, len(grams)))
        number = inside - block.starts[np.searchsorted(block.starts, inside, "right") - 1]
        at = inside[np.isin(number % period, COVERS[period])]
        return at, grams[at], ids_at(grams, gram, at - period + 1, length + period - 1)

    return Scheme(length, period, read, anchors, lambda block: gram_ids(block.ids, 1, length))


def drop_repeated_passages(docs: DataFrame, *, length: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text without the words covered by a window of ``length`` words that starts earlier.

    Words are runs of characters other than space, tab and line breaks, compared as
    they are. Earlier means at a smaller id, or further ahead in the same text.
    Windows are judged on the input, may overlap and never cross texts. Returns one
    row per input row: the id, ``n_words``, ``removed`` (runs of word numbers) and
    ``kept`` (the remaining words, joined by one space). A null text has no words;
    texts shorter than a window stay whole. Rows that share an id are ordered by
    their text, null ids come first.
    """
    placed, size = numbered(docs, id_column, text_column)
    rows = placed.select(F.col(id_column).alias("id"), F.col("_place").alias("place"), text_or_empty(text_column).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, removed, kept = [], [], []
                for text, packed in zip(part.column("text").to_pylist(), part.column("runs").to_pylist()):
                    words = text.encode("utf-8", "surrogatepass").split()
                    runs = clean_runs(packed, len(words))
                    sizes.append(len(words))
                    removed.append([{"begin": a, "end": b} for a, b in runs])
                    kept.append(b" ".join(w for a, b in kept_between(runs, len(words)) for w in words[a:b]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "removed", "kept"])

    found = repeated_runs(rows, cover_scheme(length), size).select("id", "text", "runs")
    kind = dict(found.dtypes)["id"]
    return found.mapInArrow(cut, f"id {kind}, n_words long, removed array<struct<begin:bigint,end:bigint>>, kept string").withColumnRenamed("id", id_column)


def document_passage_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier passages of 20 words, with a digest of what is left."""
    kept = drop_repeated_passages(read_table(spark, folder, "documents"), length=20)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["begin"])
    return kept.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
