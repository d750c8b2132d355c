"""Token ids of a corpus as Parquet files that can be read selectively."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.common import read_table, slices, stored, text_or_empty
from hearth.runtime import job_dir

#: After so many new words a worker forgets those it has not met since the last time; bounds its memory to twice as many.
REMEMBERED_WORDS = 450_000


#: The settings under which a tokenizer lower-cases words and cuts them where ``PIECE`` does.
LOWER_CASE = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]}
CUT_BY_KIND = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
#: The pieces of lower-cased words of ASCII characters and Latin-1 letters, and the line break between two words.
PIECE = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|\n|[^a-z0-9ß-öø-ÿ\\s]+")
NOT_PLAIN = re.compile("[^!-~À-ÖØ-öø-ÿ]")
#: Splitting gives empty words at the ends of a text, and line breaks stand between words.
NO_IDS = {"": b"", "\n": b""}
WORD_END = "</w>"


class WordIds:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Such a tokenizer gives a text the ids of its words in turn, so each distinct
    word is encoded once per worker. Texts with characters on whose being white
    space Python and the tokenizer differ are encoded whole. If the tokenizer only
    lower-cases words and cuts them by kinds of characters before its model merges
    them, new words are put together from their pieces, and new pieces go straight
    to the model, many at a time.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = dict(NO_IDS)
        self.before: dict[str, bytes] = {}
        rules = json.loads(self.tokenizer.to_str())
        added, model = rules["added_tokens"], rules["model"]
        self.by_pieces = (
            rules["normalizer"] == LOWER_CASE and rules["pre_tokenizer"] == CUT_BY_KIND and model["type"] == "BPE"
            and model["end_of_word_suffix"] == WORD_END and not model["dropout"] and not any(a["normalized"] for a in added))
        if self.by_pieces:
            self.marks = [a["content"] for a in added]
            self.model = Tokenizer(self.tokenizer.model)
            self.model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
            self.letters = {c: as_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(ord("ß"), ord("ÿ") + 1)) if c.isalpha()}
            self.ends_word = np.zeros(1 + max(model["vocab"].values()), bool)
            self.ends_word[[i for token, i in model["vocab"].items() if token.endswith(WORD_END)]] = True

    def ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [pack(f"<{len(ids)}I", *ids) for ids in (e.ids for e in found)]

    def piece_ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces that the model merges each by itself; the last id of a piece, and no other, ends a word."""
        text = " ".join(pieces)
        if not text.isascii():
            for letter, symbols in self.letters.items():
                text = text.replace(letter, symbols)
        found = self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids
        ids = np.array(found, "<u4")
        return cut(ids.tobytes(), 4 * (np.flatnonzero(self.ends_word[ids]) + 1))

    def found(self, words: list[str], encode: Callable[[list[str]], list[bytes]]) -> list[bytes]:
        """The ids of words; those not met before are encoded, once each, and remembered."""
        ids = list(map(self.known.get, words))
        gaps = [k for k, e in enumerate(ids) if e is None]
        if gaps:
            unmet = list(dict.fromkeys(map(words.__getitem__, gaps)))
            again = list(map(self.before.get, unmet))
            new = [w for w, e in zip(unmet, again) if e is None]
            if new:
                encoded = iter(encode(new))
                again = [next(encoded) if e is None else e for e in again]
            self.known.update(zip(unmet, again))
            if len(unmet) < len(gaps):
                again = map(self.known.__getitem__, map(words.__getitem__, gaps))
            for k, e in zip(gaps, again):
                ids[k] = e
        return ids

    def word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of distinct new words."""
        if not self.by_pieces:
            return self.ids(words)
        text = "\n".join([*words, ""])
        special = {w for w in words if not (w.isascii() and w.isprintable()) and NOT_PLAIN.search(w)}
        for mark in self.marks:
            if mark in text:
                special.update(w for w in words if mark in w)
        if special:
            plain = [w for w in words if w not in special]
            ids = dict(zip(special, self.ids(list(special)))) | dict(zip(plain, self.word_ids(plain) if plain else ()))
            return [ids[w] for w in words]
        pieces = PIECE.findall(text.lower())
        parts = self.found(pieces, self.piece_ids)
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
        return cut(b"".join(parts), ends[np.fromiter(map("\n".__eq__, pieces), bool, len(pieces))])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.before = dict(NO_IDS), self.known
        odd = [i for i, t in enumerate(texts) if "\x1c" in t or "\x1d" in t or "\x1e" in t or "\x1f" in t]
        whole = dict(zip(odd, self.ids([texts[i] for i in odd])))
        split = pc.utf8_split_whitespace(pa.array(["" if i in whole else t for i, t in enumerate(texts)], pa.large_string()))
        places = split.values.dictionary_encode()
        words = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self.found(words, self.word_ids), pa.large_binary()).take(places.indices)
        ends = np.append(0, np.cumsum(pc.binary_length(ids).to_numpy()))[split.offsets.to_numpy()[1:]]
        joined = cut(memoryview(ids.buffers()[2] or b"").tobytes(), ends)
        return [whole.get(i, e) for i, e in enumerate(joined)]


def cut(data: bytes, ends: np.ndarray) -> list[bytes]:
    """Consecutive parts of ``data``, given where each one ends."""
    ends = ends.tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


_TOKENIZERS: dict[str, WordIds] = {}


def tokenizer_of(path: str) -> WordIds:
    """One encoder per worker process and file, with the words it has seen so far."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordIds(path)
    return _TOKENIZERS[path]


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """A list<int32> column from packed ids, without a Python object per id."""
    ends = np.cumsum([0, *(len(e) // 4 for e in encoded)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int, id_column: str = "doc_id",
                 text_column: str = "text", row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10) -> None:
    """Write the token ids of every text to ``path``, in ascending id order.

    The files hold ``shard`` (their place in the order), the id, ``n_tokens`` and
    ``ids``, a list column in dictionary encoding (delta where the dictionary grows
    too large). Small row groups, pages and their indexes let a reader fetch a range
    of ids, or only the metadata columns, without the rest. Each text ends with
    ``end_id``; a null or empty text has that id alone. Rows with equal ids stay
    next to each other, ordered by text; null ids come first.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words, end = tokenizer_of(tokenizer_file), np.array([end_id], "<u4").tobytes()
        shard = TaskContext.get().partitionId()
        for batch in batches:
            for part in slices(batch, "text"):
                encoded = [e + end for e in words.encode(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(encoded), pa.int32()), part.column("id"), pa.array([len(e) // 4 for e in encoded], pa.int32()), id_lists(encoded)],
                    ["shard", "id", "n_tokens", "ids"])

    ordered = docs.select(F.col(id_column).cast("long").alias("id"), text_or_empty(text_column).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", "text")
    tokens = ordered.mapInArrow(encode, "shard int, id long, n_tokens int, ids array<int>").withColumnRenamed("id", id_column)
    tokens.write.option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes).option(
        "parquet.writer.version", "v2").parquet(path)


def token_summary(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Per text of a token store: ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all texts before it; the checksum covers the ids as
    little-endian unsigned 32-bit integers. Sums per file come first; only those,
    one row per file, meet in one task.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            flat, ends = memoryview(lists.values.to_numpy(zero_copy_only=False)).cast("B"), lists.offsets.to_numpy()
            crc = [zlib.crc32(flat[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"), batch.column("id"), pa.array(np.diff(ends).astype(np.int64)), pa.array(crc, pa.int64())],
                ["shard", "id", "n_tokens", "ids_crc32"])

    files = spark.read.parquet(path).groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    rows = spark.read.parquet(path).select("shard", F.col(id_column).alias("id"), "ids").mapInArrow(
        sums, "shard int, id long, n_tokens long, ids_crc32 long")
    together = "spark.sql.parquet.columnarReaderBatchSize"
    before_now = spark.conf.get(together)
    spark.conf.set(together, "64")  # else a task holds the lists of thousands of texts at once
    try:
        rows = stored(rows)
    finally:
        spark.conf.set(together, before_now)
    inside = Window.partitionBy("shard").orderBy(F.col("id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    return rows.join(files, "shard").select(
        F.col("id").alias(id_column), (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts, places and checksums of all documents, read back from the files written for them."""
    path = job_dir(spark, "token_store")
    write_tokens(read_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return token_summary(spark, path)
