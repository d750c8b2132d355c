"""Fill-in-the-middle training texts: a text's middle is moved to its end, so that a model learns to fill gaps."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import read_table, text_or_empty

#: What marks the beginning of prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")

#: Classes of the bytes of a text. Units end with the last two classes, characters start with all but the first.
CONTINUED, IN_RUN, RUN_END, OTHER = range(4)
#: Bytes of texts whose classes a task holds at a time, a longer text apart.
PIECE_BYTES = 8 << 20


class Bits:
    """A row of bits that counts the ones before any place by one look-up and one masked word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletMatrix:
    """Counts any class before any place of a row of classes from 0 to 3.

    One row of bits for each bit of a class, the highest first; after each row the
    classes are reordered, those with a 0 first, so that equal ones end up together.
    """

    def __init__(self, classes: np.ndarray):
        self.levels = []
        for shift in (1, 0):
            bits = (classes >> shift & 1).astype(bool)
            self.levels.append((Bits(bits), int(len(bits) - bits.sum())))
            classes = np.concatenate([classes[~bits], classes[bits]])

    def rank(self, kind: int, at: np.ndarray) -> np.ndarray:
        """How many of the classes before each place ``at`` are ``kind``."""
        first = np.zeros_like(at)
        for (bits, zeros), shift in zip(self.levels, (1, 0)):
            if kind >> shift & 1:
                first, at = zeros + bits.ones(first), zeros + bits.ones(at)
            else:
                first, at = first - bits.ones(first), at - bits.ones(at)
        return at - first


def byte_classes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class of each byte of UTF-8 texts laid end to end; ``ends`` are the places after their last bytes."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    follows = np.append(letter[1:], False)
    follows[ends[ends > 0] - 1] = False
    kinds = np.where(letter, np.where(follows, IN_RUN, RUN_END), OTHER).astype(np.uint8)
    kinds[(data & 0xC0) == 0x80] = CONTINUED  # a character of several bytes counts where it starts
    return kinds


def cut_places(data: np.ndarray, offsets: np.ndarray, draws: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Units of each text, and the characters before its two cuts.

    A unit is a run of ASCII letters or any other single character. The cuts come
    after ``draw mod (units + 1)`` units, for both draws, the smaller first. Counts of
    classes add up to units before any place; bisection on them finds the cuts.
    """
    first, last = offsets[:-1].astype(np.int64), offsets[1:].astype(np.int64)
    matrix = WaveletMatrix(byte_classes(data, last))

    def units(at: np.ndarray) -> np.ndarray:
        return matrix.rank(RUN_END, at) + matrix.rank(OTHER, at)

    start, characters = units(first), []
    total = units(last) - start
    for wanted in np.sort([draw % (total + 1) for draw in draws], axis=0):
        low, high = first.copy(), last.copy()
        while (low < high).any():  # the first place with so many units before it
            middle = (low + high) // 2
            enough = units(middle) - start >= wanted
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        characters.append(low - first - (matrix.rank(CONTINUED, low) - matrix.rank(CONTINUED, first)))
    return total, *characters


def cuts(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    """``cut_places`` of the texts of a batch, so many at a time that their classes stay small."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    one, two = one.to_numpy(zero_copy_only=False), two.to_numpy(zero_copy_only=False)
    at, found = 0, []
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, "right")) - 1)
        own = offsets[at:end + 1]
        found.append(cut_places(data[own[0]:own[-1]], own - own[0], [one[at:end], two[at:end]]))
        at = end
    columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["units", "first", "second"])


def pieces_of(text: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text of a transformed one of the given form."""
    parts = F.split(text, "|".join(re.escape(m) for m in markers))
    return (F.when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
            .when(form == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1)))).otherwise(text))


def fill_in_middle(docs: DataFrame, *, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20, markers: tuple[str, str, str] = MARKERS,
                   id_column: str = "doc_id", text_column: str = "text", cut_column: str = "cut") -> DataFrame:
    """``docs`` with each text cut into prefix, middle and suffix and put together anew, its middle last.

    ``cut_column`` tells how: ``units`` of the text, ``form``, ``prefix_chars`` and
    ``middle_chars``. Form ``psm`` is prefix, suffix, middle; ``spm`` suffix, prefix,
    middle; each after its marker. Form ``plain`` leaves the text as it was: for
    ``plain_percent`` of the documents, empty texts (null becomes empty) and texts that
    hold a marker. The id and the seed decide on all of this, so reruns agree and rows
    with equal ids and texts stay equal. A column called ``cut_column`` is replaced.

    Markers must look like ``<...>``, so that texts can be put back exactly: see ``pieces_of``.
    """
    if not all(re.fullmatch(r"<[^<>]+>", m) for m in markers) or len(set(markers)) < 3:
        raise ValueError("markers must be three different texts in angle brackets")
    text = text_or_empty(text_column)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    has_marker = F.contains(text, F.lit(markers[0])) | F.contains(text, F.lit(markers[1])) | F.contains(text, F.lit(markers[2]))
    form = (F.when((text == "") | has_marker | (draw[2] % 100 >= 100 - plain_percent), "plain")
            .when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    cut_at = F.arrow_udf(cuts, "units long, first long, second long")
    found = docs.withColumn(cut_column, F.struct(cut_at(text, draw[0], draw[1]).alias("at"), form.alias("form")))
    first, second, form = F.col(f"{cut_column}.at.first"), F.col(f"{cut_column}.at.second"), F.col(f"{cut_column}.form")
    prefix, middle = F.substring(text, F.lit(1), first), F.substring(text, first + 1, second - first)
    suffix = F.substring(text, second + 1, F.length(text))
    p, s, m = (F.lit(marker) for marker in markers)
    return found.withColumns({
        text_column: F.when(form == "psm", F.concat(p, prefix, s, suffix, m, middle)).when(form == "spm", F.concat(s, suffix, p, prefix, m, middle)).otherwise(text),
        cut_column: F.struct(
            F.col(f"{cut_column}.at.units").alias("units"), form.alias("form"), F.when(form != "plain", first).alias("prefix_chars"),
            F.when(form != "plain", second - first).alias("middle_chars")),
    })


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was cut, with digests of the new text and of the original restored from it."""
    done = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    digest = [F.sha2(F.encode(text, "UTF-8"), 256) for text in (F.col("text"), pieces_of(F.col("text"), F.col("cut.form")))]
    return done.select("doc_id", F.col("cut.units").alias("n"), "cut.form", "cut.prefix_chars", "cut.middle_chars",
                       digest[0].alias("output_sha256"), digest[1].alias("restored_sha256"))
