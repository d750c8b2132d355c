"""Encode texts into SentencePiece pieces and back, with an Aho-Corasick automaton and one Viterbi pass."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import read_table, slices, text_or_empty, unused, with_fields

#: The mark that stands for a space in pieces.
SPACE = "▁"
#: After so many new chunks a worker forgets those it has not met since the last time; bounds its memory to twice as many.
REMEMBERED_CHUNKS = 150_000
#: So many answers on neighbouring pieces are remembered.
REMEMBERED_NEIGHBOURS = 250_000
NEVER = float("inf")
#: How much less than the worst piece a character costs that only bytes can express.
BYTES_PENALTY = 10.0


class PieceCoder:
    """Segments texts into the pieces of a SentencePiece model with byte fallback, as the model itself does.

    In a unigram model the segmentation has the highest sum of piece scores. In a
    BPE model scores are whole numbers and only say in which order pieces are
    merged. There a piece may follow another one if merging the characters of
    both would end in these two, and only one segmentation has such neighbours
    throughout. Either way one pass over the text settles the last piece of every
    prefix. ``by_merges`` overrides what the scores tell. A character that no piece
    covers is written as its UTF-8 bytes, and so is a literal space mark, which
    makes decoding exact for every text. No piece of a usable model continues past
    a space mark that follows another character, so texts are cut there into
    chunks, each distinct chunk being segmented once per worker. Texts are
    also cut before punctuation, with the characters that a piece may have before it.
    """

    def __init__(self, model_file: str, by_merges: bool | None = None):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.automaton = ahocorasick.Automaton()
        self.as_bytes: list[bytes] = []
        self.byte_ids = [0] * 256
        lowest, listed = 0.0, {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.as_bytes.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.as_bytes.append(b"")
            else:
                self.automaton.add_word(piece, (len(piece), model.get_score(i), i))
                self.as_bytes.append(piece.replace(SPACE, " ").encode())
                lowest = min(lowest, model.get_score(i))
                listed[piece] = -model.get_score(i)
        self.automaton.make_automaton()
        self.bytes_score = lowest - BYTES_PENALTY
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in listed):
            raise ValueError("the model has pieces that reach across a space")
        breaks = "" if any("\n" in p for p in listed) else "\n"
        marks = set(string.punctuation)
        while joined := {x for p in listed for x, y in zip(p, p[1:]) if y in marks and x not in marks and x != SPACE}:
            marks |= joined
        marks = re.escape("".join(sorted(marks)))
        self.chunks = re.compile(f" *(?:[{marks}]*[^ {breaks}{marks}]+|[{marks}]+)| +|\n")
        self.literal = np.array([self.byte_ids[b] for b in SPACE.encode()], "<i4").tobytes()
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.turn, self.id_to_piece = listed, model.id_to_piece
        by_merges = by_merges if by_merges is not None else all(turn == int(turn) for turn in listed.values())
        self.segment = self.segment_by_merges if by_merges else self.segment_by_scores
        self.edges: dict[int, tuple | None] = {}
        self.neighbours: dict[int, dict[int, bool]] = defaultdict(dict)  # by piece, whether another may follow it
        self.answers = 0

    def edges_of(self, i: int) -> tuple | None:
        """How the outer symbols of a piece grow while its characters are merged, None if they end in other pieces.

        Two lists, for the left and the right edge, of (symbol, turn of the merge that ends it).
        """
        if i not in self.edges:
            symbols = [(c, [(c, NEVER)], [(c, NEVER)]) for c in self.id_to_piece(i)]
            while len(symbols) > 1:
                turn, at = min((self.turn.get(a[0] + b[0], NEVER), at) for at, (a, b) in enumerate(zip(symbols, symbols[1:])))
                if turn == NEVER:
                    break
                (a, left, _), (b, _, right) = symbols[at:at + 2]
                symbols[at:at + 2] = [(a + b, [*left[:-1], (a, turn), (a + b, NEVER)], [*right[:-1], (b, turn), (a + b, NEVER)])]
            self.edges[i] = symbols[0][1:] if len(symbols) == 1 else None
        return self.edges[i]

    def may_follow(self, before: int, i: int) -> bool:
        """Whether merging never joins the end of piece ``before`` with the start of piece ``i``; -1 stands for no piece."""
        right, found = self.edges_of(i), True
        if right is None:
            found = False
        elif before >= 0:
            left, right, a, b = self.edges_of(before)[1], right[0], 0, 0
            while found:
                (x, x_ends), (y, y_ends) = left[a], right[b]
                turn = self.turn.get(x + y, NEVER)
                found = not (turn < x_ends and turn <= y_ends)  # of equal turns the left one comes first
                if x_ends == y_ends == NEVER:
                    break
                a, b = (a + 1, b) if x_ends <= y_ends else (a, b + 1)
        if self.answers >= REMEMBERED_NEIGHBOURS:
            self.neighbours.clear()
            self.answers = 0
        self.neighbours[before][i] = found
        self.answers += 1
        return found

    def segment_by_merges(self, chunk: str) -> list[int]:
        """Piece ids of one chunk of a BPE model. Of the pieces ending at a position, one may follow the last piece before it."""
        end, neighbours, settled = len(chunk), self.neighbours, -1
        piece, length, follows = [-1] * (end + 1), [1] * (end + 1), [neighbours[-1]] * (end + 1)
        for last, (size, _, i) in self.automaton.iter(chunk):
            if last != settled:
                start = last + 1 - size
                fits = follows[start].get(i)
                if fits or fits is None and self.may_follow(piece[start], i):
                    settled = last
                    piece[last + 1], length[last + 1], follows[last + 1] = i, size, neighbours[i]
        ids = []
        while end:
            if piece[end] >= 0:
                ids.append(piece[end])
            else:
                ids.extend([self.byte_ids[b] for b in reversed(chunk[end - 1].encode())])
            end -= length[end]
        return ids[::-1]

    def segment_by_scores(self, chunk: str) -> list[int]:
        """Piece ids of one chunk of a unigram model. Every piece ending at a position relaxes the best score there."""
        best, start, piece = [0.0], [0], [-1]
        score_by_bytes = self.bytes_score

        def reach(end: int) -> None:
            while len(best) <= end:
                start.append(len(best) - 1)
                piece.append(-1)
                best.append(best[-1] + score_by_bytes)

        for last, (length, score, i) in self.automaton.iter(chunk):
            end = last + 1
            if len(best) <= end:
                reach(end)
            total = best[end - length] + score
            if total > best[end]:
                best[end], start[end], piece[end] = total, end - length, i
        reach(len(chunk))
        ids, end = [], len(chunk)
        while end:
            i, begin = piece[end], start[end]
            ids.extend([i] if i >= 0 else [self.byte_ids[b] for b in reversed(chunk[begin:end].encode())])
            end = begin
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Piece ids as little-endian 32-bit integers; an empty text has none."""
        if not text:
            return b""
        if len(self.known) >= REMEMBERED_CHUNKS:
            self.known, self.before = {}, self.known
        out = []
        for k, part in enumerate((" " + text).split(SPACE)):
            if k:
                out.append(self.literal)
            chunks = self.chunks.findall(part)
            ids = list(map(self.known.get, chunks))
            if None in ids:
                for at, chunk in enumerate(chunks):
                    if ids[at] is None:
                        ids[at] = self.known.get(chunk) or self.before.get(chunk) or array("i", self.segment(chunk.replace(" ", SPACE))).tobytes()
                        self.known[chunk] = ids[at]
            out.extend(ids)
        return b"".join(out)

    def decode(self, ids) -> str:
        """The text of piece ids; the space that encoding put first is taken off."""
        return b"".join(map(self.as_bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


_CODERS: dict[str, PieceCoder] = {}


def coder_of(model_file: str) -> PieceCoder:
    """One coder per worker process and model."""
    if model_file not in _CODERS:
        _CODERS[model_file] = PieceCoder(model_file)
    return _CODERS[model_file]


def encode_pieces(docs: DataFrame, model_file: str, *, text_column: str = "text", ids_column: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of each text in place of the text.

    A null or empty text has an empty list. Rows are neither shuffled nor dropped.
    A column already named ``ids_column`` is replaced.
    """
    others, own = [c for c in docs.columns if c not in {text_column, ids_column}], unused(docs, "_text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(model_file)
        for batch in batches:
            for part in slices(batch, own):
                encoded = [coder.encode(t) for t in part.column(own).to_pylist()]
                ends = np.cumsum([0, *(len(e) // 4 for e in encoded)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), ids], [*others, ids_column])

    chosen = docs.select(*others, text_or_empty(text_column).alias(own))
    schema = with_fields(docs.select(*others), f"`{ids_column}` array<int>")
    return chosen.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_file: str, *, ids_column: str = "piece_ids", text_column: str = "text") -> DataFrame:
    """``encoded`` with the text that each row's piece ids stand for; a null list gives an empty text."""
    others = [c for c in encoded.columns if c != text_column]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(model_file)
        for batch in batches:
            lists = batch.column(ids_column)
            texts = [coder.decode(ids or ()) for one in range(0, len(lists), 256) for ids in lists.slice(one, 256).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(texts, pa.string())], [*others, text_column])

    return encoded.select(*others).mapInArrow(decode, with_fields(encoded.select(*others), f"`{text_column}` string"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, their number, and the SHA-256 of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(read_table(spark, folder, "documents").select("doc_id", "text"), model)
    return decode_pieces(encoded, model).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", F.sha2("text", 256).alias("decoded_sha256"))
