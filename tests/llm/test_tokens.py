"""The token store against its tokenizer, and piece coding against a plain search and a round trip."""

from __future__ import annotations

import os
import random
import sys
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from hearth.llm import pieces, token_store
from hearth.llm.pieces import PieceCoder, decode_pieces, encode_pieces
from hearth.llm.token_store import WordIds, token_summary, write_tokens
from tests.llm.corpus import SCHEMA, by_id, documents, texts_with_repeats, with_clashing_columns

WORD_MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECE_MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts() -> list[str]:
    """Texts of random characters, among them white space of every kind and marks that tokenizers treat in their own way."""
    rng = random.Random(11)
    spaces = [chr(c) for c in range(sys.maxunicode) if chr(c).isspace()]
    pool = [*spaces, *"abcXYZ012.,'-_#@▁\u0301\u200b\u200d\ufeff\u180e\0\x7f日本ßé😀<>", "</s>", "<unk>", "<0x41>", "don't", "A.B", "[CLS]", "the", "\r\n"]
    return ["".join(rng.choice(pool) for _ in range(rng.randrange(0, 60))) for _ in range(3000)]


def test_ids_of_words_are_those_of_the_whole_text():
    words, texts = WordIds(WORD_MODEL), odd_texts()
    whole = [np.array(e.ids, "<u4").tobytes() for e in words.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert words.encode(texts) == whole


def test_new_words_are_put_together_from_pieces(monkeypatch):
    """Each piece goes to the model once, however its words are written, and gives the tokenizer's own ids."""
    rng, words, sent = random.Random(12), WordIds(WORD_MODEL), []
    pool = [*map(chr, range(33, 127)), *map(chr, range(0xA1, 0x100)), "'s", "'LL", "</w>", "<|endoftext|>", "<|ENDOFTEXT|>", "the", "Straße", "\x01", "\x7f"]
    texts = ["".join(rng.choice([*pool, " "]) for _ in range(rng.randrange(40))) for _ in range(3000)]
    assert words.encode(texts) == words.ids(texts)
    words, encode = WordIds(WORD_MODEL), WordIds.piece_ids
    monkeypatch.setattr(WordIds, "piece_ids", lambda self, pieces: sent.extend(pieces) or encode(self, pieces))
    assert words.encode(["Überall überall, (ÜBERALL)", "überall's"]) == words.ids(["Überall überall, (ÜBERALL)", "überall's"])
    assert sorted(sent) == sorted(["überall", ",", "(", ")", "'s"])


def test_forgotten_words_get_the_same_ids(monkeypatch, coder):
    monkeypatch.setattr(token_store, "REMEMBERED_WORDS", 50)
    monkeypatch.setattr(pieces, "REMEMBERED_CHUNKS", 50)
    texts = [t or "" for t in texts_with_repeats(9, 60)]
    short, long = WordIds(WORD_MODEL), WordIds(WORD_MODEL)
    assert [i for t in texts for i in short.encode([t])] == long.encode(texts)
    assert all(coder.decode(np.frombuffer(coder.encode(t), "<i4").tolist()) == t for t in texts)


def test_stored_tokens(spark, scratch):
    from tokenizers import Tokenizer

    texts = texts_with_repeats(6, 80) + odd_texts()[:200]
    write_tokens(documents(spark, texts).repartition(6), f"{scratch}/t", WORD_MODEL, end_id=2)
    tokenizer, start = Tokenizer.from_file(WORD_MODEL), 0
    got = {r["doc_id"]: tuple(r) for r in token_summary(spark, f"{scratch}/t").collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[i] == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_files_allow_selective_reads(spark, scratch):
    docs = documents(spark, [t for t in texts_with_repeats(7, 300)])
    write_tokens(docs, f"{scratch}/t", WORD_MODEL, end_id=2, row_group_bytes=64 << 10, page_bytes=8 << 10)
    files = sorted(f for f in os.listdir(f"{scratch}/t") if f.endswith(".parquet"))
    last = -1
    for name in files:
        meta = pq.ParquetFile(f"{scratch}/t/{name}").metadata
        for g in range(meta.num_row_groups):
            columns = {(c := meta.row_group(g).column(k)).path_in_schema.split(".")[0]: c for k in range(meta.num_columns)}
            assert columns["ids"].has_dictionary_page or any("DELTA" in e for e in columns["ids"].encodings)
            assert columns["doc_id"].has_column_index and columns["doc_id"].has_offset_index
            assert columns["doc_id"].statistics.min > last
            last = columns["doc_id"].statistics.max
    plan = spark.read.parquet(f"{scratch}/t").where("doc_id between 5 and 9").select("doc_id", "n_tokens")
    assert plan.count() == 5 and "ids" not in plan._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[1]


def test_store_of_odd_rows(spark, scratch):
    docs = with_clashing_columns(documents(spark, ["b", "a", None, ""], [3, 3, None, 1]))
    write_tokens(docs, f"{scratch}/t", WORD_MODEL, end_id=2)
    rows = token_summary(spark, f"{scratch}/t").orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 1, 3, 3] and [r["start"] for r in rows] == [0, 1, 2, 4]
    write_tokens(spark.createDataFrame([], SCHEMA), f"{scratch}/none", WORD_MODEL, end_id=2)
    assert token_summary(spark, f"{scratch}/none").count() == 0


@pytest.fixture(scope="module")
def coder():
    return PieceCoder(PIECE_MODEL)


def test_pieces_are_those_of_the_model(spark, data_dir, coder):
    """Whole texts, as SentencePiece itself encodes them."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=PIECE_MODEL)
    texts = [r["text"] or "" for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text").collect()]
    texts += [t for t in odd_texts() if "▁" not in t] + ["aaaaaaaaaaaaaaaa", "    the   end ", "unbelievable internationalization", "Straßenbahnhaltestelle", "==== ---- ...."]
    for text in texts:
        assert np.frombuffer(coder.encode(text), "<i4").tolist() == model.encode(text), text


def test_punctuation_after_words_leaves_their_pieces_alone(monkeypatch, coder):
    """A word is segmented once, whatever marks follow it, and whole texts keep the model's own pieces."""
    from sentencepiece import SentencePieceProcessor

    model, fresh, cut = SentencePieceProcessor(model_file=PIECE_MODEL), PieceCoder(PIECE_MODEL), []
    rng = random.Random(13)
    pool = [*map(chr, range(32, 127)), *"²½é–…“”", "word", "().", "x²."]
    for text in ("".join(rng.choices(pool, k=30)) for _ in range(2000)):
        assert np.frombuffer(coder.encode(text), "<i4").tolist() == model.encode(text), text
    segment = fresh.segment
    monkeypatch.setattr(fresh, "segment", lambda chunk: cut.append(chunk) or segment(chunk))
    fresh.encode("unmatched unmatched, unmatched### unmatched!")
    assert sorted(cut) == sorted(["▁unmatched", ",", "###", "!"])


def test_pieces_of_a_unigram_model_have_the_best_score():
    from sentencepiece import SentencePieceProcessor

    coder = PieceCoder(PIECE_MODEL, by_merges=False)

    model = SentencePieceProcessor(model_file=PIECE_MODEL)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    score = {model.id_to_piece(i): model.get_score(i) for i in plain}
    for chunk in ("▁the", "▁international", "▁unbelievably", "▁▁▁", "x", "▁日本x", "▁Straßenbahn", "▁aaaaaaaaaaa"):
        best = [0.0] + [-1e18] * len(chunk)
        for end in range(1, len(chunk) + 1):
            best[end] = max([best[end - 1] + coder.bytes_score] + [best[a] + score[chunk[a:end]] for a in range(end) if chunk[a:end] in score])
        ids, at, total = coder.segment(chunk), 0, 0.0
        while at < len(ids):
            if model.is_byte(ids[at]):
                first = int(model.id_to_piece(ids[at])[3:5], 16)
                at += 1 if first < 128 else 2 if first < 224 else 3 if first < 240 else 4
                total += coder.bytes_score
            else:
                total += score[model.id_to_piece(ids[at])]
                at += 1
        assert total == pytest.approx(best[-1])


def test_pieces_round_trip(spark):
    texts = texts_with_repeats(8, 60) + odd_texts()[:500] + ["▁", " ", "▁ ▁", "word " * 30_000]
    docs = with_clashing_columns(documents(spark, texts))
    encoded = encode_pieces(docs, PIECE_MODEL)
    assert encoded.columns == [c for c in docs.columns if c != "text"] + ["piece_ids"]
    decoded = decode_pieces(encoded, PIECE_MODEL)
    assert by_id(decoded, "doc_id", "text", "_text") == sorted([(i, t or "", f"own _text {i}") for i, t in enumerate(texts)], key=repr)
    assert encode_pieces(spark.createDataFrame([], SCHEMA), PIECE_MODEL).count() == 0
