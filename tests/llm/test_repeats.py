"""Removal of repeated bytes and passages, against a plain search of all windows."""

from __future__ import annotations

import pytest

from hearth.llm import common
from hearth.llm.passage_dedup import drop_repeated_passages
from hearth.llm.suffix_dedup import drop_repeated_bytes
from tests.llm.corpus import SCHEMA, documents, texts_with_repeats, with_clashing_columns


def removed_units(texts, length):
    """For each sequence, in order, which units lie in a window that started earlier."""
    seen, out = set(), []
    for units in texts:
        covered = [False] * len(units)
        for i in range(len(units) - length + 1):
            window = bytes(units[i:i + length]) if isinstance(units, bytes) else tuple(units[i:i + length])
            if window in seen:
                covered[i:i + length] = [True] * length
            seen.add(window)
        out.append(covered)
    return out


def runs(covered):
    edges = [i for i, (a, b) in enumerate(zip([False, *covered], [*covered, False])) if a != b]
    return list(zip(edges[::2], edges[1::2]))


@pytest.mark.parametrize("seed, length", [(1, 100), (2, 100), (3, 32), (4, 57)])
def test_bytes(spark, seed, length):
    texts = texts_with_repeats(seed)
    found = {r["doc_id"]: r for r in drop_repeated_bytes(documents(spark, texts).repartition(5), length=length).collect()}
    data = [(t or "").encode() for t in texts]
    assert len(found) == len(texts)
    for i, covered in enumerate(removed_units(data, length)):
        assert [tuple(r) for r in found[i]["removed"]] == runs(covered)
        assert bytes(found[i]["kept"]) == bytes(b for b, gone in zip(data[i], covered) if not gone)
        assert found[i]["n_bytes"] == len(data[i])


@pytest.mark.parametrize("seed, length", [(1, 20), (2, 20), (3, 7), (4, 1), (5, 33)])
def test_passages(spark, seed, length):
    texts = texts_with_repeats(seed)
    found = {r["doc_id"]: r for r in drop_repeated_passages(documents(spark, texts).repartition(5), length=length).collect()}
    words = [(t or "").encode().split() for t in texts]
    assert len(found) == len(texts)
    for i, covered in enumerate(removed_units(words, length)):
        assert [tuple(r) for r in found[i]["removed"]] == runs(covered)
        assert found[i]["kept"] == b" ".join(w for w, gone in zip(words[i], covered) if not gone).decode()
        assert found[i]["n_words"] == len(words[i])


def test_without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(common, "BROADCAST_BYTES", -1)
    test_bytes(spark, 1, 100)
    test_passages(spark, 1, 20)


def test_words_split_at_ascii_white_space_only(spark):
    text = " ".join(f"w{i}\u00a0x\x1cy\u2003z" for i in range(20))
    got = drop_repeated_passages(documents(spark, [text, text])).orderBy("doc_id").collect()
    assert [r["n_words"] for r in got] == [20, 20] and [r["kept"] for r in got] == [text, ""]


def test_odd_rows_and_columns(spark):
    long = "ab cd ef gh ij kl mn op qr st " * 5
    docs = with_clashing_columns(documents(spark, [long, long, long, None, "short"], [5, 5, None, 1, 1]))
    kept = sorted((r["doc_id"] is not None, r["doc_id"] or 0, len(r["kept"])) for r in drop_repeated_bytes(docs).collect())
    # The row without an id comes first and keeps what does not repeat inside it: its first 30 bytes and the rest of a window.
    first = sum(not gone for gone in removed_units([long.encode()], 100)[0])
    assert kept == [(False, 0, first), (True, 1, 0), (True, 1, 5), (True, 5, 0), (True, 5, 0)]
    assert drop_repeated_passages(docs).count() == 5
    empty = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_bytes(empty).count() == drop_repeated_passages(empty).count() == 0
