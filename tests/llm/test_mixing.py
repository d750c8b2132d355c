from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from hearth.llm import mixing
from tests.llm.corpus import SCHEMA, by_id, documents, texts_with_repeats, with_clashing_columns

COLUMNS = ("doc_id", "source", "size", "source_size", "target", "copies", "cut", "taken")


def expected_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Targets by passing the excess on, source by source, until none is above its limit."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: dict = {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        share = sum(weight[s] for s in names if s not in full)
        targets = full | {s: left * weight[s] / share for s in names if s not in full}
        above = [s for s in names if s not in full and targets[s] > most * sizes[s]]
        if not above:
            return targets
        full |= {s: most * sizes[s] for s in above}


@pytest.mark.parametrize("node_rows", [1000, 4])
def test_words_taken_meet_the_targets(spark, monkeypatch, node_rows):
    monkeypatch.setattr(mixing, "NODE_ROWS", node_rows)
    texts = texts_with_repeats(2, 120)
    docs = documents(spark, texts)
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(texts)
    taken, sizes = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or ""))
        assert 0 <= r["taken"] <= 3 * r["size"] and r["taken"] == r["copies"] * r["size"] + r["cut"]
        taken[r["source"]] += r["taken"]
        sizes[r["source"]] += r["size"]
    targets = expected_targets(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(targets[r["source"]])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 1.5
    assert sum(r["cut"] > 0 for r in rows) <= len(sizes)
    assert by_id(mixing.mix(docs.repartition(7)), *COLUMNS) == sorted(map(tuple, [[r[c] for c in COLUMNS] for r in rows]), key=repr)


def test_small_sources_stop_at_three_times_their_size(spark):
    rows = [(i, "w " * n, None, s, None) for i, (s, n) in enumerate([("a", 1), ("b", 3), ("b", 7), ("c", 500), ("d", 2), (None, 40)])]
    got = {r["source"]: (r["target"], r["source_size"]) for r in mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = expected_targets({"a": 1, "b": 10, "c": 500, "d": 2, None: 40})
    assert {s: t for s, (t, _) in got.items()} == pytest.approx(expected)


def test_rows_of_the_mix(spark):
    docs = with_clashing_columns(documents(spark, texts_with_repeats(3, 60)))
    plan = mixing.mix(docs)
    rows = mixing.mixed_rows(docs, plan)
    assert rows.columns == docs.columns
    texts, found = {r["doc_id"]: r["text"] for r in docs.collect()}, Counter()
    for r in rows.collect():
        assert r["_words"] == f"own _words {r['doc_id']}" and r["text"] == texts[r["doc_id"]]
        found[r["doc_id"]] += 1
    for r in plan.collect():
        copies = r["copies"] if r["size"] else 0
        assert found[r["doc_id"]] - copies in ({0, 1} if r["cut"] else {0})


def test_small_sources_keep_whole_texts_and_their_expected_share(spark):
    texts = {i: "one\n\ntwo  " * (20 + i % 30) for i in range(600)}
    docs = spark.createDataFrame([(i, t, None, f"site {i}", len(t)) for i, t in texts.items()], SCHEMA)
    plan = mixing.mix(docs)
    rows = mixing.mixed_rows(docs, plan).collect()
    assert all(r["text"] == texts[r["doc_id"]] for r in rows)
    planned = plan.collect()
    assert sum(r["cut"] > 0 for r in planned) > 300
    assert sum(len(r["text"].split()) for r in rows) == pytest.approx(sum(r["taken"] for r in planned), rel=0.1)
    assert by_id(mixing.mixed_rows(docs, plan, seed=8), "doc_id") != by_id(mixing.mixed_rows(docs.repartition(5), plan), "doc_id") == sorted([(r["doc_id"],) for r in rows], key=repr)


def test_odd_rows(spark):
    docs = documents(spark, ["a b", "a b", None, "", "c"], [1, 1, None, 2, None])
    assert sum(r["size"] for r in mixing.mix(docs).collect()) == 5
    assert mixing.mixed_rows(docs, mixing.mix(docs)).count() > 0
    blank = documents(spark, [None, ""])
    assert [r["taken"] for r in mixing.mix(blank).collect()] == [0, 0]
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.mix(empty).count() == mixing.mixed_rows(empty, mixing.mix(empty)).count() == 0
