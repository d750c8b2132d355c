from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from hearth.llm import ranked_search as search
from tests.llm.corpus import documents, texts_with_repeats, with_clashing_columns

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts: dict, items: list, k: int):
    """Every score of every pair, as the scoring rule says."""
    counts = {i: Counter(terms(t)) for i, t in texts.items()}
    total, length = sum(1 for c in counts.values() if c), sum(c.total() for c in counts.values())
    spread = Counter(t for c in counts.values() for t in c)
    out = []
    for item in {i for i, _ in items if i is not None}:
        scored = []
        for i, c in counts.items():
            m = 50 + 50 * c.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * spread[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in {t for at, text in items if at == item for t in terms(text)} if c[t])
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def found(spark, texts, items, k):
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = search.ranked_search(with_clashing_columns(documents(spark, texts)), asked, k)
    return sorted(map(tuple, got.collect()))


@pytest.mark.parametrize("k, cells, block_bytes", [(5, 4 << 20, 16 << 20), (50, 600, 16 << 20), (3, 2000, 12_000)])
def test_all_best_scores(spark, monkeypatch, k, cells, block_bytes):
    monkeypatch.setattr(search, "CELLS", cells)
    monkeypatch.setattr(search, "BLOCK_BYTES", block_bytes)
    rng = random.Random(k)
    texts = texts_with_repeats(k, 150) + ["The the THE 7-seven", "É é İ I", "\x1f\x7f[]", "x" * 3000 + " the " * 4000]
    items: list = [(i, " ".join(rng.sample((rng.choice(texts) or "the").split() or ["é"], 1) * 2 + (rng.choice(texts) or "")[:200].split())) for i in range(40)]
    items += [(100, None), (101, ""), (102, "nowhere"), (None, "the"), (103, "the é"), (103, "seven the")]
    assert found(spark, texts, items, k) == expected(dict(enumerate(texts)), items, k)


def test_nothing_to_search(spark):
    assert found(spark, [], [(1, "the")], 5) == found(spark, ["the"], [], 5) == found(spark, [None, ""], [(1, "the")], 5) == []


def test_whole_branches_are_left_out(spark, monkeypatch):
    """A document that no query can use any more is compared with no single query."""
    rng, looked_at = random.Random(1), []
    queries = {q: sorted(rng.sample(range(1, 40), 5)) for q in range(64)}
    weights = search.np.arange(40.0)
    tree, best = search.QueryTree(queries, weights, weights), search.Best(64, 2)
    strong, weak = search.np.full((64, 40), 9.0), search.np.full((64, 40), 0.1)
    search.search_trees(tree, search.document_tree(strong), search.np.arange(64), best)
    monkeypatch.setattr(search.Best, "add", lambda *a: looked_at.append(a))
    levels = search.document_tree(weak)
    levels[0] = levels[0][:, :0]  # looking at a single document would fail
    search.search_trees(tree, levels, search.np.arange(64), best)
    assert not looked_at and [ids.tolist() for _, ids in best.found] == [[0, 1]] * 64
