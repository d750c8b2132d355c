from __future__ import annotations

import math

import numpy as np
import pytest

from hearth.llm import top_k as search
from hearth.llm.top_k import integer_vectors, top_k

SCHEMA = "vec_id long, embedding array<float>, id string, shard string"


def vectors_of(spark, rows):
    table = spark.createDataFrame([(i, v, "own", "own") for i, v in rows], SCHEMA)
    return integer_vectors(table, scale=64, id_column="vec_id", vector_column="embedding")


def expected(rows, queries, k):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in queries:
        if q in whole:
            scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("shard_rows, k, spread", [(8192, 20, 1.0), (64, 20, 1.0), (64, 3, 0.02), (16, 40, 0.3)])
def test_all_best_scores(spark, monkeypatch, shard_rows, k, spread):
    monkeypatch.setattr(search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(search, "BLOCK_ROWS", 8)
    rng = np.random.default_rng(k)
    data = np.float32(rng.normal(size=(400, 24)) * spread * np.geomspace(1, 0.01, 24))
    data[50:90] = data[50]
    rows: list = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += [(1000, None), (1020, [float("nan")] * 24), (1040, [None] * 24), (1060, [float("inf")] + [0.0] * 23), (1080, [0.0] * 24), (1100, [0.5] * 7), (1101, [0.25] * 7)]
    vectors = vectors_of(spark, rows)
    got = top_k(vectors, vectors.where("id % 20 == 0"), k)
    assert sorted(map(tuple, got.collect())) == expected(rows, [i for i, _ in rows if i % 20 == 0], k)


def test_few_or_no_candidates(spark):
    vectors = vectors_of(spark, [(0, [1.0, 2.0]), (1, [0.5, -1.0])])
    assert sorted(map(tuple, top_k(vectors, vectors.where("id = 0"), 20).collect())) == [(0, 1, 1, 64 * 32 - 128 * 64)]
    assert top_k(vectors, vectors.limit(0), 20).count() == top_k(vectors.limit(0), vectors, 20).count() == 0
