from __future__ import annotations

import random

import pytest

from hearth.llm import components as links


@pytest.mark.parametrize("few", [10_000, 0])
def test_chains_stars_and_repeats(spark, monkeypatch, few):
    monkeypatch.setattr(links, "FEW_LINKS", few)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (9, 8), (8, 9), (8, 9)]
    random.Random(1).shuffle(edges)
    got = sorted(map(tuple, links.components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == [(9, 8)] + [(i, 100) for i in range(101, 161)] + [(i, 500) for i in range(501, 560)]
    assert links.components(spark.createDataFrame([], "a long, b long")).count() == 0
