"""Connected components of a link table, by joins and minima only."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import stored


def stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest of them: those above the node, or those below together with the node."""
    both = edges if not larger else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = both.join(least, "a")
    if larger:
        hung = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hung = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return hung.where(F.col("a") > F.col("b")).distinct()


#: So many links are settled in one task; more go through joins.
FEW_LINKS = 10_000


def settle_few(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Components of all given links, by joining trees of nodes."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = above.get(up, up)
            x = up
        return x

    for table in tables:
        for a, b in zip(table["a"].tolist(), table["b"].tolist()):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
    nodes = [x for x in above if top(x) != x]
    yield pd.DataFrame({"node": nodes, "component": [top(x) for x in nodes]}, dtype="int64")


def components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b) but the smallest of its component: (node, component).

    ``component`` is the smallest node. Rounds of two star operations end when
    every node hangs on it; their number grows with the logarithm of the
    component's size. A few links are settled in one task. A node with very many links is summed up before the shuffle
    and split by adaptive joins, never gathered.
    """
    edges = stored(links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    if edges.count() <= FEW_LINKS:
        return stored(edges.coalesce(1).mapInPandas(settle_few, "node long, component long"))
    state = None
    while True:
        print_of = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if print_of == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state, edges = print_of, stored(stars(stars(edges, True), False))
