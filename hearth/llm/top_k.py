"""Exact top-k search by inner product with MaxScore pruning over shards of the collection."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.common import read_table, stored

#: Vectors in a shard and queries in a block: what one task holds at a time.
SHARD_ROWS, BLOCK_ROWS = 8192, 1024
#: Candidates scored in full to set the first threshold of a query.
SEEDS = 256


def integer_vectors(table: DataFrame, *, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` as floor(scale * x) per component; rows with a null or non-finite component, or no vector, are left out."""
    x = F.transform(vector_column, lambda v: v.cast("double"))
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return table.where(F.col(vector_column).isNotNull() & F.col(id_column).isNotNull()).where(whole).select(
        F.col(id_column).alias("id"), F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector"))


def best_in_shard(ids: np.ndarray, postings: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best candidates of one shard for one query, by MaxScore.

    ``postings`` holds one row per term: what each candidate weighs in it. A term's
    bound is the most that it can add for any candidate. Terms are taken from the
    largest spread of scores down. Those whose removal could still let a candidate
    reach the threshold are essential: their postings are traversed for all
    candidates. The others are probed one by one, each only for candidates whose
    score so far plus the bounds of what is left can still reach the threshold.
    """
    high, low = postings.max(axis=1) * query, postings.min(axis=1) * query
    most, least = np.maximum(high, low), np.minimum(high, low)
    terms = np.argsort(least - most, kind="stable")
    left = np.concatenate([np.cumsum(most[terms][::-1])[::-1], [0.0]])  # bound of the terms not yet used
    alive = np.flatnonzero(ids != own)
    if len(alive) > k:
        seeds = alive[:SEEDS]
        threshold = np.sort(query @ postings[:, seeds])[-min(k, len(seeds))] if len(seeds) >= k else -np.inf
    else:
        threshold = -np.inf
    # Non-essential: the tail of terms that together move a score by less than the gap between the best case and the threshold.
    spread = np.concatenate([np.cumsum((most - least)[terms][::-1])[::-1], [0.0]])
    essential = max(1, int(np.searchsorted(-spread, -(left[0] - threshold) / 2))) if np.isfinite(threshold) else len(terms)
    essential = min(essential, len(terms))
    first = terms[:essential]
    score = (query[first] @ postings[first])[alive]
    for at in range(essential, len(terms) + 1, 8):
        keep = score + left[at] >= threshold
        alive, score = alive[keep], score[keep]
        rest = terms[at:at + 8]
        if not len(rest) or not len(alive):
            break
        score = score + query[rest] @ postings[np.ix_(rest, alive)]
    best = np.lexsort((ids[alive], -score))[:k]
    return ids[alive][best], score[best]


def top_k(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, all if there are fewer.

    Both tables have ``id`` and ``vector``, an array of integral doubles. Ties go to
    the smaller id; a query never finds rows with its own id. A repeated candidate
    row is a candidate of its own; a repeated query id with equal vector is asked
    once. Vectors of a length other than a query's are no candidates for it.
    Scores are exact while they stay below 2**53.

    Returns query_id, rank from 1, id and score. Each query block meets each shard
    once, in a task that holds just these two; the shards' best are then merged.
    """
    n_shards = max(1, -(-candidates.count() // SHARD_ROWS))
    n_blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    sides = []
    for table, own, other, count in ((candidates, "shard", "block", n_blocks), (queries.dropDuplicates(["id"]), "block", "shard", n_shards)):
        parts = n_shards if own == "shard" else n_blocks
        sides.append(table.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(parts)), other: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))}))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        for width, rows in shard.groupby(shard["vector"].map(len)):
            asked = block[block["vector"].map(len) == width]
            if not width or asked.empty:
                continue
            ids, postings = rows["id"].to_numpy(), np.ascontiguousarray(np.stack(rows["vector"].to_numpy()).T)
            for own, query in zip(asked["id"].tolist(), asked["vector"]):
                best, score = best_in_shard(ids, postings, np.asarray(query), own, k)
                found.append(pd.DataFrame({"query_id": own, "id": best, "score": score.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}).astype(np.int64)

    shards, blocks = (s.groupBy("shard", "block") for s in sides)
    found = shards.cogroup(blocks).applyInPandas(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products, over 64ths, for each embedding whose id is divisible by 20."""
    vectors = stored(integer_vectors(read_table(spark, folder, "embeddings"), scale=64, id_column="vec_id", vector_column="embedding"))
    found = top_k(vectors, vectors.where(F.col("id") % 20 == 0), 20)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score")
