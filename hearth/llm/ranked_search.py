"""Ranked lexical search: the documents that match each of many queries best, by dual-tree search."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.common import read_table, slices, stored, text_or_empty

#: Terms of the queries that are searched together; more queries take further passes over the documents.
BLOCK_BYTES = 16 << 20
#: Cells of the table of documents by terms that a task holds at a time.
CELLS = 4 << 20
#: Documents that one task searches, if there are so many: the more, the tighter its bounds and the fewer its findings.
TASK_DOCUMENTS = 500_000
#: Children of a node in both trees, and queries in a leaf.
FAN, LEAF = 4, 8

#: A-Z become a-z and all separators spaces; digits, letters and bytes of other alphabets stay.
FOLD = bytes(c | 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The runs of ASCII digits and letters and of all characters beyond ASCII, A-Z lower-cased."""
    return text.translate(FOLD).split()


def query_terms(queries: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(query, term), once for each distinct term of a query; rows with equal ids make up one query."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                terms = sorted(set(terms_of(text)))
                yield pa.RecordBatch.from_arrays([pa.array([query] * len(terms), pa.int64()), pa.array(terms, pa.binary())], ["query", "term"])

    asked = queries.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long"), text_or_empty(text_column))
    return asked.mapInArrow(split, "query long, term binary").distinct()


def term_counts(documents: DataFrame, numbers: dict[bytes, int], id_column: str, text_column: str) -> DataFrame:
    """Per document its id, ``n``, its terms with repeats, and the numbers (from 1) and counts of those in ``numbers``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, found = [], []
                for text in part.column("text").cast(pa.binary()).to_pylist():
                    terms = terms_of(text)
                    sizes.append(len(terms))
                    found.append(np.unique(np.fromiter(filter(None, map(numbers.get, terms)), np.int32), return_counts=True))
                ends = pa.array(np.cumsum([0, *(len(t) for t, _ in found)]), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(side).astype(np.int32))) for side in zip(*found)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sizes, pa.int64()), *lists], ["id", "n", "terms", "counts"])

    texts = documents.select(F.col(id_column).cast("long").alias("id"), text_or_empty(text_column).alias("text"))
    return texts.mapInArrow(count, "id long, n long, terms array<int>, counts array<int>")


class QueryTree:
    """Queries in the order of a tree, with the weights of the terms below each node.

    A node is (first query, last query + 1, terms, weights, children). A term
    weighs the same in every query that has it, so a node's largest weights are
    those of all terms below it.
    """

    def __init__(self, queries: dict[int, list[int]], weights: np.ndarray, spread: np.ndarray):
        order = sorted(queries, key=lambda q: sorted(queries[q], key=lambda t: (-spread[t], t)))  # neighbours share common terms
        self.ids, self.weights = np.array(order, np.int64), weights
        self.terms = [np.array(sorted(queries[q]), np.int64) for q in order]
        nodes = [self.node(at, min(at + LEAF, len(order)), []) for at in range(0, len(order), LEAF)]
        while len(nodes) > 1:
            nodes = [self.node(group[0][0], group[-1][1], group) for group in (nodes[at:at + FAN] for at in range(0, len(nodes), FAN))]
        self.root = nodes[0]

    def node(self, first: int, last: int, children: list) -> tuple:
        terms = np.unique(np.concatenate([c[2] for c in children] or self.terms[first:last]))
        table = None if children else np.stack([np.isin(terms, own) for own in self.terms[first:last]], axis=1) * self.weights[terms][:, None]
        return first, last, terms, self.weights[terms] if children else table, children


class Best:
    """The k best documents of each query so far, and the score that a further one needs."""

    def __init__(self, queries: int, k: int):
        self.k, self.needed = k, np.ones(queries)
        self.found = [(np.empty(0), np.empty(0, np.int64))] * queries

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.found[query][0], scores]), np.concatenate([self.found[query][1], ids])
        best = np.lexsort((ids, -scores))[:self.k]
        self.found[query] = scores[best], ids[best]
        if len(best) == self.k:
            self.needed[query] = max(1, scores[best[-1]])


def document_tree(values: np.ndarray) -> list[np.ndarray]:
    """Levels of a tree over the rows: the rows, then the largest values of each FAN nodes of the level before."""
    levels = [values]
    while len(levels[-1]) > FAN:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN)))
    return levels


def search_trees(tree: QueryTree, levels: list[np.ndarray], ids: np.ndarray, best: Best) -> None:
    """Add the documents of one tree to the best of all queries.

    Both trees are walked down together. A pair of nodes is left out, with all
    queries and documents below it, if the sum of the products of their largest
    values is less than what the weakest of the queries needs.
    """
    open_pairs = [(tree.root, len(levels) - 1, np.arange(len(levels[-1])))]
    while open_pairs:
        (first, last, terms, weights, children), level, nodes = open_pairs.pop()
        bounds = levels[level][np.ix_(nodes, terms)] @ (weights if children else weights.max(axis=1))
        nodes = nodes[bounds >= best.needed[first:last].min()]
        if not len(nodes):
            continue
        if level:
            below = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
            nodes, level = below[below < len(levels[level - 1])], level - 1
        elif not children:
            scores = levels[0][np.ix_(nodes, terms)] @ weights
            good = scores >= best.needed[first:last]
            for at in np.flatnonzero(good.any(axis=0)):
                best.add(first + at, scores[good[:, at], at], ids[nodes[good[:, at]]])
            continue
        open_pairs.extend((child, level, nodes) for child in children or [(first, last, terms, weights, children)])


def search_block(documents: DataFrame, queries: dict[int, list[bytes]], k: int, id_column: str, text_column: str) -> DataFrame:
    """(query, id, score): the k best of each search task for each query."""
    numbers = {term: at for at, term in enumerate(sorted(set().union(*queries.values())), 1)}
    counted = stored(term_counts(documents, numbers, id_column, text_column))
    total, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    spread = np.zeros(len(numbers) + 1, np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term of these queries
        spread[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in spread.tolist()], float)
    tree = QueryTree({q: [numbers[t] for t in terms] for q, terms in queries.items()}, weights, spread)
    rows = max(LEAF, CELLS // len(weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(tree.ids), k)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                ids, terms, counts = part.column("id").to_numpy(), part.column("terms"), part.column("counts").flatten().to_numpy().astype(np.int64)
                m = np.array([50 + 50 * n * total // length for n in part.column("n").to_pylist()])
                row = np.repeat(np.arange(len(ids)), np.diff(terms.offsets.to_numpy()))
                values = np.zeros((len(ids), len(weights)))
                values[row, terms.flatten().to_numpy()] = 1_000_000_000 * counts // (1000 * counts + 20 * m[row])
                alike = np.argsort((values * weights).argmax(axis=1), kind="stable")  # neighbours share their weightiest term
                search_trees(tree, document_tree(values[alike]), ids[alike], best)
        for query, (scores, ids) in zip(tree.ids.tolist(), best.found):
            yield pa.RecordBatch.from_arrays([pa.array([query] * len(ids), pa.int64()), pa.array(ids), pa.array(scores.astype(np.int64))], ["query", "id", "score"])

    tasks = max(documents.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_DOCUMENTS))
    matching = counted.where((F.size("terms") > 0) & F.col("id").isNotNull()).coalesce(tasks)
    return matching.mapInArrow(search, "query long, id long, score long")


def ranked_search(documents: DataFrame, queries: DataFrame, k: int, *, id_column: str = "doc_id", text_column: str = "text",
                  query_id_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: query, rank from 1, id and score.

    A document scores for every distinct term that it shares with the query: more
    for rare terms, for more occurrences and in short documents. With N documents
    that have a term and L terms in all of them, n terms in this document, and a
    term that occurs tf times in it and in df documents, the term adds
    ``floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000 tf + 20 m))``, where
    ``m = 50 + 50 n N div L``. Scores are exact while they stay below 2**53; equal
    ones go to the smaller id.

    Null texts have no terms. Queries without terms or id find nothing; documents
    without id count in the statistics but are not found. Rows of ``queries`` with
    equal ids make up one query; repeated documents are found as often as they occur.

    Only terms of the queries are kept of the documents. Queries are searched in
    blocks whose terms fit into every task, all documents against each block.
    """
    spark = documents.sparkSession
    asked = stored(query_terms(queries, query_id_column, query_text_column))
    size = asked.agg(F.sum(F.octet_length("term") + 16)).first()[0] or 0
    blocks, found = -(-size // BLOCK_BYTES), []
    for block in range(blocks):
        terms = defaultdict(list)
        for query, term in asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).collect():
            terms[query].append(bytes(term))
        if terms:
            found.append(search_block(documents, terms, k, id_column, text_column))
    best = reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], "query long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents most like each benchmark item, to find where a benchmark has leaked into the corpus."""
    found = ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), 50)
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
