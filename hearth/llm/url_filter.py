"""Judge page URLs by a list of allowed and blocked URL prefixes: Bloom filter first, exact join after."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import read_table, stored

#: Bits of a filter block (eight 64-bit words, one cache line), bits set per key, bits of filter per key.
BLOCK_BITS, PROBES, BITS_PER_KEY = 512, 8, 12
#: The largest filter that is sent to the executors; a longer list gets this many bytes and more false hits, which the join removes.
MOST_FILTER_BYTES = 32 << 20

#: Rules used for the pages table: verdict, host and path prefix.
PAGE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def host_and_path(url):
    """Host (after the first ``://``, A-Z lower-cased) and path (without query and fragment); both empty for null or no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def bit_places(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each 64-bit key hash, and its ``PROBES`` bit numbers inside the block."""
    keys = keys.astype(np.uint64)
    block = (keys % np.uint64(blocks)).astype(np.int64)
    mixed = keys[:, None] * (np.arange(1, PROBES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1))
    return block, (mixed >> np.uint64(55)).astype(np.int64)


def blocked_filter(keys: DataFrame) -> np.ndarray:
    """A blocked Bloom filter of the ``key`` column, one row of 64 bytes per block.

    Tasks set bits for their share of each block; only the filter itself, whose
    size is bounded by ``MOST_FILTER_BYTES``, reaches the driver.
    """
    count = keys.count()
    blocks = int(np.clip(-(-count * BITS_PER_KEY // BLOCK_BITS), 1, MOST_FILTER_BYTES * 8 // BLOCK_BITS))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits: dict[int, np.ndarray] = {}
        for batch in batches:
            block, places = bit_places(batch.column("key").to_numpy(zero_copy_only=False), blocks)
            for b, row in zip(block.tolist(), places):
                bits.setdefault(b, np.zeros(BLOCK_BITS, bool))[row] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(bits), pa.int64()), pa.array([np.packbits(x).tobytes() for x in bits.values()], pa.binary())], ["block", "bits"])

    placed = keys.select("key").repartition(F.pmod("key", F.lit(blocks)))
    made = np.zeros((blocks, BLOCK_BITS // 8), np.uint8)
    for row in placed.mapInArrow(fill, "block long, bits binary").toLocalIterator():
        made[row["block"]] |= np.frombuffer(row["bits"], np.uint8)
    return made


def judge_urls(pages: DataFrame, rules: DataFrame, *, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has the columns verdict, host and path. A rule fits its host and all
    subdomains, if the URL's path starts with the rule's; of several the longest
    wins, then the one with the longer host, then the smaller verdict. ``rule`` is
    the host and path of the winner. Without a rule, ``rule`` is null and the
    verdict is ``default``. A null or relative URL has empty host and path. Columns
    of ``pages`` named like the four results are replaced.

    Each URL stands for a few canonical prefixes: its host without leading labels,
    with its path cut to the lengths that occur in the rules. The Bloom filter of
    the rules drops nearly all that are not listed, before anything is shuffled;
    an equality join then removes the false hits.
    """
    rules = stored(rules.select("verdict", "host", "path").dropna().dropDuplicates())
    listed = rules.select(F.xxhash64("host", "path").alias("key"))
    filter_blocks = blocked_filter(listed)
    shared = pages.sparkSession.sparkContext.broadcast(filter_blocks)
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().toLocalIterator())  # as many as a URL has characters, at most

    @F.pandas_udf("array<boolean>")
    def may_be_listed(keys: pd.Series) -> pd.Series:
        bits, counts = shared.value, [0 if k is None else len(k) for k in keys]
        flat = np.concatenate([np.empty(0, np.int64), *(np.asarray(k, np.int64) for k in keys if k is not None)])
        block, places = bit_places(flat, len(bits))
        hit = ((bits[block[:, None], places >> 3] >> (7 - (places & 7))) & 1).all(axis=1)
        return pd.Series(np.split(hit, np.cumsum(counts)[:-1])) if counts else pd.Series([], dtype=object)

    kept = [c for c in pages.columns if c not in {"host", "path", "rule", "verdict"}]
    host, path = host_and_path(F.col(url_column))
    parts = pages.select(*kept, host.alias("host"), path.alias("path"))
    urls = parts.select("host", "path").where(F.col("host") != "").distinct()
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.filter(F.array(*[F.struct(F.lit(n).alias("n"), F.substring("path", 1, n).alias("p")) for n in lengths] or [F.struct(F.lit(-1).alias("n"), F.lit("").alias("p"))]),
                     lambda x: F.length(x["p"]) == x["n"])
    prefixes = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.struct(h.alias("host"), p["p"].alias("path")))))
    candidates = urls.withColumn("prefixes", prefixes)
    candidates = candidates.withColumn("hit", may_be_listed(F.transform("prefixes", lambda p: F.xxhash64(p["host"], p["path"]))))
    hits = candidates.select("host", "path", F.explode(F.arrays_zip("prefixes", "hit")).alias("x")).where("x.hit").select(
        "host", "path", F.col("x.prefixes.host").alias("rule_host"), F.col("x.prefixes.path").alias("rule_path"))
    exact = hits.join(rules.select("verdict", F.col("host").alias("rule_host"), F.col("path").alias("rule_path")), ["rule_host", "rule_path"])
    rule = F.concat("rule_host", "rule_path")
    best = exact.groupBy("host", "path").agg(F.min(F.struct(-F.length(rule), -F.length("rule_host"), "verdict", rule.alias("rule"))).alias("best"))
    return parts.join(best, ["host", "path"], "left").select(
        *kept, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the rule that allows or blocks its URL; unlisted URLs are allowed."""
    rules = spark.createDataFrame(list(PAGE_RULES), "verdict string, host string, path string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")
