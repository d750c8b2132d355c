"""Near-duplicate texts by Order MinHash sketches, verified by a banded alignment."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import numbered, read_table, slices, stored, text_or_empty, unused, with_small
from hearth.llm.components import components
from hearth.llm.grams import gram_ids, refined

#: Sketches per text and minima per sketch. Two texts are compared if they agree in any two sketches.
#: At a similarity of 0.8 a sketch agrees with a chance of 0.64, so 1 in 9,000 such pairs is missed.
SKETCHES, MINIMA = 12, 2
#: The first round looks at one in so many buckets: enough to join most copies, at a fraction of the comparisons.
FIRST_SHARE = 4
#: Rounds of leaders end when one joins less than this share of the classes that it looked at.
WORTH_A_ROUND = 0.1
#: Texts of a bucket are compared in blocks of about this many.
BLOCK = 4000
#: Bits of the largest parity print. Longer texts are told apart less well by theirs, so more of them are aligned.
MOST_BITS = 1 << 16
TOP = np.uint64(0xFFFFFFFFFFFFFFFF)


def labelled_shingles(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts' shingles in text order, and how many each text has.

    A shingle that occurs again in its text gets another id each time, so a text's
    ids are distinct. A text with fewer words than a shingle has one of all its words.
    """
    split = [t.encode("utf-8", "surrogatepass").split() for t in texts]
    flat = np.array([w for ws in split for w in ws] or [b""], object)
    hashed = pd.util.hash_array(flat, categorize=False)
    sizes = np.array([len(ws) for ws in split], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
    counts = np.where(sizes >= words, sizes - words + 1, np.minimum(sizes, 1))
    owner = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    ids = np.zeros(len(owner), np.uint64)
    padded = np.concatenate([hashed, np.zeros(words, np.uint64)])
    long = sizes[owner] >= words
    ids[long] = gram_ids(padded, 1, words)[(starts[owner] + number)[long]]
    for i in np.flatnonzero((sizes > 0) & (sizes < words)):
        ids[np.searchsorted(owner, i)] = gram_ids(hashed[starts[i]:starts[i] + sizes[i]], 1, int(sizes[i]))[0] ^ np.uint64(sizes[i])
    order = np.lexsort((ids, owner))
    same = np.concatenate([[False], (ids[order][1:] == ids[order][:-1]) & (owner[order][1:] == owner[order][:-1])]) if len(ids) else np.zeros(0, bool)
    run = np.arange(len(ids))
    occurrence = run - np.maximum.accumulate(np.where(same, 0, run))
    label = np.empty(len(ids), np.uint64)
    label[order] = occurrence
    return refined(ids, label), counts


def sketches(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Order MinHash: per text and hash function, the id of its few smallest shingles in the order of the text."""
    full = counts > 0
    begins = (np.cumsum(counts) - counts)[full]
    owner = np.repeat(np.arange(len(begins)), counts[full])
    out = np.zeros((len(counts), SKETCHES), np.uint64)
    for k in range(SKETCHES):
        rest = refined(ids, np.full(1, k + 1, np.uint64)) if len(ids) else ids
        places = []
        for _ in range(MINIMA):
            least = np.minimum.reduceat(rest, begins) if len(begins) else rest
            hits = np.flatnonzero(rest == least[owner])
            first = np.full(len(begins), -1)
            first[owner[hits][::-1]] = hits[::-1]
            places.append(first)
            rest[hits] = TOP
        in_order = np.sort(np.stack(places), axis=0)
        value = np.full(len(begins), k + 1, np.uint64)
        for row in in_order:
            value = refined(value, ids[row] if len(ids) else row.astype(np.uint64))
        out[full, k] = value
    return out


def aligned(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Similarity of two texts' shingles: those that align in order, over all different ones.

    The alignment stays in a band around the diagonal. If the similarity is
    ``least`` or more, so few shingles are unmatched that no match can leave the band.
    """
    total = len(a) + len(b)
    if not total or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    band = int(total * (1 - least) / (1 + least)) + 1
    _, left, right = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(left - right) <= band
    path = right[near][np.argsort(left[near])]
    if np.all(path[1:] > path[:-1]):
        matched = len(path)
    else:
        tails: list[int] = []
        for x in path.tolist():
            at = bisect_left(tails, x)
            tails[at:at + 1] = [x]
        matched = len(tails)
    return matched / (total - matched)


def near_links(pairs: DataFrame, texts: DataFrame, words: int, least: float) -> DataFrame:
    """The classes (a, b) of those ``pairs`` (place, leader, class, leader_class) whose texts are similar.

    Only texts that occur in a pair are shuffled.
    """
    left = with_small(texts, pairs, "place", "inner").withColumnRenamed("text", "left_text")
    leaders = stored(pairs.select(F.col("leader").alias("place")).distinct())
    right = with_small(texts, leaders, "place", "inner").select(F.col("place").alias("leader"), F.col("text").alias("right_text"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, ids = None, None
        for batch in batches:
            for part in slices(batch, "left_text"):
                own, counts = labelled_shingles(part.column("left_text").to_pylist(), words)
                ends = np.cumsum(counts)
                good = []
                for i, (leader, end, n) in enumerate(zip(part.column("leader").to_pylist(), ends.tolist(), counts.tolist())):
                    if leader != last:
                        last, ids = leader, labelled_shingles([part.column("right_text")[i].as_py()], words)[0]
                    if aligned(own[end - n:end], ids, least) >= least:
                        good.append(i)
                yield part.select(["a", "b"]).take(pa.array(good, pa.int64()))

    both = left.join(right, "leader").select(F.col("class").alias("a"), F.col("leader_class").alias("b"), "leader", "left_text", "right_text")
    return both.mapInArrow(verify, "a long, b long")


def parity_print(ids: np.ndarray) -> bytes:
    """For each bin of ids, whether it holds an odd number of them; at least four bins per id, up to ``MOST_BITS``."""
    bits = min(MOST_BITS, max(64, 1 << (4 * len(ids) - 1).bit_length()))
    return np.packbits(np.bincount((ids % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def maybe_similar(n: np.ndarray, prints: list[bytes], least: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each text, sorted by size ``n``, the later ones that may have a similarity of ``least`` or more.

    Shingles that two texts share cancel out, so their prints differ in no more bins
    than there are shingles in only one of them. No similar pair is left out.
    """
    rows = [np.frombuffer(p, np.uint64) for p in prints]
    sizes, ends = np.array([len(r) for r in rows]), np.searchsorted(least * n, n, "right")
    for size in np.unique(sizes).tolist():
        first, last = np.searchsorted(sizes, size), np.searchsorted(sizes, size, "right")
        folded = np.stack([np.bitwise_xor.reduce(r.reshape(-1, size), axis=0) for r in rows[first:ends[last - 1]]])
        for i in range(first, last):
            differ = np.bitwise_count(folded[i + 1 - first:ends[i] - first] ^ folded[i - first]).sum(axis=1, dtype=np.int64)
            yield i, i + 1 + np.flatnonzero(differ <= (n[i] + n[i + 1:ends[i]]) * (1 - least) / (1 + least) + 1e-6)


def runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with the same number in ``column``, whole even where they cross batches."""
    held = None
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        edges = [0, *(np.flatnonzero(np.diff(rows.column(column).to_numpy())) + 1).tolist()]
        for a, b in zip(edges, edges[1:]):
            yield rows.slice(a, b - a)
        held = rows.slice(edges[-1])
    if held is not None and held.num_rows:
        yield held


def shares_any(lists: pa.ListArray, one: int, others: np.ndarray) -> np.ndarray:
    """For each of the rows ``others``, whether its list has a value in common with that of row ``one``."""
    ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    sizes = ends[others + 1] - ends[others]
    at = np.arange(sizes.sum()) + np.repeat(ends[others] - np.cumsum(sizes) + sizes, sizes)
    common = np.isin(values[at], values[ends[one]:ends[one + 1]])
    return np.bincount(np.repeat(np.arange(len(others)), sizes), common, len(others)) > 0


def merged_buckets(buckets: DataFrame) -> DataFrame:
    """``buckets`` (key, place, n, class), those that differ only in texts of their largest class made one.

    The other texts of such buckets meet the same class again and again. Merged,
    they meet each of its texts once; no pair is lost and none comes in addition.
    """
    classes = buckets.groupBy("key", "class").agg(F.count("*").alias("texts"), F.bit_xor(F.xxhash64("place")).alias("members"))
    whole = classes.groupBy("key").agg(
        F.max(F.struct("texts", "class", "members")).alias("top"), F.sum("texts").alias("texts"), F.bit_xor("members").alias("members"))
    others = F.xxhash64("top.class", F.col("members").bitwiseXOR(F.col("top.members")), F.col("texts") - F.col("top.texts"))
    merged = whole.where(F.col("texts") > F.col("top.texts")).select("key", others.alias("others"))
    return buckets.join(merged, "key").select(F.col("others").alias("key"), "place", "n", "class").distinct()


def remaining_pairs(buckets: DataFrame, texts: DataFrame, words: int, least: float) -> DataFrame:
    """All pairs (place, leader, class, leader_class) in ``buckets`` that are in different classes and may be similar.

    Buckets are merged first. Every two blocks of one then meet in a cell of their
    own, so a crowded bucket is spread over many tasks. A pair comes out of the
    smallest bucket that it shares only. A text is joined to its print once, with
    all its buckets in one row.
    """
    merged = stored(merged_buckets(buckets))
    blocks = merged.groupBy("key").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("long").alias("blocks"))
    rows = stored(merged.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("place"), "blocks")))

    def cells_of(bucket: Column) -> Column:
        own = bucket["block"]
        return F.transform(F.sequence(F.lit(0).cast("long"), bucket["blocks"] - 1), lambda other: F.struct(
            F.xxhash64(bucket["key"], F.least(own, other), F.greatest(own, other)).alias("cell"), bucket["key"].alias("key"), own.alias("block"), (own != other).alias("mixed")))

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids, counts = labelled_shingles(part.column("text").to_pylist(), words)
                found = [parity_print(own) for own in np.split(ids, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays([part.column("place"), pa.array(found, pa.binary())], ["place", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs(batches, "cell"):
            place, n, own, block = (cell.column(c).to_numpy() for c in ("place", "n", "class", "block"))
            mixed, met, left, right = cell.column("mixed")[0].as_py(), cell.column("earlier"), [], []
            for i, near in maybe_similar(n, cell.column("print").to_pylist(), least):
                near = near[(own[near] != own[i]) & ((block[near] != block[i]) | (not mixed))]
                near = near[~shares_any(met, i, near)]
                left.append(np.full(len(near), i))
                right.append(near)
            i, k = np.concatenate(left), np.concatenate(right)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (place[i], place[k], own[i], own[k])], ["place", "leader", "class", "leader_class"])

    crowded = with_small(texts, stored(rows.select("place").distinct()), "place", "inner").select("place", "text")
    held = rows.groupBy("place", "n", "class").agg(F.collect_list(F.struct("key", "blocks", "block")).alias("held"))  # one per pair of sketches at most
    printed = crowded.mapInArrow(prints, "place long, print binary").join(held, "place")
    cells = printed.select("place", "n", "class", "print", F.col("held.key").alias("keys"), F.inline(F.flatten(F.transform("held", cells_of))))
    cells = cells.withColumn("earlier", F.filter("keys", lambda k: k < F.col("key"))).drop("key", "keys")
    return cells.repartition("cell").sortWithinPartitions("cell", "n", "place").mapInArrow(compare, "place long, leader long, class long, leader_class long")


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """Buckets (key, place, n) of texts that agree in any two sketches, from ``nodes`` (place, n, keys).

    Sketches that one text alone has are left out before they are paired.
    """
    single = stored(nodes.select("place", "n", F.posexplode("keys").alias("at", "key")))
    common = single.join(single.groupBy("key").agg(F.count("*").alias("texts")).where(F.col("texts") > 1), "key", "left_semi")
    kept = common.groupBy("place", "n").agg(F.map_from_entries(F.collect_list(F.struct("at", "key"))).alias("keys"))  # SKETCHES values at most
    at = [F.try_element_at("keys", F.lit(i)) for i in range(SKETCHES)]
    paired = combinations(at, 2)
    paired = F.array_compact(F.array(*[F.when(x.isNotNull() & y.isNotNull(), F.xxhash64(x, y)) for x, y in paired]))
    return kept.select(F.explode(paired).alias("key"), "place", "n")


def first_pairs(buckets: DataFrame, least: float) -> DataFrame:
    """Each text with the smallest place of a bucket, the one it shares most of the looked-at buckets with."""
    some = buckets.where(F.pmod("key", F.lit(FIRST_SHARE)) == 0)
    leaders = some.groupBy("key").agg(F.min(F.struct(F.col("place").alias("leader"), F.col("n").alias("leader_n"), F.col("class").alias("leader_class"))).alias("l"))
    met = some.join(leaders.select("key", "l.*"), "key").where((F.col("class") != F.col("leader_class")) & similar_size("n", "leader_n", least))
    pairs = met.groupBy("place", "leader", "class", "leader_class").agg(F.count("*").alias("shared"))
    best = pairs.groupBy("place", "class").agg(F.max(F.struct("shared", -F.col("leader"), "leader", "leader_class")).alias("best"))
    return best.select("place", "best.leader", "class", "best.leader_class")


def class_pairs(buckets: DataFrame, turn: int, least: float) -> DataFrame:
    """In each bucket a text of every class, drawn anew each ``turn``, with that of one class."""
    drawn = F.struct(F.xxhash64("place", F.lit(turn)).alias("order"), "place", "n", "class")
    texts = buckets.groupBy("key", "class").agg(F.min(drawn).alias("t")).select("key", "t")
    leaders = texts.groupBy("key").agg(F.min("t").alias("l"))
    met = texts.join(leaders, "key").where((F.col("t.class") != F.col("l.class")) & similar_size("t.n", "l.n", least))
    return met.select("t.place", F.col("l.place").alias("leader"), "t.class", F.col("l.class").alias("leader_class")).distinct()


def similar_size(a: str, b: str, least: float) -> Column:
    return F.least(a, b) >= F.lit(least) * F.greatest(a, b)


def near_classes(texts: DataFrame, *, words: int = 5, least: float = 0.8) -> DataFrame:
    """For ``texts`` (place, text): (place, class), the class being the smallest place linked to it.

    Texts with equal words are joined first. Then texts that agree in two sketches
    are compared with a leader of that bucket. In the first round leaders are the
    smallest places and each text meets the one it shares most buckets with. Where a
    bucket holds several classes, further rounds draw one text of each and compare
    them with the text of one class, so a large class costs no more than a small
    one. Once a round joins few classes, large groups of copies are one class each,
    and all pairs of texts that still share a bucket but no class are compared by
    their parity prints, then aligned. Rounds only save comparisons; none is left out.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids, counts = labelled_shingles(part.column("text").to_pylist(), words)
                found = sketches(ids, counts)
                ends = np.concatenate([[0], np.cumsum(counts)])
                mixed = np.stack([refined(ids, np.arange(len(ids), dtype=np.uint64) - np.repeat(ends[:-1], counts).astype(np.uint64) + np.uint64(s << 40)) for s in (1, 2)])
                sums = np.concatenate([np.zeros((2, 1), np.uint64), np.cumsum(mixed, axis=1, dtype=np.uint64)], axis=1)
                content = sums[:, ends[1:]] - sums[:, ends[:-1]]
                keys = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * SKETCHES), pa.array(found.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("place"), pa.array(counts), *(pa.array(c.view(np.int64)) for c in content), keys], ["place", "n", "c1", "c2", "keys"]
                ).filter(pa.array(counts > 0))

    sketched = stored(texts.mapInArrow(sketch, "place long, n long, c1 long, c2 long, keys array<long>"))
    same = sketched.groupBy("n", "c1", "c2").agg(F.min(F.struct("place", "keys")).alias("one"))
    same = stored(same.select("n", "c1", "c2", F.col("one.place").alias("first"), F.col("one.keys").alias("keys")))
    buckets = stored(shared_buckets(same.select(F.col("first").alias("place"), "n", "keys")).withColumn("class", F.col("place")))
    merged, looked_at = [], None
    while looked_at is None or (looked_at and merged[-1].count() >= WORTH_A_ROUND * looked_at):
        if looked_at is None:
            pairs, looked_at = first_pairs(buckets, least), 1
        else:
            pairs = stored(class_pairs(buckets, len(merged), least))
            looked_at = pairs.select("class").distinct().count()
        merged.append(components(stored(near_links(stored(pairs), texts, words, least))))
        moved = with_small(buckets, merged[-1].withColumnRenamed("node", "class"), "class", "left")
        buckets = moved.select("key", "place", "n", F.coalesce("component", "class").alias("class"))
        split = buckets.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where(F.col("low") < F.col("high"))
        buckets = stored(buckets.join(split.select("key"), "key", "left_semi"))
    links = stored(near_links(stored(remaining_pairs(buckets, texts, words, least)), texts, words, least))
    if not links.isEmpty():
        merged.append(components(links))
    heads = same.select("n", "c1", "c2", F.col("first").alias("class"))
    for moves in merged:
        heads = with_small(heads, moves.withColumnRenamed("node", "class"), "class", "left")
        heads = heads.select("n", "c1", "c2", F.coalesce("component", "class").alias("class"))
    return sketched.select("place", "n", "c1", "c2").join(heads, ["n", "c1", "c2"]).select("place", "class")


def near_copies(docs: DataFrame, *, words: int = 5, least: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``class_id`` (smallest id of its class) and ``kept`` (it is that row).

    Two texts are near copies if their shingles of ``words`` words, aligned in order,
    have a similarity of at least ``least``; classes join whatever is linked. A
    text without words is a class of its own. Rows that share an id are told apart
    by their text, and equal ones are copies; null ids come first.
    """
    placed, _ = numbered(docs.select(id_column, text_column), id_column, text_column)
    classes = stored(near_classes(placed.select(F.col("_place").alias("place"), text_or_empty(text_column).alias("text")), words=words, least=least))
    rows = placed.select("_place", F.col(id_column).alias("id")).join(classes.withColumnRenamed("place", "_place"), "_place", "left")
    rows = rows.select("id", "_place", F.coalesce("class", "_place").alias("class"))
    heads = rows.where(F.col("_place") == F.col("class")).select("class", F.col("id").alias("class_id"))
    return rows.join(heads, "class").select(F.col("id").alias(id_column), "class_id", (F.col("_place") == F.col("class")).alias("kept"))


def drop_near_copies(docs: DataFrame, *, words: int = 5, least: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one of each class of near copies: the one with the smallest id."""
    place = unused(docs, "_place")
    placed, _ = numbered(docs, id_column, text_column, place)
    classes = near_classes(placed.select(F.col(place).alias("place"), text_or_empty(text_column).alias("text")), words=words, least=least)
    dropped = stored(classes.where(F.col("place") != F.col("class")).select(F.col("place").alias(place)))
    return with_small(placed, dropped, place, "left_anti").select(*docs.columns)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies, and whether it is the one that stays."""
    return near_copies(read_table(spark, folder, "documents"))
