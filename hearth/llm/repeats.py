"""Which units of a text lie in a long passage that also starts earlier in the corpus.

Shared by the byte and the word deduplication, which differ in what a unit is and in
where they put anchors. A window is a run of ``length`` units. Every window holds an
anchor: a shorter gram at a place that depends on the window's content, or that any
two equal windows share. The search goes in two rounds:

1. All anchors are grouped by gram. An anchor whose wider surroundings, which span
   every window that can hold it, occur earlier settles all those windows at once.
   Where one gram has different surroundings, its windows stay open.
2. Only open windows are compared one by one, by a 128-bit id.

Tasks send their entries as packed arrays, one row per part; a gram or window that is
very frequent sends a few entries per task, so no part grows with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import slices, stored, with_small

#: Text bytes for each part of an exchange, and entries that a task gathers before it sends them.
PART_BYTES, SENT_ENTRIES = 4 << 20, 1_000_000
#: For ``judged``: leave no group open, whatever it holds.
NEVER_OPEN = 1 << 62
#: What is known of an entry: nothing yet, all its windows repeat, or its windows must be compared.
UNKNOWN, REPEATED, OPEN = 0, 1, 2


@dataclass(frozen=True)
class Block:
    """Texts laid out in one array with gaps: ``ids`` of grams of ``depth`` units, where each text starts, its units."""

    ids: np.ndarray
    depth: int
    starts: np.ndarray
    sizes: np.ndarray

    def holds(self, gram: int, least: int, n: int) -> np.ndarray:
        """For the first ``n`` places, whether a gram of that many units lies inside one text of at least ``least`` units."""
        change = np.zeros(len(self.ids) + gram + 1, np.int32)
        fit = self.sizes >= max(gram, least)
        np.add.at(change, self.starts[fit], 1)
        np.add.at(change, self.starts[fit] + self.sizes[fit] - gram + 1, -1)
        return np.cumsum(change)[:n] > 0


@dataclass(frozen=True)
class Scheme:
    """How to read texts and place anchors. ``shifts`` windows can hold one anchor."""

    length: int
    shifts: int
    read: Callable[[list[str], int], Block]
    anchors: Callable[[Block], tuple[np.ndarray, np.ndarray, np.ndarray]]
    window_ids: Callable[[Block], np.ndarray]


Entries = dict[str, np.ndarray]
FIELDS = {"first": "<u8", "second": "<u8", "place": "<i8", "offset": "<i4", "kind": "u1"}
PACKED = "part int, " + ", ".join(f"{f} binary" for f in FIELDS)


def pack(entries: Entries, part: np.ndarray) -> pa.RecordBatch:
    """One row per part, each field packed into one value."""
    order = np.argsort(part, kind="stable")
    parts, begins = np.unique(part[order], return_index=True)
    ends = [*begins[1:].tolist(), len(order)]
    columns = [pa.array(parts.astype(np.int32))]
    for name, kind in FIELDS.items():
        sorted_values = np.ascontiguousarray(entries[name][order], kind)
        columns.append(pa.array([sorted_values[a:b].tobytes() for a, b in zip(begins.tolist(), ends)], pa.binary()))
    return pa.RecordBatch.from_arrays(columns, ["part", *FIELDS])


def unpack(table: pa.Table) -> Entries:
    return {name: np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in FIELDS.items()}


def joined(found: list[Entries]) -> Entries:
    return {name: np.concatenate([e[name] for e in found]) for name in FIELDS}


def judged(entries: Entries, keep_unknown: int) -> Entries:
    """Entries in the order of (first, second, place, offset), judged against each other.

    One that follows another with equal ``first`` and ``second`` is repeated. If one
    ``first`` has several ``second``, the first entry of each is open, except that
    the first ``keep_unknown`` ones are left for a later judgement.
    """
    order = np.lexsort((entries["offset"], entries["place"], entries["second"], entries["first"]))
    out = {name: values[order] for name, values in entries.items()}
    if not len(order):
        return out
    new_first = np.concatenate([[True], out["first"][1:] != out["first"][:-1]])
    new_second = new_first | np.concatenate([[True], out["second"][1:] != out["second"][:-1]])
    group = np.cumsum(new_first) - 1
    rank = np.cumsum(new_second)
    rank = rank - rank[np.flatnonzero(new_first)][group]
    several = np.maximum.reduceat(rank, np.flatnonzero(new_first))[group] > 0
    kind = np.where(~new_second, REPEATED, np.where(several & (rank >= keep_unknown), OPEN, UNKNOWN))
    out["kind"] = kind.astype(np.uint8)
    return out


def send(found: list[Entries], parts: int, keep_unknown: int) -> pa.RecordBatch:
    """What a task sends on: undecided entries to the part of their gram, decided ones to the part of their text."""
    entries = judged(joined(found), keep_unknown)
    part = np.where(entries["kind"] == UNKNOWN, entries["first"] % np.uint64(parts), (entries["place"] % parts).astype(np.uint64))
    return pack(entries, part)


def settle(table: pa.Table, parts: int, keep_unknown: int) -> pa.Table:
    """Judge the undecided entries of a part, and pass on all decided ones to the part of their text."""
    entries = unpack(table)
    waiting = entries["kind"] == UNKNOWN
    fresh = judged({n: v[waiting] for n, v in entries.items()}, keep_unknown)
    done = joined([{n: v[~waiting] for n, v in entries.items()}, {n: v[fresh["kind"] != UNKNOWN] for n, v in fresh.items()}])
    for name in ("first", "second"):  # no longer needed
        done[name] = np.zeros_like(done[name])
    return pa.Table.from_batches([pack(done, done["place"] % parts)])


def runs(place: np.ndarray, begin: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joined runs of intervals of equal width, per place: (place, begin, end)."""
    order = np.lexsort((begin, place))
    place, begin = place[order], begin[order]
    fresh = np.ones(len(place), bool)
    fresh[1:] = (place[1:] != place[:-1]) | (begin[1:] > begin[:-1] + width)
    last = np.concatenate([np.flatnonzero(fresh)[1:] - 1, [len(place) - 1]]) if len(place) else np.empty(0, np.int64)
    return place[fresh], begin[fresh], begin[last] + width


def marks(table: pa.Table, scheme: Scheme, anchors: bool) -> pa.Table:
    """Per text: runs of repeated units, and runs of window starts that are still open, as packed pairs.

    An anchor stands for its surroundings: all windows that can hold it.
    """
    entries, before = unpack(table), scheme.shifts - 1 if anchors else 0
    found: dict[int, list[bytes]] = {}
    for slot, kind, width in ((0, REPEATED, scheme.length + before), (1, OPEN, scheme.shifts)):
        chosen = entries["kind"] == kind
        place, begin, end = runs(entries["place"][chosen], entries["offset"][chosen].astype(np.int64) - before, width)
        pairs = np.stack([begin, end], axis=1).astype("<i4")
        places, first = np.unique(place, return_index=True)
        for p, a, b in zip(places.tolist(), first.tolist(), [*first[1:].tolist(), len(place)]):
            found.setdefault(p, [b"", b""])[slot] = pairs[a:b].tobytes()
    return pa.table([pa.array(list(found), pa.int64()), *(pa.array([v[i] for v in found.values()], pa.binary()) for i in (0, 1))],
                    ["place", "repeated", "open"])


def repeated_runs(docs: DataFrame, scheme: Scheme, text_bytes: int) -> DataFrame:
    """``docs`` (id, place, text) with ``runs``: packed pairs (begin, end) of units that lie in repeated windows.

    A window is repeated if an equal one starts earlier: at a smaller place, or in
    the same text further ahead. Runs may overlap or reach beyond the text's ends.
    """
    parts = max(8, -(-text_bytes // PART_BYTES))

    def gather(batches: Iterator[pa.RecordBatch], entries_of, keep_unknown: int) -> Iterator[pa.RecordBatch]:
        found, waiting = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                found.append(entries_of(part))
                waiting += len(found[-1]["first"])
                if waiting >= SENT_ENTRIES:
                    yield send(found, parts, keep_unknown)
                    found, waiting = [], 0
        if waiting:
            yield send(found, parts, keep_unknown)

    def entries(first, second, texts: pa.RecordBatch, block: Block, at: np.ndarray) -> Entries:
        owner = np.searchsorted(block.starts, at, "right") - 1
        return {"first": first, "second": second, "place": texts.column("place").to_numpy()[owner],
                "offset": (at - block.starts[owner]).astype(np.int32), "kind": np.zeros(len(at), np.uint8)}

    def anchor_entries(texts: pa.RecordBatch) -> Entries:
        block = scheme.read(texts.column("text").to_pylist(), 0)
        at, grams, around = scheme.anchors(block)
        return entries(grams, around, texts, block, at)

    def window_entries(texts: pa.RecordBatch) -> Entries:
        strings = texts.column("text").to_pylist()
        block = scheme.read(strings, 0)
        whole = block.holds(scheme.length, 0, len(block.ids))
        wanted = np.zeros(len(block.ids) + 1, np.int32)
        pairs = [np.frombuffer(p, "<i4").reshape(-1, 2) for p in texts.column("open").to_pylist()]
        base = np.repeat(block.starts, [len(p) for p in pairs])
        ranges = np.concatenate([np.empty((0, 2), np.int32), *pairs]).astype(np.int64)
        np.add.at(wanted, np.maximum(ranges[:, 0], 0) + base, 1)
        np.add.at(wanted, np.minimum(ranges[:, 1] + base, len(block.ids)), -1)
        at = np.flatnonzero((np.cumsum(wanted)[:-1] > 0) & whole)
        return entries(scheme.window_ids(block)[at], scheme.window_ids(scheme.read(strings, 1))[at], texts, block, at)

    def compared(texts: DataFrame, entries_of, anchors: bool) -> DataFrame:
        in_task, in_part = (2, 0) if anchors else (NEVER_OPEN, NEVER_OPEN)
        sent = texts.mapInArrow(lambda batches: gather(batches, entries_of, in_task), PACKED)
        decided = sent.groupBy("part").applyInArrow(lambda table: settle(table, parts, in_part), PACKED)
        return stored(decided.groupBy("part").applyInArrow(
            lambda table: marks(table, scheme, anchors), "place long, repeated binary, open binary"))

    texts = docs.select("place", "text")
    by_anchor = compared(texts, anchor_entries, True)
    still_open = by_anchor.where(F.octet_length("open") > 0).select("place", "open")
    by_window = compared(with_small(texts, still_open, "place", "inner"), window_entries, False)
    repeated = by_anchor.unionByName(by_window).where(F.octet_length("repeated") > 0)
    both = repeated.groupBy("place").agg(F.min("repeated").alias("runs"), F.max("repeated").alias("more"))  # one row from each round
    both = stored(both.select("place", F.concat("runs", "more").alias("runs")))
    return with_small(docs, both, "place", "left").withColumn("runs", F.coalesce("runs", F.lit(b"")))


def clean_runs(packed: bytes, size: int) -> list[tuple[int, int]]:
    """Runs inside a text of ``size`` units, in order, joined where they meet."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(np.frombuffer(packed, "<i4").reshape(-1, 2).tolist()):
        begin, end = max(begin, 0), min(end, size)
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        elif begin < end:
            out.append((begin, end))
    return out


def kept_between(removed: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """What is left between the removed runs of a text."""
    edges = [0, *(edge for run in removed for edge in run), size]
    return [(a, b) for a, b in zip(edges[::2], edges[1::2]) if a < b]
