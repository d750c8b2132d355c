"""Mix sources to target shares: fractional copies become whole ones by pivotal rounding."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.common import WORD, read_table, stored, text_or_empty, unused, with_small

#: Rows that one node of the reduction tree settles.
NODE_ROWS = 1000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: float) -> DataFrame:
    """Words to take from each source, for a table of (source, source_size, documents).

    Sources in code-point order, null last, get ``weights`` in turn and share the
    total by weight. No target exceeds ``most_repeats`` times its source; what is
    above goes to the others by weight. Those at their limit are the sources with
    the least room per weight, so running sums in that order settle all at once.
    The table has one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most_repeats))
    by_room = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before, everything = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(1))
    ranked = sizes.withColumns({"place": place, "weight": weight, "limit": limit})
    levels = ranked.withColumn("level", (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    full = F.col("limit") <= F.col("weight") * F.col("level")
    level = F.min(F.when(~full, F.struct((F.col("limit") / F.col("weight")).alias("r"), "level"))).over(everything)
    return levels.select(
        "source", "source_size", "documents",
        F.when(full, F.col("limit")).otherwise(F.col("weight") * level["level"]).alias("target"))


def settle(node: pd.DataFrame) -> pd.DataFrame:
    """Pivotal rounding inside one node: at most one document keeps a fractional copy.

    ``part`` is the share of a further copy that a document still holds. Two
    documents trade words, which keeps their sum, until one holds none or all of
    a copy. The direction is drawn so that every expected share is unchanged.
    """
    node = node.sort_values("order", kind="stable").reset_index(drop=True)
    size, part = node["size"].to_numpy(float), node["part"].to_numpy(float).copy()
    draws = node["draw"].to_numpy(float)
    held = -1
    for i in np.flatnonzero((part > 0) & (part < 1)):
        if held < 0:
            held = i
            continue
        up = min((1 - part[held]) * size[held], part[i] * size[i])
        down = min(part[held] * size[held], (1 - part[i]) * size[i])
        moved = up if draws[i] * (up + down) < down else -down
        held_words, own_words = part[held] * size[held] + moved, part[i] * size[i] - moved
        part[held], part[i] = held_words / size[held], own_words / size[i]
        for k in (held, i):
            if part[k] * size[k] < 1e-6 or (1 - part[k]) * size[k] < 1e-6:
                part[k] = round(part[k])
        open_ones = [k for k in (held, i) if 0 < part[k] < 1]
        held = open_ones[0] if open_ones else -1
    node["part"] = part
    return node


def mix(docs: DataFrame, *, weights: tuple[float, ...] = (5.0, 2.0, 1.0), most_repeats: float = 3.0, seed: int = 7,
        id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """How often the mix takes each document.

    Returns one row per id and source: ``size`` (words), ``source_size``,
    ``target``, ``copies`` (whole copies), ``cut`` (words of one more, partial
    copy) and ``taken`` (words in all). Each source's words come within one word
    of its target: all documents take the whole part of target / size copies and
    pivotal rounding turns the fractions into whole copies. The one document per
    source that still holds a fraction at the root of the tree is taken in part.

    Rows that share id and source count as one document of their joint size. An
    empty or null text has size 0 and is never taken; null is a source of its own.
    The result depends on the rows and ``seed`` only, not on their partitioning.
    """
    words = F.regexp_count(text_or_empty(text_column), F.lit(WORD)).cast("long")
    items = stored(
        docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"), words.alias("size"))
        .groupBy("id", "source").agg(F.sum("size").alias("size")))
    totals = items.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = stored(source_targets(totals, weights, most_repeats))
    nodes = F.ceil(F.col("documents") / F.lit(NODE_ROWS)).cast("long")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    order = F.xxhash64(F.lit(seed), "id", items["source"])

    def draw(level: int):
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "id", "source"), F.lit(1 << 30)) / F.lit(float(1 << 30))

    copies = F.floor(rate).cast("long")
    spread = items.join(targets, items["source"].eqNullSafe(targets["source"])).select(
        "id", items["source"], "size", "source_size", "target", copies.alias("copies"),
        F.when(F.col("size") > 0, rate - copies).otherwise(0.0).alias("part"),
        order.alias("order"), F.pmod(order, nodes).alias("node"),
    ).withColumn("draw", draw(0))
    most_nodes = targets.agg(F.max(nodes)).first()[0] or 1
    current, done, level = spread, [], 0
    while True:
        settled = stored(current.groupBy("source", "node").applyInPandas(settle, spread.schema))
        if most_nodes <= 1:
            done.append(settled)
            break
        still_open = (F.col("part") > 0) & (F.col("part") < 1)
        done.append(settled.where(~still_open))
        most_nodes = -(-most_nodes // NODE_ROWS)
        level += 1
        current = settled.where(still_open).withColumns({"node": F.col("node") % most_nodes, "draw": draw(level)})
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    whole = F.col("copies") + F.when(F.col("part") >= 1, 1).otherwise(0)
    cut = F.when(F.col("part") < 1, F.round(F.col("part") * F.col("size"))).otherwise(0).cast("long")
    return result.select(F.col("id").alias(id_column), F.col("source").alias(source_column), "size", "source_size", "target",
                         whole.alias("copies"), cut.alias("cut"), (whole * F.col("size") + cut).alias("taken"))


def mixed_rows(docs: DataFrame, plan: DataFrame, *, seed: int = 7, id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """The rows of the mix, with the columns of ``docs``: each document once per copy, always with its whole text.

    A partial copy becomes a whole one or none by a draw whose chance is the part
    that the plan takes, so each source's expected words are those of the plan.
    """
    own_id, own_source, copies, copy = (unused(docs, c) for c in ("_id", "_source", "_copies", "_copy"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.lit("last copy"), id_column, source_column), F.lit(1 << 30)) / F.lit(float(1 << 30))
    last = F.when(draw * F.col("size") < F.col("cut"), 1).otherwise(0)
    counts = plan.where(F.col("taken") > 0).select(
        F.col(id_column).alias(own_id), F.col(source_column).alias(own_source), (F.col("copies") + last).cast("int").alias(copies)).where(F.col(copies) > 0)
    joined = with_small(docs, stored(counts), F.col(id_column).eqNullSafe(F.col(own_id)) & F.col(source_column).eqNullSafe(F.col(own_source)), "inner")
    return joined.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(copies))).alias(copy)).drop(copy)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each, sources weighing 5, 2, 1 in turn."""
    plan = mix(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies", "cut")
