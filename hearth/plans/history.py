"""What changed between scrapes: every version of a listing, and drift of whole columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.columns import missing_to_null
from hearth.operators import dedup as D
from hearth.operators.sequence import CHUNK, in_chunks, neighbour, running_totals
from hearth.plans.snapshots import latest_versions
from hearth.runtime import ensure_checkpoint_dir, job_dir, stored
from hearth.schema import LISTING_COLUMNS, LISTING_TYPES, ORDER_COL
from hearth.sources.tables import read_listings, read_updates, table_path

#: Text columns with few distinct values, whose shares are compared.
CATEGORY_COLUMNS = ["PostalCode", "SaleType", "Region", "District", "Province", "PropertyType", "PropertySubType", "KitchenType", "Condition", "EPCScore"]
NUMBER_COLUMNS = [name for name, kind in LISTING_TYPES if kind == "double"]


# Versions ---------------------------------------------------------------------

def versions(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each listing, ``valid_from`` a moment up to, not including, ``valid_to``.

    An ID's first snapshot row holds from the beginning (NULL), each scraped row
    from its ``ScrapedAt``; of rows scraped at the same moment the last in file
    order counts. A row equal to the one before it continues that version, and
    the last version has no end (NULL). Rows that arrive late take their place by
    ``ScrapedAt``. An ID with very many scrapes is spread over several tasks.

    Rows are told apart by 128-bit hashes of all their columns. Versions are found
    from those alone; the rows themselves are shuffled once, to join them.
    """
    cells = [*LISTING_COLUMNS, *[F.col(c).isNull() for c in LISTING_COLUMNS]]  # a hash passes over NULLs
    content = F.struct(F.xxhash64(*cells), F.xxhash64(F.lit(1), *cells)).alias("_content")
    rows = snapshot.select(*LISTING_COLUMNS, ORDER_COL, F.lit(None).cast("timestamp").alias("valid_from"), F.lit(False).alias("_scraped"))
    rows = rows.unionByName(updates.select(*LISTING_COLUMNS, ORDER_COL, F.col("ScrapedAt").cast("timestamp").alias("valid_from"), F.lit(True).alias("_scraped")))
    columns = ["ID", ORDER_COL, "valid_from", "_scraped"]
    prints = rows.select(*columns, content)
    first = D.dedup_by_key(prints.where("NOT _scraped"))
    scraped = D.last_per_key(prints.where("_scraped"), ["ID", "valid_from"], [ORDER_COL])
    compared = neighbour(in_chunks(first.unionByName(scraped), "ID", ["valid_from"]), "ID", ["valid_from"], "_content", "_before")
    changed = compared.where(~F.col("_content").eqNullSafe(F.col("_before"))).select(*columns, CHUNK, F.lit(1).alias("_one"))
    changed = stored(changed, "listing_versions")
    ended = neighbour(changed, "ID", ["valid_from"], "valid_from", "valid_to", following=True)
    numbered = running_totals(ended, "ID", ["valid_from"], {"version": "_one"})
    numbered = numbered.select("ID", ORDER_COL, "_scraped", F.col("version").cast("int").alias("version"), "valid_to")
    return rows.join(numbered, ["ID", ORDER_COL, "_scraped"]).select(*LISTING_COLUMNS, "version", "valid_from", "valid_to")


def as_of(history: DataFrame, moment) -> DataFrame:
    """The listings as they stood at ``moment``, one row per ID known by then."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def listing_history(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Write the versions of all listings (to a fresh shared folder by default) and return them."""
    target = output_dir or job_dir(spark, "listing_history")
    ensure_checkpoint_dir(spark)
    snapshot = read_listings(spark, table_path(base, "listings"))
    versions(snapshot, read_updates(spark, table_path(base, "listing_updates"))).write.parquet(target)
    return spark.read.parquet(target)


# Drift --------------------------------------------------------------------------

def _value_counts(old: DataFrame, new: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """(column, value, old, new): how often each side has each value of each column, NULL and NaN as NULL."""
    sides = []
    for side, rows in (("old", old), ("new", new)):
        pairs = [F.struct(F.lit(c).alias("column"), (missing_to_null(c) if kind == "double" else F.col(c)).alias("value")) for c in columns]
        rows = rows.select(F.explode(F.array(*pairs)).alias("p")).select("p.column", "p.value")
        sides.append(rows.select("column", "value", F.lit(int(side == "old")).alias("old"), F.lit(int(side == "new")).alias("new")))
    return sides[0].unionByName(sides[1]).groupBy("column", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))


def drift(old: DataFrame, new: DataFrame, numbers: list[str], categories: list[str]) -> DataFrame:
    """Per column the share of missing values on both sides and the distance of the present ones.

    For numbers the distance is the largest gap between the two cumulative
    shares, for categories half the sum of all differences in share. Both lie
    between 0 and 1; a side without values has none. Values are counted first,
    all columns in one pass; only counts are sorted and summed up in order.
    """
    ensure_checkpoint_dir(old.sparkSession)
    present = [F.sum(F.when(F.col("value").isNotNull(), F.col(s))).alias(f"{s}_present") for s in ("old", "new")]
    rows = [F.sum(s).alias(f"{s}_rows") for s in ("old", "new")]
    parts = []
    for columns, kind in ((numbers, "double"), (categories, "string")):
        counts = _value_counts(old, new, columns, kind)
        if kind == "double":
            counts = in_chunks(counts, "column", ["value"])
            seen = counts.where(F.col("value").isNotNull())
            seen = running_totals(seen, "column", ["value"], {"old_so_far": "old", "new_so_far": "new"})
        else:
            counts = counts.checkpoint()
            seen = counts.where(F.col("value").isNotNull()).withColumns({"old_so_far": F.col("old"), "new_so_far": F.col("new")})
        totals = counts.groupBy("column").agg(*rows, *present)  # one row per column
        gap = F.abs(F.try_divide("old_so_far", "old_present") - F.try_divide("new_so_far", "new_present"))
        distance = F.max(gap) if kind == "double" else F.sum(gap) / 2
        gaps = seen.join(F.broadcast(totals), "column").groupBy("column").agg(distance.alias("distance"))
        parts.append(totals.join(gaps, "column", "left"))
    missing = [F.try_divide(F.col(f"{s}_rows") - F.coalesce(f"{s}_present", F.lit(0)), F.col(f"{s}_rows")).alias(f"{s}_missing") for s in ("old", "new")]
    return parts[0].unionByName(parts[1]).select("column", *missing, "distance")


def scrape_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """How far each column of the later scrape has drifted from the snapshot (first row per ID against latest scraped one)."""
    columns = ["ID", *NUMBER_COLUMNS, *CATEGORY_COLUMNS, ORDER_COL]
    old = D.dedup_by_key(read_listings(spark, table_path(base, "listings")).select(columns))
    new = latest_versions(read_updates(spark, table_path(base, "listing_updates")).select(*columns, "ScrapedAt"))
    return drift(old, new, NUMBER_COLUMNS, CATEGORY_COLUMNS)
