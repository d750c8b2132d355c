"""Streaming jobs over the later scrape.

The scrape arrives as parquet files in a folder. Each job reads it with the
file stream source, keeps its progress in a checkpoint folder and writes with
an exactly-once sink, so a stop and restart neither loses nor repeats rows:

* the parquet file sink commits each micro-batch through its own log;
* ``foreachBatch`` sinks write one folder per batch id (or version) and skip a
  batch that was already committed before the restart.

Rows may arrive up to ``lateness`` after newer ones. Deduplication keeps
state for that long through an event-time watermark on ScrapedAt, so late
redeliveries are still recognised and state does not grow without bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.cleaning import present
from hearth.operators.dedup import dedup_by_key
from hearth.operators.sequence import previous_in_order
from hearth.plans.pipeline import enrich
from hearth.plans.snapshots import upsert
from hearth.runtime import list_children, path_exists
from hearth.schema import LISTING_COLUMNS, LISTING_TYPES, ORDER_COL
from hearth.sources.tables import with_row_order

UPDATE_COLUMNS = LISTING_COLUMNS + ["ScrapedAt"]
_UPDATE_TYPES = LISTING_TYPES + [("ScrapedAt", "timestamp")]
DEFAULT_LATENESS = "3 days"


def update_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """The scrape feed as a stream of the 40 update columns plus ``_row_order``."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return with_row_order(reader.parquet(folder)).select(*UPDATE_COLUMNS, ORDER_COL)


def _run(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def distinct_updates(stream: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Drop redelivered rows (equal in all 40 columns) within the watermark."""
    return stream.withWatermark("ScrapedAt", lateness).dropDuplicates(UPDATE_COLUMNS)


def dedup_updates_to_table(stream: DataFrame, table_dir: str, checkpoint: str, lateness: str = DEFAULT_LATENESS) -> None:
    """Append each distinct scraped row once to the parquet table at ``table_dir``."""
    out = distinct_updates(stream, lateness)
    _run(out.writeStream.format("parquet").option("path", table_dir).outputMode("append"), checkpoint)


def enrich_updates_to_table(stream: DataFrame, municipalities: DataFrame, density: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Append every scraped row, placed in its municipality with its density row."""
    enriched = enrich(stream.drop(ORDER_COL), municipalities, density)
    extra = ["point", "cd_munty_refnis", "tx_munty_descr_nl", "tx_munty_descr_fr", "cd_dstr_refnis",
             "Refnis", "Municipality", "Population", "AreaKm2", "PopDensity"]
    out = enriched.select(*LISTING_COLUMNS, *extra, "ScrapedAt")
    _run(out.writeStream.format("parquet").option("path", table_dir).outputMode("append"), checkpoint)


# Versioned, bucketed snapshot table ---------------------------------------------
#
# Layout: <table>/v=<version>/bucket=<b>/part-*.parquet. Rows are placed in
# bucket pmod(xxhash64(ID), buckets). Version 0 holds every bucket; the
# micro-batch with id n writes version n + 1 holding only the buckets its IDs
# touch. The current table takes, per bucket, the newest committed version
# that has it, so a batch reads and rewrites a small share of the table.

DEFAULT_BUCKETS = 64


def _exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def _children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    return list_children(spark, path, prefix)


def _version_dir(table_dir: str, version: int) -> str:
    return f"{table_dir}/v={version:09d}"


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("ID"), F.lit(buckets)).cast("int")


def _current_paths(spark: SparkSession, table_dir: str) -> list[str]:
    """Per bucket, the folder of the newest committed version holding it."""
    newest: dict[str, int] = {}
    for name in _children(spark, table_dir, "v="):
        v = int(name[2:])
        folder = _version_dir(table_dir, v)
        if not _exists(spark, f"{folder}/_SUCCESS"):
            continue
        for b in _children(spark, folder, "bucket="):
            newest[b] = max(newest.get(b, -1), v)
    return [f"{_version_dir(table_dir, v)}/{b}" for b, v in sorted(newest.items())]


def _read_buckets(spark: SparkSession, table_dir: str, buckets: list[int] | None = None) -> DataFrame:
    paths = _current_paths(spark, table_dir)
    if buckets is not None:
        wanted = {f"bucket={b}" for b in buckets}
        paths = [p for p in paths if p.rsplit("/", 1)[1] in wanted]
    schema = f"{', '.join(f'`{c}` {k}' for c, k in _UPDATE_TYPES)}, {ORDER_COL} struct<file: string, row: bigint>"
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def start_snapshot_table(snapshot: DataFrame, table_dir: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Write version 0 of the merged table: the snapshot's first row per ID."""
    spark = snapshot.sparkSession
    if _exists(spark, f"{_version_dir(table_dir, 0)}/_SUCCESS"):
        return
    first = dedup_by_key(snapshot.select(*LISTING_COLUMNS, ORDER_COL)).withColumn("ScrapedAt", F.lit(None).cast("timestamp"))
    (first.select(*UPDATE_COLUMNS, ORDER_COL).withColumn("bucket", _bucket(buckets))
     .write.mode("overwrite").partitionBy("bucket").parquet(_version_dir(table_dir, 0)))


def upsert_stream_to_table(stream: DataFrame, table_dir: str, checkpoint: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Apply each micro-batch as an upsert by ID into the bucketed table.

    Only the buckets holding the batch's IDs are read and rewritten. A batch
    replayed after a restart finds its version committed and is skipped, so no
    update applies twice; ordering by (ScrapedAt, file order) lets late rows
    apply without overwriting newer versions.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = _version_dir(table_dir, batch_id + 1)
        if _exists(spark, f"{target}/_SUCCESS"):
            return
        batch = batch.withColumn("bucket", _bucket(buckets)).persist()
        try:
            # The touched buckets are at most ``buckets`` small integers.
            touched = [r[0] for r in batch.select("bucket").distinct().collect()]
            if not touched:
                return
            current = _read_buckets(spark, table_dir, touched)
            merged = upsert(current, batch.drop("bucket"))
            merged.withColumn("bucket", _bucket(buckets)).write.mode("overwrite").partitionBy("bucket").parquet(target)
        finally:
            batch.unpersist()

    _run(stream.writeStream.foreachBatch(apply), checkpoint)


def read_snapshot_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current merged table (40 columns): newest committed version per bucket."""
    return _read_buckets(spark, table_dir).select(*UPDATE_COLUMNS)


# Streaming window counts ----------------------------------------------------------
#
# Each count is a windowed aggregation in update mode: every micro-batch emits
# the windows whose counts changed, and a foreachBatch sink merges them into a
# small versioned table keyed by window start (one row per hour). Aggregation
# state is dropped once the watermark passes a window, so late rows up to the
# lateness still land in their own window.

def _latest_small_table(spark: SparkSession, table_dir: str, below: int) -> str | None:
    versions = [int(n[2:]) for n in list_children(spark, table_dir, "v=")]
    for v in sorted(versions, reverse=True):
        if v <= below and path_exists(spark, f"{_version_dir(table_dir, v)}/_SUCCESS"):
            return _version_dir(table_dir, v)
    return None


def _merge_into(table_dir: str, key: str):
    """foreachBatch sink: upsert the batch's rows by ``key`` into a versioned table."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = _version_dir(table_dir, batch_id + 1)
        if path_exists(spark, f"{target}/_SUCCESS"):
            return
        current = _latest_small_table(spark, table_dir, batch_id)
        merged = batch = batch.persist()  # used twice below; its stateful stages run once
        if current is not None:
            merged = spark.read.parquet(current).join(batch.select(key), key, "left_anti").unionByName(batch)
        merged.repartition(1).write.mode("overwrite").parquet(target)
        batch.unpersist()

    return apply


def window_counts_to_tables(stream: DataFrame, work: str, lateness: str = DEFAULT_LATENESS) -> None:
    """Maintain per-hour counts of distinct scraped rows and distinct IDs.

    Two streaming queries over the same feed: distinct rows (redeliveries
    dropped within the watermark) counted per one-hour window of ScrapedAt,
    and distinct (window, ID) pairs counted per window. Each writes a
    versioned table under ``work`` with its own checkpoint.
    """
    hour = F.window("ScrapedAt", "1 hour").alias("hour")  # grouped as a whole: its start alone would lose the watermark
    start = F.col("hour.start").alias("window_start")
    rows = (
        stream.withWatermark("ScrapedAt", lateness).dropDuplicates(UPDATE_COLUMNS)
        .groupBy(hour).agg(F.count(F.lit(1)).alias("rows")).select(start, "rows")
    )
    _run(rows.writeStream.outputMode("update").foreachBatch(_merge_into(f"{work}/rows", "window_start")),
         f"{work}/checkpoint-rows")
    ids = (
        stream.withWatermark("ScrapedAt", lateness).withColumn("hour_start", F.window("ScrapedAt", "1 hour").start)
        .dropDuplicatesWithinWatermark(["hour_start", "ID"])
        .groupBy(hour).agg(F.count(F.lit(1)).alias("listings")).select(start, "listings")
    )
    _run(ids.writeStream.outputMode("update").foreachBatch(_merge_into(f"{work}/listings", "window_start")),
         f"{work}/checkpoint-listings")


def read_window_counts(spark: SparkSession, work: str) -> DataFrame:
    """Current per-hour counts: window_start, rows, listings."""
    big = 1 << 62
    rows = spark.read.parquet(_latest_small_table(spark, f"{work}/rows", big))
    ids = spark.read.parquet(_latest_small_table(spark, f"{work}/listings", big))
    return rows.join(ids, "window_start", "full").select(
        "window_start", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("listings", F.lit(0)).cast("long").alias("listings"))


# Incremental price drops ------------------------------------------------------------
#
# A late row can change the previous version of rows already seen, so events
# are recomputed, not appended. Each micro-batch appends its distinct rows to
# a history bucketed by ID hash (one folder per batch id, rewritten on
# replay), then recomputes the events of the buckets it touched from their
# history and writes them as a new version of those buckets.

_EVENT_SCHEMA = "ID bigint, ScrapedAt timestamp, old_price double, new_price double"
_HISTORY_SCHEMA = "ID bigint, ScrapedAt timestamp, Price double"


def start_first_prices(listings: DataFrame, folder: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Each ID's first listings row price (the version before any scrape), bucketed."""
    spark = listings.sparkSession
    if path_exists(spark, f"{folder}/_SUCCESS"):
        return
    first = dedup_by_key(listings.select("ID", "Price", ORDER_COL)).select(
        "ID", F.when(present("Price"), F.col("Price")).alias("Price"))
    first.withColumn("bucket", _bucket(buckets)).write.mode("overwrite").partitionBy("bucket").parquet(folder)


def price_drops_to_table(stream: DataFrame, work: str, lateness: str = DEFAULT_LATENESS,
                         buckets: int = DEFAULT_BUCKETS) -> None:
    """Keep the price-drop events of the feed in ``work``/events (see ``price_drops``);
    ``start_first_prices`` must have written ``work``/first."""
    distinct = distinct_updates(stream, lateness).select("ID", "ScrapedAt", "Price")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = _version_dir(f"{work}/events", batch_id + 1)
        if path_exists(spark, f"{target}/_SUCCESS"):
            return
        batch = batch.withColumn("bucket", _bucket(buckets)).persist()
        try:
            touched = [r[0] for r in batch.select("bucket").distinct().collect()]
            if not touched:
                return
            batch.write.mode("overwrite").partitionBy("bucket").parquet(f"{work}/history/batch={batch_id:09d}")
            committed_batches = [n for n in list_children(spark, f"{work}/history", "batch=")
                                 if int(n[6:]) <= batch_id and path_exists(spark, f"{work}/history/{n}/_SUCCESS")]
            paths = [f"{work}/history/{n}/bucket={b}" for n in committed_batches for b in touched
                     if path_exists(spark, f"{work}/history/{n}/bucket={b}")]
            history = spark.read.schema(_HISTORY_SCHEMA).parquet(*paths)
            first_paths = [f"{work}/first/bucket={b}" for b in touched if path_exists(spark, f"{work}/first/bucket={b}")]
            first = (spark.read.schema("ID bigint, Price double").parquet(*first_paths) if first_paths
                     else spark.createDataFrame([], "ID bigint, Price double"))
            events = price_drops(history, first, first_is_price=True)
            events.withColumn("bucket", _bucket(buckets)).write.mode("overwrite").partitionBy("bucket").parquet(target)
        finally:
            batch.unpersist()

    _run(distinct.writeStream.foreachBatch(apply), f"{work}/checkpoint")


def read_price_drops(spark: SparkSession, work: str) -> DataFrame:
    """Current price-drop events: newest committed version of every bucket."""
    paths = _current_paths(spark, f"{work}/events")
    if not paths:
        return spark.createDataFrame([], _EVENT_SCHEMA)
    return spark.read.schema(_EVENT_SCHEMA).parquet(*paths)


# Derived results over the deduplicated feed --------------------------------------

def hourly_counts(distinct_rows: DataFrame) -> DataFrame:
    """Per one-hour window of ScrapedAt (UTC-aligned): distinct rows and distinct IDs."""
    w = F.window("ScrapedAt", "1 hour")
    return distinct_rows.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ID").alias("listings")
    ).select(F.col("w.start").alias("window_start"), "rows", "listings")


def price_drops(distinct_rows: DataFrame, listings: DataFrame, first_is_price: bool = False) -> DataFrame:
    """Price-drop events: an update whose present price is below that of the
    previous version of its ID.

    The previous version is the ID's update at the greatest earlier ScrapedAt
    (its greatest present price when several rows share that time), else the
    ID's first listings row in file order. Rows sharing ID and ScrapedAt are
    compared with the previous version only. With ``first_is_price`` the
    second argument already holds one (ID, Price) row per ID.
    """
    rows = distinct_rows.select("ID", "ScrapedAt", F.when(present("Price"), F.col("Price")).alias("Price"))
    per_time = rows.groupBy("ID", "ScrapedAt").agg(F.max("Price").alias("p"))
    if first_is_price:
        first = listings.select("ID", F.col("Price").alias("first_price"))
    else:
        first = dedup_by_key(listings.select("ID", "Price", ORDER_COL)).select(
            "ID", F.when(present("Price"), F.col("Price")).alias("first_price"))
    # The previous scrape time's price; the first scrape of an ID (no earlier
    # time, marked by a NULL previous time) compares with the listings row.
    versions = per_time.withColumn("_v", F.struct("ScrapedAt", "p"))
    prev = previous_in_order(versions, "ID", ["ScrapedAt"], "_v", "_prev")
    prev = prev.join(first, "ID", "left").select(
        "ID", "ScrapedAt",
        F.when(F.col("_prev").isNull(), F.col("first_price")).otherwise(F.col("_prev.p")).alias("old_price"))
    events = rows.join(prev, ["ID", "ScrapedAt"], "inner")
    return events.where(F.col("old_price").isNotNull() & F.col("Price").isNotNull() & (F.col("Price") < F.col("old_price"))).select(
        "ID", "ScrapedAt", "old_price", F.col("Price").alias("new_price"))
