"""Streaming jobs run to completion over the input folder.

Each job streams ``listing_updates`` from the folder, writes its table under a
fresh folder in the cluster's shared work folder (``spark.checkpoint.dir``)
with its checkpoint beside it, and returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.runtime import is_folder, job_dir
from hearth.sources.tables import read_listings, read_municipalities, read_pop_density, table_path
from hearth.streaming import jobs as S

UPDATES = "listing_updates.parquet"


def _stream(spark: SparkSession, base: str) -> DataFrame:
    table = table_path(base, "listing_updates")
    return S.update_stream(spark, table) if is_folder(spark, table) else S.update_stream(spark, base, UPDATES)


def stream_dedup_updates(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Each scraped row once, redeliveries dropped."""
    work = work or job_dir(spark, "stream_dedup_updates")
    S.dedup_updates_to_table(_stream(spark, base), f"{work}/table", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table").select(*S.UPDATE_COLUMNS)


def stream_scrape_counts(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Distinct scraped rows and listings per hour of scrape time, kept up to
    date by windowed streaming aggregations and written as the final counts."""
    work = work or job_dir(spark, "stream_scrape_counts")
    S.window_counts_to_tables(_stream(spark, base), work)
    S.read_window_counts(spark, work).write.mode("overwrite").parquet(f"{work}/counts")
    return spark.read.parquet(f"{work}/counts")


def stream_price_drops(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Price-drop events of re-scraped listings, whatever the arrival order;
    each micro-batch recomputes the events of the ID buckets it touches."""
    work = work or job_dir(spark, "stream_price_drops")
    S.start_first_prices(read_listings(spark, table_path(base, "listings")), f"{work}/first")
    S.price_drops_to_table(_stream(spark, base), work)
    return S.read_price_drops(spark, work)


def stream_upsert(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """The listings snapshot with the scrape feed applied as an upsert by ID."""
    work = work or job_dir(spark, "stream_upsert")
    S.start_snapshot_table(read_listings(spark, table_path(base, "listings")), f"{work}/table")
    S.upsert_stream_to_table(_stream(spark, base), f"{work}/table", f"{work}/checkpoint")
    return S.read_snapshot_table(spark, f"{work}/table")


def stream_enrich_updates(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Every scraped row placed in its municipality with its density row."""
    work = work or job_dir(spark, "stream_enrich_updates")
    munis = read_municipalities(spark, table_path(base, "municipalities"))
    density = read_pop_density(spark, table_path(base, "pop_density"))
    S.enrich_updates_to_table(_stream(spark, base), munis, density, f"{work}/table", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table")
