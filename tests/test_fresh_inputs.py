"""Inputs replaced within a session, tables stored as folders, and exact CSV text."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hearth.plans import files, pipeline, placement, streams


@pytest.fixture()
def tables(data_dir, scratch):
    """A copy of the small tables that a test may change."""
    target = Path(scratch) / "in"
    target.mkdir()
    for table in Path(data_dir, "odd").glob("*.parquet"):
        shutil.copyfile(table, target / table.name)
    return str(target)


def replace(spark, tables, scratch, name, column, value):
    """Put a table of the same rows, one column changed, in place of the old file."""
    spark.read.parquet(f"{tables}/{name}.parquet").withColumn(column, value).coalesce(1).write.parquet(f"{scratch}/{name}")
    shutil.copyfile(next(Path(scratch, name).glob("part-*.parquet")), f"{tables}/{name}.parquet")


def test_replaced_boundaries_and_density_are_seen(spark, tables, scratch):
    def distinct(df, column):
        return {r[0] for r in df.select(column).distinct().collect()}

    assert len(distinct(placement.spatial_join_within(spark, tables), "cd_munty_refnis")) > 2
    assert len(distinct(pipeline.clean_listings(spark, tables), "Population")) > 2
    replace(spark, tables, scratch, "pop_density", "Population", F.lit(7).cast("long"))
    assert distinct(pipeline.clean_listings(spark, tables), "Population") <= {7, None}
    replace(spark, tables, scratch, "municipalities", "cd_munty_refnis", F.lit("99999"))
    assert distinct(placement.spatial_join_within(spark, tables), "cd_munty_refnis") <= {"99999", None}


def test_cleaning_keeps_the_first_density_row_of_a_repeated_code(spark, tables):
    sheet = spark.read.parquet(f"{tables}/pop_density.parquet").collect()
    first = {}
    for r in sheet:
        first.setdefault(r["Refnis"], r["PopDensity"])
    rows = pipeline.clean_listings(spark, tables).where("Refnis is not null").select("Refnis", "PopDensity").distinct().collect()
    assert rows and all(first[r["Refnis"]] == r["PopDensity"] for r in rows)


def test_streams_read_a_folder_of_part_files(spark, tables, scratch):
    expected = sorted(map(repr, streams.stream_dedup_updates(spark, tables).collect()))
    folder = f"{scratch}/parts"
    spark.read.parquet(f"{tables}/listing_updates.parquet").repartition(3).write.parquet(f"{folder}/listing_updates.parquet")
    assert sorted(map(repr, streams.stream_dedup_updates(spark, folder).collect())) == expected


def test_csv_keeps_every_text(spark, tables):
    texts = [c for c, kind in spark.read.parquet(f"{tables}/listings.parquet").dtypes if kind == "string"]
    written = spark.read.parquet(f"{tables}/listings.parquet").select(*texts)
    assert {"", "None", "NaN", "n/a"} & {r[0] for r in written.select("Latitude").distinct().collect()}
    got = files.csv_sink(spark, tables).select(*texts)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, written.collect()))
