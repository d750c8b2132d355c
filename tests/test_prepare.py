"""Deduplication before placement, and the stored tables of the whole preparation."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from hearth.functions.columns import iso_date
from hearth.operators.geo import first_within_join
from hearth.plans import pipeline
from hearth.sources.tables import read_listings, read_municipalities, read_pop_density
from tests import brute
from tests.compare import assert_same


def rows(df):
    return [tuple(r) for r in df.select(*[c for c in df.columns if c != "_row_order"]).collect()]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_same_sales_whether_placed_before_or_after_deduplication(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    tables = (read_listings(spark, f"{base}/listings.parquet"), read_municipalities(spark, f"{base}/municipalities.parquet", ordered=True),
              read_pop_density(spark, f"{base}/pop_density.parquet", ordered=True))
    after = pipeline.cleaned_sales(*tables, strict=False, as_of_year=2024)
    before = pipeline.clean(pipeline.enrich(*tables), strict=False, as_of_year=2024)
    assert after.columns == before.columns
    assert_same(rows(after), rows(before), folder)


def test_only_deduplicated_rows_are_placed(spark, data_dir):
    plan = pipeline.clean_listings(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    joins = [at for at, line in enumerate(lines) if "Join LeftOuter" in line]
    ranks = [at for at, line in enumerate(lines) if "row_number()" in line]
    assert len(joins) == 2 and len(ranks) >= 2 and max(joins) < min(ranks)  # the plan is printed from its last step to its first


def test_first_of_overlapping_features(spark):
    square = lambda a, b: json.dumps({"type": "Polygon", "coordinates": [[[a, a], [b, a], [b, b], [a, b], [a, a]]]})
    features = spark.createDataFrame([("late", 9, square(0, 4)), ("early", 2, square(1, 3)), ("apart", 1, square(7, 8))], "name string, at int, geometry string")
    points = spark.createDataFrame([(1, (2.0, 2.0)), (2, (0.5, 0.5)), (3, (5.0, 5.0)), (4, None), (5, (7.5, 7.5))], "id int, point struct<x:double,y:double>")
    for limit in (1 << 26, -1):
        got = first_within_join(points, features, "at", keep=["name"], broadcast_bytes=limit)
        assert sorted(map(tuple, got.select("id", "name").collect())) == [(1, "early"), (2, "late"), (3, None), (4, None), (5, "apart")]


def test_prepared_tables_are_stored_and_the_snapshot_is_kept(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    first = pipeline.prepare_listings(spark, base, f"{scratch}/out")
    assert_same(rows(first.model), rows(pipeline.model_listings(spark, base)), "model")
    assert_same(rows(first.enriched), rows(pipeline.enrich_listings(spark, base)), "enriched")
    assert first.raw.count() == len(brute.exact_rows(base, "listings"))
    # Without a refresh the stored listings are used, not those of the folder given now.
    other = pipeline.prepare_listings(spark, f"{data_dir}/odd", f"{scratch}/out", refresh=False)
    assert other.raw.count() == first.raw.count()


def test_a_date_is_parsed_once_per_row(spark):
    dates = spark.createDataFrame([("2024-02-30",), ("2024-02-29T10:00:00Z",), ("20240301",), ("soon",), (None,)], "d string")
    parsed = dates.select(iso_date("d", strict=False).alias("d"))
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 2  # one for either way of writing a date
    assert [str(r["d"]) for r in parsed.collect()] == ["None", "2024-02-29", "2024-03-01", "None", "None"]
