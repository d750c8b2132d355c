"""Physical plan shape of the core jobs."""

from __future__ import annotations

import pytest

from hearth.plans import placement, reports, steps


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spatial_join_is_broadcast_hash_join(spark, data_dir):
    text = plan(placement.spatial_join_within(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in text and "LeftOuter" in text


def test_dedup_limits_rows_before_the_shuffle(spark, data_dir):
    for job in (steps.dedup_by_key, steps.dedup_by_content):
        text = plan(job(spark, f"{data_dir}/sf0.001"))
        assert text.count("WindowGroupLimit") >= 2, job.__name__


def test_scans_read_only_needed_columns(spark, data_dir):
    df = reports.group_quartiles(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<PostalCode:string,Price:double,LivingArea:double,PropertySubType:string>" in text


def test_filters_reach_the_scan(spark, data_dir):
    df = steps.filter_residential(spark, f"{data_dir}/sf0.001")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(SaleType), EqualTo(SaleType,residential_sale)" in text
