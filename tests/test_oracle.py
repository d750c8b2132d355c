"""Jobs whose result SQL can state, checked against DuckDB on two data sets:
a regular scale and the small copy with nulls, repeated rows and keys."""

from __future__ import annotations

import pytest

from hearth.plans import reports, steps
from tests.compare import assert_same, duck

CASES = [
    (steps.make_points, steps.POINTS_SQL),
    (steps.cast_double, steps.MEASURES_AS_DOUBLE_SQL),
    (steps.cast_rounded_long, steps.ROUNDED_LONGS_SQL),
    (steps.null_future_year, steps.FUTURE_YEAR_BLANKED_SQL),
    (steps.clamp_negative, steps.NEGATIVE_ENERGY_CLAMPED_SQL),
    (steps.normalize_missing, steps.ENERGY_NAN_AS_NULL_SQL),
    (steps.fill_zero, steps.ZERO_FILLED_SQL),
    (steps.epc_prefix, steps.EPC_PREFIX_SQL),
    (steps.total_area, steps.TOTAL_AREA_SQL),
    (steps.price_per_living_sqm, steps.PRICE_PER_LIVING_SQM_SQL),
    (steps.price_per_total_sqm, steps.PRICE_PER_TOTAL_SQM_SQL),
    (steps.merge_url_columns, steps.MERGED_URL_SQL),
    (steps.encode_condition, steps.CONDITION_CODES_SQL),
    (steps.encode_kitchen, steps.KITCHEN_CODES_SQL),
    (steps.drop_missing, steps.COMPLETE_LISTINGS_SQL),
    (steps.filter_residential, steps.RESIDENTIAL_SALES_SQL),
    (steps.drop_columns, steps.UNUSED_COLUMNS_DROPPED_SQL),
    (steps.cast_join_keys, steps.BOUNDARY_CODES_SQL),
    (steps.lookup_join, steps.CODE_DENSITY_SQL),
    (steps.trim_text, steps.TRIMMED_TEXT_SQL),
    (steps.title_case_text, steps.TITLE_CASED_TEXT_SQL),
    (steps.repair_text_all, steps.REPAIRED_TEXT_SQL),
    (steps.parse_iso_dates, steps.ISO_DATES_SQL),
    (reports.group_quartiles, reports.POSTAL_SUBTYPE_FENCES_SQL),
    (reports.iqr_filter, reports.WITHIN_POSTAL_FENCES_SQL),
    (reports.lookup_coverage, reports.CODE_COVERAGE_SQL),
    (reports.validate_listings, reports.STRICT_FAILURES_SQL),
]


#: The tables hold values that a strict run refuses, and years judged from 2024 on.
OPTIONS = {
    **dict.fromkeys([steps.cast_double, steps.cast_rounded_long, steps.parse_iso_dates, steps.price_per_living_sqm,
                     steps.price_per_total_sqm, steps.cast_join_keys], {"strict": False}),
    steps.null_future_year: {"as_of_year": 2024},
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, data_dir, folder, job, sql):
    base = f"{data_dir}/{folder}"
    got = [tuple(r) for r in job(spark, base, **OPTIONS.get(job, {})).collect()]
    assert_same(got, duck(base, sql), f"{job.__name__} on {folder}")
