"""Strict modes, approximation bounds, validation reports and model quality."""

from __future__ import annotations

import io
import math
import zipfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hearth.functions.columns import iso_date, title_case
from hearth.operators import cleaning as C
from hearth.plans import models, reports
from tests import brute
from tests.compare import assert_same


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dates_keep_the_day_as_written(spark):
    # Made-up date texts around midnight with offsets.
    texts = ["2024-03-01T00:30:00+02:00", "2024-02-29T23:59:59.123Z", "20240301", "2024-03-01", "01/03/2024", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(iso_date("d", strict=False)).collect()]
    assert [str(g) if g else None for g in got] == ["2024-03-01", "2024-02-29", "2024-03-01", "2024-03-01", None, None]


def test_title_case_pieces(spark):
    texts = ["AS_NEW", "BRAINE-L'ALLEUD", "2ND floor", "LI�GE", " GOOD ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(title_case("t")).collect()]
    assert got == ["As_New", "Braine-L'Alleud", "2Nd Floor", "Li�Ge", " Good ", None]


def test_rounding_is_half_to_even(spark):
    df = spark.createDataFrame([(250.0, 100.0), (350.0, 100.0), (-250.0, 100.0)], "Price double, LivingArea double")
    assert [r[0] for r in C.add_price_per_living_sqm(df).select("PricePerLivingSquareMeter").collect()] == [2, 4, -2]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approximations_within_bounds(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    exact = defaultdict(list)
    ids = defaultdict(set)
    for r in brute.exact_rows(base, "listings"):
        ids[r["PostalCode"]].add(r["ID"])
        v = brute.ppsm(r["Price"], r["LivingArea"])
        if v is not None and r["PostalCode"] is not None and r["PropertySubType"] is not None:
            exact[(r["PostalCode"], r["PropertySubType"])].append(v)
    for r in reports.approx_group_quartiles(spark, base).collect():
        vals = sorted(exact[(r["PostalCode"], r["PropertySubType"])])
        n = len(vals)
        assert r["n"] == n
        for p, got in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            ranks = [i for i, v in enumerate(vals, start=1) if v == got]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1
    for r in reports.approx_distinct_listings(spark, base).collect():
        true = len(ids[r["PostalCode"]])
        assert abs(r["distinct_ids"] - true) <= 0.05 * true


def test_boundary_validation(spark, data_dir):
    base = f"{data_dir}/odd"
    munis = brute.exact_rows(base, "municipalities")
    codes = defaultdict(int)
    for m in munis:
        if m["cd_munty_refnis"] is not None:
            codes[m["cd_munty_refnis"]] += 1
    expected = []
    for m in munis:
        polys = brute.polygons(m["geometry"])
        ok = polys is not None and len(polys) > 0 and all(
            isinstance(v, list) and len(v) >= 2 and all(isinstance(c, (int, float)) for c in v) for p in polys for r in p for v in r)
        c = m["cd_munty_refnis"]
        code_ok = c is not None and len(c) == 5 and c.isdigit()
        rep = c is not None and codes[c] > 1
        if ok:
            rings = [r for p in polys for r in p]
            closed = all(len(r) >= 4 and r[0] == r[-1] for r in rings)
            expected.append((c, True, len(polys), len(rings), sum(len(r) for r in rings), closed, code_ok, rep))
        else:
            expected.append((c, False, None, None, None, None, code_ok, rep))
    assert_same(rows(reports.boundary_validation(spark, base)), expected, "boundary_validation")


def test_price_prediction_beats_postal_baseline(spark, data_dir, scratch):
    out = models.price_prediction(spark, f"{data_dir}/sf0.01", model_dir=scratch)
    got = out.collect()
    assert got and all(math.isfinite(r["predicted"]) for r in got)
    m = spark.read.parquet(f"{scratch}/metrics").first()
    assert m["mae_model"] <= 0.95 * m["mae_baseline"]
    assert all(r["ID"] % 5 == 0 for r in got)


def _xlsx(rows_, shared=False):
    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'

    body = "".join(
        f'<row r="{i}">' + "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(r)) + "</row>"
        for i, r in enumerate(rows_, start=1))
    sheet = f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{body}</sheetData></worksheet>'
    other = '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData><row r="1"><c r="A1"><v>7</v></c></row></sheetData></worksheet>'
    files = {
        "xl/workbook.xml": '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
        '<sheet name="Data" sheetId="1" r:id="rId2"/><sheet name="Other" sheetId="2" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": other,
        "xl/worksheets/sheet2.xml": sheet,
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for k, v in files.items():
            zf.writestr(k, v)
    return buf.getvalue()


@pytest.mark.parametrize("folder", ["odd"])
def test_quality_profile_counts(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    data = brute.exact_rows(base, "listings")
    got = {r["column"]: r for r in reports.listing_quality_profile(spark, base).collect()}
    assert got["ID"]["rows"] == len(data)
    assert got["Price"]["nulls"] == sum(r["Price"] is None for r in data)
    assert got["Price"]["nans"] == sum(isinstance(r["Price"], float) and math.isnan(r["Price"]) for r in data)
    assert got["EnergyConsumptionPerSqm"]["negatives"] == sum(
        brute.present(r["EnergyConsumptionPerSqm"]) and r["EnergyConsumptionPerSqm"] < 0 for r in data)
    assert got["Latitude"]["not_numbers"] == sum(
        r["Latitude"] is not None and r["Latitude"].strip() != "" and brute.parse_decimal(r["Latitude"]) is None
        and not brute.DECIMAL.fullmatch(r["Latitude"].strip()) for r in data)
    assert got["City"]["blanks"] == sum(r["City"] is not None and r["City"].strip() == "" for r in data)


def test_previous_in_order_splits_a_hot_key(spark):
    from pyspark.sql import Window

    from hearth.operators.sequence import previous_in_order

    # Made-up sequence: key 1 holds most rows, so it spans several chunks.
    data = [(1, i, float(i % 7)) for i in range(2000)] + [(k, i, float(k * i)) for k in range(2, 30) for i in range(5)]
    df = spark.createDataFrame(data, "k long, t long, v double")
    got = previous_in_order(df, "k", ["t"], "v", "prev", chunks=8)
    assert got.rdd.getNumPartitions() >= 1
    want = df.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy("t")))
    assert sorted(rows(got.select("k", "t", "v", "prev"))) == sorted(rows(want))
