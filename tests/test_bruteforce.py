"""Order-dependent and spatial jobs checked against plain-Python rules."""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
import pytest

from hearth.plans import pipeline, placement, reports, steps
from hearth.schema import LISTING_COLUMNS
from tests import brute
from tests.compare import assert_same

FOLDERS = ["odd", "sf0.01"]


def rows(df):
    return [tuple(r) for r in df.collect()]


def nan_as_null(rs):
    """pandas reads both NULL and NaN as NaN, so compare them as one."""
    return [tuple(None if (isinstance(v, float) and v != v) else v for v in r) for r in rs]


def records(pdf: pd.DataFrame):
    return [tuple(None if (isinstance(v, float) and v != v) else v for v in r) for r in pdf.itertuples(index=False)]


@pytest.fixture(scope="module")
def placed(data_dir):
    """Per folder: listing rows with their point and containing features."""
    out = {}
    for folder in FOLDERS:
        base = f"{data_dir}/{folder}"
        listings = brute.table(base, "listings")
        bounds = brute.Boundaries(brute.table(base, "municipalities"))
        pts = [brute.point(lon, lat) for lon, lat in zip(listings["Longitude"], listings["Latitude"])]
        out[folder] = (listings, pts, [bounds.containing(p) for p in pts])
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_spatial_join_within(spark, data_dir, placed, folder):
    listings, pts, hits = placed[folder]
    expected = []
    for i, p, h in zip(listings["ID"], pts, hits):
        x, y = (p if p else (None, None))
        if h:
            expected += [(i, x, y, True, r["cd_munty_refnis"], r["tx_munty_descr_nl"]) for r in h]
        else:
            expected.append((i, x, y, False, None, None))
    assert_same(rows(placement.spatial_join_within(spark, f"{data_dir}/{folder}")), expected, "spatial_join_within")


@pytest.mark.parametrize("folder", FOLDERS)
def test_unmatched_listings(spark, data_dir, placed, folder):
    listings, pts, hits = placed[folder]
    expected = [(i, p[0] if p else None, p[1] if p else None, "no_point" if p is None else "outside")
                for i, p, h in zip(listings["ID"], pts, hits) if not h]
    assert_same(rows(placement.unmatched_listings(spark, f"{data_dir}/{folder}")), expected, "unmatched_listings")


@pytest.mark.parametrize("folder", FOLDERS)
def test_normal_price_and_outliers(spark, data_dir, placed, folder):
    base = f"{data_dir}/{folder}"
    listings, pts, hits = placed[folder]
    density = brute.table(base, "pop_density")
    refnis = Counter(int(r) for r in density["Refnis"])
    groups = defaultdict(list)
    for rec, h in zip(listings.to_dict("records"), hits):
        v = brute.ppsm(rec["Price"], rec["LivingArea"])
        bid = rec["BidStylePricing"]
        if v is None or rec["SaleType"] != "residential_sale" or (brute.present(bid) and bid != 0):
            continue
        if rec["PropertySubType"] is None:
            continue
        for f in h:
            code = brute.parse_decimal(f["cd_munty_refnis"])
            code = int(code) if code is not None else -1
            for _ in range(refnis.get(code, 0)):
                groups[(code, rec["PropertySubType"])].append((rec["ID"], v))
    normal, outliers = [], []
    for (code, sub), members in groups.items():
        vals = [v for _, v in members]
        q1, q3 = brute.quantile(vals, 0.25), brute.quantile(vals, 0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        for i, v in members:
            if lo <= v <= hi:
                normal.append((i, code, sub, v))
            else:
                outliers.append((i, code, sub, v, lo, hi))
    assert_same(rows(pipeline.normal_price_listings(spark, base)), normal, "normal_price_listings")
    assert_same(rows(pipeline.outlier_report(spark, base)), outliers, "outlier_report")


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedups_and_summary(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    df = brute.exact_rows(base, "listings")
    complete = [r for r in df if brute.present(r["Price"]) and brute.present(r["LivingArea"])]
    by_key = brute.first_by(complete, ["ID"])
    others = [c for c in LISTING_COLUMNS if c != "ID"]
    by_content = brute.first_by(df, others)

    def tup(rs):
        return [tuple(r[c] for c in LISTING_COLUMNS) for r in rs]

    assert_same(rows(steps.dedup_by_key(spark, base)), tup(by_key), "dedup_by_key")
    assert_same(rows(steps.dedup_by_content(spark, base)), tup(by_content), "dedup_by_content")
    summary = (len(df), len(complete), len(by_key), len(brute.first_by(by_key, others)), len({r["ID"] for r in df}))
    assert_same(rows(reports.duplicate_summary(spark, base)), [summary], "duplicate_summary")


@pytest.mark.parametrize("folder", FOLDERS)
def test_first_row_reports(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    df = brute.table(base, "listings")
    first = brute.first_per_id(df)

    def up(s):
        return s.strip().upper() if isinstance(s, str) else None

    # Energy score shares per region.
    c = Counter()
    for r in first.to_dict("records"):
        score = up(r["EPCScore"])
        score = score.split("_")[0] if score is not None else None
        c[(up(r["Region"]), score or None)] += 1
    totals = Counter()
    for (region, _), n in c.items():
        totals[region] += n
    expected = [(reg, s, n, n / totals[reg]) for (reg, s), n in c.items()]
    assert_same(rows(reports.epc_score_distribution(spark, base)), expected, "epc_score_distribution")

    # Grid cells.
    import math

    cells = Counter()
    res = Counter()
    for r in first.to_dict("records"):
        p = brute.point(r["Longitude"], r["Latitude"])
        if p is None:
            continue
        k = (math.floor(p[0] / 0.01), math.floor(p[1] / 0.01))
        cells[k] += 1
        res[k] += r["SaleType"] == "residential_sale"
    assert_same(rows(reports.hotspot_grid_counts(spark, base)), [(k[0], k[1], n, res[k]) for k, n in cells.items()], "hotspot")

    # Days on market.
    days = defaultdict(list)
    for r in first.to_dict("records"):
        a, b = brute.day_written(r["ListingCreateDate"]), brute.day_written(r["ListingCloseDate"])
        if a is not None and b is not None and (b - a).days >= 0:
            days[r["PostalCode"]].append((b - a).days)
    expected = [(k, len(v), brute.quantile(v, 0.5), max(v)) for k, v in days.items()]
    assert_same(rows(reports.days_on_market(spark, base)), expected, "days_on_market")

    # Expired, never closed.
    as_of = pd.Timestamp("2024-07-01").date()
    expected = []
    for r in first.to_dict("records"):
        e = brute.day_written(r["ListingExpirationDate"])
        if e is not None and e < as_of and brute.day_written(r["ListingCloseDate"]) is None:
            expected.append((r["ID"], e))
    assert_same(rows(reports.expired_active_listings(spark, base)), expected, "expired_active_listings")


@pytest.mark.parametrize("folder", FOLDERS)
def test_residential_first_row_reports(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    df = brute.table(base, "listings")
    res = df[df["SaleType"] == "residential_sale"].copy()

    def up(s):
        return s.strip().upper() if isinstance(s, str) else None

    # Monthly index: first row per ID among residential rows with a ratio.
    res["ppsm"] = [brute.ppsm(p, a) for p, a in zip(res["Price"], res["LivingArea"])]
    m = brute.first_per_id(res[res["ppsm"].notna()])
    groups = defaultdict(list)
    for r in m.to_dict("records"):
        d = brute.day_written(r["ListingCreateDate"])
        if d is not None:
            groups[(up(r["Region"]), d.replace(day=1))].append(r["ppsm"])
    expected = [(k[0], k[1], len(v), brute.quantile(v, 0.5)) for k, v in groups.items()]
    assert_same(rows(reports.monthly_price_index(spark, base)), expected, "monthly_price_index")

    # Roll-up: first row per ID among residential rows with a price.
    p = brute.first_per_id(res[res["Price"].notna()])
    levels = defaultdict(list)
    for r in p.to_dict("records"):
        prov, kind = up(r["Province"]), r["PropertyType"]
        levels[(prov, kind, "pair")].append(r["Price"])
        levels[(prov, None, "province")].append(r["Price"])
        levels[(None, None, "all")].append(r["Price"])
    expected = [(a, b, lvl, len(v), brute.quantile(v, 0.5), max(v)) for (a, b, lvl), v in levels.items()]
    assert_same(rows(reports.price_rollup(spark, base)), expected, "price_rollup")
