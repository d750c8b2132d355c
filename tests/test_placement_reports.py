"""Placement-based reports against plain-Python rules."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import pytest

from hearth.plans import pipeline, placement, steps
from hearth.schema import LISTING_COLUMNS
from tests import brute
from tests.compare import assert_same

FOLDERS = ["odd", "sf0.01"]


@pytest.fixture(scope="module")
def placed(data_dir):
    out = {}
    for folder in FOLDERS:
        base = f"{data_dir}/{folder}"
        rows = brute.exact_rows(base, "listings")
        bounds = brute.Boundaries(brute.table(base, "municipalities").astype(object).where(lambda d: d.notna(), None))
        out[folder] = [(r, brute.point(r["Longitude"], r["Latitude"])) for r in rows]
        out[folder] = [(r, p, bounds.containing(p)) for r, p in out[folder]]
    return out


def code(text):
    v = brute.parse_decimal(text)
    return int(v) if v is not None else None


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_fill_sentinel_and_enrich(spark, data_dir, placed, folder):
    base = f"{data_dir}/{folder}"
    density = defaultdict(list)
    for d in brute.exact_rows(base, "pop_density"):
        density[d["Refnis"]].append(d)
    sentinel, enriched = [], []
    for r, p, hits in placed[folder]:
        feats = hits or [None]
        for f in feats:
            c = code(f["cd_munty_refnis"]) if f else None
            c = -1 if c is None else c
            sentinel.append((r["ID"], c))
            names = (f["tx_munty_descr_nl"], f["tx_munty_descr_fr"], f["cd_dstr_refnis"]) if f else (None, None, None)
            for d in density.get(c) or [None]:
                dens = (d["Refnis"], d["Municipality"], d["Population"], d["AreaKm2"], d["PopDensity"]) if d else (None,) * 5
                enriched.append(tuple(r[k] for k in LISTING_COLUMNS) + ((p[0], p[1]) if p else None, c) + names + dens)
    assert_same(rows(steps.fill_sentinel(spark, base)), sentinel, "fill_sentinel")
    assert_same(rows(pipeline.enrich_listings(spark, base)), enriched, "enrich_listings")


def fold(s):
    s = s.strip().replace("�", "e").lower()
    return "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch))


@pytest.mark.parametrize("folder", FOLDERS)
def test_city_name_mismatch(spark, data_dir, placed, folder):
    expected = []
    for r, p, hits in placed[folder]:
        if r["City"] is None:
            continue
        for f in hits:
            names = {fold(n) for n in (f["tx_munty_descr_nl"], f["tx_munty_descr_fr"]) if n is not None}
            if fold(r["City"]) not in names:
                expected.append((r["ID"], r["City"], f["cd_munty_refnis"], f["tx_munty_descr_nl"]))
    assert_same(rows(placement.city_name_mismatch(spark, f"{data_dir}/{folder}")), expected, "city_name_mismatch")


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_statistics(spark, data_dir, placed, folder):
    base = f"{data_dir}/{folder}"
    # Municipality and subtype statistics: first qualifying row per ID.
    seen, groups = set(), defaultdict(list)
    all_rows, by_code = [], defaultdict(list)
    for r, p, hits in placed[folder]:
        v = brute.ppsm(r["Price"], r["LivingArea"])
        if r["SaleType"] != "residential_sale" or v is None:
            continue
        for f in hits:
            c = code(f["cd_munty_refnis"])
            if c is not None:
                by_code[c].append(v)
        if r["ID"] in seen:
            continue
        seen.add(r["ID"])
        for f in hits:
            if f["cd_munty_refnis"] is not None:
                groups[(f["cd_munty_refnis"], r["PropertySubType"])].append(v)
    expected = [(c, s, len(v), brute.quantile(v, 0.5), brute.quantile(v, 0.25), brute.quantile(v, 0.75))
                for (c, s), v in groups.items()]
    assert_same(rows(placement.municipality_price_stats(spark, base)), expected, "municipality_price_stats")

    expected = []
    for d in brute.exact_rows(base, "pop_density"):
        v = by_code.get(d["Refnis"])
        if v:
            expected.append((d["Refnis"], d["PopDensity"], len(v), brute.quantile(v, 0.5)))
    assert_same(rows(placement.density_price_relation(spark, base)), expected, "density_price_relation")


@pytest.mark.parametrize("folder", FOLDERS)
def test_postal_municipality_consistency(spark, data_dir, placed, folder):
    counts = defaultdict(Counter)
    for r, p, hits in placed[folder]:
        if r["PostalCode"] is None:
            continue
        for f in hits:
            if f["cd_munty_refnis"] is not None:
                counts[r["PostalCode"]][f["cd_munty_refnis"]] += 1
    expected = []
    for pc, c in counts.items():
        total = sum(c.values())
        top, n = min(c.items(), key=lambda kv: (-kv[1], kv[0]))
        expected.append((pc, top, total, n, n / total))
    assert_same(rows(placement.postal_municipality_consistency(spark, f"{data_dir}/{folder}")), expected, "postal consistency")
