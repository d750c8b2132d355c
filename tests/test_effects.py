"""Price effects and price clusters against plain versions of the rules."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from hearth.plans.effects import AMENITIES, LABELS, feature_effects, price_effects
from hearth.plans.placement import municipality_price_clusters
from tests import brute
from tests.compare import assert_same


def fitted(rows, target, numbers, labels, place):
    """Effects by dense least squares with a column for every level of every label and place."""
    levels = [(c, v) for c in (*labels, place) for v in {r[c] for r in rows}]
    x = np.array([[*(r[c] for c in numbers), *(float(r[c] == v) for c, v in levels)] for r in rows])
    scale = np.maximum(np.linalg.norm(x, axis=0), 1e-300)
    inverse = np.linalg.pinv(x / scale, rcond=1e-10)
    beta, seen = inverse @ np.array([r[target] for r in rows]), inverse @ (x / scale)

    def effect(*parts):
        c = np.zeros(len(scale))
        for at, sign in parts:
            c[at] += sign / scale[at]
        return float(c @ beta) if np.abs(seen @ c - c).max() <= 1e-6 * np.abs(c).max() else None

    out = [(c, None, effect((i, 1))) for i, c in enumerate(numbers)]
    for label in labels:
        held = Counter(r[label] for r in rows)
        usual = min(held, key=lambda v: (-held[v], v is None, v or ""))
        at = {v: len(numbers) + levels.index((label, v)) for v in held}
        out += [(label, v, 0.0 if v == usual else effect((at[v], 1), (at[usual], -1))) for v in held]
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_price_effects(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    sales = [r for r in brute.exact_rows(base, "listings") if r["SaleType"] == "residential_sale"
             and not (brute.present(r["BidStylePricing"]) and r["BidStylePricing"])
             and all(brute.present(r[c]) and r[c] > 0 for c in ("Price", "LivingArea"))]
    rows = []
    for r in brute.first_by(sales, ["ID"]):
        row = {c: r[c] and r[c].strip().upper() for c in LABELS} | {c: r[c] if brute.present(r[c]) else 0.0 for c in AMENITIES}
        row["EPCScore"] = row["EPCScore"] and row["EPCScore"].split("_")[0]
        rows.append(row | {"Price": math.log(r["Price"]), "LivingArea": math.log(r["LivingArea"]), "PostalCode": brute.parse_decimal(r["PostalCode"])})
    want = fitted(rows, "Price", ["LivingArea", *AMENITIES], LABELS, "PostalCode")
    assert_same([tuple(r) for r in price_effects(spark, base).collect()], want, folder)


def test_effects_that_the_rows_leave_open(spark):
    rows = [(2.0 * x + (3 if kind == "b" else 0) + place, float(x), 1.0, kind, place)
            for place, kind in ((1, "a"), (1, "b"), (2, "a"), (3, "c"), (4, None)) for x in range(4)]
    frame = spark.createDataFrame(rows, "y double, x double, same double, kind string, place int")
    got = {(r["feature"], r["value"]): r["effect"] for r in feature_effects(frame, "y", ["x", "same"], ["kind"], "place").collect()}
    assert got.pop(("x", None)) == pytest.approx(2) and got.pop(("kind", "b")) == pytest.approx(3)
    assert got == {("same", None): None, ("kind", "a"): 0, ("kind", "c"): None, ("kind", None): None}
    none = feature_effects(frame.limit(0), "y", ["x", "same"], ["kind"], "place").collect()
    assert [tuple(r) for r in none] == [("x", None, None), ("same", None, None)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_municipality_price_clusters(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    munis = brute.table(base, "municipalities")
    boundaries, prices, edges = brute.Boundaries(munis), defaultdict(list), defaultdict(set)
    sales = [r for r in brute.exact_rows(base, "listings") if r["SaleType"] == "residential_sale" and brute.ppsm(r["Price"], r["LivingArea"]) is not None]
    for r in brute.first_by(sales, ["ID"]):
        for code in {m["cd_munty_refnis"] for m in boundaries.containing(brute.point(r["Longitude"], r["Latitude"]))} - {None}:
            prices[code].append(brute.ppsm(r["Price"], r["LivingArea"]))
    price = {code: brute.quantile(of, 0.5) for code, of in prices.items()}
    for m, polygons, *_ in boundaries.rows:
        for ring in (ring for polygon in polygons for ring in polygon):
            for a, b in zip(ring, ring[1:] + ring[:1]):
                if a != b and m["cd_munty_refnis"] in price:
                    edges[frozenset((tuple(a), tuple(b)))].add(m["cd_munty_refnis"])
    mean, spread = np.mean(list(price.values())), np.var(list(price.values()))
    want = []
    for code, own in price.items():
        near = [price[c] for c in set().union(*(codes for codes in edges.values() if code in codes)) - {code}]
        want.append((code, own, len(near), *((np.mean(near).item(), ((own - mean) * (np.mean(near) - mean) / spread).item()) if near else (None, None))))
    assert any(w[2] for w in want)
    assert_same([tuple(r) for r in municipality_price_clusters(spark, base).collect()], want, folder)
