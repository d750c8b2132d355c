"""Recovered locations and rental yields against plain versions of the rules."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from hearth.plans.placement import recover_locations, rental_yield
from tests import brute
from tests.compare import assert_same


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_dir):
    base, known = f"{data_dir}/{request.param}", {}
    boundaries = brute.Boundaries(brute.table(base, "municipalities"))

    def codes(point):
        if point not in known:
            known[point] = {r["cd_munty_refnis"] for r in boundaries.containing(point)} - {None}
        return known[point]

    return base, brute.exact_rows(base, "listings"), codes


def test_recover_locations(spark, tables):
    base, rows, codes = tables
    placed, votes = [], defaultdict(Counter)
    for r in rows:
        point = brute.point(r["Longitude"], r["Latitude"])
        found = [(min(map(int, c)), m) for c, m in ((codes(point), "point"), (codes(point and point[::-1]), "swapped")) if c]
        placed.append(found[0] if found else None)
        if found and brute.parse_decimal(r["PostalCode"]) is not None:
            votes[brute.parse_decimal(r["PostalCode"])][found[0][0]] += 1
    want = []
    for r, found in zip(rows, placed):
        usual = votes.get(brute.parse_decimal(r["PostalCode"]))
        want.append((r["ID"], *(found or ((min(usual, key=lambda c: (-usual[c], c)), "postal") if usual else (-1, "none")))))
    assert {m for _, _, m in want} == {"point", "swapped", "postal", "none"}
    assert_same([tuple(r) for r in recover_locations(spark, base).collect()], want, base)


def test_rental_yield(spark, tables):
    base, rows, codes = tables
    kinds = {"residential_sale": 0, "residential_monthly_rent": 1}
    rows = [r for r in rows if r["SaleType"] in kinds and not (brute.present(r["BidStylePricing"]) and r["BidStylePricing"])
            and all(brute.present(r[c]) and r[c] > 0 for c in ("Price", "LivingArea"))]
    groups = defaultdict(lambda: ([], []))
    for r in brute.first_by(rows, ["ID"]):
        for code in codes(brute.point(r["Longitude"], r["Latitude"])):
            groups[code, r["PropertyType"]][kinds[r["SaleType"]]].append(r["Price"] / r["LivingArea"])
    want = []
    for key, (sales, rents) in groups.items():
        if sales and rents:
            price, rent = brute.quantile(sales, 0.5), brute.quantile(rents, 0.5)
            want.append((*key, len(sales), len(rents), price, rent, 12 * rent / price))
    assert want
    assert_same([tuple(r) for r in rental_yield(spark, base).collect()], want, base)
