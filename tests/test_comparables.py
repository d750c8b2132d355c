"""The exact nearest-neighbour join against all pairs computed with numpy."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from hearth.plans.comparables import EARTH_RADIUS_KM, comparable_listings, nearest_by_rounded_distance, nearest_neighbours
from tests import brute


def all_pairs_top(ids, xs, ys, k, digits=None):
    ids, xs, ys = np.asarray(ids), np.radians(np.asarray(xs)), np.radians(np.asarray(ys))
    out = {}
    for i in range(len(ids)):
        a = np.sin((ys - ys[i]) / 2) ** 2 + np.cos(ys[i]) * np.cos(ys) * np.sin((xs - xs[i]) / 2) ** 2
        d = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(a, 1.0)))
        d = d if digits is None else np.round(d, digits)
        d[i] = np.inf
        order = np.lexsort((ids, d))[:k]
        out[int(ids[i])] = [(int(ids[j]), float(d[j])) for j in order if np.isfinite(d[j])]
    return out


def check(got_rows, expected, k):
    got = defaultdict(list)
    for r in got_rows:
        got[r["ID"]].append((r["rank"], r["neighbour_id"], r["distance_km"]))
    assert set(got) == {i for i, v in expected.items() if v}
    for i, exp in expected.items():
        g = sorted(got.get(i, []))
        assert [r for r, _, _ in g] == list(range(1, len(exp) + 1))
        for (_, nid, dist), (eid, edist) in zip(g, exp):
            assert dist == pytest.approx(edist, abs=1e-6)
            if nid != eid:
                # Only a tie in distance may swap neighbours.
                assert abs(dist - edist) < 1e-9


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_matches_all_pairs(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    rows = brute.exact_rows(base, "listings")
    seen, groups = set(), defaultdict(list)
    for r in rows:
        if r["SaleType"] != "residential_sale" or r["PropertySubType"] is None:
            continue
        p = brute.point(r["Longitude"], r["Latitude"])
        if p is None or abs(p[1]) > 90 or abs(p[0]) > 180 or r["ID"] in seen:
            continue
        seen.add(r["ID"])
        groups[r["PropertySubType"]].append((r["ID"], p[0], p[1]))
    expected = {}
    for members in groups.values():
        ids, xs, ys = zip(*members)
        expected.update(all_pairs_top(ids, xs, ys, 5))
    check(comparable_listings(spark, base).collect(), expected, 5)


def test_dense_spot_and_sparse_points(spark):
    # Made-up points: a spot shared by eight listings, a tight cluster, and
    # far-away points that only the last, subtype-wide pass can settle.
    pts = [(i, "FLAT", 4.35, 50.85) for i in range(1, 9)]
    pts += [(100 + i, "FLAT", 4.35 + i * 1e-4, 50.85 + i * 1e-4) for i in range(1, 12)]
    pts += [(200, "FLAT", -70.0, -30.0), (201, "FLAT", 150.0, 60.0), (300, "VILLA", 4.0, 50.0), (301, "VILLA", 4.1, 50.1)]
    df = spark.createDataFrame(pts, "ID long, sub string, x double, y double")
    expected = {}
    for sub in ("FLAT", "VILLA"):
        m = [p for p in pts if p[1] == sub]
        expected.update(all_pairs_top([p[0] for p in m], [p[2] for p in m], [p[3] for p in m], 5))
    check(nearest_neighbours(df, 5, sizes=[0.001, 0.01, 1.0]).collect(), expected, 5)


def test_neighbours_across_the_antimeridian(spark):
    # Made-up listings on both sides of longitude 180 and a spread-out group.
    pts = [(1, "HOUSE", 179.95, 10.0), (2, "HOUSE", -179.95, 10.0), (3, "HOUSE", 179.0, 10.0)]
    pts += [(10 + i, "HOUSE", 170.0 - 0.05 * i, 10.0 + 0.05 * i) for i in range(12)]
    pts += [(40 + i, "HOUSE", -170.0 + 0.05 * i, 10.0) for i in range(12)]
    df = spark.createDataFrame(pts, "ID long, sub string, x double, y double")
    expected = all_pairs_top([p[0] for p in pts], [p[2] for p in pts], [p[3] for p in pts], 5)
    check(nearest_neighbours(df, 5).collect(), expected, 5)


def test_shuffle_join_when_blocks_are_many(spark, monkeypatch):
    # Made-up points in two dense patches and one shared spot; with nothing
    # small enough to broadcast, every pass uses shuffle joins.
    from hearth.plans import comparables

    monkeypatch.setattr(comparables, "BLOCK_BROADCAST_ROWS", 0)
    rng = np.random.default_rng(7)
    pts = [(i, "FLAT", float(4.3 + rng.random() * 0.02), float(50.8 + rng.random() * 0.02)) for i in range(60)]
    pts += [(100 + i, "FLAT", float(5.0 + rng.random()), float(51.0 + rng.random())) for i in range(20)]
    pts += [(300 + i, "FLAT", 4.31, 50.81) for i in range(7)]
    df = spark.createDataFrame(pts, "ID long, sub string, x double, y double")
    expected = all_pairs_top([p[0] for p in pts], [p[2] for p in pts], [p[3] for p in pts], 5)
    check(nearest_neighbours(df, 5).collect(), expected, 5)


def test_distances_equal_to_the_millimetre_are_ties(spark):
    # Made-up points: a crowded spot, listings a fraction of a millimetre away from it, and a regular row with equal steps.
    rng = np.random.default_rng(8)
    pts = [(100 + i, "FLAT", 4.35, 50.85) for i in range(12)]
    pts += [(i, "FLAT", 4.35 + 1e-9 * i, 50.85) for i in (1, 2)] + [(150, "FLAT", 4.35, 50.85 + 2e-9)]
    pts += [(300 - i, "FLAT", 4.5, 50.0 + i / 1024) for i in range(30)]
    pts += [(400 + i, "FLAT", float(4.3 + rng.random() * 0.1), float(50.8 + rng.random() * 0.1)) for i in range(60)]
    pts += [(500, "VILLA", 4.35, 50.85), (501, "VILLA", 4.35, 50.85)]
    df = spark.createDataFrame(pts, "ID long, sub string, x double, y double")
    want = {}
    for sub in ("FLAT", "VILLA"):
        own = [p for p in pts if p[1] == sub]
        want |= all_pairs_top([p[0] for p in own], [p[2] for p in own], [p[3] for p in own], 5, digits=6)
    got = sorted((r["ID"], r["rank"], r["neighbour_id"], r["distance_km"]) for r in nearest_by_rounded_distance(df).collect())
    assert got == sorted((i, rank, n, pytest.approx(d, abs=1e-9)) for i, near in want.items() for rank, (n, d) in enumerate(near, 1))


@pytest.mark.parametrize("digits", [None, 6])
def test_neighbours_in_other_tiles(spark, digits):
    # Made-up points: two towns with open land between them, cut into tiles of at most 12 listings each.
    rng = np.random.default_rng(9)
    pts = [(i, "FLAT", *(float(c) for c in rng.normal((4.35, 50.85), 0.02))) for i in range(150)]
    pts += [(200 + i, "FLAT", *(float(c) for c in rng.normal((4.9, 51.1), 0.001))) for i in range(60)]
    pts += [(300 + i, "FLAT", float(3 + 3 * rng.random()), float(50 + 2 * rng.random())) for i in range(30)]
    df = spark.createDataFrame(pts, "ID long, sub string, x double, y double")
    expected = all_pairs_top([p[0] for p in pts], [p[2] for p in pts], [p[3] for p in pts], 5, digits)
    check(nearest_neighbours(df, 5, digits=digits, most=12).collect(), expected, 5)


def test_one_pass_over_the_candidates_however_dense(spark, monkeypatch):
    # Made-up points ever closer to one spot: each size of cell holds some of them.
    from hearth.plans import comparables

    pts = [(i, "FLAT", 4.35 + 0.7 ** (i // 4) * (1 + i % 4), 50.85) for i in range(120)]
    df = spark.createDataFrame(pts, "ID long, sub string, x double, y double")
    kept, write = [], comparables.stored
    monkeypatch.setattr(comparables, "stored", lambda rows, job: kept.append(write(rows, job)) or kept[-1])
    nearest_neighbours(df, 5).collect()
    assert sum(t.count() for t in kept) <= (5 + 4) * len(pts)  # the answers, and each listing a few times
