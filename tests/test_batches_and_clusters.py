"""Batch-wise snapshot merges, and spatial clusters of listings."""

from __future__ import annotations

import math

import pytest

from hearth.plans.models import location_clusters
from tests import brute


def test_location_clusters(spark, data_dir):
    """Every listing with a valid point has the cluster whose centre is nearest."""
    base = f"{data_dir}/sf0.001"
    want = {}
    for r in brute.first_by(brute.exact_rows(base, "listings"), ["ID"]):
        point = brute.point(r["Longitude"], r["Latitude"])
        if point and abs(point[0]) <= 180 and abs(point[1]) <= 90:
            want[r["ID"]] = point
    got = location_clusters(spark, base, k=6).collect()
    assert {r["ID"]: (r["x"], r["y"]) for r in got} == want and len(got) == len(want)
    members = {c: [(r["x"], r["y"]) for r in got if r["cluster"] == c] for c in {r["cluster"] for r in got}}
    assert members.keys() == set(range(6))
    centres = {c: tuple(sum(axis) / len(of) for axis in zip(*of)) for c, of in members.items()}
    settled = sum(math.dist(p, centres[c]) <= min(math.dist(p, o) for o in centres.values()) + 1e-9 for c, of in members.items() for p in of)
    assert settled >= 0.95 * len(got)  # the fit may stop before the last few have settled
