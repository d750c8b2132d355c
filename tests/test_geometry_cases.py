"""Containment rules on made-up shapes: holes, enclaves, exclaves, edges and vertices."""

from __future__ import annotations

import json

import pytest

from hearth.operators.geo import add_point, within_join

# Made-up boundaries: a square with a hole filled by an enclave, and a
# multipolygon with an exclave.
OUTER = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
HOLE = [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]
FEATURES = [
    ("A", {"type": "Polygon", "coordinates": [OUTER, HOLE]}),
    ("E", {"type": "Polygon", "coordinates": [HOLE]}),
    ("M", {"type": "MultiPolygon", "coordinates": [[[[5, 0], [6, 0], [6, 1], [5, 1], [5, 0]]],
                                                   [[[7, 3], [8, 3], [7.5, 4], [7, 3]]]]}),
]

CASES = [
    ("inside A", "3", "3", {"A"}),
    ("in the hole, so in the enclave", "1.5", "1.5", {"E"}),
    ("on the hole's edge", "1.5", "1", set()),
    ("on an outer vertex", "4", "4", set()),
    ("on an outer edge", "2", "0", set()),
    ("in the exclave", "7.5", "3.5", {"M"}),
    ("in the main part", "5.5", "0.5", {"M"}),
    ("between the parts", "6.5", "0.5", set()),
    ("far away", "100", "100", set()),
    ("unparsable", "east", "1", set()),
    ("padded text", " 3 ", "\t3", {"A"}),
    ("not finite", "Infinity", "1", set()),
]


@pytest.mark.parametrize("cell", [0.3, 1.0, 10.0])
def test_containment_cases(spark, cell):
    munis = spark.createDataFrame([(c, json.dumps(g)) for c, g in FEATURES], "cd_munty_refnis string, geometry string")
    pts = spark.createDataFrame([(n, lon, lat) for n, lon, lat, _ in CASES], "name string, Longitude string, Latitude string")
    joined = within_join(add_point(pts), munis, keep=["cd_munty_refnis"], cell_size=cell).collect()
    got = {}
    for r in joined:
        got.setdefault(r["name"], set())
        if r["_matched"]:
            got[r["name"]].add(r["cd_munty_refnis"])
    assert got == {n: want for n, _, _, want in CASES}
