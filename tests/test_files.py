"""File readers and writers: exact round trips and format details."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from hearth.operators.geo import geometry_polygons


def rows(df):
    return [tuple(r) for r in df.collect()]


def nan_as_null(rs):
    return [tuple(None if (isinstance(v, float) and v != v) else v for v in r) for r in rs]


def test_geometry_text_variants(spark):
    # Made-up geometries: pretty-printed, reordered keys, a multipolygon, junk.
    texts = [
        '{"coordinates": [[[0,0],[1,0],[1,1],[0,0]]], "type": "Polygon"}',
        '{\n  "type": "MultiPolygon",\n  "coordinates": [[[[0,0],[1,0],[1,1],[0,0]]], [[[5,5],[6,5],[6,6],[5,5]]]]\n}',
        '{"type": "Point", "coordinates": [1, 2]}',
        "not json",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "g string")
    got = [r[0] for r in df.select(geometry_polygons(F.col("g"))).collect()]
    assert got[0] == [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]]
    assert len(got[1]) == 2
    assert got[2] is None and got[3] is None
