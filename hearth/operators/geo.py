"""Points, boundary parsing and the point-in-polygon join.

The containment join is an equi-join on a grid cell followed by an exact
point-in-polygon test, all written with built-in expressions:

1. Each boundary feature is flattened to an array of edges, one struct per
   consecutive vertex pair of every ring (outer rings and holes), tagged with
   the polygon part it belongs to.
2. The feature is exploded to the grid cells its bounding box covers; each cell
   keeps only the edges that can matter for points inside it.
3. A point falls in exactly one cell, so the join key is (cell_x, cell_y) and
   no (point, feature) pair can appear twice.
4. The point is within a feature when it lies on none of its edges and an odd
   number of edges of one part cross the ray going right from the point
   (even-odd rule, which also handles holes and multipolygons).

The cell table derives from the boundary table only. Its size is measured
before it is broadcast; above the limit the join stays a shuffle join on the
cell key, where adaptive execution splits hot cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.runtime import ensure_checkpoint_dir
from pyspark.sql import types as T

from hearth.functions.columns import crs_point, point_from_text

POLYGONS_TYPE = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

DEFAULT_CELL_SIZE = 0.05
# Largest cell table (estimated bytes) that is broadcast to every executor.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def add_point(df: DataFrame, lon: str = "Longitude", lat: str = "Latitude", name: str = "point") -> DataFrame:
    """Add a WGS 84 point struct(x=longitude, y=latitude), NULL when unparsable;
    the field metadata records the coordinate reference system."""
    return df.withColumn(name, crs_point(point_from_text(lon, lat), name))


def geometry_polygons(geometry: Column) -> Column:
    """GeoJSON geometry text -> array of polygons (rings of [x, y] vertices).

    A Polygon becomes a one-element list; a MultiPolygon keeps its parts in
    order. Other types and malformed text give NULL.
    """
    head = F.from_json(geometry, "type string, coordinates string", {"mode": "PERMISSIVE"})
    kind = head.getField("type")
    coords = head.getField("coordinates")
    wrapped = F.when(kind == "Polygon", F.concat(F.lit("["), coords, F.lit("]"))).when(
        kind == "MultiPolygon", coords
    )
    return F.from_json(wrapped, POLYGONS_TYPE)


def _vertex(ring: Column, i: Column) -> tuple[Column, Column]:
    v = F.get(ring, i)
    return F.get(v, 0), F.get(v, 1)


def polygon_edges(polygons: Column) -> Column:
    """Flatten polygons to an array<struct<part, x1, y1, x2, y2>> of ring edges.

    Edges join each vertex to the next one, wrapping at the end, so a closed
    ring adds one zero-length edge that never counts as a crossing.
    """

    def ring_edges(ring: Column, part: Column) -> Column:
        n = F.size(ring)

        def edge(i: Column) -> Column:
            x1, y1 = _vertex(ring, i)
            x2, y2 = _vertex(ring, (i + 1) % n)
            return F.struct(part.alias("part"), x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"))

        return F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), edge)).otherwise(
            F.array().cast("array<struct<part:int,x1:double,y1:double,x2:double,y2:double>>")
        )

    return F.flatten(
        F.transform(polygons, lambda poly, part: F.flatten(F.transform(poly, lambda ring: ring_edges(ring, part))))
    )


def _on_edge(e: Column, x: Column, y: Column) -> Column:
    cross = (e["x2"] - e["x1"]) * (y - e["y1"]) - (x - e["x1"]) * (e["y2"] - e["y1"])
    return (  # few edges reach the point's height, so the product is seldom needed
        (y >= F.least(e["y1"], e["y2"]))
        & (y <= F.greatest(e["y1"], e["y2"]))
        & (x >= F.least(e["x1"], e["x2"]))
        & (x <= F.greatest(e["x1"], e["x2"]))
        & (cross == 0)
    )


def _crosses(e: Column, x: Column, y: Column) -> Column:
    # Edge straddles the horizontal line through the point, and the point is
    # left of the intersection: sign test on the cross product, no division.
    cross = (e["x2"] - e["x1"]) * (y - e["y1"]) - (x - e["x1"]) * (e["y2"] - e["y1"])
    return ((e["y1"] > y) != (e["y2"] > y)) & ((cross > 0) == (e["y2"] > e["y1"]))


def point_within(x: Column, y: Column, edges: Column, parts: Column) -> Column:
    """True when (x, y) is strictly inside one polygon part, outside its holes,
    and on no edge or vertex of any ring.

    Single-part features (the common case) count crossings over all their
    edges at once; multipolygons count them part by part.
    """
    on_boundary = F.exists(edges, lambda e: _on_edge(e, x, y))
    single = F.size(F.filter(edges, lambda e: _crosses(e, x, y))) % 2 == 1
    odd_part = F.exists(
        F.sequence(F.lit(0), F.greatest(parts - 1, F.lit(0))),
        lambda p: F.size(F.filter(edges, lambda e: (e["part"] == p) & _crosses(e, x, y))) % 2 == 1,
    )
    return F.when(parts == 1, single).otherwise(odd_part) & ~on_boundary


def boundary_cells(
    boundaries: DataFrame,
    cell_size: float = DEFAULT_CELL_SIZE,
    geometry: str = "geometry",
    keep: list[str] | None = None,
) -> DataFrame:
    """Explode boundary features to grid cells, each with the edges relevant to it.

    Output: ``_cx``, ``_cy`` (cell), ``_edges``, ``_parts`` and the ``keep``
    columns of the feature. Features whose geometry does not parse give no rows.
    """
    keep = keep if keep is not None else [c for c in boundaries.columns if c != geometry]
    s = float(cell_size)
    margin = s * 1e-6
    feats = (
        boundaries.select(*keep, geometry_polygons(F.col(geometry)).alias("_polys"))
        .where(F.col("_polys").isNotNull() & (F.size("_polys") > 0))
        .withColumn("_edges", polygon_edges(F.col("_polys")))
        .withColumn("_parts", F.size("_polys"))
        .withColumn("_xs", F.transform("_edges", lambda e: e["x1"]))
        .withColumn("_ys", F.transform("_edges", lambda e: e["y1"]))
        .where(F.size("_edges") > 0)
    )
    cells = (
        feats.withColumn("_cx", F.explode(F.sequence(F.floor(F.array_min("_xs") / s), F.floor(F.array_max("_xs") / s))))
        .withColumn("_cy", F.explode(F.sequence(F.floor(F.array_min("_ys") / s), F.floor(F.array_max("_ys") / s))))
    )
    lo_y = F.col("_cy") * s - margin
    hi_y = (F.col("_cy") + 1) * s + margin
    lo_x = F.col("_cx") * s - margin
    cell_edges = F.filter(
        "_edges",
        lambda e: (F.greatest(e["y1"], e["y2"]) >= lo_y)
        & (F.least(e["y1"], e["y2"]) <= hi_y)
        & (F.greatest(e["x1"], e["x2"]) >= lo_x),
    )
    return cells.select(
        F.col("_cx").cast("long").alias("_cx"),
        F.col("_cy").cast("long").alias("_cy"),
        cell_edges.alias("_edges"),
        "_parts",
        *keep,
    ).where(F.size("_edges") > 0)


def cell_index(boundaries: DataFrame, cell_size: float, geometry: str, keep: list[str]) -> tuple[DataFrame, int]:
    """The cell table of ``boundaries`` with its estimated size in bytes.

    Built from the boundaries as they are now and kept in the shared checkpoint
    folder, so measuring and joining it read the geometry once. Nothing is
    remembered between calls: a replaced boundary file is seen by the next join.
    """
    ensure_checkpoint_dir(boundaries.sparkSession)
    cells = boundary_cells(boundaries, cell_size, geometry, keep).withColumn("_hit", F.lit(True)).checkpoint()
    return cells, _estimated_bytes(cells)


def _estimated_bytes(cells: DataFrame) -> int:
    row = cells.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("_edges")).alias("e")).first()
    n, e = (row["n"] or 0), (row["e"] or 0)
    return n * 256 + e * 48


def within_join(
    points: DataFrame,
    boundaries: DataFrame,
    point: str = "point",
    keep: list[str] | None = None,
    how: str = "left",
    cell_size: float = DEFAULT_CELL_SIZE,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    geometry: str = "geometry",
) -> DataFrame:
    """Join each point row to every boundary feature that strictly contains it.

    ``how='left'`` keeps points that match nothing (feature columns NULL, and
    ``_matched`` false); ``how='inner'`` keeps only matches. Repeated features
    give one row each. The result does not depend on ``cell_size``.
    """
    keep = keep if keep is not None else [c for c in boundaries.columns if c != geometry]
    clash = [c for c in keep if c in points.columns]
    if clash:
        raise ValueError(f"boundary columns clash with point columns: {clash}")
    s = float(cell_size)
    cells, size = cell_index(boundaries, s, geometry, keep)
    if size <= broadcast_bytes:
        cells = F.broadcast(cells)
    px = F.col(point)["x"]
    py = F.col(point)["y"]
    pts = points.withColumn("_pcx", F.floor(px / s).cast("long")).withColumn("_pcy", F.floor(py / s).cast("long"))
    cond = (
        (F.col("_pcx") == F.col("_cx"))
        & (F.col("_pcy") == F.col("_cy"))
        & point_within(px, py, F.col("_edges"), F.col("_parts"))
    )
    joined = pts.join(cells, cond, how)
    return joined.withColumn("_matched", F.coalesce(F.col("_hit"), F.lit(False))).drop(
        "_pcx", "_pcy", "_cx", "_cy", "_edges", "_parts", "_hit"
    )


def first_within_join(
    points: DataFrame,
    boundaries: DataFrame,
    order: str,
    point: str = "point",
    keep: list[str] | None = None,
    cell_size: float = DEFAULT_CELL_SIZE,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    geometry: str = "geometry",
) -> DataFrame:
    """Add to each point row the ``keep`` columns of the feature, first in ``order``, that strictly contains it.

    Every point row stays one row, with NULLs where no feature contains it. The
    features of a grid cell travel in one row, so a point meets them all at once
    and the first can be picked without a shuffle.
    """
    keep = keep if keep is not None else [c for c in boundaries.columns if c not in (geometry, order)]
    clash = [c for c in keep if c in points.columns]
    if clash:
        raise ValueError(f"boundary columns clash with point columns: {clash}")
    s = float(cell_size)
    cells, size = cell_index(boundaries, s, geometry, [*keep, order])
    cells = cells.groupBy("_cx", "_cy").agg(
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("_order"), *keep, "_edges", "_parts"))).alias("_features"))
    if size <= broadcast_bytes:
        cells = F.broadcast(cells)
    px, py = F.col(point)["x"], F.col(point)["y"]
    same_cell = (F.floor(px / s).cast("long") == F.col("_cx")) & (F.floor(py / s).cast("long") == F.col("_cy"))
    first = F.get(F.filter("_features", lambda f: point_within(px, py, f["_edges"], f["_parts"])), F.lit(0))
    # Only the kept fields leave the row with the cell's features.
    found = F.transform(F.array(first), lambda f: F.struct(*[f[c].alias(c) for c in keep]))[0]
    joined = points.join(cells, same_cell, "left").select(*[F.col(f"`{c}`") for c in points.columns], found.alias("_found"))
    return joined.select(*[F.col(f"`{c}`") for c in points.columns], *[F.col("_found")[c].alias(c) for c in keep])
