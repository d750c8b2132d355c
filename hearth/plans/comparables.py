"""Five nearest comparable listings: an exact k-nearest-neighbour join.

Candidates are residential sales with a valid point and a subtype (first
row per ID in file order). For each candidate we need the k nearest other
candidates of the same subtype by great-circle distance, ties to the smaller
ID. Comparing all pairs is out of the question, so the search goes by tiles:

* Each subtype's area is cut into square tiles of at most ``TILE_ROWS``
  candidates, large where listings are sparse and small where they are dense.
* Every tile is searched on its own. An answer is final when the k-th distance
  is below the shortest distance from the listing to the edge of its tile.
* The few listings near an edge are then looked up in every tile that their
  k-th distance reaches into, and the nearest of all finds stay.
* Of many listings at the very same coordinates only the ``k + 1`` smallest IDs
  can be neighbours. Only these are searched: any further one there has the
  neighbours of the last of them.

So the candidates are shuffled a fixed number of times, however dense they lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.columns import located
from hearth.operators.dedup import dedup_by_key
from hearth.runtime import stored
from hearth.schema import ORDER_COL, RESIDENTIAL_SALE
from hearth.sources.tables import read_listings, table_path

EARTH_RADIUS_KM = 6371.0088
# Tile sizes in degrees, finest first, each a multiple of the one before; the last holds the whole globe.
DEFAULT_SIZES = [2.0 ** j / 64 for j in range(16)]
# A tile is split while it has more candidates, down to the finest size.
TILE_ROWS = 20_000
# Listings searched at once inside a tile.
BLOCK_ROWS = 256
# Tables of at most so many rows are broadcast instead of shuffling the candidates.
BLOCK_BROADCAST_ROWS = 1_000_000
# Allowance for rounding, in km and degrees.
SLACK = 1e-9

TILE = ["sub", "step", "tx", "ty"]


def comparable_candidates(listings: DataFrame) -> DataFrame:
    """(ID, sub, x, y) of residential sales with a valid point and a subtype."""
    df = listings.where((F.col("SaleType") == RESIDENTIAL_SALE) & F.col("PropertySubType").isNotNull())
    df = df.select("ID", F.col("PropertySubType").alias("sub"), ORDER_COL, located("Longitude", "Latitude"))
    return dedup_by_key(df).drop(ORDER_COL)


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BLOCK_BROADCAST_ROWS else df


# Tiles -------------------------------------------------------------------------

def _tiles(points: DataFrame, sizes: list[float], most: int) -> DataFrame:
    """For each cell (sub, bx, by) of the finest size, the largest tile around it with at most ``most`` points."""
    steps = F.explode(F.array(*[F.lit(round(s / sizes[0])) for s in sizes])).alias("step")
    cells = points.groupBy("sub", "bx", "by").agg(F.count("*").alias("n")).select("*", steps)
    cells = cells.withColumns({"tx": F.floor(F.col("bx") / F.col("step")), "ty": F.floor(F.col("by") / F.col("step"))})
    fit = cells.groupBy(*TILE).agg(F.sum("n").alias("n")).where((F.col("n") <= most) | (F.col("step") == 1)).drop("n")
    largest = cells.drop("n").join(fit, TILE).groupBy("sub", "bx", "by").agg(F.max(F.struct("step", "tx", "ty")).alias("t"))
    return largest.select("sub", "bx", "by", "t.*")


def _across_meridian_km(y: Column, degrees: Column) -> Column:
    """Shortest way from latitude ``y`` to a meridian so many degrees away."""
    return F.lit(EARTH_RADIUS_KM) * F.asin(F.cos(F.radians(y)) * F.sin(F.radians(F.least(degrees, F.lit(90.0)))))


def _edge_km(x: Column, y: Column, west: Column, south: Column, size: Column) -> Column:
    """Lower bound on the distance from a point to anything outside its tile. The antimeridian counts as an edge."""
    lat = F.least(y - south, south + size - y) - SLACK
    lon = F.least(x - F.greatest(west, F.lit(-180.0)), F.least(west + size, F.lit(180.0)) - x) - SLACK
    inside = F.least(F.lit(EARTH_RADIUS_KM) * F.radians(lat), _across_meridian_km(y, lon))
    return F.when(size >= 360, F.lit(float("inf"))).otherwise(inside)


def _tile_km(x: Column, y: Column, west: Column, south: Column, size: Column) -> Column:
    """Lower bound on the distance from a point to anything inside a tile."""
    def beside(lon: Column) -> Column:
        return F.greatest(west - lon, lon - west - size, F.lit(0.0))

    lat = F.greatest(south - y, y - south - size, F.lit(0.0)) - SLACK
    lon = F.least(beside(x), beside(x + 360), beside(x - 360)) - SLACK
    return F.greatest(F.lit(EARTH_RADIUS_KM) * F.radians(lat), _across_meridian_km(y, lon))


# Search inside a tile ------------------------------------------------------------

def _blocks(at: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """``rows`` in blocks of points that lie close together: halved along the longer side until small enough."""
    if len(rows) <= BLOCK_ROWS:
        yield rows
        return
    own = at[rows]
    order, half = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], len(rows) // 2), len(rows) // 2
    yield from _blocks(at, rows[order[:half]])
    yield from _blocks(at, rows[order[half:]])


def _on_sphere(points: pd.DataFrame) -> np.ndarray:
    x, y = np.radians(points["x"].to_numpy()), np.radians(points["y"].to_numpy())
    return np.column_stack([np.cos(y) * np.cos(x), np.cos(y) * np.sin(x), np.sin(y)])


def _great_circle_km(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Haversine distance in km between the rows of ``a`` and ``b``, x and y in degrees."""
    x1, y1, x2, y2 = (np.radians(t[c].to_numpy()) for t in (a, b) for c in ("x", "y"))
    h = np.sin((y2 - y1) / 2) ** 2 + np.cos(y1) * np.cos(y2) * np.sin(np.radians(b["x"].to_numpy() - a["x"].to_numpy()) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


def _search(asked: pd.DataFrame, points: pd.DataFrame, k: int, digits: int | None) -> pd.DataFrame:
    """The ``k`` nearest other ``points`` of every row of ``asked``: (row, rank, neighbour_id, distance_km).

    Straight lines through the globe order the points as great circles do; the
    distances themselves are taken for the nearest ones and those about as near.
    ``asked`` may hold ``reach``, a distance in km within which the nearest lie.
    """
    slack = (SLACK if digits is None else 10.0 ** -digits + SLACK) / EARTH_RADIUS_KM
    a, p, a_id, p_id = _on_sphere(asked), _on_sphere(points), asked["ID"].to_numpy(), points["ID"].to_numpy()

    def squares(rows: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared lines from ``rows`` to ``others``, never to itself, and the k-th length of each."""
        d = sum((a[rows, i, None] - p[None, others, i]) ** 2 for i in range(3))
        d[a_id[rows, None] == p_id[None, others]] = np.inf
        return d, np.sqrt(np.partition(d, k - 1, axis=1)[:, k - 1]) if len(others) >= k else np.full(len(rows), np.inf)

    found = []
    for rows in _blocks(a, np.arange(len(a))):
        reach = asked["reach"].to_numpy()[rows] / EARTH_RADIUS_KM if "reach" in asked else squares(rows, rows)[1]
        far = reach.max() + slack
        others = np.flatnonzero(((p >= a[rows].min(axis=0) - far) & (p <= a[rows].max(axis=0) + far)).all(axis=1))
        d, kth = squares(rows, others)
        i, j = np.nonzero((d <= (kth[:, None] + slack) ** 2) & (d < np.inf))
        found.append(np.column_stack([rows[i], others[j]]))
    row, other = np.concatenate(found).T
    km = _great_circle_km(asked.iloc[row], points.iloc[other])
    km = km if digits is None else np.round(km, digits)
    order = np.lexsort([p_id[other], km, row])
    row, other, km = row[order], other[order], km[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row) + 1
    near = rank <= k
    return pd.DataFrame({"row": row[near], "rank": rank[near].astype("int32"), "neighbour_id": p_id[other[near]], "distance_km": km[near]})


def nearest_neighbours(cands: DataFrame, k: int = 5, sizes=None, digits: int | None = None, most: int | None = None) -> DataFrame:
    """Exact k nearest same-subtype neighbours of every candidate.

    ``cands`` holds ID, sub, x, y with one row per ID. Output: ID, rank,
    neighbour_id, distance_km; fewer than ``k`` rows when the subtype has
    fewer other candidates. With ``digits``, distances are rounded to so many
    decimals before they are compared. Tiles have one of ``sizes`` and at most ``most`` candidates.
    """
    sizes, most = sorted(sizes or DEFAULT_SIZES), max(most or TILE_ROWS, k + 1)
    slack = SLACK if digits is None else 10.0 ** -digits + SLACK  # a listing outside may come out nearer by rounding
    cands = stored(cands, "comparables")
    place = F.row_number().over(Window.partitionBy("sub", "x", "y").orderBy("ID"))
    cell = {"bx": F.floor((F.col("x") + 180) / sizes[0]), "by": F.floor((F.col("y") + 90) / sizes[0])}
    first = stored(cands.withColumn("place", place).where(F.col("place") <= k + 1).withColumns(cell), "comparables")

    cells = stored(_tiles(first, sizes, most), "comparables")
    size = F.col("step") * sizes[0]
    corner = (F.col("tx") * size - 180, F.col("ty") * size - 90, size)
    # A tile is not larger because the next size would hold more than ``most`` listings, so the nearest lie within that.
    wider = dict(zip((round(s / sizes[0]) for s in sizes), [*(2 * EARTH_RADIUS_KM * np.radians(s) for s in sizes[1:]), np.inf]))
    limit = F.element_at(F.create_map(*[F.lit(v) for step, km in wider.items() for v in (step, float(km))]), F.col("step"))
    points = stored(first.join(_small(cells), ["sub", "bx", "by"]).select("ID", "x", "y", *TILE), "comparables")

    def within(tile: pd.DataFrame) -> pd.DataFrame:
        """Final answers, and listings that may have nearer ones outside with rank 0 and the distance to look in."""
        near = _search(tile, tile, k, digits)
        kth = np.full(len(tile), np.inf)
        last = near[near["rank"] == k]
        kth[last["row"]] = last["distance_km"]
        final = (kth + slack < tile["edge"].to_numpy()) | np.isposinf(tile["edge"].to_numpy())
        near = near[final[near["row"]]]
        near.insert(0, "ID", tile["ID"].to_numpy()[near["row"]])
        rest = tile.loc[~final, ["ID", "sub", "x", "y"]].assign(rank=0, distance_km=np.minimum(kth, tile["limit"])[~final] + slack)
        return pd.concat([near.drop(columns="row"), rest]).astype({"neighbour_id": "Int64"})

    def beyond(asked: pd.DataFrame, tile: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or tile.empty:
            return pd.DataFrame({"ID": [], "neighbour_id": [], "distance_km": []})
        near = _search(asked, tile, k, digits)
        return near.assign(ID=asked["ID"].to_numpy()[near["row"]])[["ID", "neighbour_id", "distance_km"]]

    edged = points.withColumns({"edge": _edge_km(F.col("x"), F.col("y"), *corner), "limit": limit})
    searched = stored(edged.groupBy(*TILE).applyInPandas(
        within, "ID long, rank int, neighbour_id long, distance_km double, sub string, x double, y double"), "comparables")
    columns = ["ID", "rank", "neighbour_id", "distance_km"]
    rest = searched.where(F.col("rank") == 0).select("ID", "sub", "x", "y", F.col("distance_km").alias("reach"))
    tiles = _small(cells.select(*TILE).distinct())
    asked = rest.join(tiles, "sub").where(_tile_km(F.col("x"), F.col("y"), *corner) <= F.col("reach"))
    pairs = asked.groupBy(*TILE).cogroup(points.groupBy(*TILE)).applyInPandas(beyond, "ID long, neighbour_id long, distance_km double")
    best = F.row_number().over(Window.partitionBy("ID").orderBy("distance_km", "neighbour_id"))
    across = stored(pairs.withColumn("rank", best).where(F.col("rank") <= k).select(columns), "comparables")
    found = searched.where(F.col("rank") > 0).select(columns).unionByName(across)

    last = _small(first.where(F.col("place") == k + 1).select("sub", "x", "y", F.col("ID").alias("last")))  # one per crowded spot
    further = cands.join(last, ["sub", "x", "y"]).where(F.col("ID") > F.col("last")).select("ID", "last")
    answers = found.join(last.select("last"), F.col("ID") == F.col("last"), "left_semi").withColumnRenamed("ID", "last")
    answers = _small(answers.groupBy("last").agg(F.collect_list(F.struct(columns[1:])).alias("near")))  # k at most
    return found.unionByName(further.join(answers, "last").select("ID", F.inline("near")))


def nearest_by_rounded_distance(cands: DataFrame, k: int = 5, digits: int = 6) -> DataFrame:
    """Like ``nearest_neighbours``, but distances equal after rounding are ties, which the smaller ID wins."""
    return nearest_neighbours(cands, k, digits=digits)


def comparable_listings_ties(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """For each residential sale, its ``k`` nearest listings of the same subtype, distances compared to the millimetre."""
    return nearest_by_rounded_distance(comparable_candidates(read_listings(spark, table_path(base, "listings"))), k)


def comparable_listings(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """For each residential sale, its ``k`` nearest listings of the same subtype."""
    listings = read_listings(spark, table_path(base, "listings"))
    return nearest_neighbours(comparable_candidates(listings), k)
