"""What each feature of a home adds to its asking price, all else being equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.columns import missing_to_null, parse_decimal, trim_ws
from hearth.operators import cleaning as C
from hearth.operators import dedup as D
from hearth.runtime import ensure_checkpoint_dir
from hearth.schema import ORDER_COL
from hearth.sources.tables import read_listings, table_path

AMENITIES = ["TerraceArea", "GardenArea", "Furnished", "Fireplace", "Terrace", "Garden", "SwimmingPool"]
LABELS = ["PropertySubType", "Condition", "EPCScore"]
#: Directions in which the scaled features vary less than this count as not varying at all.
FLAT = 1e-9


def cross_products(rows: DataFrame) -> dict[tuple[str, str], float]:
    """Sum over all rows of v * w, for each two of their ``entries`` (key, v) in the order of their keys."""
    pairs = rows.select("entries", F.explode("entries").alias("a")).select(
        "a", F.explode(F.filter("entries", lambda e: e["key"] >= F.col("a.key"))).alias("b"))
    sums = pairs.groupBy(F.col("a.key").alias("a"), F.col("b.key").alias("b")).agg(F.sum(F.col("a.v") * F.col("b.v")).alias("total"))
    return {(r["a"], r["b"]): r["total"] for r in sums.collect()}  # one row per two features


def solve(products: np.ndarray, scale: np.ndarray, with_target: np.ndarray) -> list[float | None]:
    """Least-squares coefficients from cross products; None for those that the rows leave open."""
    scale = np.where(scale > 0, scale, 1.0)
    sizes, axes = np.linalg.eigh(products / np.outer(scale, scale))
    firm = sizes > FLAT
    found = axes[:, firm] @ ((axes[:, firm].T @ (with_target / scale)) / sizes[firm]) / scale
    open_share = (axes[:, ~firm] ** 2).sum(axis=1)
    return [float(x) if share < FLAT else None for x, share in zip(found, open_share)]


def feature_effects(rows: DataFrame, target: str, numbers: list[str], labels: list[str], place: str) -> DataFrame:
    """Ordinary least squares of ``target`` on ``numbers``, ``labels`` and a level per ``place``: (feature, value, effect).

    A number's effect is its coefficient, with a NULL value. A label's values each
    have an effect relative to its most frequent one (ties: smallest text, NULL
    last). NULL is a value of its own in labels and places, but must not occur in
    numbers or the target. An effect that the rows do not determine is NULL.

    There may be any number of places: their levels are removed by taking the sums
    of each place's rows off the cross products, so only a matrix of features by
    features is solved. Rows are summed up before each shuffle, however many share a
    place. Labels should have at most some hundreds of values.
    """
    means = rows.agg(*[F.avg(c).alias(c) for c in (target, *numbers)]).first()
    entry = [F.struct(F.lit(c).alias("key"), (F.col(c) - F.lit(means[c] or 0.0)).alias("v")) for c in (target, *numbers)]
    entry += [F.struct(F.concat(F.lit(c), F.coalesce(F.concat(F.lit("="), c), F.lit(""))).alias("key"), F.lit(1.0).alias("v")) for c in labels]
    coded = rows.select(place, F.array(*entry).alias("entries"))
    sums = coded.select(place, F.explode("entries").alias("e")).groupBy(place, "e.key").agg(F.sum("e.v").alias("v"), F.count("*").alias("n"))
    places = sums.groupBy(place).agg(F.collect_list(F.struct("key", "v")).alias("sums"), F.max("n").alias("n"))  # every row has a target
    places = places.select(F.transform("sums", lambda s: F.struct(s["key"].alias("key"), (s["v"] / F.sqrt("n")).alias("v"))).alias("entries"))
    raw, of_places = cross_products(coded), cross_products(places)

    values = {c: [k for k, _ in raw if k == c or k.startswith(f"{c}=")] for c in labels}
    values = {c: sorted(set(keys), key=lambda k: (-raw[k, k], k == c, k)) for c, keys in values.items()}
    keys = [*numbers, *(k for own in values.values() for k in own[1:])]

    def within(a: str, b: str) -> float:
        pair = min(a, b), max(a, b)
        return raw.get(pair, 0.0) - of_places.get(pair, 0.0)

    matrix = np.array([[within(a, b) for b in keys] for a in keys])
    effects = dict(zip(keys, solve(matrix, np.sqrt([raw.get((k, k), 0.0) for k in keys]), np.array([within(k, target) for k in keys]))))
    found = [(c, None, effects[c]) for c in numbers]
    found += [(c, None if k == c else k[len(c) + 1:], effects.get(k, 0.0)) for c, own in values.items() for k in own]
    return rows.sparkSession.createDataFrame(found, "feature string, value string, effect double")


def price_effects(spark: SparkSession, base: str) -> DataFrame:
    """Effects of size, amenities, subtype, condition and energy score on the logarithm of the asking price.

    Homes are compared within their postal code; those priced by bidding are left
    out. The effect of ``LivingArea`` belongs to its logarithm, so it is the
    percentage that one percent more area adds.
    """
    ensure_checkpoint_dir(spark)
    fixed_price = ~C.present("BidStylePricing") | (F.col("BidStylePricing") == 0)
    known = C.present("Price") & C.present("LivingArea") & (F.col("Price") > 0) & (F.col("LivingArea") > 0)
    sales = read_listings(spark, table_path(base, "listings")).where((F.col("SaleType") == "residential_sale") & fixed_price & known)
    sales = D.dedup_by_key(sales.select("ID", "Price", "LivingArea", "PostalCode", *AMENITIES, *LABELS, ORDER_COL))
    label = {c: F.upper(trim_ws(c)) for c in LABELS}
    label["EPCScore"] = F.substring_index(label["EPCScore"], "_", 1)
    rows = sales.select(
        F.log("Price").alias("Price"), F.log("LivingArea").alias("LivingArea"), parse_decimal("PostalCode").alias("PostalCode"),
        *[F.coalesce(missing_to_null(c), F.lit(0.0)).alias(c) for c in AMENITIES], *[value.alias(c) for c, value in label.items()])
    return feature_effects(rows.checkpoint(), "Price", ["LivingArea", *AMENITIES], LABELS, "PostalCode")
