"""Reports built on the point-in-polygon placement of listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.columns import normalize_name, parse_decimal, point_from_text, truncate_long
from hearth.operators import cleaning as C
from hearth.operators import dedup as D
from hearth.operators.geo import first_within_join, geometry_polygons, polygon_edges, within_join
from hearth.runtime import ensure_checkpoint_dir
from hearth.schema import RESIDENTIAL_SALE
from hearth.sources.tables import read_listings, read_municipalities, read_pop_density, table_path


def _points(spark: SparkSession, base: str, cols: list[str], ordered: bool = False) -> DataFrame:
    df = read_listings(spark, table_path(base, "listings"), ordered=ordered)
    extra = ["_row_order"] if ordered else []
    return df.select(*cols, *extra).withColumn("point", point_from_text("Longitude", "Latitude"))


def _munis(spark: SparkSession, base: str) -> DataFrame:
    return read_municipalities(spark, table_path(base, "municipalities"))


def _residential_ppsm(df: DataFrame) -> DataFrame:
    """Residential sales (exact label) with a computable price per living m²."""
    out = df.where(F.col("SaleType") == RESIDENTIAL_SALE)
    out = out.withColumn("ppsm", C.ratio_long(F.col("Price"), F.col("LivingArea"), False, "ppsm"))
    return out.where(F.col("ppsm").isNotNull())


def spatial_join_within(spark: SparkSession, base: str) -> DataFrame:
    """Every listing with each boundary feature that strictly contains it
    (``matched`` false and NULLs when none)."""
    pts = _points(spark, base, ["ID", "Latitude", "Longitude"])
    j = within_join(pts, _munis(spark, base), keep=["cd_munty_refnis", "tx_munty_descr_nl"])
    return j.select("ID", F.col("point.x").alias("x"), F.col("point.y").alias("y"),
                    F.col("_matched").alias("matched"), "cd_munty_refnis", "tx_munty_descr_nl")


def unmatched_listings(spark: SparkSession, base: str) -> DataFrame:
    """Listings placed in no municipality: 'no_point' or 'outside'."""
    pts = _points(spark, base, ["ID", "Latitude", "Longitude"])
    j = within_join(pts, _munis(spark, base), keep=[])
    return j.where(~F.col("_matched")).select(
        "ID", F.col("point.x").alias("x"), F.col("point.y").alias("y"),
        F.when(F.col("point").isNull(), F.lit("no_point")).otherwise(F.lit("outside")).alias("reason"),
    )


def city_name_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Listings whose City names neither the Dutch nor the French name of a
    municipality containing them (case, outer spaces and accents ignored)."""
    pts = _points(spark, base, ["ID", "Latitude", "Longitude", "City"]).where(F.col("City").isNotNull())
    j = within_join(pts, _munis(spark, base), keep=["cd_munty_refnis", "tx_munty_descr_nl", "tx_munty_descr_fr"], how="inner")
    city = normalize_name("City")
    nl = normalize_name("tx_munty_descr_nl")
    fr = normalize_name("tx_munty_descr_fr")
    same = F.coalesce(city == nl, F.lit(False)) | F.coalesce(city == fr, F.lit(False))
    return j.where(~same).select("ID", "City", "cd_munty_refnis", "tx_munty_descr_nl")


def municipality_price_stats(spark: SparkSession, base: str) -> DataFrame:
    """Median and quartiles of price per living m² of residential sales per
    municipality code and subtype (first row per ID)."""
    df = _points(spark, base, ["ID", "Latitude", "Longitude", "SaleType", "Price", "LivingArea", "PropertySubType"], ordered=True)
    df = D.dedup_by_key(_residential_ppsm(df)).where(F.col("point").isNotNull())
    j = within_join(df, _munis(spark, base), keep=["cd_munty_refnis"], how="inner").where(F.col("cd_munty_refnis").isNotNull())
    q = F.percentile(F.col("ppsm").cast("double"), F.array(F.lit(0.5), F.lit(0.25), F.lit(0.75)))
    return j.groupBy("cd_munty_refnis", "PropertySubType").agg(F.count(F.lit(1)).alias("listings"), q.alias("_q")).select(
        "cd_munty_refnis", "PropertySubType", "listings",
        F.col("_q")[0].alias("median"), F.col("_q")[1].alias("q1"), F.col("_q")[2].alias("q3"),
    )


def density_price_relation(spark: SparkSession, base: str) -> DataFrame:
    """Population density beside the median residential price per living m²
    of each municipality in the density sheet."""
    df = _points(spark, base, ["ID", "Latitude", "Longitude", "SaleType", "Price", "LivingArea"])
    df = _residential_ppsm(df).where(F.col("point").isNotNull())
    j = within_join(df, _munis(spark, base), keep=["cd_munty_refnis"], how="inner")
    stats = (
        j.withColumn("code", truncate_long("cd_munty_refnis"))
        .where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("listings"), F.percentile(F.col("ppsm").cast("double"), F.lit(0.5)).alias("median"))
    )
    density = read_pop_density(spark, table_path(base, "pop_density")).select("Refnis", "PopDensity")
    return density.join(stats, density["Refnis"] == stats["code"], "inner").select("Refnis", "PopDensity", "listings", "median")


def postal_municipality_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Per postal code, the municipality holding most of its placed listings and that share."""
    df = _points(spark, base, ["ID", "Latitude", "Longitude", "PostalCode"]).where(
        F.col("PostalCode").isNotNull() & F.col("point").isNotNull()
    )
    j = within_join(df, _munis(spark, base), keep=["cd_munty_refnis"], how="inner").where(F.col("cd_munty_refnis").isNotNull())
    counts = j.groupBy("PostalCode", "cd_munty_refnis").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("PostalCode")
    ranked = counts.withColumn("listings", F.sum("n").over(w)).withColumn(
        "_r", F.row_number().over(w.orderBy(F.col("n").desc(), F.col("cd_munty_refnis")))
    )
    return ranked.where(F.col("_r") == 1).select(
        "PostalCode", "cd_munty_refnis", "listings", F.col("n").alias("top_listings"),
        (F.col("n") / F.col("listings")).alias("share"),
    )


def recover_locations(spark: SparkSession, base: str) -> DataFrame:
    """A municipality code for every listings row, and the ``method`` that gave it.

    The first that succeeds counts: ``point``, the municipality containing the
    listing; ``swapped``, the one containing it with longitude and latitude
    exchanged; ``postal``, the one that holds most rows of the same postal code
    placed by the first two. Otherwise ``none`` and code -1. Of several codes the
    smallest counts.
    """
    munis = _munis(spark, base).select(truncate_long("cd_munty_refnis").alias("code"), "geometry").where("code IS NOT NULL")
    rows = _points(spark, base, ["ID", "Latitude", "Longitude", "PostalCode"]).withColumn("postal", parse_decimal("PostalCode"))
    for name in ("by_point", "by_swap"):
        rows = first_within_join(rows, munis.withColumn(name, F.col("code")), order="code", keep=[name])
        # Rows already placed need no second look.
        exchanged = F.struct(F.col("point.y").alias("x"), F.col("point.x").alias("y"))
        rows = rows.withColumn("point", F.when(F.col(name).isNull() & F.col("point").isNotNull(), exchanged))
    rows = rows.select("ID", "postal", "by_point", "by_swap", F.coalesce("by_point", "by_swap").alias("code"))
    counts = rows.where("postal IS NOT NULL AND code IS NOT NULL").groupBy("postal", "code").agg(F.count("*").alias("n"))
    usual = counts.groupBy("postal").agg(F.min_by("code", F.struct(-F.col("n"), "code")).alias("by_postal"))
    method = F.when(F.col("by_point").isNotNull(), "point").when(F.col("by_swap").isNotNull(), "swapped").when(
        F.col("by_postal").isNotNull(), "postal").otherwise("none")
    return rows.join(usual, "postal", "left").select(
        "ID", F.coalesce("code", "by_postal", F.lit(-1).cast("long")).alias("cd_munty_refnis"), method.alias("method"))


def rental_yield(spark: SparkSession, base: str) -> DataFrame:
    """Gross yearly rental yield per municipality and property type: twelve median
    rents per living m² over the median asking price per living m².

    Homes for sale and for rent count once per ID, those priced by bidding not at
    all; groups need one of each.
    """
    df = _points(spark, base, ["ID", "Latitude", "Longitude", "SaleType", "BidStylePricing", "Price", "LivingArea", "PropertyType"], ordered=True)
    fixed_price = ~C.present("BidStylePricing") | (F.col("BidStylePricing") == 0)
    known = C.present("Price") & C.present("LivingArea") & (F.col("Price") > 0) & (F.col("LivingArea") > 0)
    df = D.dedup_by_key(df.where(F.col("SaleType").isin(RESIDENTIAL_SALE, "residential_monthly_rent") & fixed_price & known))
    df = df.select("ID", "point", "PropertyType", (F.col("SaleType") == RESIDENTIAL_SALE).alias("sale"), (F.col("Price") / F.col("LivingArea")).alias("per_sqm"))
    placed = within_join(df.where(F.col("point").isNotNull()), _munis(spark, base), keep=["cd_munty_refnis"], how="inner")
    placed = placed.where(F.col("cd_munty_refnis").isNotNull()).select("ID", "cd_munty_refnis", "PropertyType", "sale", "per_sqm").distinct()
    groups = placed.groupBy("cd_munty_refnis", "PropertyType").agg(
        F.count_if("sale").alias("sales"), F.count_if(~F.col("sale")).alias("rentals"),
        F.percentile(F.when(F.col("sale"), F.col("per_sqm")), F.lit(0.5)).alias("sale_price"),
        F.percentile(F.when(~F.col("sale"), F.col("per_sqm")), F.lit(0.5)).alias("rent"))
    return groups.where("sales > 0 AND rentals > 0").withColumn("gross_yield", 12 * F.col("rent") / F.col("sale_price"))


def bordering_codes(munis: DataFrame) -> DataFrame:
    """(code, other) for every two municipality codes whose rings share an edge, drawn in either direction."""
    edges = munis.where("cd_munty_refnis IS NOT NULL").select(
        F.col("cd_munty_refnis").alias("code"), F.explode(polygon_edges(geometry_polygons(F.col("geometry")))).alias("e"))
    ends = F.struct(F.col("e.x1").alias("x"), F.col("e.y1").alias("y")), F.struct(F.col("e.x2").alias("x"), F.col("e.y2").alias("y"))
    edges = edges.where("e.x1 != e.x2 OR e.y1 != e.y2").select("code", F.least(*ends).alias("a"), F.greatest(*ends).alias("b"))
    sides = edges.groupBy("a", "b").agg(F.collect_set("code").alias("codes")).where(F.size("codes") > 1)
    pairs = sides.select("codes", F.explode("codes").alias("code")).select("code", F.explode("codes").alias("other"))
    return pairs.where("code != other").distinct()


def municipality_price_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Each municipality's median price per living m² beside the mean of its neighbours', and its local Moran index.

    The index is above 0 where a municipality and its neighbours are both dear or
    both cheap, and below 0 where they differ. Only municipalities with residential
    sales count, also as neighbours; they border on each other where their rings
    share an edge.
    """
    df = _points(spark, base, ["ID", "Latitude", "Longitude", "SaleType", "Price", "LivingArea"], ordered=True)
    df = D.dedup_by_key(_residential_ppsm(df)).where(F.col("point").isNotNull())
    placed = within_join(df.select("ID", "point", "ppsm"), _munis(spark, base), keep=["cd_munty_refnis"], how="inner")
    placed = placed.where("cd_munty_refnis IS NOT NULL").select("ID", "cd_munty_refnis", F.col("ppsm").cast("double").alias("ppsm")).distinct()
    ensure_checkpoint_dir(spark)
    prices = placed.groupBy("cd_munty_refnis").agg(F.percentile("ppsm", F.lit(0.5)).alias("price")).checkpoint()
    around = bordering_codes(_munis(spark, base)).join(prices.select(F.col("cd_munty_refnis").alias("other"), F.col("price").alias("near")), "other")
    around = around.groupBy(F.col("code").alias("cd_munty_refnis")).agg(F.count("*").alias("neighbours"), F.avg("near").alias("neighbour_price"))
    mean, spread = prices.agg(F.avg("price"), F.var_pop("price")).first()
    moran = (F.col("price") - F.lit(mean)) * (F.col("neighbour_price") - F.lit(mean)) / F.lit(spread or None).cast("double")
    return prices.join(around, "cd_munty_refnis", "left").select(
        "cd_munty_refnis", "price", F.coalesce("neighbours", F.lit(0)).cast("long").alias("neighbours"), "neighbour_price", moran.alias("moran"))


def geometry_points(spark: SparkSession, base: str) -> DataFrame:
    """ID with the listing location as WKT point text (NULL without a point)."""
    p = point_from_text("Longitude", "Latitude")
    df = read_listings(spark, table_path(base, "listings"), ordered=False)
    wkt = F.when(p.isNotNull(), F.concat(F.lit("POINT ("), p["x"].cast("string"), F.lit(" "), p["y"].cast("string"), F.lit(")")))
    return df.select("ID", wkt.alias("geometry_wkt"))



def reproject_boundaries(spark: SparkSession, base: str, source=None) -> DataFrame:
    """Boundary features with every vertex in WGS 84 longitude/latitude.

    ``source`` names the file's coordinate system (WGS 84 when None, as the
    boundary table declares no other); a ``LambertConic`` is inverted.
    """
    from hearth.operators.projection import reproject_polygons

    m = _munis(spark, base)
    return m.select(
        "cd_munty_refnis", "tx_munty_descr_nl", "tx_munty_descr_fr", "cd_dstr_refnis",
        reproject_polygons(geometry_polygons(F.col("geometry")), source).alias("polygons"),
    )
