"""The listing preparation: enrich, clean, remove outliers.

``enrich`` places every listing in the municipality whose boundary strictly
contains it and attaches the density row; ``clean`` deduplicates, filters and
normalises; ``model`` removes price-per-m² outliers per municipality and
subtype. ``clean_listings`` and the model table deduplicate first and place only
the rows that are left. ``prepare_files`` and ``prepare_listings`` run it all on an
imported snapshot and store the enriched, cleaned and model tables.

Row order captured at the scan (``_row_order``) travels through the joins,
because "keep the first row" means the first in file order.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.columns import crs_point, point_from_text
from hearth.operators import cleaning as C
from hearth.operators import dedup as D
from hearth.operators.geo import first_within_join, within_join
from hearth.operators.lookup import fill_sentinel, lookup_join
from hearth.operators.projection import boundaries_to_wgs84
from hearth.operators.quantiles import iqr_filter
from hearth.plans.snapshots import import_snapshot, new_version, read_snapshot, refresh_snapshot
from hearth.runtime import ensure_checkpoint_dir, job_dir, stored
from hearth.schema import LISTING_COLUMNS, MUNICIPALITY_COLUMNS, ORDER_COL, TEXT_COLUMNS
from hearth.sources.csv import read_csv_typed, write_csv
from hearth.sources.geojson import read_geojson
from hearth.sources.tables import read_listings, read_municipalities, read_pop_density, require_columns, table_path
from hearth.sources.workbook import read_workbooks

ENRICHED_EXTRA = ["point", "cd_munty_refnis", "tx_munty_descr_nl", "tx_munty_descr_fr", "cd_dstr_refnis",
                  "Refnis", "Municipality", "Population", "AreaKm2", "PopDensity"]


def enrich(listings: DataFrame, municipalities: DataFrame, density: DataFrame) -> DataFrame:
    """Listings with point, containing municipality (code -1 when none) and density row.

    One row per (listing, containing feature); a listing in no feature keeps
    one row. All listing columns, including ``_row_order`` when present, pass
    through unchanged.
    """
    pts = listings.withColumn("point", crs_point(point_from_text("Longitude", "Latitude")))
    keep = [c for c in MUNICIPALITY_COLUMNS if c in municipalities.columns]
    ordered = ORDER_COL in listings.columns
    if ordered:  # a listing's rows follow the boundary file, then the density sheet
        municipalities, density = _in_file_order(municipalities, "_feature"), _in_file_order(density, "_sheet_row")
        keep = [*keep, "_feature"]
    municipalities, density = public(municipalities), public(density)
    placed = within_join(pts, municipalities, point="point", keep=keep)
    placed = placed.withColumn("cd_munty_refnis", fill_sentinel(F.col("cd_munty_refnis"))).drop("_matched")
    out = lookup_join(placed, density, "cd_munty_refnis", "Refnis")
    if not ordered:
        return out
    return out.withColumn(ORDER_COL, F.struct(F.col(ORDER_COL).alias("listing"), "_feature", "_sheet_row")).drop("_feature", "_sheet_row")


def _in_file_order(df: DataFrame, name: str) -> DataFrame:
    """``df`` with ``name`` in the order of its file, or of its rows when it was not read from one."""
    return df.withColumnRenamed(ORDER_COL, name) if ORDER_COL in df.columns else df.withColumn(name, F.monotonically_increasing_id())


def place(listings: DataFrame, municipalities: DataFrame, density: DataFrame) -> DataFrame:
    """Like ``enrich``, but each listing stays one row: the first feature that contains it and that code's first density row."""
    pts = listings.withColumn("point", crs_point(point_from_text("Longitude", "Latitude")))
    keep = [c for c in MUNICIPALITY_COLUMNS if c in municipalities.columns]
    placed = first_within_join(pts, _in_file_order(municipalities, "_feature"), order="_feature", keep=keep)
    placed = placed.withColumn("cd_munty_refnis", fill_sentinel(F.col("cd_munty_refnis")))
    sheet = D.first_per_key(_in_file_order(density, "_sheet_row"), ["Refnis"], "_sheet_row").drop("_sheet_row")
    return lookup_join(placed, sheet, "cd_munty_refnis", "Refnis")


def with_wkt(df: DataFrame, point: str = "point", name: str = "geometry") -> DataFrame:
    """Replace the point struct by WKT text 'POINT (x y)' (NULL without a point)."""
    p = F.col(point)
    wkt = F.when(p.isNotNull(), F.concat(F.lit("POINT ("), p["x"].cast("string"), F.lit(" "), p["y"].cast("string"), F.lit(")")))
    out = df.withColumn(name, wkt)
    return out.drop(point) if name != point else out


def unique_sales(listings: DataFrame) -> DataFrame:
    """The listings worth cleaning, in this order: rows with price and living area;
    the first row per ID; of relistings (rows equal in every column but ID) the
    first; of those, residential sales not priced by bidding."""
    # Relistings agree in the sale's columns too, so filtering first leaves the same rows and fewer to compare.
    return D.dedup_by_content(C.filter_residential(D.dedup_by_key(C.drop_missing(listings))))


def tidy(df: DataFrame, strict: bool = True, trim: bool = False, as_of_year: int | None = None) -> DataFrame:
    """Normalise placed sales, in this order: zero-fill flags, outdoor areas and
    counters; drop unused columns; title-case place and category text (optionally
    trim it); replace U+FFFD by 'e' in all text; cast measures to double and
    ids/counts/flags to bigint; blank far-future construction years; cut the
    energy score before '_'; parse the dates; clamp negative energy use to 0; add
    total area, both price-per-m² ratios and the condition and kitchen codes.
    ``strict`` makes unparsable values and zero areas fail."""
    df = C.fill_zero(df)
    df = C.drop_columns(df)
    df = C.title_case_columns(df, TEXT_COLUMNS)
    if trim:
        df = C.trim_columns(df, TEXT_COLUMNS)
    df = C.repair_text_columns(df)
    df = C.normalize_missing(df)
    df = C.cast_double(df, strict=strict)
    df = C.cast_rounded_long(df, strict=strict)
    df = C.null_future_year(df, "ConstructionYear", as_of_year)
    df = C.epc_prefix(df)
    df = C.parse_dates(df, strict=strict)
    df = C.clamp_negative(df)
    df = C.add_total_area(df)
    df = C.add_price_per_living_sqm(df, strict)
    df = C.add_price_per_total_sqm(df, strict)
    return C.encode_categories(df)


def clean(enriched: DataFrame, strict: bool = True, trim: bool = False, as_of_year: int | None = None) -> DataFrame:
    """Clean listings that are already enriched: ``unique_sales``, then ``tidy``."""
    return tidy(unique_sales(enriched), strict, trim, as_of_year)


def cleaned_sales(listings: DataFrame, municipalities: DataFrame, density: DataFrame, strict: bool = True,
                  as_of_year: int | None = None) -> DataFrame:
    """The same rows as ``clean(enrich(...))``, but only the sales left after both deduplications are placed.

    Placement depends on a listing's own columns alone, so rows are equal after it
    exactly when they were before.
    """
    return tidy(place(unique_sales(listings), municipalities, density), strict, as_of_year=as_of_year)


def model(cleaned: DataFrame, keys=("Refnis", "PropertySubType"), value: str = "PricePerLivingSquareMeter",
          materialize: bool = True) -> DataFrame:
    """Drop price-per-m² outliers by the IQR rule within each group of ``keys``.

    Rows with a missing key (no municipality, no density row, no subtype) or a
    missing ratio are dropped, as the grouping leaves them out. ``materialize`` keeps
    the cleaned rows, which are read twice; a stored table needs no second copy.
    """
    out = iqr_filter(cleaned, value, list(keys), materialize=materialize)
    return out.select(*cleaned.columns)


class Prepared(NamedTuple):
    raw: DataFrame
    enriched: DataFrame
    cleaned: DataFrame
    model: DataFrame


def store_tables(raw: DataFrame, municipalities: DataFrame, density: DataFrame, output_dir: str, strict: bool = True,
                 as_of_year: int | None = None) -> Prepared:
    """Write the enriched, cleaned and model tables of ``raw`` and return all four, read back.

    They go to a new folder ``tables/<time>-<id>`` under ``output_dir``, as parquet, the
    enriched one as CSV with WKT points too. Each table is computed once; the
    model table starts from the stored cleaned one.
    """
    spark, target = raw.sparkSession, f"{output_dir}/tables/{new_version()}"

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{target}/{name}")
        return spark.read.parquet(f"{target}/{name}")

    enriched = stored("enriched", public(enrich(raw, municipalities, density)))
    write_csv(with_wkt(enriched, "point", "geometry"), f"{target}/enriched_csv")
    cleaned = stored("cleaned", public(cleaned_sales(raw, municipalities, density, strict, as_of_year)))
    return Prepared(public(raw), enriched, cleaned, stored("model", model(cleaned, materialize=False)))


def public(df: DataFrame) -> DataFrame:
    """Drop the hidden row-order column before handing a table out."""
    return df.drop(ORDER_COL)


# Jobs over the input folder -------------------------------------------------

def _inputs(spark: SparkSession, base: str):
    return (
        read_listings(spark, table_path(base, "listings")),
        read_municipalities(spark, table_path(base, "municipalities"), ordered=True),
        read_pop_density(spark, table_path(base, "pop_density"), ordered=True),
    )


def enrich_listings(spark: SparkSession, base: str, export_dir: str | None = None) -> DataFrame:
    """Enriched listings. The table is also written as CSV with the point as
    WKT text, to ``export_dir`` or a fresh folder in the shared work folder."""
    listings, munis, density = _inputs(spark, base)
    out = public(enrich(listings, munis, density)).select(*LISTING_COLUMNS, *ENRICHED_EXTRA)
    ensure_checkpoint_dir(spark)
    out = out.checkpoint()  # feeds the export and the result
    write_csv(with_wkt(out, "point", "geometry"), export_dir or job_dir(spark, "enriched_csv"))
    return out


def clean_listings(spark: SparkSession, base: str, strict: bool = False, as_of_year: int | None = None) -> DataFrame:
    """Cleaned listings (NULL instead of failure on bad values unless ``strict``)."""
    listings, munis, density = _inputs(spark, base)
    return public(cleaned_sales(listings, munis, density, strict, as_of_year))


def model_listings(spark: SparkSession, base: str, strict: bool = False, as_of_year: int | None = None) -> DataFrame:
    """Cleaned listings without price-per-m² outliers per municipality and subtype."""
    listings, munis, density = _inputs(spark, base)
    return public(model(cleaned_sales(listings, munis, density, strict, as_of_year)))


def prepare_listings(spark: SparkSession, base: str, output_dir: str | None = None, refresh: bool = True, strict: bool = False) -> Prepared:
    """The whole preparation from the input folder: import the listings snapshot, then ``store_tables``.

    Everything goes to ``output_dir``, by default a fresh folder in the shared work
    folder. Without ``refresh`` the snapshot stored there earlier is used.
    """
    target = output_dir or job_dir(spark, "prepared")
    raw = import_snapshot(spark, table_path(base, "listings"), f"{target}/snapshot", refresh)
    _, munis, density = _inputs(spark, base)
    return store_tables(raw, munis, density, target, strict)


def prepare_listings_model(spark: SparkSession, base: str) -> DataFrame:
    """The modelling table of the full preparation (its last output)."""
    return prepare_listings(spark, base).model


def prepare_files(spark: SparkSession, listings_csv: str, boundaries_geojson: str, density_workbooks: str, output_dir: str,
                  refresh: bool = True, boundary_crs=None, strict: bool = False, as_of_year: int | None = None) -> Prepared:
    """The whole preparation from a listings CSV, a GeoJSON boundary file and density workbooks.

    With ``refresh`` the CSV becomes the new listings snapshot under ``output_dir``;
    without, the stored snapshot is used and the CSV is not read. ``boundary_crs`` is the
    boundary file's coordinate system if it isn't WGS 84 (see ``operators.projection``).
    """
    snapshot = f"{output_dir}/snapshot"
    if refresh:
        refresh_snapshot(read_csv_typed(spark, listings_csv), snapshot)
    munis = boundaries_to_wgs84(read_geojson(spark, boundaries_geojson, MUNICIPALITY_COLUMNS), boundary_crs)
    munis = munis.select(*MUNICIPALITY_COLUMNS, "geometry", ORDER_COL)
    density = read_workbooks(spark, density_workbooks, ordered=True)
    require_columns(density, ["Refnis"], "density workbooks")
    return store_tables(read_snapshot(spark, snapshot), munis, density, output_dir, strict, as_of_year)


# Residential price screening ------------------------------------------------

def _screened(spark: SparkSession, base: str) -> DataFrame:
    """Placed residential sales with a density row, subtype and price per m²."""
    listings, munis, density = _inputs(spark, base)
    pts = listings.select("ID", "Latitude", "Longitude", "Price", "LivingArea", "SaleType", "BidStylePricing",
                          "PropertySubType")
    pts = C.filter_residential(C.drop_missing(pts))
    pts = pts.withColumn("PricePerLivingSquareMeter", C.ratio_long(F.col("Price"), F.col("LivingArea"), False, "ppsm"))
    pts = pts.where(F.col("PricePerLivingSquareMeter").isNotNull() & F.col("PropertySubType").isNotNull())
    pts = pts.withColumn("point", point_from_text("Longitude", "Latitude")).where(F.col("point").isNotNull())
    placed = within_join(pts, public(munis), keep=["cd_munty_refnis"], how="inner")
    placed = placed.withColumn("cd_munty_refnis", fill_sentinel(F.col("cd_munty_refnis")))
    return lookup_join(placed, density.select("Refnis"), "cd_munty_refnis", "Refnis").where(F.col("Refnis").isNotNull())


def normal_price_listings(spark: SparkSession, base: str) -> DataFrame:
    """Residential sales whose price per m² is within their municipality and
    subtype group's IQR fences (no deduplication; repeats count)."""
    rows = _screened(spark, base).select("ID", "Refnis", "PropertySubType", "PricePerLivingSquareMeter")
    kept = iqr_filter(rows, "PricePerLivingSquareMeter", ["Refnis", "PropertySubType"], materialize=True)
    return kept.select("ID", "Refnis", "PropertySubType", "PricePerLivingSquareMeter")


def outlier_report(spark: SparkSession, base: str) -> DataFrame:
    """Residential sales outside their group's IQR fences, with the fences."""
    from hearth.operators.quantiles import iqr_outliers

    rows = _screened(spark, base).select("ID", "Refnis", "PropertySubType", "PricePerLivingSquareMeter")
    out = iqr_outliers(rows, "PricePerLivingSquareMeter", ["Refnis", "PropertySubType"], materialize=True)
    return out.select("ID", "Refnis", "PropertySubType", "PricePerLivingSquareMeter", "lower", "upper")


# Incremental refresh -----------------------------------------------------------

def refresh_model(old_cleaned: DataFrame, old_model: DataFrame, new_cleaned: DataFrame, updated_ids: DataFrame,
                  keys=("Refnis", "PropertySubType")) -> DataFrame:
    """Refresh the model table, recomputing fences only for touched groups.

    A group is touched when an updated ID has a cleaned row in it before or
    after the update. Rows of untouched groups are taken from ``old_model``
    as they are; touched groups are filtered again from ``new_cleaned``.
    """
    keys = list(keys)
    ids = updated_ids.select("ID").distinct()
    touched = (
        new_cleaned.join(ids, "ID", "left_semi").select(*keys)
        .unionByName(old_cleaned.join(ids, "ID", "left_semi").select(*keys))
        .where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull())
        .distinct()
    )
    recomputed = model(new_cleaned.join(touched, keys, "left_semi"), keys)
    kept = old_model.join(touched, keys, "left_anti").select(*old_model.columns)
    return kept.unionByName(recomputed.select(*old_model.columns))


def incremental_model_refresh(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Model table after applying the later scrape, recomputing only touched
    municipality and subtype groups."""
    from hearth.plans.snapshots import upsert
    from hearth.sources.tables import read_updates

    listings, munis, density = _inputs(spark, base)
    updates = read_updates(spark, table_path(base, "listing_updates"))
    # Both cleaned tables are read several times.
    old_cleaned = stored(public(cleaned_sales(listings, munis, density, strict)), "model_refresh")
    old_model = model(old_cleaned, materialize=False)
    merged = upsert(listings, updates).drop("ScrapedAt")
    new_cleaned = stored(public(cleaned_sales(merged, munis, density, strict)), "model_refresh")
    return refresh_model(old_cleaned, old_model, new_cleaned, updates)
