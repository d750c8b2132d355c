"""File jobs: CSV snapshot export and the WKT location export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.plans.placement import geometry_points
from hearth.runtime import job_dir
from hearth.schema import LISTING_COLUMNS
from hearth.sources.csv import read_csv_typed, write_csv
from hearth.sources.tables import read_listings, table_path


def csv_sink(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the listings as a CSV folder (replacing earlier output) and read it back typed.

    Every text comes back as written, also ``NaN``, ``None`` and the empty text.
    """
    target = path or job_dir(spark, "csv_sink")
    write_csv(read_listings(spark, table_path(base, "listings"), ordered=False).select(*LISTING_COLUMNS), target)
    return read_csv_typed(spark, target, missing=()).select(*LISTING_COLUMNS)


def geometry_export(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write ID and WKT location as CSV with a header; return the rows read back."""
    target = path or job_dir(spark, "geometry_export")
    write_csv(geometry_points(spark, base), target)
    return read_csv_typed(spark, target, types=[("ID", "bigint"), ("geometry_wkt", "string")]).select("ID", "geometry_wkt")
