"""Readers and writers: parquet tables with row order, CSV, GeoJSON and XLSX."""
