"""hearth: Spark jobs that turn scraped property listings into analysis-ready tables.

The package is organised by role:

* ``hearth.sources``   readers and writers (parquet with row order, CSV, GeoJSON, XLSX)
* ``hearth.functions`` column expressions (parsing, text normalisation, dates, rounding)
* ``hearth.operators`` DataFrame -> DataFrame steps (dedup, fills, spatial join, IQR filter)
* ``hearth.plans``     whole jobs and reports built from the operators
* ``hearth.streaming`` Structured Streaming jobs over the scrape feed
"""

__version__ = "0.1.0"
