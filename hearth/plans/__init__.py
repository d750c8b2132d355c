"""Jobs: each function takes a SparkSession and the folder holding the input
tables (``<base>/<table>.parquet``) and returns the job's result DataFrame."""
