"""Jobs a user runs.  Each takes a SparkSession and the folder holding the
input tables as ``<folder>/<table>.parquet``, and returns a DataFrame."""
