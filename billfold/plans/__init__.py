"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write tables also take an `output` directory. It defaults to a temporary directory
under `spark.checkpoint.dir`, which lasts until the application ends.
"""
