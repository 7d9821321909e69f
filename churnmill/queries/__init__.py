"""Entry points for all jobs and reports. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory is never modified. Jobs write their output to a new directory under ``spark.checkpoint.dir``.
"""
