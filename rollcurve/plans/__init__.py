"""Named queries: functions that take a SparkSession and an input table directory and return a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the data read
back from it. ``sql`` provides equivalent plain SQL queries for independent verification.
"""
