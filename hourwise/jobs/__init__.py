"""Runnable jobs: each takes a SparkSession and the folder holding the tables
(one ``<name>.parquet`` per table) and returns the job's result DataFrame."""
