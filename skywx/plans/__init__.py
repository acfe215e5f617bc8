"""Batch jobs, grouped by domain.

Each job is a function that takes DataFrames, paired with a ``(spark, data_dir)`` entry point
that runs it on the tables in a data directory and returns the result.
"""
