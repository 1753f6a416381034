"""Batch jobs, grouped by subject.

Each job is a function that transforms parsed DataFrames into a result. A companion entry point,
named after the result, takes ``(spark, data_dir)`` and runs the job on the tables in that directory.
"""
