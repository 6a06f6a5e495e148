"""Batch jobs.

Each job takes a SparkSession and an input directory, and returns a DataFrame. Jobs that also write tables accept an
``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.

A job module's companion ``*_sql`` module holds equivalent DuckDB queries, which the tests use as a reference.
"""
