"""Batch jobs.

Each job takes a SparkSession and a directory of input tables, and returns its result. Jobs that
write tables also take an output directory, defaulting to a new one under ``spark.checkpoint.dir``.
Each ``*_sql`` module defines its sibling module's expected results in DuckDB SQL, for the tests.
"""
