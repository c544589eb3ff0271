"""Batch jobs.

Each job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write
tables also take ``out_dir``, which defaults to a new subdirectory of the shared checkpoint directory.

Each ``x_sql`` module is a DuckDB SQL reference implementation of module ``x``, used by the tests.
"""
