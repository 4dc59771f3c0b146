"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The directory contains the Parquet tables listed in :mod:`nearwake.plans.inputs`. A query that wraps
a job runs it end to end, writes to the shared scratch directory and returns the saved output. Most
queries also have a reference SQL implementation under ``sql/``, which the tests compare against.
"""
