"""Predefined queries over a loan book.

Every query is a function ``(spark, data_dir) -> DataFrame`` over the Parquet tables described in ``book``.
Queries that run a job use a new data mart in the shared scratch directory and return the job's stored output.
The ``sql`` directory contains reference SQL for each exact query, which the tests use to verify results.
"""
