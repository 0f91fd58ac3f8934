"""Operators for preparing text corpora: classification, deduplication, search and tokenisation.

Each module is one operator: a function on DataFrames plus a thin ``*_job(spark, tables_dir)``
that applies it to a folder of Parquet tables. Nothing outside this package imports it.
"""
