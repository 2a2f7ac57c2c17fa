"""Batch jobs, organized by business domain.

Each module has two kinds of function. Jobs take a SparkSession and the raw data directory, and return
amounts as doubles. Transformations take and return DataFrames, and keep money as exact decimals. Their
parameters are named after the `Shop` layer they expect, such as `raw_lines`, `lines`, `ledger` or `orders`.
"""
