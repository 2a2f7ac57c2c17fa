"""Helpers for generating collision-free column names and hashing rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not already exist in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def row_hash(df: DataFrame) -> Column:
    """Return a hash of all columns, for use as a sort tiebreaker that is deterministic across task retries."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        column = F.col(f"`{name.replace('`', '``')}`")
        hash_inputs += [
            column.isNull(),
            column.cast("string") if "map<" in dtype or "variant" in dtype else column,
        ]
    return F.xxhash64(*hash_inputs)
