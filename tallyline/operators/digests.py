"""Content digests that are independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_hash(columns: Sequence[str]) -> Column:
    """Hash a row's values. Spark's hash skips nulls, so each column's null flag is hashed too."""
    return F.xxhash64(
        *(part for name in columns for part in (F.isnull(name), F.col(name)))
    )


def aggregate_digest(hashes: Column) -> Column:
    """Aggregate row hashes into a short digest that changes if a row is added, duplicated, removed or modified."""
    checksum = F.pmod(F.sum(hashes.cast("decimal(20,0)")), 2**62).cast("bigint")
    return F.concat_ws("-", F.count("*"), F.hex(checksum))


def content_digest(df: DataFrame) -> str:
    """Compute the `aggregate_digest` of an entire DataFrame."""
    return df.select(aggregate_digest(content_hash(df.columns))).first()[0]
