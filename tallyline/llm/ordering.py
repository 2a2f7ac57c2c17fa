"""Rank rows in a deterministic seeded order, without sampling or sorting a whole source in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.columns import row_hash, unique_column_name

_BUCKETS_PER_TASK = 8


def get_bucket_bits(df: DataFrame) -> int:
    """Return log2 of the number of buckets per group. This affects partitioning only, not results."""
    return (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _BUCKETS_PER_TASK
        - 1
    ).bit_length()


def with_group_rank(
    df: DataFrame,
    group_key: Column,
    bucket: Column,
    order_by: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add a struct column `output_col` with the row's zero-based `rank` in its group and the group's `size`.

    `bucket` must split a group into a bounded number of contiguous ranges of `order_by`. Each is sorted
    independently and offset by the row count of the preceding buckets. Null keys form their own group.
    """
    partition_col = unique_column_name(df, f"{output_col}_cell")
    bucketed = df.withColumn(
        partition_col, F.struct(group_key.alias("group"), bucket.alias("piece"))
    )
    group_window = Window.partitionBy(F.col(partition_col)["group"])
    offset = F.sum("count").over(
        group_window.orderBy(F.col(partition_col)["piece"])
    ) - F.col("count")
    offset_struct = F.struct(
        offset.alias("rank"), F.sum("count").over(group_window).alias("size")
    )
    bucket_offsets = (
        bucketed.groupBy(partition_col)
        .count()
        .select(partition_col, offset_struct.alias(output_col))
    )

    rank = (
        F.col(output_col)["rank"]
        + F.row_number().over(Window.partitionBy(partition_col).orderBy(*order_by))
        - 1
    )
    rank_struct = F.struct(rank.alias("rank"), F.col(output_col)["size"].alias("size"))
    return (
        bucketed.join(bucket_offsets, partition_col)
        .withColumn(output_col, rank_struct)
        .drop(partition_col)
    )


def with_shuffled_rank(
    df: DataFrame, source: str, key: str, seed: int, output_col: str
) -> DataFrame:
    """Rank each source's rows by a seeded hash of `key` using `with_group_rank`. Ties are broken by row hash."""
    key_hash = F.xxhash64(F.lit(seed).cast("bigint"), key)
    return with_group_rank(
        df,
        F.col(source),
        F.shiftright(key_hash, 64 - get_bucket_bits(df)),
        [key_hash, row_hash(df)],
        output_col,
    )
