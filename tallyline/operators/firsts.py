"""Top-N and deduplication operators. Tables are unordered, so by default "first" means the lowest `ingest_seq`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.sieve import split_duplicate_candidates
from tallyline.operators.sizes import has_large_source
from tallyline.workspace import materialize_parquet

ROW_ORDER_COLUMN = "ingest_seq"


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    number: str = "rank_no",
) -> DataFrame:
    """Return the top `limit` rows per key, numbered from 1.

    Spark applies the limit within each task before the shuffle, so a hot key shuffles at most `limit`
    rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(number, row_number).filter(F.col(number) <= limit)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], number: str
) -> DataFrame:
    """Number rows from 1 in a single task. For tables of unbounded size, use `with_running_aggregates`."""
    return df.withColumn(
        number, F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    )


def top(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, number: str = "rank_no"
) -> DataFrame:
    """Return the top `limit` rows overall, numbered from 1, without a full sort."""
    return with_global_row_number(df.orderBy(*order_by).limit(limit), order_by, number)


def deduplicate_keep_first(
    df: DataFrame, key: str, *, shared: bool = False
) -> DataFrame:
    """Deduplicate by `key`, keeping the entire first row. Null keys are treated as equal.

    For large tables, only duplicate candidates are sorted and shuffled, eagerly and only once.

    Spark reuses a shuffle within a plan only if all its consumers need the same columns. `shared` ensures
    this by appending the remaining columns to the sort order, where they never affect the result.
    """
    order_by = [
        ROW_ORDER_COLUMN,
        *(df.drop(ROW_ORDER_COLUMN, key).columns if shared else ()),
    ]

    def keep_first(input_df: DataFrame) -> DataFrame:
        return top_per_key(input_df, [key], order_by, 1, number="_place").drop("_place")

    if not has_large_source(df):
        return keep_first(df)
    unique_rows, duplicate_candidates = split_duplicate_candidates(df, key)
    return unique_rows.union(materialize_parquet(keep_first(duplicate_candidates)))


def first_per_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Build a lookup table from the first row of each non-null key, preserving null values."""
    first_values = [F.min_by(name, ROW_ORDER_COLUMN).alias(name) for name in columns]
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*first_values)


def first_non_null(column: str) -> str:
    """Return a SQL aggregate expression for the group's first non-null value of `column`."""
    return f"min_by({column}, IF({column} IS NULL, NULL, {ROW_ORDER_COLUMN}))"
