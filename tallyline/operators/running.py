"""Ordered window functions for groups, or whole tables, that are too large for one task.

Rows are range-partitioned, so a skewed group spans as many partitions as it needs. Each partition
evaluates the window locally. Only its last group can continue into the next partition, so one row
per partition holds all the carryover state.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.money import zero_if_null
from tallyline.workspace import checkpoint_df


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[Column | str],
    *,
    partition_by: Sequence[str] = (),
    number: str = "row_no",
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based row number, running aggregates and lagged values within each group.

    `sums` and `maxima` are cumulative and include the current row; `previous` lags by one row.
    Each maps an output column name to its source column. `order_by` must have no ties within
    a group. Null keys form their own group.
    """
    sums, maxima, previous = sums or {}, maxima or {}, previous or {}
    local_window = Window.partitionBy("_slice", *partition_by).orderBy(*order_by)
    cumulative_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partitioned = df.repartitionByRange(*partition_by, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    # Range bounds are sampled, so checkpoint to ensure both consumers below see the same partitions.
    local_results = checkpoint_df(
        partitioned.select(
            "*",
            F.row_number().over(local_window).cast("bigint").alias(number),
            *(
                zero_if_null(F.sum(source).over(cumulative_window)).alias(name)
                for name, source in sums.items()
            ),
            *(
                F.max(source).over(cumulative_window).alias(name)
                for name, source in maxima.items()
            ),
            *(
                F.lag(source).over(local_window).alias(name)
                for name, source in previous.items()
            ),
        )
    )

    additive_columns = [number, *sums]
    carryover = _compute_partition_carryover(
        local_results, partition_by, additive_columns, list(maxima), previous
    )
    join_conditions = [F.col("_slice") == F.col("_next_slice")]
    join_conditions += [
        F.col(key).eqNullSafe(F.col(f"_carry.{key}")) for key in partition_by
    ]
    adjusted_columns = {
        **{
            name: F.expr(f"{name} + coalesce(_carry.{name}, 0)")
            for name in additive_columns
        },
        **{name: F.expr(f"greatest({name}, _carry.{name})") for name in maxima},
        **{
            name: F.expr(f"IF({number} = 1, _carry.{name}, {name})")
            for name in previous
        },
    }
    joined = local_results.join(F.broadcast(carryover), join_conditions, "left")
    return joined.withColumns(adjusted_columns).drop("_slice", "_next_slice", "_carry")


def _compute_partition_carryover(
    local_results: DataFrame,
    keys: Sequence[str],
    additive_columns: list[str],
    maxima: list[str],
    previous: Mapping[str, str],
) -> DataFrame:
    """Return one row per partition with its last group's running state, including earlier partitions of that group."""
    lag_sources = [F.col(source).alias(name) for name, source in previous.items()]
    last_row = F.max(F.struct(*keys, *additive_columns, *maxima, *lag_sources))
    partition_ends = (
        local_results.groupBy("_slice")
        .agg(last_row.alias("_last"))
        .select("_slice", "_last.*")
        .coalesce(1)
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_slice")
    carryover = F.struct(
        *keys,
        *previous,
        *(F.sum(name).over(cumulative_window).alias(name) for name in additive_columns),
        *(F.max(name).over(cumulative_window).alias(name) for name in maxima),
    )
    return partition_ends.select(
        F.lead("_slice").over(Window.orderBy("_slice")).alias("_next_slice"),
        carryover.alias("_carry"),
    )
