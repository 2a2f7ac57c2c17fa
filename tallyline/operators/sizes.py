"""Table size estimation for choosing join and write strategies."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyline.session import overriding

# A plan may hold several broadcast tables at once, and building one takes about twice its size.
_MAX_HEAP_FRACTION = 1 / 8
_MAX_BROADCAST_BYTES = 512 << 20
_ENTRY_BYTES = 56

# In a hash table, keys take up to ten times the size of their stored or shuffled source rows.
_SMALL_TASK_BYTES = 16 << 20
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_RESIZE_LOCK = threading.RLock()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, in bytes."""
    return _plan_size_bytes(df._jdf.queryExecution().optimizedPlan())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size is within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(df) <= _get_broadcast_threshold(df)


def fits_memory(df: DataFrame) -> bool:
    """Return whether broadcasting is enabled and `df` fits in a small fraction of the driver and executor heaps.

    The size is measured in one scan. All columns must be strings or fixed-width types.
    """
    if _get_broadcast_threshold(df) < 0:
        return False
    string_sizes = (
        f"coalesce(octet_length({name}) + 4L, 0L)"
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    row_size_sql = " + ".join([f"{_ENTRY_BYTES + 8 * len(df.columns)}L", *string_sizes])
    required_bytes = df.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()[0]
    return required_bytes <= min(
        _min_heap_bytes(df.sparkSession) * _MAX_HEAP_FRACTION, _MAX_BROADCAST_BYTES
    )


def has_large_source(rows: DataFrame) -> bool:
    """Return whether any source of `rows` exceeds the broadcast threshold; false if broadcasting is disabled.

    Above that size, it is worth running extra jobs on a few columns to avoid shuffling full rows.
    """
    return (
        0
        <= _get_broadcast_threshold(rows)
        < max(map(_plan_size_bytes, _get_plan_leaves(rows)))
    )


def small_task_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that cap input size per task, for grouping by nearly unique keys."""
    return {
        name: str(min(_parse_size(spark.conf.get(name), "b"), _SMALL_TASK_BYTES))
        for name in _TASK_SIZE_SETTINGS
    }


@contextmanager
def small_tasks_for(rows: DataFrame) -> Iterator[None]:
    """Temporarily apply `small_task_settings` and scale shuffle partitions up to the source file size of `rows`."""
    spark = rows.sparkSession
    partitions_key = "spark.sql.shuffle.partitions"
    # Count only file sources. Others, such as checkpoints, have size estimates that can be arbitrarily high.
    min_partitions = (
        sum(
            _plan_size_bytes(source)
            for source in _get_plan_leaves(rows)
            if _is_file_source(source)
        )
        // _SMALL_TASK_BYTES
    )
    # File splits are planned by the session that opened the files, so override its config under a lock.
    with _RESIZE_LOCK:
        with overriding(
            spark,
            {
                **small_task_settings(spark),
                partitions_key: str(
                    max(int(spark.conf.get(partitions_key)), min_partitions)
                ),
            },
        ):
            yield


def _get_plan_leaves(rows: DataFrame) -> list:
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _is_file_source(source) -> bool:
    return (
        source.nodeName() == "LogicalRelation"
        and source.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )


def _min_heap_bytes(spark: SparkSession) -> int:
    is_local_mode = spark.sparkContext.master.partition("[")[0] == "local"
    settings = (
        ["spark.driver.memory"]
        if is_local_mode
        else ["spark.driver.memory", "spark.executor.memory"]
    )
    return min(_parse_size(spark.conf.get(name, "1g"), "m") for name in settings)


def _parse_size(value: str, default_unit: str) -> int:
    size = value.strip().lower()
    return int(size.rstrip("bkmgtp")) << 10 * "bkmgtp".index(
        size.lstrip("0123456789")[:1] or default_unit
    )


def _plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df._jdf.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
