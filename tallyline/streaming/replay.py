"""Backfill streams by replaying stored export tables in file order."""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.filesystem import Location
from tallyline.operators.digests import content_digest
from tallyline.operators.firsts import ROW_ORDER_COLUMN
from tallyline.operators.sizes import estimated_bytes, small_task_settings
from tallyline.session import overriding
from tallyline.sinks.publish import complete_publishing, new_version, publishing
from tallyline.sinks.stored_table import write_parquet_partitions
from tallyline.sources.csv_files import InputError
from tallyline.sources.tables import read_table
from tallyline.streaming.plumbing import StreamTarget, read_parquet_stream
from tallyline.workspace import new_folder, materialize_parquet

# Split even small tables into several deliveries, so that an interruption does not lose all progress.
_MIN_DELIVERIES = 3
# A task holds a batch's keys in memory, where they take several times the on-disk size of the rows.
_BYTES_PER_STATE_PARTITION = 32 << 20


class Replay:
    """Replay tables from `data_dir` as streams, storing outputs and checkpoints under `folder`.

    Each table is split into chunks (deliveries) of about `delivery_bytes`, which land one at a time. They are
    smaller if the session has too few shuffle partitions to hold the keys of that many rows. Reusing the
    folder of an earlier replay resumes the streams from their checkpoints and processes any rows
    appended since. Raises `InputError` if rows were updated, deleted or inserted among those already replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str | None,
        *tables: str,
        delivery_bytes: int = 64 << 30,
    ):
        self._spark = spark
        self._folder = Location(spark, folder or new_folder(spark, "replay"))
        self._tables = {table: read_table(spark, data_dir, table) for table in tables}
        self._delivery_bytes = delivery_bytes

    def target(self, name: str) -> StreamTarget:
        """Create a target with state partitions capped by input size, since each adds overhead to every batch."""
        num_tasks = max(map(self._tasks_for, self._tables.values()))
        return StreamTarget(
            self._spark, (self._folder / name).path, max_state_partitions=num_tasks
        )

    def stream(self, table: str) -> DataFrame:
        return read_parquet_stream(
            self._spark, self._landed(table).path, self._tables[table].schema
        )

    def run(self, *stages: Callable[[], StreamingQuery]) -> None:
        """After each delivery, run the stages in order until each has processed its available input.

        Stages run with `small_task_settings` because a task holds the keys of all its input rows in memory.
        """
        for table in self._tables:
            self._cut_new_rows(table)
        deliveries = list(
            zip_longest(*(self._waiting(table).names() for table in self._tables))
        )
        for delivery_names in deliveries or [()]:
            for table, name in zip(self._tables, delivery_names):
                if name:
                    (self._waiting(table) / name).move_to(
                        self._landed(table) / new_version()
                    )
            for start_stage in stages:
                with overriding(self._spark, small_task_settings(self._spark)):
                    start_stage().awaitTermination()

    def _waiting(self, table: str) -> Location:
        return self._folder / f"deliveries/{table}/waiting"

    def _landed(self, table: str) -> Location:
        return self._folder / f"deliveries/{table}/landed"

    def _tasks_for(self, df: DataFrame) -> int:
        tasks_by_size = math.ceil(estimated_bytes(df) / _BYTES_PER_STATE_PARTITION)
        return max(
            tasks_by_size,
            df.rdd.getNumPartitions(),
            self._spark.sparkContext.defaultParallelism,
        )

    def _cut_new_rows(self, table: str) -> None:
        complete_publishing(self._spark, self._waiting(table).path)
        if (new_rows := self._new_rows(table)) is None:
            return
        capacity_bytes = (
            int(self._spark.conf.get("spark.sql.shuffle.partitions"))
            * _BYTES_PER_STATE_PARTITION
        )
        num_deliveries = max(
            _MIN_DELIVERIES,
            math.ceil(
                estimated_bytes(new_rows) / min(self._delivery_bytes, capacity_bytes)
            ),
        )
        delivery_name = F.concat(
            F.lit(f"{new_version()}-"), _delivery_number(new_rows, num_deliveries)
        )
        with publishing(self._spark, self._waiting(table).path) as staging:
            write_parquet_partitions(
                new_rows.withColumn("delivery", delivery_name),
                staging,
                "delivery",
                mode="append",
            )
            if not Location(self._spark, staging).names():
                new_rows.write.parquet(f"{staging}/delivery={new_version()}")

    def _new_rows(self, table: str) -> DataFrame | None:
        source = self._tables[table]
        paths = [
            location.path
            for location in (self._waiting(table), self._landed(table))
            if location.names()
        ]
        if not paths:
            return source
        existing = self._spark.read.schema(source.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        if content_digest(source) == (digest := content_digest(existing)):
            return None
        if ROW_ORDER_COLUMN in source.columns:
            is_new = F.coalesce(
                F.col(ROW_ORDER_COLUMN)
                > existing.select(F.max(ROW_ORDER_COLUMN)).first()[0],
                F.lit(True),
            )
            new_rows = source.filter(is_new)
            is_append_only = content_digest(source.filter(~is_new)) == digest
        else:
            new_rows = source.exceptAll(existing)
            is_append_only = existing.exceptAll(source).isEmpty()
        if not is_append_only:
            raise InputError(
                f"Table {table} has not just grown since it was replayed. Replay it into a new folder."
            )
        return materialize_parquet(new_rows)


def _delivery_number(df: DataFrame, num_deliveries: int) -> Column:
    """Bucket rows into roughly equal deliveries without shuffling them: by file order if available, else by hash."""
    if ROW_ORDER_COLUMN not in df.columns:
        return F.pmod(F.xxhash64(*df.columns), F.lit(num_deliveries))
    quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
    upper_bounds = df.select(
        F.percentile_approx(ROW_ORDER_COLUMN, quantiles, 100 * num_deliveries)
    ).first()[0] or [0]
    return F.size(
        F.filter(F.lit(upper_bounds), lambda bound: bound < F.col(ROW_ORDER_COLUMN))
    )
