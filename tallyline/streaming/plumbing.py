"""Streaming file sources and exactly-once micro-batch sinks."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyline.filesystem import Location
from tallyline.operators.firsts import top_per_key
from tallyline.session import STATE_SETTINGS, overriding
from tallyline.sinks.publish import append_once
from tallyline.sinks.stored_table import StoredTable, read_stored
from tallyline.workspace import delete_materialized, materialize_parquet

PART = "part"

_BASE, _CHANGES = "base", "changes"
_ENTRY = "_entry"
_AQE_SETTING = "spark.sql.adaptive.enabled"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_START_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from `path`, oldest first, in batches of about `batch_bytes`."""
    # With the default maxFileAge, Spark skips files that are a week older than the newest it has seen.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
    ).parquet(path)


@dataclass(frozen=True)
class StreamTarget:
    """The output table, checkpoint location and trigger settings of a streaming query.

    `every` is a trigger interval such as "5 minutes". If omitted, the query processes available data and
    stops, which suits scheduled jobs. Restarting with the same `folder` resumes from the checkpoint.
    State uses the session's shuffle partition count, capped at `max_state_partitions`.
    It is stored off-heap in RocksDB unless the session configures another state store.
    Downstream streams read about `batch_bytes` of the table per micro-batch.
    """

    spark: SparkSession
    folder: str
    every: str | None = None
    max_state_partitions: int | None = None
    batch_bytes: int | None = None

    @property
    def table(self) -> str:
        return f"{self.folder}/table"

    def start(
        self, stream: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its ID to `write_batch`.

        `write_batch` must be a no-op for IDs it has already written. A batch is readable only until it returns.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # State is committed only when the batch is read, so fully materialize it once up front.
            materialized = materialize_parquet(batch_df)
            # Spark disables AQE for stateful streams. Restore the session's setting, since the rest is batch work.
            with overriding(
                batch_df.sparkSession, {_AQE_SETTING: self.spark.conf.get(_AQE_SETTING)}
            ):
                write_batch(materialized, batch_id)
            delete_materialized(materialized)

        writer = stream.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        # A query reads these settings from its session when it first starts; there are no per-query options.
        with _START_LOCK:
            num_partitions = min(
                int(self.spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
                self.max_state_partitions or math.inf,
            )
            state_settings = {
                name: self.spark.conf.get(name, default)
                for name, default in STATE_SETTINGS.items()
            }
            with overriding(
                self.spark,
                {**state_settings, _SHUFFLE_PARTITIONS_SETTING: str(num_partitions)},
            ):
                return writer.foreachBatch(process_batch).start()

    def append(self, df: DataFrame, batch_id: int) -> None:
        append_once(df, self.table, batch_id)

    def appended(self) -> DataFrame:
        """Read all rows written by `append`."""
        return self.spark.read.option("recursiveFileLookup", True).parquet(self.table)

    def follow(self, schema: StructType | None = None) -> DataFrame:
        """Read the rows written by `append` as a stream. `schema` is required if nothing has been written yet."""
        Location(self.spark, self.table).make_folder()
        return read_parquet_stream(
            self.spark, self.table, schema or self.appended().schema, self.batch_bytes
        )

    def keep_current(
        self, totals: DataFrame, keys: Sequence[str], partition_expr: Column
    ) -> StreamingQuery:
        """Upsert the updated rows of a streaming aggregate in each micro-batch.

        `partition_expr` must be derived from the keys and determines each row's table partition.
        """
        table = StoredTable(self.spark, self.table, PART)

        def upsert(updates: DataFrame, batch_id: int) -> None:
            table.merge(f"batch-{batch_id}", updates, updates, keys)

        return self.start(totals.withColumn(PART, partition_expr), upsert)

    def keep_listed(
        self, entries: DataFrame, keys: Sequence[str], removed: str
    ) -> StreamingQuery:
        """Like `keep_current`, but use merge-on-read for scattered updates; `removed` names the tombstone column.

        Changes are appended to a changelog and compacted into the base once they exceed its size. This keeps
        the total rewrite cost close to the cost of writing the changes, regardless of table size.
        """
        table = StoredTable(self.spark, self.table, PART)

        def write_changes(updates: DataFrame, batch_id: int) -> None:
            metadata = F.expr(
                f"struct(struct({', '.join(keys)}) AS key, {batch_id}L AS batch, {removed} AS is_removed)"
            )
            table.write(
                f"batch-{batch_id}",
                updates.withColumns({_ENTRY: metadata, PART: F.lit(_CHANGES)}).drop(
                    removed
                ),
            )
            if table.bytes_in(_CHANGES) > table.bytes_in(_BASE):
                compacted = _get_latest_entries(table.read()).withColumn(
                    PART, F.lit(_BASE)
                )
                table.write(f"fold-{batch_id}", compacted, replacing=[_BASE, _CHANGES])

        return self.start(entries, write_changes)

    def current(self) -> DataFrame:
        """Read the current snapshot of a table maintained by `keep_current` or `keep_listed`."""
        df = read_stored(self.spark, self.table)
        return (_get_latest_entries(df) if _ENTRY in df.columns else df).drop(
            PART, _ENTRY
        )


def _get_latest_entries(changelog: DataFrame) -> DataFrame:
    latest = top_per_key(changelog, [f"{_ENTRY}.key"], [F.desc(f"{_ENTRY}.batch")], 1)
    return latest.filter(f"NOT {_ENTRY}.is_removed").select(changelog.columns)
