"""Idempotent, crash-safe updates to a plain partitioned Parquet directory."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.filesystem import Location
from tallyline.operators.sizes import has_large_source
from tallyline.session import with_settings
from tallyline.sinks.publish import HISTORY, STAGING, new_version, archive_entry
from tallyline.workspace import DENSE_PARQUET

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SCHEMA = "_schema.json"
# A step's manifest moves through these directories as the commit progresses.
_RETIRING = "_steps/retiring"
_ADDING = "_steps/adding"
_APPLIED = "_steps/applied"

_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
# Every open file buffers a row group and its dictionaries in memory.
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.dictionary.page.size": 128 << 10,
}

PartitionValue = str | None


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a `StoredTable`. The plan references the current files, so it is stale after the next step."""
    schema = StructType.fromJson(
        json.loads(Location(spark, f"{path}/{_SCHEMA}").read_text())
    )
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def write_partitioned(df: DataFrame, path: str, partition_column: str) -> None:
    """Write a new Parquet directory and its schema, so `read_stored` returns the same columns even with no rows."""
    # Rebalance small tables to reduce the file count. For large tables, that is not worth a shuffle.
    write_parquet_partitions(
        df if has_large_source(df) else df.hint("rebalance", partition_column),
        path,
        partition_column,
    )
    Location(df.sparkSession, f"{path}/{_SCHEMA}").write([df.schema.json()])


def write_parquet_partitions(
    df: DataFrame, path: str, partition_column: str, mode: str = "error"
) -> None:
    """Write Parquet partitioned by a low-cardinality column. Large tables use concurrent writers to avoid a sort."""
    if not has_large_source(df):
        df.write.partitionBy(partition_column).parquet(path, mode)
        return
    with with_settings(df, _CONCURRENT_WRITER_SETTINGS) as unsorted_df:
        unsorted_df.write.options(**DENSE_PARQUET, **_SMALL_BUFFER_OPTIONS).partitionBy(
            partition_column
        ).parquet(path, mode)


class StoredTable:
    """A single-writer table that is updated in named, idempotent steps.

    Spark's partition overwrite loses rows if the job fails between deleting the old files and moving
    in the new ones, and its append duplicates rows on retry. Here, each step stages its files and
    writes a manifest before moving them. Opening the table completes any interrupted step, and a
    step whose name has already been applied is skipped.

    A replaced partition is retained under `_history`, unless it was written entirely by this
    instance. A stream that rewrites a partition in every batch therefore archives one copy per run.

    The partition column must hold plain, low-cardinality strings, such as a month.
    """

    def __init__(self, spark: SparkSession, path: str, partition_column: str):
        self._spark = spark
        self._column = partition_column
        self._folder = Location(spark, path)
        self._written_here: set[PartitionValue] = set()
        for step in (self._folder / _RETIRING).names() + (
            self._folder / _ADDING
        ).names():
            self._finish(step)

    def is_new(self) -> bool:
        return not (self._folder / _SCHEMA).exists()

    def read(self) -> DataFrame:
        return read_stored(self._spark, self._folder.path)

    def has_applied(self, step: str) -> bool:
        return (self._folder / f"{_APPLIED}/{step}").exists()

    def changed_by(self, step: str) -> set[PartitionValue]:
        """Return the partitions modified by an applied step."""
        manifest = json.loads((self._folder / f"{_APPLIED}/{step}").read_text())
        return {*manifest["replaced"], *manifest["filled"]}

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        return [value for (value,) in df.select(self._column).distinct().collect()]

    def bytes_in(self, partition: PartitionValue) -> int:
        return (self._folder / self._name_of(partition)).size()

    def within(self, partitions: Collection[PartitionValue]) -> Column:
        """Build a predicate that prunes a scan to the given partitions."""
        non_null_filter = F.col(self._column).isin(
            [value for value in partitions if value is not None]
        )
        return (
            non_null_filter | F.isnull(self._column)
            if None in partitions
            else non_null_filter
        )

    def write(
        self, step: str, df: DataFrame, replacing: Collection[PartitionValue] = ()
    ) -> None:
        """Clear the partitions in `replacing`, then append `df`."""
        if self.has_applied(step):
            return
        version = new_version()
        staging_dir = self._folder / f"{STAGING}/{version}"
        try:
            write_partitioned(df, staging_dir.path, self._column)
        except BaseException:
            staging_dir.remove()
            raise
        staged_partitions = [self._value_of(name) for name in staging_dir.names()]
        fully_written = {
            value
            for value in staged_partitions
            if value in replacing or not (self._folder / self._name_of(value)).exists()
        }
        manifest_file = staging_dir / "_step.json"
        manifest_file.write(
            [
                json.dumps(
                    {
                        "version": version,
                        "replaced": list(replacing),
                        "filled": staged_partitions,
                    }
                )
            ]
        )
        manifest_file.move_to(self._folder / f"{_RETIRING}/{step}")
        self._finish(step)
        staging_dir.remove()
        self._drop_own_history(version, self._written_here.intersection(replacing))
        self._written_here = self._written_here.difference(replacing) | fully_written

    def merge(
        self, step: str, inserts: DataFrame, deletes: DataFrame, keys: Sequence[str]
    ) -> None:
        """Delete the stored rows that match `deletes` on `keys`, then append `inserts`.

        Only the partitions present in `deletes` are rewritten. Keys must not be null. `deletes` is
        read twice, so it should be materialized or checkpointed.
        """
        partitions = (
            []
            if self.is_new() or self.has_applied(step)
            else self.partitions_of(deletes)
        )
        if partitions:
            existing_rows = self.read().filter(self.within(partitions))
            inserts = inserts.unionByName(
                existing_rows.join(deletes.select(*keys), list(keys), "left_anti")
            )
        self.write(step, inserts, replacing=partitions)

    def _finish(self, step: str) -> None:
        retiring_file = self._folder / f"{_RETIRING}/{step}"
        adding_file = self._folder / f"{_ADDING}/{step}"
        if retiring_file.exists():
            manifest = json.loads(retiring_file.read_text())
            for value in manifest["replaced"]:
                archive_entry(self._folder, self._name_of(value), manifest["version"])
            retiring_file.move_to(adding_file)

        staging_dir = (
            self._folder / f"{STAGING}/{json.loads(adding_file.read_text())['version']}"
        )
        for partition in staging_dir.names():
            (staging_dir / partition).merge_into(self._folder / partition)
        if self.is_new():
            (staging_dir / _SCHEMA).move_to(self._folder / _SCHEMA)
        adding_file.move_to(self._folder / f"{_APPLIED}/{step}")

    def _drop_own_history(self, version: str, partitions: set[PartitionValue]) -> None:
        archive_dir = self._folder / f"{HISTORY}/{version}"
        for value in partitions:
            (archive_dir / self._name_of(value)).remove()
        if partitions and not archive_dir.names():
            archive_dir.remove()

    def _name_of(self, value: PartitionValue) -> str:
        return f"{self._column}={_NULL_PARTITION if value is None else value}"

    def _value_of(self, partition_folder: str) -> PartitionValue:
        value = partition_folder.removeprefix(f"{self._column}=")
        return None if value == _NULL_PARTITION else value
