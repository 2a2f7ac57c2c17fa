"""Rename-based commit protocol for all-or-nothing replacement of a set of outputs.

New outputs are written under `_staging`. A single rename into `_pending` commits them, and each then
replaces the output with the same name. If a run is interrupted during those renames, the next run
completes them.

Output from earlier runs is never deleted. Replaced outputs are archived under `_history`, which
Spark's readers skip, until the directory's owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tallyline.filesystem import Location

STAGING = "_staging"
HISTORY = "_history"
_PENDING = "_pending"


def new_version() -> str:
    """Generate a unique, chronologically sortable ID for a write attempt."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:12]}"


def archive_entry(folder: Location, name: str, version: str) -> None:
    """Move the entry `name`, if it exists, to the history directory."""
    current = folder / name
    if current.exists():
        current.move_to(folder / f"{HISTORY}/{version}/{name}")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new staging directory. On success, its entries replace those with the same names in `path`."""
    complete_publishing(spark, path)
    folder = Location(spark, path)
    version = new_version()
    staging_dir = folder / f"{STAGING}/{version}"
    pending_dir = folder / f"{_PENDING}/{version}"
    try:
        staging_dir.make_folder()
        yield staging_dir.path
        staging_dir.move_to(pending_dir)
    finally:
        staging_dir.remove()
    complete_publishing(spark, path)
    pending_dir.remove()


def complete_publishing(spark: SparkSession, path: str) -> None:
    """Move any committed but still pending outputs to their final locations in `path`."""
    folder = Location(spark, path)
    for version in (folder / _PENDING).names():
        pending_dir = folder / f"{_PENDING}/{version}"
        for name in pending_dir.names():
            archive_entry(folder, name, version)
            (pending_dir / name).move_to(folder / name)


def append_once(df: DataFrame, folder: str, batch: int | str) -> None:
    """Append a batch to a Parquet table as the partition `batch=<batch>`, unless that partition already exists."""
    complete_publishing(df.sparkSession, folder)
    if not Location(df.sparkSession, batch_path(folder, batch)).exists():
        with publishing(df.sparkSession, folder) as staging_dir:
            df.write.parquet(batch_path(staging_dir, batch))


def batch_path(folder: str, batch: int | str) -> str:
    return f"{folder}/batch={batch}"


def list_appended_batches(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the batches written by `append_once` whose names start with `prefix`."""
    complete_publishing(spark, folder)
    names = Location(spark, folder).names()
    return [
        name.removeprefix("batch=")
        for name in names
        if name.startswith(f"batch={prefix}")
    ]


def list_expired_versions(spark: SparkSession, path: str, keep: int) -> list[str]:
    """List the paths of archived versions, excluding the latest `keep`. These versions are no longer read."""
    history_dir = Location(spark, path) / HISTORY
    return [
        (history_dir / version).path for version in history_dir.names()[::-1][keep:]
    ]
