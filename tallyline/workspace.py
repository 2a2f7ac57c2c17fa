"""Intermediate results, persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyline.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
COMPACT_PARQUET = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
# For large tables of full rows. Repeated values are far apart, so they need a higher zstd level and full pages.
DENSE_PARQUET = {
    **COMPACT_PARQUET,
    "parquet.compression.codec.zstd.level": "7",
    "parquet.page.row.count.limit": 10**6,
}

_owned_folders: list[str] = []
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(SHARED_FOLDER_SETTING, None) or _local_folder(sc.master)
        )
    return sc.getCheckpointDir()


def _local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors of {master} can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory and register it for cleanup."""
    path = f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    _owned_folders.append(path)
    return path


@contextmanager
def tidying_up(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created in the block. Save or collect results before exiting."""
    initial_count = len(_owned_folders)
    try:
        yield
    finally:
        while len(_owned_folders) > initial_count:
            Location(spark, _owned_folders.pop()).remove()


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to avoid recomputation in a plan that reads it several times."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame, *, dense: bool = False) -> DataFrame:
    """Write `df` to a temporary Parquet table and read it back.

    Writing costs more than `checkpoint_df`, but enables column pruning and gives the planner the actual
    size instead of an estimate whose error would compound across loop iterations.
    Set `dense` for stronger compression at the cost of a slower write.
    """
    spark = df.sparkSession
    path = new_folder(spark, "table")
    df.write.options(**(DENSE_PARQUET if dense else COMPACT_PARQUET)).parquet(path)
    materialized = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def delete_materialized(df: DataFrame) -> None:
    """Delete the files of a `materialize_parquet` result, which must not be read again. No-op for other DataFrames."""
    if df in _materialized_paths:
        Location(df.sparkSession, _materialized_paths.pop(df)).remove()
