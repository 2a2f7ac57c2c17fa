"""SparkSession helpers and recommended settings. The settings do not affect job results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Order streams keep every line ID in state, which is too large for the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Jobs truncate lineage with checkpoints; let Spark clean up the unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **STATE_SETTINGS,
    # Jobs share most of their stages, and a single job can exceed the default of 100 codegen cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit `master` under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("tallyline")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def with_settings(rows: DataFrame, settings: Mapping[str, str]) -> Iterator[DataFrame]:
    """Yield `rows` in an isolated session with `settings`. Unlike `overriding`, this does not affect other threads."""
    spark = rows.sparkSession
    view = f"rows_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for name, value in {**spark.conf.getAll, **settings}.items():
        if isolated_session.conf.get(name, None) != value:
            isolated_session.conf.set(name, value)
    rows.createGlobalTempView(view)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
