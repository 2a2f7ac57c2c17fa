"""The production streaming pipeline: a deduplication stage and its downstream queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators.lookup import HotKeyStats
from tallyline.plans.ledger.shop import Shop
from tallyline.sources.schemas import SCHEMAS
from tallyline.sources.tables import table_path
from tallyline.streaming.alerts import start_orphan_alerts
from tallyline.streaming.lines import (
    make_append_consumer,
    clean_lines,
    make_counter_consumer,
    start_deduplicating,
)
from tallyline.streaming.plumbing import StreamTarget, read_parquet_stream
from tallyline.streaming.totals import (
    start_daily_totals,
    start_open_returns,
    start_weekly_funnel,
)


def start_export_streams(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str,
    every: str | None = None,
    batch_bytes: int | None = None,
) -> list[StreamingQuery]:
    """Stream the order, voucher and traffic directories in `tables_dir` into six tables in `output_dir`.

    Each line is evaluated against the catalog, channels and exclusion list as of its arrival.
    `every` is the trigger interval; if omitted, the queries stop after processing all available files.
    `batch_bytes` splits a backlog into batches in file timestamp order; if omitted, a batch reads all new files.
    """

    def read_source(table: str) -> DataFrame:
        return read_parquet_stream(
            spark, table_path(tables_dir, table), SCHEMAS[table], batch_bytes
        )

    def make_target(name: str) -> StreamTarget:
        return StreamTarget(
            spark, f"{output_dir}/{name}", every, batch_bytes=batch_bytes
        )

    def build_ledger_lines(deduplicated: DataFrame) -> DataFrame:
        shop = Shop.from_parquet(spark, tables_dir)
        return shop.add_margins(
            clean_lines(shop, deduplicated), HotKeyStats(deduplicated)
        )

    ledger_target = make_target("ledger_lines")
    consumers = make_append_consumer(
        build_ledger_lines, ledger_target
    ), make_counter_consumer(build_ledger_lines, make_target("quality_counters"))
    dedup_query = start_deduplicating(
        read_source("order_transaction"), ledger_target, *consumers
    )
    if every is None:
        dedup_query.awaitTermination()

    lines = ledger_target.follow(
        build_ledger_lines(
            spark.createDataFrame([], SCHEMAS["order_transaction"])
        ).schema
    )
    return [
        dedup_query,
        start_daily_totals(lines, make_target("daily_totals")),
        start_open_returns(lines, make_target("open_returns")),
        start_orphan_alerts(
            lines, read_source("voucher_usage"), make_target("orphan_alerts")
        ),
        start_weekly_funnel(
            read_source("traffic_funnel"), make_target("weekly_funnel")
        ),
    ]
