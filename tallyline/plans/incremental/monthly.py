"""Incrementally update the stored monthly report with new exports, including late-arriving lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.money import cast_decimals_to_double
from tallyline.plans.incremental.batches import (
    iter_half_year_batches,
    deduplicate_against_stored,
)
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.shop import Shop
from tallyline.plans.reports.headline import monthly_report
from tallyline.sinks.stored_table import StoredTable
from tallyline.workspace import new_folder

_LINE_COLUMNS = (
    "ingest_seq",
    "order_item_id",
    "order_id",
    "year_month",
    "is_counted",
    *m.TREND_AMOUNTS,
)


class MonthlyStore:
    """The report partitioned by month, plus the line-level columns needed to recompute it.

    Aggregates alone cannot be updated incrementally: deduplication requires line ids, and an order
    that spans batches must be counted once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.lines = StoredTable(spark, f"{folder}/report_lines", "year_month")
        self.report = StoredTable(spark, f"{folder}/monthly_report", "year_month")

    def merge(self, name: str, batch: Shop) -> None:
        """Merge a batch of order lines and recompute the affected months, unless `name` was already applied."""
        if self.report.has_applied(name):
            return
        incoming = batch.ledger.selectExpr(*_LINE_COLUMNS)
        if self.lines.is_new():
            self.lines.write(name, incoming)
        elif not self.lines.has_applied(name):
            new_lines, superseded = deduplicate_against_stored(
                incoming, self.lines.read()
            )
            self.lines.merge(name, new_lines, superseded, ["ingest_seq"])
        affected_months = self.lines.changed_by(name)
        affected_lines = self.lines.read().filter(self.lines.within(affected_months))
        self.report.write(
            name,
            monthly_report(affected_lines, summarize=m.summarize_stored),
            replacing=affected_months,
        )


def monthly_report_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the stored monthly report in half-year batches, skipping those already applied."""
    output_dir = output_dir or new_folder(spark, "monthly")
    shop = Shop.from_parquet(spark, data_dir)
    store = MonthlyStore(spark, output_dir)
    for name, batch in iter_half_year_batches(
        shop, f"{output_dir}/report_receipts", "order_transaction"
    ):
        store.merge(name, batch)
    return cast_decimals_to_double(store.report.read())
