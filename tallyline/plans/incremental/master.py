"""Incrementally update the stored master layer with new exports and exclusion lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import cast_decimals_to_double
from tallyline.operators.lookup import (
    lookup,
    prefilter_by_keys,
    sparse_lookup,
    anti_join,
)
from tallyline.plans.incremental.batches import (
    iter_half_year_batches,
    deduplicate_against_stored,
)
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.cleaning import reflag_exclusions
from tallyline.plans.ledger.enrichment import resolve_order_vouchers
from tallyline.plans.ledger.shop import Shop
from tallyline.sinks.publish import append_once, new_version
from tallyline.sinks.stored_table import StoredTable
from tallyline.workspace import checkpoint_df, new_folder, materialize_parquet


class MasterStore:
    """The master layer partitioned by month, plus voucher redemptions retained for late-arriving lines.

    A merge scans a few key columns of the whole table twice and shuffles only rows likely to match
    a key in the batch. It appends new lines and reads full rows only from partitions in which a
    stored line changes. Changes are idempotent by name: an already applied change is skipped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._redemptions = f"{folder}/redemptions"
        self.table = StoredTable(spark, f"{folder}/stored_master", "year_month")

    def merge(self, name: str, batch: Shop) -> None:
        """Merge a batch of order lines and redemptions, producing the same result as a full rebuild."""
        if self.table.has_applied(name):
            return
        batch_redemptions = batch.table("voucher_usage").select(
            "ingest_seq", "order_id", "voucher_id"
        )
        append_once(batch_redemptions, self._redemptions, name)
        if self.table.is_new():
            self.table.write(name, batch.master)
            return

        stored = self.table.read()
        new_lines, superseded = deduplicate_against_stored(
            batch.ledger.selectExpr(*stored.drop("voucher_id").columns), stored
        )
        affected_orders = reduce(
            DataFrame.union,
            (
                df.select("order_id")
                for df in (new_lines, superseded, batch_redemptions)
            ),
        )
        all_redemptions = self._spark.read.schema(batch_redemptions.schema).parquet(
            self._redemptions
        )
        redemptions = materialize_parquet(
            prefilter_by_keys(all_redemptions, affected_orders, "order_id").filter(
                "order_id IS NOT NULL"
            )
        )
        existing_lines = stored.select(
            "ingest_seq", "order_id", "year_month", "status", "voucher_id"
        )
        existing_lines = materialize_parquet(
            prefilter_by_keys(existing_lines, redemptions, "order_id").join(
                superseded, "ingest_seq", "left_anti"
            )
        )

        statuses = existing_lines.select("order_id", "status").union(
            new_lines.select("order_id", "status")
        )
        voucher_updates = _resolve_voucher_updates(redemptions, statuses)
        stale_lines = lookup(existing_lines, voucher_updates, "order_id").filter(
            "due IS NOT NULL AND NOT voucher_id <=> due.voucher_id"
        )
        stale_lines = materialize_parquet(
            stale_lines.select("ingest_seq", "year_month", "due")
        )
        affected_months = self.table.partitions_of(
            stale_lines.unionByName(superseded, allowMissingColumns=True)
        )
        rewritten_lines = anti_join(
            stored.filter(self.table.within(affected_months)), superseded, "ingest_seq"
        )
        rewritten_lines = sparse_lookup(
            rewritten_lines, stale_lines.drop("year_month"), "ingest_seq"
        )
        merged = rewritten_lines.unionByName(
            sparse_lookup(new_lines, voucher_updates, "order_id"),
            allowMissingColumns=True,
        )
        merged = merged.withColumn(
            "voucher_id", F.expr("IF(due IS NULL, voucher_id, due.voucher_id)")
        )
        self.table.write(
            name, merged.selectExpr(*stored.columns), replacing=affected_months
        )

    def apply_exclusions(self, name: str, exclusions: DataFrame) -> None:
        """Recompute the stored exclusion flags from this list, replacing the previous one. No lines are deleted."""
        if self.table.has_applied(name):
            return
        stored = self.table.read()
        reflagged = reflag_exclusions(
            stored.withColumn("was_excluded", F.col("is_excluded")), exclusions
        )
        affected_months = self.table.partitions_of(
            reflagged.filter("is_excluded <> was_excluded")
        )
        self.table.write(
            name,
            reflagged.filter(self.table.within(affected_months)).selectExpr(
                *stored.columns
            ),
            affected_months,
        )


def _resolve_voucher_updates(redemptions: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the target voucher, as nullable `due.voucher_id`, for each order with a redemption."""
    resolved = (
        redemptions.select("order_id")
        .distinct()
        .join(resolve_order_vouchers(redemptions, lines), "order_id", "left")
    )
    return materialize_parquet(
        resolved.selectExpr("order_id", "struct(voucher_id) AS due")
    )


def compute_exclusion_impact(master: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Report per month how many counted lines and customers the list would exclude, and the net revenue beforehand."""
    reflagged = reflag_exclusions(m.counted(master), exclusions)
    return m.summarize(
        reflagged,
        "year_month",
        lines_removed="count_if(is_excluded)",
        customers_removed=m.distinct_count("customer_id", "is_excluded"),
        net_revenue_before=m.NET_REVENUE,
    )


def master_incremental_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge exports into the stored master layer in half-year batches, skipping those already applied."""
    output_dir = output_dir or new_folder(spark, "master")
    shop = Shop.from_parquet(spark, data_dir)
    store = MasterStore(spark, output_dir)
    for name, batch in iter_half_year_batches(
        shop, f"{output_dir}/master_receipts", "order_transaction", "voucher_usage"
    ):
        store.merge(name, batch)
    return cast_decimals_to_double(
        store.table.read().selectExpr(
            "ingest_seq",
            "order_item_id",
            "order_id",
            "year_month",
            "channel_id",
            "sku",
            "status",
            "voucher_id",
            "is_counted",
            "is_sale",
            "line_gmv",
            "line_net_revenue",
            "line_contribution_margin",
        )
    )


def exclusion_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the exclusion list to the stored master layer and report the impact per month.

    If `output_dir` has no master layer yet, it is first initialized with an empty exclusion list.
    """
    shop = Shop.from_parquet(spark, data_dir)
    exclusions = shop.table("exclusion_list")
    store = MasterStore(spark, output_dir or new_folder(spark, "master"))
    if store.table.is_new():
        store.merge(
            "all-exports", shop.replacing(exclusion_list=exclusions.filter("false"))
        )
    impact = checkpoint_df(compute_exclusion_impact(store.table.read(), exclusions))
    store.apply_exclusions(f"exclusions-{new_version()}", exclusions)
    remaining_lines = m.counted(store.table.read()).withColumnRenamed(
        "year_month", "month"
    )
    revenue_after = m.summarize(
        remaining_lines, "month", net_revenue_after=m.NET_REVENUE
    )
    comparison = impact.join(
        revenue_after, F.expr("year_month <=> month"), "left"
    ).drop("month")
    return cast_decimals_to_double(comparison).fillna({"net_revenue_after": 0})
