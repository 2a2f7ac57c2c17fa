"""The first stage of the order streams: deduplication across exports, cleaning and quality counters."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.money import cast_decimals_to_double
from tallyline.functions.times import year_month
from tallyline.operators.lookup import anti_join
from tallyline.operators.sizes import has_large_source
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.cleaning import CLEAN_COLUMNS
from tallyline.plans.ledger.shop import Shop
from tallyline.plans.quality.counters import compute_line_counters
from tallyline.sinks.stored_table import StoredTable
from tallyline.streaming.plumbing import PART, StreamTarget
from tallyline.streaming.replay import Replay
from tallyline.workspace import checkpoint_df


class LineBatch(NamedTuple):
    """A micro-batch's ID (`number`), raw order rows (`arrived`) and rows deduplicated across batches (`kept`)."""

    number: int
    arrived: DataFrame
    kept: DataFrame


Consumer = Callable[[LineBatch], None]


def start_deduplicating(
    raw_lines: DataFrame, target: StreamTarget, *consumers: Consumer
) -> StreamingQuery:
    """Deduplicate the stream by `order_item_id` and pass each micro-batch to the consumers.

    For each ID, keep the row with the lowest `ingest_seq` in the first batch that contains it.
    `dropDuplicates` would keep an arbitrary row from that batch. Instead, the state holds each ID's
    minimum `ingest_seq` and first batch timestamp, both partially aggregated before the shuffle.
    Each batch contains its raw rows unioned with the minimum `ingest_seq` of each new ID.
    """
    grouped = raw_lines.withColumn("batch_time", F.current_timestamp()).groupBy(
        "order_item_id"
    )
    dedup_state = grouped.agg(
        F.min("ingest_seq").alias("_first_seq"), F.min("batch_time").alias("first_seen")
    )
    new_id_seqs = dedup_state.filter(
        F.col("first_seen") == F.current_timestamp()
    ).select("_first_seq")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        raw_batch = batch_df.filter("_first_seq IS NULL").drop("_first_seq")
        first_seqs = batch_df.filter("_first_seq IS NOT NULL").selectExpr(
            "_first_seq AS ingest_seq"
        )
        batch = LineBatch(
            batch_id, raw_batch, _filter_first_occurrences(raw_batch, first_seqs)
        )
        for consumer in consumers:
            consumer(batch)

    return target.start(
        raw_lines.unionByName(new_id_seqs, allowMissingColumns=True), process_batch
    )


def _filter_first_occurrences(raw_batch: DataFrame, first_seqs: DataFrame) -> DataFrame:
    """Keep rows matching `first_seqs`. Duplicates are rare, so an anti join is cheaper for large batches."""
    if not has_large_source(raw_batch):
        return raw_batch.join(first_seqs, "ingest_seq", "left_semi")
    # Force a sort-merge join: sequence numbers compress so well that Spark would broadcast a whole batch of them.
    duplicates = raw_batch.select("ingest_seq").join(
        first_seqs.hint("merge"), "ingest_seq", "left_anti"
    )
    return anti_join(
        raw_batch.filter("ingest_seq IS NOT NULL"), duplicates, "ingest_seq"
    )


def make_append_consumer(
    transform: Callable[[DataFrame], DataFrame], target: StreamTarget
) -> Consumer:
    """Return a consumer that applies `transform` to the deduplicated lines and appends the result to `target`."""
    return lambda batch: target.append(transform(batch.kept), batch.number)


def make_counter_consumer(
    add_flags: Callable[[DataFrame], DataFrame], target: StreamTarget
) -> Consumer:
    """Return a consumer that flags each batch and adds its line counters to the stored totals per export day."""
    table = StoredTable(target.spark, target.table, PART)

    def update_counters(batch: LineBatch) -> None:
        counts = compute_line_counters(
            batch.arrived, add_flags(batch.kept), "exported_on"
        )
        counts = checkpoint_df(counts.withColumn(PART, year_month("exported_on")))
        months = [] if table.is_new() else table.partitions_of(counts)
        existing = [table.read().filter(table.within(months))] if months else []
        table.write(
            f"batch-{batch.number}",
            m.merge_totals([counts, *existing], "exported_on", PART),
            replacing=months,
        )

    return update_counters


def clean_lines(shop: Shop, kept: DataFrame) -> DataFrame:
    """Flag deduplicated lines and select the clean layer's columns, which cover all downstream stages."""
    return shop.flag(kept).selectExpr(*CLEAN_COLUMNS)


def stream_clean_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the order exports into the clean layer, and return its typed values and flags."""
    replay = Replay(spark, data_dir, output_dir, "order_transaction")
    target = replay.target("clean_lines")
    consumer = make_append_consumer(
        partial(clean_lines, Shop.from_parquet(spark, data_dir)), target
    )
    replay.run(
        lambda: start_deduplicating(
            replay.stream("order_transaction"), target, consumer
        )
    )
    return cast_decimals_to_double(
        target.appended().selectExpr(
            "ingest_seq",
            "order_item_id",
            "order_id",
            "sku",
            "unit_price_num",
            "created_ts",
            "year_month",
            "is_blank_sku",
            "is_ghost_sku",
            "is_excluded",
            "is_canceled",
            "is_reversal",
            "is_counted",
            "line_gmv",
            "line_cogs",
        )
    )


def stream_quality_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the order exports into a table of quality counters, one row per export day."""
    replay = Replay(spark, data_dir, output_dir, "order_transaction")
    target = replay.target("quality_counters")
    consumer = make_counter_consumer(Shop.from_parquet(spark, data_dir).flag, target)
    replay.run(
        lambda: start_deduplicating(
            replay.stream("order_transaction"), target, consumer
        )
    )
    return target.current()
