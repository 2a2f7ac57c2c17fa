"""Alerts for vouchers that were redeemed on a canceled order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators.lookup import lookup
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.cleaning import CANCELED, filter_by_status
from tallyline.sinks.publish import append_once, batch_path
from tallyline.streaming.lines import make_append_consumer, start_deduplicating
from tallyline.streaming.plumbing import StreamTarget
from tallyline.streaming.replay import Replay

# Identify each micro-batch by its timestamp, which Spark preserves across retries.
_BATCH_TIMESTAMP_MS = "unix_millis(current_timestamp())"


def canceled_lines(kept: DataFrame) -> DataFrame:
    """Select canceled order lines with the columns required by `start_orphan_alerts`."""
    return filter_by_status(kept, CANCELED).select("ingest_seq", "order_id", "status")


def start_orphan_alerts(
    kept: DataFrame, vouchers: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Append one alert per redemption as soon as both it and its order's cancellation have arrived.

    `kept` is a stream of deduplicated order lines. The state has one row per order: its first
    cancellation and the batches containing its redemptions. Redemptions are stored by batch, and a
    batch is reread only when one of its orders is canceled. A stream-stream join would send all rows
    of a hot order to one task and emit one alert per canceled line.
    """
    arrival_ts_expr = f"{_BATCH_TIMESTAMP_MS} AS came_in"
    redemptions = vouchers.selectExpr(
        "ingest_seq", "voucher_id", "order_id", "customer_id", arrival_ts_expr
    )
    cancellations = canceled_lines(kept).selectExpr(
        "order_id", "ingest_seq AS canceled_seq"
    )
    events = redemptions.unionByName(cancellations, allowMissingColumns=True).filter(
        "order_id IS NOT NULL"
    )
    order_state = m.summarize(
        events.selectExpr(
            "*", f"IF(came_in IS NULL, {_BATCH_TIMESTAMP_MS}, NULL) AS canceled_in"
        ),
        "order_id",
        canceled_seq="min(canceled_seq)",
        canceled_in="min(canceled_in)",
        redeemed_in="collect_set(came_in)",
    )
    canceled_orders = order_state.filter("canceled_seq IS NOT NULL").selectExpr(
        "*", f"{_BATCH_TIMESTAMP_MS} AS now"
    )
    history_path = f"{target.folder}/redemptions"

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        redeemed = batch_df.filter("canceled_seq IS NULL").select(redemptions.columns)
        canceled = batch_df.filter("canceled_seq IS NOT NULL").select(
            canceled_orders.columns
        )
        if first_row := redeemed.first():
            append_once(redeemed, history_path, first_row.came_in)
        prior_batches = canceled.filter("canceled_in = now").selectExpr(
            "explode(array_remove(redeemed_in, now))"
        )
        if prior_paths := [
            batch_path(history_path, batch_ts)
            for (batch_ts,) in prior_batches.distinct().collect()
        ]:
            redeemed = redeemed.unionByName(
                batch_df.sparkSession.read.schema(redeemed.schema).parquet(*prior_paths)
            )
        matched = lookup(redeemed, canceled.drop("redeemed_in"), "order_id")
        target.append(
            matched.filter("greatest(came_in, canceled_in) = now").drop(
                "came_in", "canceled_in", "now"
            ),
            batch_id,
        )

    return target.start(
        redemptions.unionByName(canceled_orders, allowMissingColumns=True), write_alerts
    )


def stream_orphan_vouchers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream order and voucher exports into a table of alerts for redemptions on canceled orders."""
    replay = Replay(spark, data_dir, output_dir, "order_transaction", "voucher_usage")
    canceled_target = replay.target("canceled_lines")
    alerts_target = replay.target("orphan_alerts")
    replay.run(
        lambda: start_deduplicating(
            replay.stream("order_transaction"),
            canceled_target,
            make_append_consumer(canceled_lines, canceled_target),
        ),
        lambda: start_orphan_alerts(
            canceled_target.follow(), replay.stream("voucher_usage"), alerts_target
        ),
    )
    return alerts_target.appended()
