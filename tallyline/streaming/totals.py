"""Streaming aggregates: daily sales per channel, weekly funnel per channel, and open returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.money import cast_decimals_to_double
from tallyline.functions.times import year_month
from tallyline.operators.lookup import HotKeyStats
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.shop import Shop
from tallyline.plans.reports.funnel import traffic_totals
from tallyline.plans.returns.reversals import (
    RETURN_KEYS,
    compute_return_balances,
    return_lines,
)
from tallyline.streaming.lines import make_append_consumer, start_deduplicating
from tallyline.streaming.plumbing import StreamTarget
from tallyline.streaming.replay import Replay

_DAY_AND_CHANNEL = ("date", "channel_id")


def daily_lines(ledger: DataFrame) -> DataFrame:
    """Select the ledger rows and columns required by `start_daily_totals`."""
    return m.counted(ledger).selectExpr(
        *_DAY_AND_CHANNEL, "order_id", "is_counted", *m.TREND_AMOUNTS
    )


def start_daily_totals(ledger: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain the trend measures per day and channel from a stream of deduplicated ledger lines."""
    lines = daily_lines(ledger).dropna(subset=_DAY_AND_CHANNEL)
    # Streaming does not support count distinct, so emit one extra row per newly seen order and count those.
    new_orders = lines.select(*_DAY_AND_CHANNEL, "order_id").dropna().dropDuplicates()
    lines_and_orders = lines.drop("order_id").unionByName(
        new_orders, allowMissingColumns=True
    )
    totals = m.summarize(
        lines_and_orders,
        *_DAY_AND_CHANNEL,
        **{**m.TREND_MEASURES, "orders": "count(order_id)"},
    )
    return target.keep_current(totals, _DAY_AND_CHANNEL, year_month("date"))


def start_weekly_funnel(traffic: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain the funnel counts per channel and week (starting Monday) from a stream of traffic rows."""
    week_start = F.trunc("date", "week").alias("week_start")
    weekly_totals = traffic_totals(
        traffic.dropna(subset=_DAY_AND_CHANNEL), week_start, "channel_id"
    )
    weekly_totals = weekly_totals.selectExpr(
        "*", "IF(visitors > 0, 100 * paid_orders / visitors, NULL) AS paid_pct"
    )
    return target.keep_current(
        weekly_totals, ["week_start", "channel_id"], year_month("week_start")
    )


def start_open_returns(deduplicated: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain a table of returns that are not fully reversed, from a stream of deduplicated lines.

    A settled entry is deleted from the table but stays in the state, since another return can reopen it.
    """
    balances = compute_return_balances(deduplicated).selectExpr(
        *RETURN_KEYS,
        "returned_units - reversed_units AS open_units",
        "open_gmv",
        "first_seen_on",
        "returned_lines = 0 OR returned_units <= reversed_units AS is_settled",
    )
    return target.keep_listed(balances, RETURN_KEYS, removed="is_settled")


def stream_daily_channel_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the order exports into a table of value, revenue, margin and order totals per day and channel."""
    shop = Shop.from_parquet(spark, data_dir)
    replay = Replay(spark, data_dir, output_dir, "order_transaction")
    ledger_target = replay.target("daily_lines")
    totals_target = replay.target("daily_totals")
    consumer = make_append_consumer(
        lambda df: daily_lines(shop.add_margins(shop.flag(df), HotKeyStats(df))),
        ledger_target,
    )
    replay.run(
        lambda: start_deduplicating(
            replay.stream("order_transaction"), ledger_target, consumer
        ),
        lambda: start_daily_totals(ledger_target.follow(), totals_target),
    )
    return cast_decimals_to_double(totals_target.current())


def stream_channel_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the traffic counts into a table of weekly funnel metrics per channel."""
    replay = Replay(spark, data_dir, output_dir, "traffic_funnel")
    target = replay.target("weekly_funnel")
    replay.run(lambda: start_weekly_funnel(replay.stream("traffic_funnel"), target))
    return target.current()


def stream_open_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the order exports into a table of returns awaiting a refund."""
    replay = Replay(spark, data_dir, output_dir, "order_transaction")
    lines_target = replay.target("return_lines")
    open_returns_target = replay.target("open_returns")
    replay.run(
        lambda: start_deduplicating(
            replay.stream("order_transaction"),
            lines_target,
            make_append_consumer(return_lines, lines_target),
        ),
        lambda: start_open_returns(lines_target.follow(), open_returns_target),
    )
    return cast_decimals_to_double(open_returns_target.current())
