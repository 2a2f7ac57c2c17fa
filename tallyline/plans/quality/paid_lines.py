"""Paid line counts as the platforms define them, and reconciliation of the traffic and order exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.times import parse_date
from tallyline.operators.dates import explode_date_range
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.cleaning import DELIVERED, RETURNED, filter_by_status
from tallyline.plans.ledger.shop import Shop
from tallyline.workspace import checkpoint_df

_DAY_AND_CHANNEL = ["date", "channel_id"]


def count_paid_lines(raw_lines: DataFrame) -> DataFrame:
    """Count paid rows by date and channel, dropping groups where either is null.

    The platforms' "paid orders" metric counts lines, before any of the shop's business rules are applied.
    """
    paid_lines = filter_by_status(raw_lines, DELIVERED, RETURNED).withColumn(
        "date", parse_date("created_at")
    )
    return m.summarize(paid_lines, *_DAY_AND_CHANNEL, paid_orders=m.LINES).dropna()


def densify_calendar(paid_counts: DataFrame, channels: DataFrame) -> DataFrame:
    """Return one row per known channel and date in the range of `paid_counts`, filling gaps with 0."""
    paid_counts = checkpoint_df(paid_counts)
    date_range = paid_counts.select(
        F.struct(F.min("date").alias("first"), F.max("date").alias("last"))
    ).scalar()
    channel_ranges = (
        channels.select("channel_id").dropna().distinct().withColumn("span", date_range)
    )
    date_spine = channel_ranges.select(
        explode_date_range("span.first", "span.last"), "channel_id"
    )
    return date_spine.join(paid_counts, _DAY_AND_CHANNEL, "left").fillna(
        {"paid_orders": 0}
    )


def compare_with_traffic(paid_counts: DataFrame, traffic: DataFrame) -> DataFrame:
    """Full outer join order and traffic paid counts on date and channel, adding `difference` and `finding`."""
    traffic_counts = m.summarize(
        traffic, *_DAY_AND_CHANNEL, traffic_paid=m.sum_of("paid_orders")
    ).dropna()
    finding_expr = """
        CASE WHEN difference IS NULL THEN 'no_traffic'
             WHEN difference = 0 THEN 'equal'
             WHEN difference > 0 THEN 'traffic_higher'
             ELSE 'export_higher' END AS finding
    """
    return (
        traffic_counts.join(
            paid_counts.withColumnRenamed("paid_orders", "export_paid"),
            _DAY_AND_CHANNEL,
            "full",
        )
        .fillna({"export_paid": 0})
        .selectExpr("*", "traffic_paid - export_paid AS difference")
        .selectExpr("*", finding_expr)
    )


def daily_paid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered and returned raw rows by date and channel, matching how platforms count paid orders."""
    return count_paid_lines(Shop.from_parquet(spark, data_dir).raw_lines)


def densify_daily_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily paid line counts per channel, with 0 for dates that have no paid lines."""
    shop = Shop.from_parquet(spark, data_dir)
    return densify_calendar(
        count_paid_lines(shop.raw_lines), shop.table("channel_master")
    )


def traffic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile platform-reported paid counts against the order export by date and channel."""
    shop = Shop.from_parquet(spark, data_dir)
    return compare_with_traffic(
        count_paid_lines(shop.raw_lines), shop.table("traffic_funnel")
    )
