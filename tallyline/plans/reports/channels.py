"""Revenue and margin reports by sales channel."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.money import (
    average_order_value,
    margin_pct,
    round_amounts,
    cast_decimals_to_double,
)
from tallyline.operators.dates import fill_missing_dates, trailing_days_window
from tallyline.operators.firsts import with_global_row_number
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.shop import Shop


def channel_report(
    ledger: DataFrame, *, complete: bool = False, summarize: Callable = m.summarize
) -> DataFrame:
    """Return one row per named channel. Unlike in the other reports, GMV and units are net of returns.

    Set `complete` to include channels with a null name, such as those missing from the channel master.
    """
    lines = (
        m.counted(ledger)
        if complete
        else m.counted(ledger).filter("channel_name IS NOT NULL")
    )
    totals = summarize(
        lines,
        "channel_id",
        "channel_name",
        "is_own_store_bool",
        gross_gmv=m.NET_GMV,
        commission=m.COMMISSION,
        net_revenue=m.NET_REVENUE,
        contribution_margin=m.MARGIN,
        orders=m.ORDERS,
        units=m.NET_UNITS,
    )
    ratios = {
        "margin_pct": margin_pct("contribution_margin", "gross_gmv"),
        "aov": average_order_value("gross_gmv", "orders"),
    }
    return round_amounts(totals.withColumns(ratios))


def rank_channels(report: DataFrame) -> DataFrame:
    """Rank a `channel_report` by GMV. Its row count is bounded by the size of the channel master."""
    return with_global_row_number(
        report, [F.desc("gross_gmv"), "channel_id"], "rank_no"
    ).selectExpr(
        "rank_no",
        "channel_id",
        "channel_name",
        "IF(is_own_store_bool, 'OWN', 'MP') AS channel_type",
        "gross_gmv",
        "commission",
        "net_revenue",
        "contribution_margin",
        "margin_pct",
        "orders",
    )


def compute_rolling_totals(ledger: DataFrame) -> DataFrame:
    """Compute daily rolling totals per channel from its first to its last active date, including inactive dates."""
    daily = m.summarize(
        m.counted(ledger),
        "channel_id",
        "date",
        gross_gmv=m.SALES_GMV,
        contribution_margin=m.MARGIN,
    )
    month_to_date_window = Window.partitionBy(
        "channel_id", F.trunc("date", "month")
    ).orderBy("date")
    return fill_missing_dates(daily.dropna(), ["channel_id"]).select(
        "*",
        F.sum("gross_gmv")
        .over(trailing_days_window(["channel_id"], 7))
        .alias("gmv_7d"),
        F.sum("gross_gmv")
        .over(trailing_days_window(["channel_id"], 28))
        .alias("gmv_28d"),
        F.sum("contribution_margin")
        .over(trailing_days_window(["channel_id"], 28))
        .alias("margin_28d"),
        F.sum("gross_gmv").over(month_to_date_window).alias("gmv_month_to_date"),
    )


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's profitability after returns, commission and COGS."""
    return cast_decimals_to_double(
        channel_report(Shop.from_parquet(spark, data_dir).ledger)
    ).orderBy("channel_id")


def channels_by_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by descending GMV, labeling each as an own store (OWN) or a marketplace (MP)."""
    return cast_decimals_to_double(
        rank_channels(channel_report(Shop.from_parquet(spark, data_dir).ledger))
    )


def rolling_channel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's daily GMV and margin with 7-day, 28-day and month-to-date totals."""
    return cast_decimals_to_double(
        compute_rolling_totals(Shop.from_parquet(spark, data_dir).ledger)
    )
