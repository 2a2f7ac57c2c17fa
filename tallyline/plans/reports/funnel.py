"""Conversion funnel from visit to paid order, based on platform-reported traffic counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.money import rounded_ratio, cast_decimals_to_double
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.shop import Shop
from tallyline.workspace import checkpoint_df

# Traffic columns in funnel order, mapped to their display labels.
STAGES = {
    "visitors": "Visitors",
    "views": "Product Views",
    "add_to_cart": "Add to Cart",
    "paid_orders": "Orders (Paid)",
}


def traffic_totals(traffic: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the four stage columns. Rows for the same date and channel are additive, so they are not deduplicated."""
    return m.summarize(
        traffic, *keys, **{column: m.sum_of(column) for column in STAGES}
    )


def unpivot_stages(totals: DataFrame, *keys: str) -> DataFrame:
    """Unpivot `traffic_totals` into one row per stage."""
    stack_args = ", ".join(
        f"{stage_no}, '{label}', {column}"
        for stage_no, (column, label) in enumerate(STAGES.items(), 1)
    )
    return totals.selectExpr(
        *keys, f"stack({len(STAGES)}, {stack_args}) AS (stage_no, stage, count)"
    )


def funnel_report(
    traffic: DataFrame, lines: DataFrame | Callable[[], DataFrame]
) -> DataFrame:
    """Return the four funnel stage totals across all channels.

    Falls back to the number of counted orders if the platforms report no paid orders. The traffic
    total is evaluated first, so the order lines are loaded and scanned only for the fallback.
    """
    totals = checkpoint_df(traffic_totals(traffic))
    if totals.first().paid_orders == 0:
        lines = lines() if callable(lines) else lines
        totals = totals.withColumn(
            "paid_orders", m.summarize(m.counted(lines), orders=m.ORDERS).scalar()
        )
    return unpivot_stages(totals)


def add_step_rates(funnel: DataFrame, *keys: str) -> DataFrame:
    """Add conversion and drop-off percentages from each stage to the next. They are not clamped to 0..100."""
    with_next_count = funnel.withColumn(
        "_next", F.lead("count").over(Window.partitionBy(*keys).orderBy("stage_no"))
    )
    denominator = F.expr("IF(count > 0, count, NULL)")
    numerators = {
        "conversion_pct": F.col("_next"),
        "drop_off_pct": F.expr("count - _next"),
    }
    rates = {
        name: rounded_ratio(numerator, denominator, 1, times=100, half_even=False)
        for name, numerator in numerators.items()
    }
    return with_next_count.withColumns(rates).drop("_next")


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitor, product view, add-to-cart and paid order counts across all channels."""
    shop = Shop.from_parquet(spark, data_dir)
    return funnel_report(shop.table("traffic_funnel"), lambda: shop.lines)


def funnel_step_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall funnel with conversion and drop-off rates for each stage."""
    return cast_decimals_to_double(add_step_rates(conversion_funnel(spark, data_dir)))


def funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's funnel with conversion and drop-off rates."""
    totals = traffic_totals(
        Shop.from_parquet(spark, data_dir).table("traffic_funnel"), "channel_id"
    )
    return cast_decimals_to_double(
        add_step_rates(unpivot_stages(totals, "channel_id"), "channel_id")
    )
