"""Approximate distinct counts using HyperLogLog (HLL). Unlike counts, sketches merge across months, channels and days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.shop import Shop
from tallyline.sinks.publish import publishing
from tallyline.workspace import checkpoint_df, new_folder

BUYER_SKETCHES = "buyer_sketches"

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_DAYS_PER_WEEK = 7


def hll_sketch_sql(column: str) -> str:
    """Return a SQL aggregate that builds an HLL sketch. Ids are hashed first because the sketch skips empty strings."""
    return f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_HLL_LG_CONFIG_K})"


def hll_estimate_sql(sketch: str) -> str:
    """Return a SQL aggregate that merges a group's sketches and estimates the distinct count."""
    return f"hll_sketch_estimate(hll_union_agg({sketch}))"


def build_monthly_sketches(lines: DataFrame) -> DataFrame:
    """Build customer and order sketches per month and channel from counted lines."""
    return m.summarize(
        m.counted(lines),
        "year_month",
        "channel_id",
        line_count=m.LINES,
        customers=hll_sketch_sql("customer_id"),
        orders=hll_sketch_sql("order_id"),
    ).dropna(subset=["year_month", "channel_id"])


def estimate_subtotals(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts over a month and channel cube, using only the output of `build_monthly_sketches`."""
    measures = m.as_columns(
        level="elt(int(grouping_id()) + 1, 'month_channel', 'month', 'channel', 'all')",
        line_count="sum(line_count)",
        approx_customers=hll_estimate_sql("customers"),
        approx_orders=hll_estimate_sql("orders"),
    )
    return (
        sketches.cube("year_month", "channel_id")
        .agg(*measures)
        .selectExpr("level", "* EXCEPT (level)")
    )


def estimate_rolling_buyers(
    lines: DataFrame, windows: Sequence[int] = (7, 28, 90)
) -> DataFrame:
    """Estimate distinct buyers for each calendar day over trailing windows of at least a week.

    Daily sketches are merged into trailing weeks, and weeks into windows. Weeks may overlap because
    a sketch union does not double-count buyers.
    """
    if min(windows) < _DAYS_PER_WEEK:
        raise ValueError("A window must be at least a week long.")
    customer_sales = m.sales(lines).filter("customer_id IS NOT NULL")
    daily_sketches = checkpoint_df(
        m.summarize(customer_sales, "date", buyers=hll_sketch_sql("customer_id"))
    ).filter("date IS NOT NULL")
    max_date = daily_sketches.select(F.max("date")).scalar()

    def explode_date_offsets(sketches: DataFrame, offsets: Sequence[int]) -> DataFrame:
        exploded = sketches.withColumn("age", F.explode(F.lit(list(offsets))))
        return exploded.withColumn("date", F.date_add("date", "age")).filter(
            F.col("date") <= max_date
        )

    weekly_sketches = m.summarize(
        explode_date_offsets(daily_sketches, range(_DAYS_PER_WEEK)),
        "date",
        buyers="hll_union_agg(buyers)",
    )
    offsets_by_window = {
        size: sorted(
            {*range(0, size - _DAYS_PER_WEEK, _DAYS_PER_WEEK), size - _DAYS_PER_WEEK}
        )
        for size in windows
    }
    estimates = {
        f"buyers_{size}d": hll_estimate_sql(
            f"IF(age IN ({', '.join(map(str, offsets))}), buyers, NULL)"
        )
        for size, offsets in offsets_by_window.items()
    }
    window_sketches = explode_date_offsets(
        weekly_sketches, sorted(set().union(*offsets_by_window.values()))
    )
    calendar = daily_sketches.selectExpr(
        "sequence(min(date), max(date)) AS days"
    ).selectExpr("explode(days) AS date")
    return m.summarize(
        window_sketches.unionByName(calendar, allowMissingColumns=True),
        "date",
        **estimates,
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sketches per month and channel, then estimate distinct customers and orders at every grouping level."""
    output_dir = output_dir or new_folder(spark, "sketches")
    sketches = build_monthly_sketches(Shop.from_parquet(spark, data_dir).lines)
    with publishing(spark, output_dir) as staging:
        sketches.write.parquet(f"{staging}/{BUYER_SKETCHES}")
    return estimate_subtotals(
        spark.read.schema(sketches.schema).parquet(f"{output_dir}/{BUYER_SKETCHES}")
    )


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily estimates of distinct buyers over the trailing 7, 28 and 90 days."""
    return estimate_rolling_buyers(Shop.from_parquet(spark, data_dir).lines)
