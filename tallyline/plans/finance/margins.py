"""Margin waterfalls by channel and margin gaps between own stores and marketplaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.money import (
    rounded_percentage_point_diff,
    cast_decimals_to_double,
)
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.shop import Shop

# Steps from gross sales to contribution margin. Margin is undefined for lines with a null cost,
# so the last step subtracts their revenue.
WATERFALL_STEPS = {
    "gross_sales": m.SALES_GMV,
    "reversals": m.REVERSAL_GMV,
    "commission": f"-{m.COMMISSION}",
    "cost_of_goods": f"-{m.COST_OF_GOODS}",
    "uncosted_revenue": "-" + m.sum_of("line_net_revenue", "line_cogs IS NULL"),
}


def build_waterfall(ledger: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key and waterfall step, with the running balance after that step."""
    stack_args = ", ".join(
        f"{step_no}, '{step}', CAST({step} AS decimal(38,10))"
        for step_no, step in enumerate(WATERFALL_STEPS, 1)
    )
    amounts = m.summarize(m.counted(ledger), *keys, **WATERFALL_STEPS).selectExpr(
        *keys, f"stack({len(WATERFALL_STEPS)}, {stack_args}) AS (step_no, step, amount)"
    )
    return amounts.withColumn(
        "balance", F.sum("amount").over(Window.partitionBy(*keys).orderBy("step_no"))
    )


def compute_margin_gaps(ledger: DataFrame) -> DataFrame:
    """Compute each SKU's GMV and margin in own stores and on named marketplaces.

    `gap_points` is the own-store margin percentage minus the marketplace one, net of returns.
    """
    is_own_store = "is_own_store_bool"
    is_marketplace = "NOT is_own_store_bool"
    sku_totals = m.summarize(
        m.counted(ledger).filter("channel_name IS NOT NULL"),
        "sku",
        own_gmv=m.sum_of("line_gmv", is_own_store),
        marketplace_gmv=m.sum_of("line_gmv", is_marketplace),
        own_margin=m.sum_of("line_contribution_margin", is_own_store),
        marketplace_margin=m.sum_of("line_contribution_margin", is_marketplace),
    )
    gap = rounded_percentage_point_diff(
        "own_margin", "own_gmv", "marketplace_margin", "marketplace_gmv"
    )
    return sku_totals.withColumn(
        "gap_points", F.when(F.expr("own_gmv > 0 AND marketplace_gmv > 0"), gap)
    )


def channel_margin_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's margin waterfall: gross sales less refunds, commission, COGS and uncosted revenue."""
    return cast_decimals_to_double(
        build_waterfall(Shop.from_parquet(spark, data_dir).ledger, "channel_id")
    )


def own_store_margin_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's own-store margin minus its marketplace margin, in percentage points."""
    return cast_decimals_to_double(
        compute_margin_gaps(Shop.from_parquet(spark, data_dir).ledger)
    )
