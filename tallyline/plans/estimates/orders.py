"""Approximate order value percentiles and stratified order samples for manual audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import cast_decimals_to_double
from tallyline.functions.times import year_month
from tallyline.operators.firsts import top_per_key
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.orders import is_promoted
from tallyline.plans.ledger.shop import Shop
from tallyline.workspace import checkpoint_df

# The relative rank error within each group is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def estimate_value_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles by channel and promotion flag.

    Each estimate is an observed order value, not an interpolation.
    """
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    estimates = m.summarize(
        orders,
        "channel_id",
        is_promoted().alias("is_promo"),
        orders="count(*)",
        marks=f"percentile_approx(double(gmv), array({fractions}), {_PERCENTILE_ACCURACY})",
    )
    return estimates.selectExpr(
        "* EXCEPT (marks)",
        *(f"marks[{i}] AS p{percentile}" for i, percentile in enumerate(percentiles)),
    )


def stratified_sample(orders: DataFrame, size: int = 25, seed: int = 0) -> DataFrame:
    """Sample up to `size` orders per channel and month, each weighted by the number of orders it represents.

    Orders with the lowest hash of id and seed are selected, so the sample is deterministic regardless of row order.
    """
    stratum = F.struct("channel_id", year_month("order_date").alias("year_month"))
    population = checkpoint_df(
        orders.select("order_id", "gmv", stratum.alias("stratum"))
    )
    sampled = top_per_key(
        population, ["stratum"], [F.xxhash64("order_id", F.lit(seed)), "order_id"], size
    )
    return sampled.join(
        m.summarize(population, "stratum", stratum_orders="count(*)"), "stratum"
    ).selectExpr(
        "order_id",
        "stratum.*",
        "gmv",
        "stratum_orders",
        f"stratum_orders / least(stratum_orders, {size}) AS weight",
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order value percentiles by channel and promotion flag, since bulk orders skew the mean."""
    return estimate_value_percentiles(Shop.from_parquet(spark, data_dir).orders)


def audit_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 25 orders per channel and month, with sampling weights."""
    return cast_decimals_to_double(
        stratified_sample(Shop.from_parquet(spark, data_dir).orders)
    )
