"""Cancellation risk scoring for recent orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.firsts import first_non_null
from tallyline.operators.lookup import HotKeyStats
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.cleaning import (
    IS_INTERNAL,
    add_amounts,
    add_times,
    flag_listed_customers,
    flag_status,
    flag_zero_priced,
)
from tallyline.plans.ledger.orders import is_promoted
from tallyline.plans.ledger.shop import Shop
from tallyline.plans.models.chance import add_probability
from tallyline.workspace import checkpoint_df

# All features are available at the time the order is placed.
FEATURES = {
    "channel": "channel_id",
    "time_of_day": "string(hour(order_ts) DIV 3)",
    "value": "round(log2(1 + greatest(gmv, 0)))",
    "lines": "round(2 * log2(line_count))",
    "promotion": "int(is_promo)",
}


def build_placed_orders(
    deduped_lines: DataFrame, exclusions: DataFrame, census: HotKeyStats | None = None
) -> DataFrame:
    """Build orders as placed, including canceled lines but excluding reversals, internal lines and undated orders."""
    typed_lines = add_amounts(
        add_times(flag_listed_customers(deduped_lines, exclusions, census))
    )
    placed_lines = flag_status(flag_zero_priced(typed_lines)).filter(
        f"order_id IS NOT NULL AND is_sale AND NOT ({IS_INTERNAL})"
    )
    orders = m.summarize(
        placed_lines.withColumn("is_promo", is_promoted()),
        "order_id",
        order_date="min(date)",
        was_canceled="bool_or(is_canceled)",
        order_ts="min(created_ts)",
        channel_id=first_non_null("channel_id"),
        gmv=m.NET_GMV,
        line_count=m.LINES,
        is_promo="bool_or(is_promo)",
    )
    return orders.filter("order_date IS NOT NULL")


def score_recent_orders(orders: DataFrame, days: int = 90) -> DataFrame:
    """Predict cancellation `risk` for orders in the last `days` days, training on earlier orders."""
    orders = checkpoint_df(orders)
    is_recent = (
        F.datediff(F.lit(orders.select(F.max("order_date")).first()[0]), "order_date")
        < days
    )
    scored = add_probability(
        orders.filter(is_recent),
        "risk",
        orders.filter(~is_recent),
        "was_canceled",
        FEATURES,
    )
    return scored.select("order_id", "order_date", "was_canceled", "risk")


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation probability and outcome to date for each order in the last 90 days."""
    shop = Shop.from_parquet(spark, data_dir)
    return score_recent_orders(
        build_placed_orders(shop.kept_lines, shop.table("exclusion_list"), shop.census)
    )
