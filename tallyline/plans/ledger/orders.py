"""Aggregation to order grain, so that multi-line orders are counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import is_blank
from tallyline.operators.firsts import first_non_null
from tallyline.plans.ledger import measures as m


def roll_up_orders(lines: DataFrame, **extra_measures: str) -> DataFrame:
    """Aggregate sales lines to one row per order.

    An order's lines can have conflicting values, so promo label, customer and channel use the first non-null one.
    """
    orders = m.summarize(
        m.sales(lines).filter("order_id IS NOT NULL"),
        "order_id",
        gmv=m.NET_GMV,
        units=m.NET_UNITS,
        promo_label=first_non_null("promo_label"),
        line_count=m.LINES,
        customer_id=first_non_null("customer_id"),
        channel_id=first_non_null("channel_id"),
        order_ts="min(created_ts)",
        **extra_measures,
    )
    return orders.withColumn("order_date", F.to_date("order_ts"))


def is_promoted() -> Column:
    """Check for a non-blank promo label, whether or not it matches a known campaign."""
    return ~is_blank("promo_label")
