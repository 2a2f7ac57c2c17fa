"""Comparison of orders with and without a promotion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import (
    average_order_value,
    round_amounts,
    cast_decimals_to_double,
)
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.orders import is_promoted
from tallyline.plans.ledger.shop import Shop


def promotion_class() -> Column:
    """Return a column that labels each order as `Promotion` or `No Promotion`."""
    return F.when(is_promoted(), "Promotion").otherwise("No Promotion")


def promotion_report(orders: DataFrame) -> DataFrame:
    """Aggregate orders by promotion class. A class with no orders is omitted."""
    label = promotion_class().alias("label")
    totals = m.summarize(
        orders, label, orders="count(*)", gmv="sum(gmv)", units="sum(units)"
    )
    return round_amounts(totals.withColumn("aov", average_order_value("gmv", "orders")))


def promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, GMV, units and average order value for orders with and without a promotion."""
    return cast_decimals_to_double(
        promotion_report(Shop.from_parquet(spark, data_dir).orders)
    ).orderBy("label")
