"""Enriches clean lines with channel, commission, margin and voucher data for the master layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.firsts import first_per_key
from tallyline.operators.lookup import HotKeyStats, lookup
from tallyline.plans.ledger.cleaning import CANCELED, CLEAN_COLUMNS, filter_by_status

MASTER_COLUMNS = (
    *CLEAN_COLUMNS,
    "category",
    "brand",
    "list_price",
    "channel_name",
    "commission_rate",
    "is_own_store",
    "voucher_id",
    "is_own_store_bool",
    "line_commission",
    "line_net_revenue",
    "line_gross_profit",
    "line_contribution_margin",
)


def add_channel(
    lines: DataFrame, channels: DataFrame, census: HotKeyStats | None = None
) -> DataFrame:
    """Add the channel name and commission rate. Only the string `TRUE` (case-insensitive) marks an own store."""
    channel_dim = first_per_key(
        channels, "channel_id", ["channel_name", "commission_rate", "is_own_store"]
    )
    channel_dim = channel_dim.withColumn(
        "is_own_store_bool", F.col("is_own_store").rlike(r"(?i)\Atrue\z")
    )
    return lookup(lines, channel_dim, "channel_id", census=census, minor=True).fillna(
        {"is_own_store_bool": False}
    )


def add_margins(lines: DataFrame) -> DataFrame:
    """Add commission, net revenue, gross profit and contribution margin.

    A null commission rate is treated as zero, and commission is refunded on reversals. A line
    with a null cost has revenue but a null margin.
    """
    return (
        lines.selectExpr(
            "*", "line_gmv * coalesce(commission_rate, 0.0) AS line_commission"
        )
        .selectExpr(
            "*",
            "line_gmv - line_commission AS line_net_revenue",
            "line_gmv - line_cogs AS line_gross_profit",
        )
        .selectExpr("*", "line_net_revenue - line_cogs AS line_contribution_margin")
    )


def resolve_order_vouchers(vouchers: DataFrame, deduped_lines: DataFrame) -> DataFrame:
    """Return the first voucher redeemed for each order, excluding orders with a canceled line."""
    canceled_orders = (
        filter_by_status(deduped_lines, CANCELED).select("order_id").distinct()
    )
    return first_per_key(vouchers, "order_id", ["voucher_id"]).join(
        canceled_orders, "order_id", "left_anti"
    )
