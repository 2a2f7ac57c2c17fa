"""Voucher redemption audits and spend reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.money import cast_decimals_to_double
from tallyline.functions.times import parse_date
from tallyline.operators.firsts import first_per_key
from tallyline.operators.lookup import HotKeyStats, lookup, mark_matches
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.cleaning import flag_status
from tallyline.plans.ledger.shop import Shop
from tallyline.workspace import materialize_parquet


def get_redeemed_order_customers(shop: Shop) -> DataFrame:
    """Materialize one row per (order, customer) for orders with a redemption, flagging any canceled line."""
    lines = mark_matches(
        shop.kept_lines,
        shop.table("voucher_usage"),
        "order_id",
        "is_redeemed",
        census=shop.census,
    )
    redeemed_lines = flag_status(lines.filter("is_redeemed"))
    return materialize_parquet(
        m.summarize(
            redeemed_lines,
            "order_id",
            "customer_id",
            has_canceled="bool_or(is_canceled)",
        )
    )


def audit_redemptions(
    redemptions: DataFrame, order_customers: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute five non-null audit flags per redemption. `order_customers` comes from `get_redeemed_order_customers`."""
    orders = m.summarize(
        order_customers, "order_id", has_canceled="bool_or(has_canceled)"
    )
    first_redemptions = m.summarize(
        redemptions, "order_id", first_seq="min(ingest_seq)"
    )
    periods_by_voucher = m.summarize(
        periods, "voucher_id", periods="collect_set(struct(start_date, end_date))"
    )
    hot_key_stats = HotKeyStats(
        redemptions, "voucher_id", "order_id", ["order_id", "customer_id"]
    )
    enriched = (
        redemptions.withColumn("date", parse_date("redeemed_at"))
        .transform(lookup, periods_by_voucher, "voucher_id", census=hot_key_stats)
        .transform(lookup, first_redemptions, "order_id", census=hot_key_stats)
        .transform(lookup, orders, "order_id", census=hot_key_stats)
        .transform(
            mark_matches,
            order_customers,
            ["order_id", "customer_id"],
            "is_buyer",
            census=hot_key_stats,
        )
    )
    in_period = "coalesce(exists(periods, p -> date BETWEEN p.start_date AND p.end_date), false)"
    return enriched.selectExpr(
        "ingest_seq",
        "voucher_id",
        "order_id",
        "has_canceled IS NULL AS unknown_order",
        "coalesce(has_canceled, false) AS orphan_voucher",
        "coalesce(ingest_seq > first_seq, false) AS is_stacked",
        "has_canceled IS NOT NULL AND customer_id IS NOT NULL AND NOT is_buyer AS other_customer",
        f"periods IS NOT NULL AND date IS NOT NULL AND NOT {in_period} AS out_of_period",
    )


def compute_voucher_spend(
    orders: DataFrame, vouchers_by_order: DataFrame, terms: DataFrame
) -> DataFrame:
    """Aggregate order count, GMV and spend per voucher. Spend is null if the voucher's terms are unknown.

    A `discount_value` below 1 is a discount rate; otherwise it is a fixed amount, capped at the order value.
    """
    terms = first_per_key(terms, "voucher_id", ["voucher_name", "discount_value"])
    redeemed_orders = lookup(
        orders.join(vouchers_by_order.dropna(), "order_id"),
        terms,
        "voucher_id",
        spread_by="order_id",
    )
    # Cast to lower-precision decimals so the product keeps its full scale.
    order_value = "CAST(greatest(gmv, 0) AS decimal(30,6))"
    discount_rate = "CAST(discount_value AS decimal(7,2))"
    spend = f"IF(discount_value < 1, {order_value} * {discount_rate}, IF({order_value} < discount_value, {order_value}, discount_value))"
    return m.summarize(
        redeemed_orders,
        *terms.columns,
        orders="count(*)",
        gmv="sum(gmv)",
        spend=f"sum({spend})",
    )


def voucher_redemption_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each redemption for an unknown or canceled order, stacking, a customer mismatch or an out-of-period date."""
    shop = Shop.from_parquet(spark, data_dir)
    return audit_redemptions(
        shop.table("voucher_usage"),
        get_redeemed_order_customers(shop),
        shop.table("promo_periods"),
    )


def voucher_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend per voucher, counting only the first voucher per order and excluding canceled orders."""
    shop = Shop.from_parquet(spark, data_dir)
    is_counted_sale = "is_counted AND is_sale"
    is_valid = f"bool_or({is_counted_sale}) AND NOT bool_or(is_canceled)"
    orders = m.summarize(
        shop.lines,
        "order_id",
        gmv=m.sum_of("line_gmv", is_counted_sale),
        is_valid=is_valid,
    ).filter("is_valid")
    vouchers_by_order = first_per_key(
        shop.table("voucher_usage"), "order_id", ["voucher_id"]
    )
    return cast_decimals_to_double(
        compute_voucher_spend(orders, vouchers_by_order, shop.table("voucher_terms"))
    )
