"""Detect accounts that redeem vouchers on each other's orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.components import connected_components
from tallyline.operators.lookup import lookup, mark_matches
from tallyline.plans.campaigns.vouchers import get_redeemed_order_customers
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.shop import Shop
from tallyline.workspace import materialize_parquet


def account_links(order_customers: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Build edges (`node`, `other`) connecting the redeemers and buyers of each order.

    Linking each account to the order's lowest customer ID yields the same connected components as
    pairing every redeemer with every buyer, with only one edge per account.
    """
    redeemers = redemptions.selectExpr("order_id", "customer_id", "false AS is_buyer")
    order_accounts = (
        order_customers.selectExpr("order_id", "customer_id", "true AS is_buyer")
        .union(redeemers)
        .dropna()
    )
    order_hubs = m.summarize(
        order_accounts,
        "order_id",
        hub="min(customer_id)",
        has_both="min(is_buyer) <> max(is_buyer)",
    )
    joined = lookup(
        order_accounts,
        order_hubs.filter("has_both"),
        "order_id",
        spread_by="customer_id",
    )
    return joined.filter("customer_id <> hub").selectExpr(
        "customer_id AS node", "hub AS other"
    )


def find_connected_accounts(edges: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return one row per linked account. Each group is a connected component, identified by its lowest customer ID."""
    accounts = connected_components(edges).toDF("customer_id", "component")
    accounts = materialize_parquet(
        mark_matches(
            accounts, exclusions, "customer_id", "is_listed", spread_by="customer_id"
        )
    )
    groups = m.summarize(
        accounts,
        "component",
        group_id="min(customer_id)",
        group_size="count(*)",
        group_has_listed="bool_or(is_listed)",
    )
    return lookup(accounts, groups, "component", spread_by="customer_id").select(
        "customer_id", "group_id", "group_size", "is_listed", "group_has_listed"
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by voucher redemptions to surface abuse rings and links to excluded accounts."""
    shop = Shop.from_parquet(spark, data_dir)
    edges = account_links(
        get_redeemed_order_customers(shop), shop.table("voucher_usage")
    )
    return find_connected_accounts(edges, shop.table("exclusion_list"))
