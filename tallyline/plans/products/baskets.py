"""Market basket analysis. A basket is the set of distinct SKUs on the sales lines of one order."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.centrality import basket_centrality
from tallyline.operators.itemsets import find_frequent_itemsets
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.shop import Shop
from tallyline.workspace import materialize_parquet

MAX_BUNDLE_SIZE = 4


def build_basket_items(lines: DataFrame) -> DataFrame:
    """Materialize one row per `basket` and `item`."""
    return materialize_parquet(
        m.sales(lines)
        .selectExpr("order_id AS basket", "sku AS item")
        .dropna()
        .distinct()
    )


def find_attach_pairs(basket_items: DataFrame, min_orders: int = 5) -> DataFrame:
    """Return the SKU pairs that co-occur in at least `min_orders` baskets, with attach rates and lift.

    A lift above 1 means that two SKUs co-occur more often than expected if they were independent.
    """
    pairs = find_frequent_itemsets(basket_items, min_orders, max_size=2).selectExpr(
        "baskets AS pair_orders",
        "IF(items[0].name < items[1].name, items, reverse(items)) AS pair",
    )
    return pairs.selectExpr(
        "pair[0].name AS sku_a",
        "pair[1].name AS sku_b",
        "pair_orders",
        "pair[0].baskets AS orders_a",
        "pair[1].baskets AS orders_b",
    ).selectExpr(
        "*",
        "pair_orders / orders_a AS attach_rate_a",
        "pair_orders / orders_b AS attach_rate_b",
        f"double(pair_orders) * {_count_baskets(basket_items)} / (double(orders_a) * orders_b) AS lift",
    )


def bundles(
    basket_items: DataFrame, min_orders: int = 5, one_in: int = 100_000
) -> DataFrame:
    """Return the frequent itemsets of two to four SKUs, with their support.

    A bundle must appear in at least `min_orders` baskets and have a support of at least
    1 / `one_in`, which is the stricter threshold for a large shop.
    """
    basket_count = _count_baskets(basket_items)
    itemsets = find_frequent_itemsets(
        basket_items, max(min_orders, math.ceil(basket_count / one_in)), MAX_BUNDLE_SIZE
    )
    return itemsets.selectExpr(
        "sort_array(items.name) AS skus", "baskets AS orders"
    ).selectExpr(
        *(f"get(skus, {index}) AS sku_{index + 1}" for index in range(MAX_BUNDLE_SIZE)),
        "size(skus) AS bundle_size",
        "orders",
        f"orders / {basket_count} AS support",
    )


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()


def basket_attach_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKU pairs bought together at least five times, with the attach rate in each direction."""
    return find_attach_pairs(
        build_basket_items(Shop.from_parquet(spark, data_dir).lines)
    )


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bundle candidates: sets of two to four SKUs that are frequently ordered together."""
    return bundles(build_basket_items(Shop.from_parquet(spark, data_dir).lines))


def anchor_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's PageRank in the co-purchase graph. A high score marks a SKU that drives cross-sales."""
    return basket_centrality(
        build_basket_items(Shop.from_parquet(spark, data_dir).lines)
    ).withColumnRenamed("item", "sku")
