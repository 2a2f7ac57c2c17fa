"""Exact frequent itemsets of bounded size, mined level by level with joins.

Spark ML's FP-growth cannot limit itemset size, so a few identical bulk orders would make it enumerate
all of their subsets. This module uses three lossless pruning rules:

- Only items that meet the minimum support on their own are considered.
- A pair that shares m baskets still shares one after dropping each item's m - 1 largest baskets (prefix
  filtering). Bulk baskets therefore generate almost no candidates; they only verify those found elsewhere.
- An itemset is extended only through a frequent pair, and only with more frequent items, which are few.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.firsts import top_per_key
from tallyline.operators.lookup import HotKeyStats, explode_salts, lookup, assign_salt
from tallyline.workspace import materialize_parquet

_BULK_BASKET_SIZE = 16
# Deferring fewer baskets than prefix filtering allows is safe; this cap keeps each item's list short.
_MAX_DEFERRED_BASKETS = 64
_ITEMS_PER_TILE = 256


def filter_multi_item_baskets(basket_items: DataFrame) -> DataFrame:
    """Filter distinct (`basket`, `item`) rows to baskets with multiple items, and add the basket `size`."""
    basket_sizes = (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    return lookup(basket_items, basket_sizes, "basket", spread_by="item").filter(
        "size IS NOT NULL"
    )


def find_frequent_itemsets(
    basket_items: DataFrame, minimum: int, max_size: int
) -> DataFrame:
    """Find itemsets of 2 to `max_size` items that occur in at least `minimum` baskets.

    `basket_items` must contain distinct (`basket`, `item`) rows and is scanned several times. The result has
    `baskets` (the support count) and `items`, an array of structs with each item's `name` and own `baskets` count.
    """
    item_support = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= minimum)
    )
    with_support = lookup(
        filter_multi_item_baskets(basket_items),
        item_support,
        "item",
        spread_by="basket",
        census=HotKeyStats(basket_items),
    )
    basket_items = materialize_parquet(
        with_support.filter("baskets IS NOT NULL").selectExpr(
            "basket", "size", "struct(baskets, item AS name) AS item"
        )
    )

    direct_pairs, deferred_pairs, frequent_pairs = _find_frequent_pairs(
        basket_items, minimum
    )
    levels = [frequent_pairs.selectExpr("array(first, second) AS items", "baskets")]
    occurrences = direct_pairs.unionByName(deferred_pairs).selectExpr(
        "basket", "array(first, second) AS items"
    )
    extensions = None
    for size in range(2, max_size):
        # Materialize occurrences only once their itemset is known to be frequent.
        frequent_occurrences = materialize_parquet(
            lookup(occurrences, levels[-1], "items", spread_by="basket").filter(
                "baskets IS NOT NULL"
            )
        )
        extensions = extensions or frequent_occurrences.selectExpr(
            "basket", "items[0] AS last", "items[1] AS next"
        )
        extended = frequent_occurrences.withColumn(
            "last", F.col("items")[size - 1]
        ).join(extensions, ["basket", "last"])
        occurrences = extended.selectExpr(
            "basket", "array_append(items, next) AS items"
        )
        levels.append(
            materialize_parquet(
                occurrences.groupBy("items")
                .agg(F.count("*").alias("baskets"))
                .filter(f"baskets >= {minimum}")
            )
        )
    return reduce(DataFrame.union, levels)


def _find_frequent_pairs(
    basket_items: DataFrame, minimum: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return directly generated pair occurrences, occurrences in deferred baskets, and frequent pair counts.

    The first two have `basket`, `first` and `second`, and together cover all occurrences of every frequent
    pair. The first stays lazy: its rows are counted on the fly and never materialized.
    """
    bulk_items = basket_items.filter(F.col("size") > _BULK_BASKET_SIZE)
    deferred_items = materialize_parquet(
        top_per_key(
            bulk_items,
            ["item"],
            [F.desc("size"), "basket"],
            min(minimum - 1, _MAX_DEFERRED_BASKETS),
        )
    )
    direct_pairs = _generate_pairs_by_tile(
        basket_items.join(deferred_items, ["basket", "item"], "left_anti")
    )

    deferred_by_item = deferred_items.groupBy("item").agg(
        F.collect_list("basket").alias("left")
    )
    pair_counts = direct_pairs.groupBy("first", "second").agg(
        F.count("*").alias("baskets")
    )
    hot_key_stats = HotKeyStats(
        basket_items.selectExpr("item AS first", "item AS second"), "first", "second"
    )
    for side, other_side in (("first", "second"), ("second", "first")):
        pair_counts = lookup(
            pair_counts,
            deferred_by_item.toDF(side, f"{side}_left"),
            side,
            spread_by=other_side,
            census=hot_key_stats,
        )
    deferred_baskets_sql = "array_union(coalesce(first_left, array()), coalesce(second_left, array())) AS unseen"
    pair_counts = pair_counts.selectExpr(
        "first", "second", "baskets", deferred_baskets_sql
    )
    candidates = materialize_parquet(
        pair_counts.filter(F.col("baskets") + F.size("unseen") >= minimum)
    )

    deferred_pairs = candidates.select(
        F.explode("unseen").alias("basket"), "first", "second"
    )
    for side in ("first", "second"):
        deferred_pairs = deferred_pairs.join(
            basket_items.selectExpr("basket", f"item AS {side}"),
            ["basket", side],
            "left_semi",
        )
    partial_counts = candidates.drop("unseen").union(
        deferred_pairs.selectExpr("first", "second", "1L")
    )
    pair_support = partial_counts.groupBy("first", "second").agg(
        F.sum("baskets").alias("baskets")
    )
    return (
        direct_pairs,
        deferred_pairs,
        materialize_parquet(pair_support.filter(F.col("baskets") >= minimum)),
    )


def _generate_pairs_by_tile(basket_items: DataFrame) -> DataFrame:
    """Generate item pairs with a tiled self-join, so no single task processes an entire large basket."""
    num_tiles = F.ceil(F.col("size") / _ITEMS_PER_TILE)
    item_salt = assign_salt("item", num_tiles)
    all_salts = explode_salts(num_tiles)
    left = basket_items.select(
        "basket",
        item_salt.alias("row"),
        all_salts.alias("column"),
        F.col("item").alias("first"),
    )
    right = basket_items.select(
        "basket",
        all_salts.alias("row"),
        item_salt.alias("column"),
        F.col("item").alias("second"),
    )
    pairs = left.join(right.hint("merge"), ["basket", "row", "column"]).filter(
        "first < second"
    )
    return pairs.select("basket", "first", "second")
