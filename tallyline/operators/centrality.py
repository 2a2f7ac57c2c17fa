"""PageRank and degree centrality on the co-occurrence graph of items that share baskets.

Only small baskets are expanded into weighted edges, since a basket of n items produces n^2 of them.
For large baskets, scores are propagated from items to baskets and back, which is linear in the number
of memberships, and neighbours are counted using bitmasks of 64 items each.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.itemsets import filter_multi_item_baskets
from tallyline.operators.lookup import HotKeyStats, explode_salts, lookup, assign_salt
from tallyline.operators.running import with_running_aggregates
from tallyline.workspace import delete_materialized, materialize_parquet

_SMALL_BASKET_SIZE = 8
_ITEMS_PER_SALT = 2048
_SLOW_CONVERGENCE_RATIO = 0.75
_STATIC_COLUMNS = ("id", "baskets", "total_weight")


def basket_centrality(
    basket_items_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    most_steps: int | None = None,
) -> DataFrame:
    """Compute `neighbours`, `total_weight` and the PageRank `score` for each `item` that shares a basket.

    `basket_items_df` must contain distinct (`basket`, `item`) rows and is scanned several times. An edge's
    weight is the number of shared baskets. Every score has a relative error of at most `tolerance`.
    Raises `RuntimeError` if that cannot be guaranteed within `most_steps` iterations, which defaults
    to the bound for standard power iteration.
    """
    multi_item_df = materialize_parquet(filter_multi_item_baskets(basket_items_df))
    items_df = multi_item_df.groupBy("item").agg(
        F.count("*").alias("baskets"),
        F.sum(F.col("size") - 1).alias("total_weight"),
        F.max(F.struct("size", "basket")).alias("largest"),
    )
    # Assign consecutive ids to items in the same large basket so that they occupy few bitmasks.
    items_df = materialize_parquet(
        with_running_aggregates(items_df, ["largest", "item"], number="id")
    )
    memberships_df = materialize_parquet(
        lookup(
            multi_item_df,
            items_df.select("item", "id"),
            "item",
            spread_by="basket",
            minor=True,
        ).drop("item")
    )
    edges_df = materialize_parquet(
        _edges(memberships_df.filter(F.col("size") <= _SMALL_BASKET_SIZE))
    )
    memberships_df = materialize_parquet(
        memberships_df.filter(F.col("size") > _SMALL_BASKET_SIZE)
    )
    return (
        items_df.join(
            _scores(items_df, edges_df, memberships_df, damping, tolerance, most_steps),
            "id",
        )
        .join(_count_neighbours(items_df, edges_df, memberships_df), "id")
        .select("item", "neighbours", "total_weight", "score")
    )


def _edges(memberships_df: DataFrame) -> DataFrame:
    """Build weighted edges from `id` to `target`, including self-loops. Sorted to aid map-side aggregation."""
    baskets_df = memberships_df.groupBy("basket").agg(F.collect_list("id").alias("ids"))
    pairs_df = baskets_df.selectExpr("ids", "explode(ids) AS target").selectExpr(
        "target", "explode(ids) AS id"
    )
    return (
        pairs_df.groupBy("target", "id")
        .agg(F.count("*").alias("weight"))
        .orderBy("target", "id")
    )


def _scores(
    items_df: DataFrame,
    edges_df: DataFrame,
    memberships_df: DataFrame,
    damping: float,
    tolerance: float,
    most_steps: int | None,
) -> DataFrame:
    num_items, graph_weight = items_df.selectExpr(
        "greatest(count(*), 1)", "coalesce(sum(total_weight), 1)"
    ).first()
    teleport = (1 - damping) / num_items
    min_score_per_weight = damping / graph_weight
    # An undamped random walk's stationary distribution is proportional to weight, which gives a good initial estimate.
    initial_score = teleport + min_score_per_weight * F.col("total_weight")
    state_df = items_df.select(
        *_STATIC_COLUMNS, initial_score.alias("guess"), initial_score.alias("earlier")
    )

    momentum = 1.0
    prev_residual_ratio = math.inf
    hot_key_stats = HotKeyStats(
        edges_df.select("id").union(memberships_df.select("id"))
    )
    for _ in range(
        most_steps or math.ceil(math.log(tolerance * teleport / 4, damping)) + 1
    ):
        # Every estimate is at least `min_score_per_weight` times its weight, so a residual within this bound
        # guarantees the tolerance: summed over all later iterations, each of the two terms is at most the score.
        residual_bound = (
            tolerance
            / 2
            * (teleport + (1 - damping) * min_score_per_weight * F.col("total_weight"))
        )
        updated_df = _walk(
            state_df, edges_df, memberships_df, hot_key_stats
        ).withColumn("score", teleport + damping * F.col("inflow"))
        prev_state_df = state_df
        state_df = materialize_parquet(
            updated_df.select(
                *_STATIC_COLUMNS,
                "score",
                (F.abs(F.col("score") - F.col("guess")) / residual_bound).alias(
                    "excess"
                ),
                (
                    F.col("earlier") + momentum * (F.col("score") - F.col("earlier"))
                ).alias("guess"),
                F.col("guess").alias("earlier"),
            )
        )
        delete_materialized(prev_state_df)
        residual_ratio, min_score_per_weight = state_df.selectExpr(
            "greatest(max(excess), 0)", "greatest(min(guess / total_weight), 0)"
        ).first()
        if residual_ratio <= 1:
            return state_df.select("id", "score")
        # Power iteration converges slowly on poorly connected graphs; momentum needs a third as many iterations.
        if residual_ratio > _SLOW_CONVERGENCE_RATIO * prev_residual_ratio:
            momentum = 2 / (1 + math.sqrt(1 - damping**2))
        prev_residual_ratio = residual_ratio
    raise RuntimeError(
        f"The scores did not settle to within {tolerance}; allow more steps."
    )


def _walk(
    state_df: DataFrame,
    edges_df: DataFrame,
    memberships_df: DataFrame,
    census: HotKeyStats,
) -> DataFrame:
    """Propagate each item's `guess` to its neighbours in proportion to edge weight, and add the sum as `inflow`."""
    contribs_df = state_df.withColumn("share", F.expr("guess / total_weight"))
    edge_contribs_df, basket_contribs_df = (
        lookup(
            df,
            contribs_df.select("id", "share"),
            "id",
            spread_by=salt_col,
            census=census,
            minor=True,
        )
        for df, salt_col in ((edges_df, "target"), (memberships_df, "basket"))
    )
    basket_totals_df = basket_contribs_df.groupBy("basket", "size").agg(
        F.sum("share").alias("pot")
    )
    messages_df = (
        _salted_join_on_basket(memberships_df, basket_totals_df)
        .select("id", "pot")
        .union(edge_contribs_df.selectExpr("target", "weight * share"))
    )
    received_df = messages_df.groupBy("id").agg(F.sum("pot").alias("received"))
    return contribs_df.join(received_df, "id").withColumn(
        "inflow", F.expr("received - baskets * share")
    )


def _count_neighbours(
    items_df: DataFrame, edges_df: DataFrame, memberships_df: DataFrame
) -> DataFrame:
    """Count the distinct neighbours of each item.

    Items found only in small baskets are counted from their edges. Other items start from the size of
    their largest basket, whose pairs are never enumerated, and add the neighbours outside it.
    """
    large_basket_items_df = items_df.filter(F.col("largest.size") > _SMALL_BASKET_SIZE)
    largest_df = materialize_parquet(
        large_basket_items_df.selectExpr("id", "largest.basket AS largest_basket")
    )
    edges_df = lookup(
        edges_df.selectExpr("target AS id", "id AS other"),
        largest_df,
        "id",
        spread_by="other",
        minor=True,
    )
    other_memberships_df = lookup(
        memberships_df, largest_df, "id", spread_by="basket", minor=True
    ).filter("basket <> largest_basket")

    item_bit = F.expr("shiftleft(1L, int(id % 64))")
    basket_masks_df = memberships_df.groupBy(
        "basket", "size", F.expr("id DIV 64 AS word")
    ).agg(F.bit_or(item_bit).alias("mask"))
    edge_masks_df = edges_df.dropna().selectExpr(
        "id", "largest_basket", "other DIV 64", "shiftleft(1L, int(other % 64))"
    )
    neighbour_masks_df = (
        _salted_join_on_basket(other_memberships_df, basket_masks_df)
        .select("id", "largest_basket", "word", "mask")
        .union(edge_masks_df)
        .groupBy("id", "largest_basket", "word")
        .agg(F.bit_or("mask").alias("reached"))
    )
    largest_masks_df = materialize_parquet(
        basket_masks_df.selectExpr("basket AS largest_basket", "word", "mask")
    )
    joined_df = lookup(
        materialize_parquet(neighbour_masks_df),
        largest_masks_df,
        ["largest_basket", "word"],
        spread_by="id",
        minor=True,
    )
    counts_df = (
        joined_df.selectExpr("id", "bit_count(reached & ~coalesce(mask, 0L)) AS found")
        .union(large_basket_items_df.selectExpr("id", "largest.size - 1"))
        .union(
            edges_df.filter("largest_basket IS NULL AND id <> other").selectExpr(
                "id", "1"
            )
        )
    )
    return counts_df.groupBy("id").agg(F.sum("found").alias("neighbours"))


def _salted_join_on_basket(
    memberships_df: DataFrame, per_basket_df: DataFrame
) -> DataFrame:
    """Join on `basket`, salting the join key in proportion to basket size to avoid skew."""
    num_salts = F.ceil(F.col("size") / _ITEMS_PER_SALT)
    replicated_df = per_basket_df.withColumn("lane", explode_salts(num_salts)).drop(
        "size"
    )
    return memberships_df.withColumn("lane", assign_salt("id", num_salts)).join(
        replicated_df, ["basket", "lane"]
    )
