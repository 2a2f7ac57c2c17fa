"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the lowest-hash node among itself and its neighbours. The graph
shrinks by a constant factor per iteration regardless of topology, so long chains take O(log n)
iterations and the total work is linear in the number of edges. The first iterations use the lowest id
instead, which immediately collapses the common case of a star centred on its lowest-id node.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.lookup import HotKeyStats, lookup
from tallyline.workspace import materialize_parquet

_ID_ORDERED_ITERATIONS = 3


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the `component` of each non-isolated `node`, given undirected (`node`, `other`) edges.

    Each component is identified by one of its nodes. Self-loops are ignored.
    """
    parent_dfs = []
    remaining_edges_df = _materialize_edges(edges_df)
    for iteration in count():
        parent_dfs.append(
            materialize_parquet(_choose_parents(remaining_edges_df, iteration))
        )
        remaining_edges_df = _materialize_edges(
            _contract_edges(remaining_edges_df, parent_dfs[-1])
        )
        if remaining_edges_df.isEmpty():
            break

    roots_df = parent_dfs.pop()
    for parents_df in reversed(parent_dfs):
        joined_df = lookup(
            parents_df, roots_df.toDF("parent", "root"), "parent", spread_by="node"
        )
        roots_df = materialize_parquet(
            joined_df.selectExpr("node", "coalesce(root, parent) AS parent")
        )
    return roots_df.toDF("node", "component")


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.filter("node <> other").selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return materialize_parquet(canonical_df.distinct())


def _choose_parents(edges_df: DataFrame, iteration: int) -> DataFrame:
    endpoints = F.explode(F.array("node", "other")).alias("node")
    if iteration < _ID_ORDERED_ITERATIONS:
        return (
            edges_df.select(F.col("node").alias("offer"), endpoints)
            .groupBy("node")
            .agg(F.min("offer").alias("parent"))
        )
    hashed_endpoints = (
        F.struct(
            F.xxhash64(F.lit(iteration), endpoint).alias("hash"),
            F.col(endpoint).alias("id"),
        )
        for endpoint in ("node", "other")
    )
    candidates_df = edges_df.select(
        F.least(*hashed_endpoints).alias("offer"), endpoints
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["id"].alias("parent"))


def _contract_edges(edges_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    with_node_parent_df = lookup(edges_df, parents_df, "node", spread_by="other")
    other_parents_df = parents_df.toDF("other", "other_parent")
    with_both_parents_df = lookup(
        with_node_parent_df,
        other_parents_df,
        "other",
        spread_by="node",
        census=HotKeyStats(edges_df),
    )
    return with_both_parents_df.selectExpr("parent AS node", "other_parent AS other")
