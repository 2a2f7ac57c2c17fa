"""Exact top-k maximum inner product search, with one ball tree per shard.

Candidates are partitioned into shards and queries into blocks, both of bounded size. Each task searches
one (shard, block) pair. A pilot pass over a few shards gives a lower bound on each query's k-th score.
The remaining shards prune tree nodes that cannot reach that bound and return only matches that do.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.ball_tree import NO_SCORE, BallTree
from tallyline.llm.tasks import ship_library
from tallyline.operators.firsts import top_per_key
from tallyline.operators.lookup import explode_salts, assign_salt
from tallyline.workspace import materialize_parquet

_SHARDS_PER_PILOT = 16

# Below this squared norm, the inner product of any two vectors fits in a 64-bit integer.
_MAX_SQUARED_NORM = 9e18


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Null, non-finite and int64-overflowing values become null."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    task_components: int = 1 << 21,
    leaf_rows: int = 64,
) -> DataFrame:
    """Return up to `k` highest inner products per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need an integer `id_col` and an integer array `vector_col` (see `quantize`); other
    columns are ignored. Ties are broken by the smaller id, and shorter vectors are zero-padded.
    Rows are dropped if the id, the vector or any component is null, or if the norm is large enough to
    overflow a score. Rows are deduplicated by id, keeping the lexicographically smallest vector. If
    either input is empty, so is the result. Each shard and block is limited to roughly
    `task_components` vector components.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")
    spark = queries_df.sparkSession
    ship_library(spark)
    queries_df, candidates_df = (
        materialize_parquet(_select_valid_vectors(df, id_col, vector_col))
        for df in (queries_df, candidates_df)
    )
    num_blocks = _estimate_num_partitions(queries_df, task_components)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(
        _estimate_num_partitions(candidates_df, task_components),
        shuffle_partitions // num_blocks,
        2,
    )
    num_pilot_shards = math.ceil(num_shards / _SHARDS_PER_PILOT)

    def search_cogroup(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, k, skip_own_id, leaf_rows)

    def search_shards(
        bounded_queries_df: DataFrame, first_shard: int, last_shard: int
    ) -> DataFrame:
        blocks_df = bounded_queries_df.withColumn(
            "block", assign_salt("id", F.lit(num_blocks))
        )
        blocks_df = blocks_df.selectExpr(
            "*", f"explode(sequence({first_shard}L, {last_shard}L)) AS shard"
        )
        shards_df = candidates_df.withColumn(
            "shard", assign_salt("id", F.lit(num_shards))
        ).filter(F.col("shard").between(first_shard, last_shard))
        shards_df = shards_df.withColumn("block", explode_salts(F.lit(num_blocks)))
        cogrouped = blocks_df.groupBy("shard", "block").cogroup(
            shards_df.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            search_cogroup, "query_id bigint, vec_id bigint, score bigint"
        )

    def select_top_k(matches_df: DataFrame) -> DataFrame:
        return top_per_key(
            matches_df, ["query_id"], [F.desc("score"), "vec_id"], k, number="rank"
        )

    pilot_df = materialize_parquet(
        select_top_k(
            search_shards(
                queries_df.withColumn("floor", F.lit(None).cast("bigint")),
                0,
                num_pilot_shards - 1,
            )
        )
    )
    lower_bounds_df = pilot_df.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    remaining_df = search_shards(
        queries_df.join(lower_bounds_df, "id", "left"), num_pilot_shards, num_shards - 1
    )
    return select_top_k(pilot_df.drop("rank").unionByName(remaining_df)).select(
        "query_id", "rank", "vec_id", "score"
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors_df = df.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")
    )
    if not dict(vectors_df.dtypes)["vector"].endswith("int>"):
        raise TypeError(
            f"Column {vector_col} must hold arrays of integers; see `quantize`."
        )
    squared_norm = F.expr(
        "aggregate(vector, 0D, (total, x) -> total + CAST(x AS double) * x)"
    )
    valid_df = vectors_df.filter(
        F.col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return top_per_key(valid_df, ["id"], ["vector"], 1).select("id", "vector")


def _estimate_num_partitions(vectors_df: DataFrame, max_components: int) -> int:
    return vectors_df.selectExpr(
        f"greatest(ceil(count(*) * max(size(vector) + 1) / {max_components}), 1)"
    ).first()[0]


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool, leaf_rows: int
) -> pa.Table:
    query_ids = query_block["id"].to_numpy()
    scores = ids = np.full((len(query_block), k), NO_SCORE)
    if len(query_block) and len(shard):
        num_dims = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (query_block, shard)
        )
        tree = BallTree(shard["id"].to_numpy(), _to_matrix(shard, num_dims), leaf_rows)
        lower_bounds = query_block["floor"].fill_null(NO_SCORE).to_numpy()
        scores, ids = tree.search(
            query_ids if skip_own_id else None,
            _to_matrix(query_block, num_dims),
            k,
            lower_bounds,
        )
    match_idx = np.nonzero(scores > NO_SCORE)
    return pa.table(
        {
            "query_id": query_ids[match_idx[0]],
            "vec_id": ids[match_idx],
            "score": scores[match_idx],
        }
    )


def _to_matrix(table: pa.Table, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(table), num_dims), np.int64)
    has_value = (
        np.arange(num_dims) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(table["vector"]).to_numpy()
    return matrix
