from __future__ import annotations

import math
from operator import mul
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm.ball_tree import NO_SCORE, BallTree
from tallyline.llm.jobs import nearest_vectors
from tallyline.llm.vector_search import quantize, top_inner_products
from tests.llm.support import assert_matches_sql, add_extra_columns
from tests.support import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    results = []
    for query_id, query in vectors.items():
        ranked = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def test_ball_tree_prunes_most_clustered_vectors_and_lower_bound_prunes_more():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-200, 200, (40, 16)).repeat(100, axis=0) + rng.integers(
        -5, 5, (4000, 16)
    )
    queries = vectors[::100]
    ids = np.arange(len(vectors))
    tree = BallTree(ids, vectors, 16)
    scores, top_ids = tree.search(None, queries, 5, np.full(len(queries), NO_SCORE))
    assert (top_ids == np.argsort(-queries @ vectors.T, kind="stable")[:, :5]).all()
    assert tree.products_computed < 0.3 * len(queries) * len(vectors)

    bounded_tree = BallTree(ids, vectors, 16)
    assert (bounded_tree.search(None, queries, 5, scores[:, -1])[1] == top_ids).all()
    assert bounded_tree.products_computed < tree.products_computed


def test_partitioned_search_matches_brute_force_with_ties_and_edge_case_rows(spark):
    rng = Random(2)
    vectors = {
        vec_id: [rng.randint(-2, 2) for _ in range(4)] for vec_id in range(-20, 130)
    }
    vectors |= dict.fromkeys(range(200, 270), [2, 2, 2, 2])
    vectors |= {
        300: [],
        301: [9],
        302: [0] * 4,
        303: [2**30 + 1, 1, 0, 0, 7],
        304: [2**30 + 1, 2],
    }
    invalid_rows = [
        (None, [9] * 4),
        (400, None),
        (401, [9, None, 9, 9]),
        (402, [2**40] * 4),
        (301, [10]),
        (301, [9]),
    ]
    df = add_extra_columns(
        spark.createDataFrame([*vectors.items(), *invalid_rows], SCHEMA),
        "id",
        "score",
        "shard",
    )
    assert_same_rows(
        top_inner_products(df, df, 5, task_components=300, leaf_rows=4),
        brute_force_top_k(vectors, 5),
    )


def test_fewer_than_k_candidates_and_empty_input(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, [-3, 1])], SCHEMA).coalesce(1)
    top_k_df = top_inner_products(df.filter("vec_id = 1"), df, 5, skip_own_id=False)
    assert_same_rows(top_k_df, [(1, 1, 1, 5), (1, 2, 2, -1)])
    assert top_inner_products(df, df.filter("false"), 5).collect() == []
    assert top_inner_products(df.filter("false"), df, 5).collect() == []


def test_quantizes_floats_and_rejects_unquantized_embeddings(spark):
    components = [0.5, -0.001, math.nan, -math.inf, None, 1e30]
    df = spark.createDataFrame([(1, components)], "vec_id int, embedding array<float>")
    assert df.select(quantize(F.col("embedding"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]
    with pytest.raises(TypeError, match="integers"):
        top_inner_products(df, df, 1)


def test_nearest_vectors_job_matches_reference_sql(spark, medium_tables):
    assert_matches_sql(
        nearest_vectors(spark, medium_tables), "nearest_vectors", medium_tables
    )
