"""Tests comparing operators with brute-force results, using the query plans chosen for large tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyline.operators.centrality import basket_centrality
from tallyline.operators.components import connected_components
from tallyline.operators.dates import tag_period
from tallyline.operators.firsts import deduplicate_keep_first
from tallyline.operators.itemsets import find_frequent_itemsets
from tallyline.operators.lookup import fits_broadcast, lookup, mark_matches
from tallyline.operators.near_match import find_nearest_code
from tallyline.operators.running import with_running_aggregates
from tallyline.session import overriding
from tallyline.workspace import materialize_parquet
from tests.support import assert_same_rows, collect_rows


def get_max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark, as_if_large):
    """Yield a DataFrame where a third of the rows share a hot key and another third have a null key."""
    with overriding(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield spark.range(30_000).selectExpr(
            "id AS ingest_seq",
            "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key",
            "IF(id % 7 = 0, NULL, pmod(hash(id), 1000)) AS value",
        )


def test_lookup_avoids_skew_on_hot_and_null_keys(spark, skewed):
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 2 AS doubled")
    joined_df = lookup(skewed, lookup_df, "key")
    assert get_max_partition_share(joined_df) < 0.16
    assert_same_rows(
        joined_df, collect_rows(skewed.selectExpr("*", "IF(key < 400, key * 2, NULL)"))
    )


def test_only_small_tables_are_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


def test_mark_matches_does_not_drop_or_duplicate_rows(spark):
    df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, None)], "ingest_seq long, key string"
    )
    lookup_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert_same_rows(
        mark_matches(df, lookup_df, "key", "found"),
        [(1, "a", True), (2, "b", False), (3, None, False)],
    )


def test_duplicates_are_dropped_before_shuffle(skewed):
    deduped_df = deduplicate_keep_first(skewed, "key")
    assert (
        "row_number(), 1, Partial"
        in deduped_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(
        deduped_df.select("key", "ingest_seq"),
        collect_rows(skewed.groupBy("key").min("ingest_seq")),
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_match_window_functions_without_skew(skewed, keys):
    order_by = [F.desc("ingest_seq")]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    expected_df = skewed.select(
        "*",
        F.row_number().over(window),
        F.coalesce(F.sum("value").over(window), F.lit(0)),
        F.max("value").over(window),
        F.lag("value").over(window),
    )
    aggregates = {
        "sums": {"total": "value"},
        "maxima": {"peak": "value"},
        "previous": {"before": "value"},
    }
    result_df = with_running_aggregates(
        skewed, order_by, partition_by=keys, **aggregates
    )
    assert get_max_partition_share(result_df) < 0.3
    assert_same_rows(result_df, collect_rows(expected_df))


def test_tag_period_handles_overlaps_and_null_or_max_end_dates(spark):
    periods_df = spark.createDataFrame(
        [
            (4, date(2024, 1, 1), date(9999, 12, 31)),
            (3, date(2024, 1, 31), date(2024, 3, 1)),
            (2, date(2024, 2, 9), date(2024, 2, 1)),
            (1, date(2020, 1, 1), None),
        ],
        "ingest_seq long, start_date date, end_date date",
    )
    expected = {
        None: None,
        date(2023, 12, 31): None,
        date(2024, 1, 30): 4,
        date(2024, 2, 5): 3,
        date(2024, 3, 1): 3,
    }
    dates_df = spark.createDataFrame(
        list(enumerate(expected)), "ingest_seq long, date date"
    )
    assert_same_rows(
        tag_period(dates_df, periods_df).select("date", "period.ingest_seq"),
        expected.items(),
    )


def test_nearest_code_matches_brute_force(spark, as_if_large):
    def levenshtein(left: str, right: str) -> int:
        if not left or not right:
            return len(left) + len(right)
        substitution_cost = levenshtein(left[1:], right[1:]) + (left[0] != right[0])
        return min(
            substitution_cost,
            levenshtein(left[1:], right) + 1,
            levenshtein(left, right[1:]) + 1,
        )

    rng = random.Random(2)
    probes, candidates = (
        ["".join(rng.choices("ABé🌿", k=rng.randint(1, 4))) for _ in range(size)]
        for size in (150, 25)
    )
    nearest = {
        probe: min((levenshtein(probe, code), f"#{code}") for code in candidates)
        for probe in probes
    }
    result_df = find_nearest_code(
        spark.createDataFrame([(code,) for code in probes], "code string"),
        spark.createDataFrame(
            [(code, f"#{code}") for code in candidates], "code string, label string"
        ),
    )
    assert_same_rows(
        result_df,
        [(probe, *match) for probe, match in nearest.items() if match[0] <= 1],
    )


def test_connected_components_of_long_chain_star_and_disjoint_pairs(spark):
    groups = [
        range(600),
        range(1000, 1300),
        *(range(start, start + 2) for start in range(2000, 2040, 2)),
    ]
    edges = [(node, node + 1) for node in groups[0][:-1]]
    edges += [(group[-1], node) for group in groups[1:] for node in group]
    edges += [(5, 4), (9000, 9000), (9001, None)]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(edges, "node int, other int")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(group) for group in groups
    ]


@pytest.fixture(scope="module")
def baskets() -> list[set[int]]:
    """Return small baskets, overlapping bulk baskets and one basket containing nearly every item."""
    rng = random.Random(3)
    small_baskets = [
        set(rng.choices(range(12), k=rng.randint(1, 5))) for _ in range(200)
    ]
    bulk_baskets = [set(rng.sample(range(45), rng.randint(17, 25))) for _ in range(12)]
    return [
        *small_baskets,
        *bulk_baskets,
        set(range(2, 600)),
        {700, 701},
        {702, 701},
        {800},
    ]


def make_basket_items(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return materialize_parquet(spark.createDataFrame(rows, "basket int, item int"))


def test_frequent_itemsets_match_brute_force(spark, as_if_large, baskets):
    pruned = [sorted(item for item in basket if item < 45) for basket in baskets]
    counts = Counter(
        subset
        for basket in pruned
        for size in (2, 3, 4)
        for subset in combinations(basket, size)
    )
    itemsets_df = find_frequent_itemsets(
        make_basket_items(spark, baskets), minimum=5, max_size=4
    )
    assert_same_rows(
        itemsets_df.selectExpr("sort_array(items.name)", "baskets"),
        [(list(subset), count) for subset, count in counts.items() if count >= 5],
    )


def test_centrality_matches_exact_pagerank(spark, as_if_large, baskets):
    items = sorted(set().union(*(basket for basket in baskets if len(basket) > 1)))
    item_index = {item: index for index, item in enumerate(items)}
    weights = np.zeros((len(items), len(items)))
    for basket in baskets:
        for src, dst in permutations(basket, 2):
            weights[item_index[src], item_index[dst]] += 1
    coefficients = np.eye(len(items)) - 0.85 * weights / weights.sum(axis=0)
    expected_scores = np.linalg.solve(
        coefficients, np.full(len(items), 0.15 / len(items))
    )

    actual = (
        basket_centrality(make_basket_items(spark, baskets)).orderBy("item").toPandas()
    )
    assert actual["item"].tolist() == items
    assert actual["neighbours"].tolist() == (weights > 0).sum(axis=0).tolist()
    assert actual["total_weight"].tolist() == weights.sum(axis=0).tolist()
    np.testing.assert_allclose(actual["score"], expected_scores, rtol=0.001)


def test_centrality_raises_when_not_converged(spark):
    chain = [{item, item + 1} for item in range(6)]
    with pytest.raises(RuntimeError, match="did not settle"):
        basket_centrality(make_basket_items(spark, chain), most_steps=1)


def test_large_basket_is_not_exploded_into_pairs(spark):
    """The largest basket has 1.8 billion item pairs, too many to enumerate within a test run."""
    n_items = 60_000
    bulk_df = spark.range(n_items).selectExpr("-1L AS basket", "id AS item")
    pairs_df = spark.range(n_items).selectExpr(
        "explode(sequence(id DIV 2 * 4, id DIV 2 * 4 + 3)) AS basket", "id AS item"
    )
    basket_items_df = materialize_parquet(bulk_df.union(pairs_df))
    itemsets_df = find_frequent_itemsets(basket_items_df, minimum=5, max_size=3)
    assert collect_rows(itemsets_df.groupBy(F.size("items"), "baskets").count()) == [
        (2, 5, n_items // 2)
    ]
    degrees_df = (
        basket_centrality(basket_items_df).groupBy("neighbours", "total_weight").count()
    )
    assert collect_rows(degrees_df) == [(n_items - 1, n_items + 3, n_items)]
