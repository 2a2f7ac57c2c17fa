"""Validate sketches, sampling and graph algorithms against exact reference results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from tallyline.plans.customers.links import linked_accounts
from tallyline.plans.estimates.buyers import (
    approx_distinct_buyers,
    approx_rolling_buyers,
)
from tallyline.plans.estimates.orders import (
    approx_order_value_quantiles,
    audit_order_sample,
    stratified_sample,
)
from tallyline.plans.ledger.shop import Shop
from tallyline.plans.products.assortment import (
    approx_heavy_skus,
    estimate_heavy_hitters,
)
from tallyline.plans.products.baskets import anchor_product_rank
from tests.support import assert_same_rows, query, collect_rows


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(
    estimated_rows: list[tuple], exact_rows: list[tuple], num_key_cols: int
) -> None:
    exact_by_key = {row[:num_key_cols]: row[num_key_cols:] for row in exact_rows}
    assert sorted(map(repr, exact_by_key)) == sorted(
        repr(row[:num_key_cols]) for row in estimated_rows
    )
    for row in estimated_rows:
        for estimate, count in zip(
            row[num_key_cols:], exact_by_key[row[:num_key_cols]], strict=True
        ):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0), row


def test_distinct_buyers(spark, tables):
    assert_close_counts(
        collect_rows(approx_distinct_buyers(spark, tables)),
        query(tables, "FROM exact_distinct_buyers"),
        4,
    )


def test_rolling_buyers(spark, tables):
    assert_close_counts(
        collect_rows(approx_rolling_buyers(spark, tables)),
        query(tables, "FROM exact_rolling_buyers"),
        1,
    )


def assert_heavy_skus(estimated_rows: list[tuple], exact_rows: list[tuple]) -> None:
    estimates = {
        (channel, sku): (total, line_count)
        for channel, sku, total, line_count in estimated_rows
    }
    for channel, sku, total, line_count in exact_rows:
        if (channel, sku) in estimates:
            assert line_count >= 0.008 * total
            assert estimates.pop((channel, sku)) == (
                total,
                pytest.approx(line_count, abs=0.002 * total),
            )
        else:
            assert line_count < 0.01 * total
    assert not estimates


def test_heavy_skus(spark, tables):
    assert_heavy_skus(
        collect_rows(approx_heavy_skus(spark, tables)),
        query(tables, "FROM sku_lines_per_channel"),
    )


def test_heavy_skus_when_cardinality_exceeds_sketch_capacity(spark):
    sku_expr = "CASE WHEN id % 1000 < 10 THEN 'heavy' WHEN id % 1000 < 17 THEN 'light' ELSE string(id) END AS sku"
    lines_df = spark.range(200_000).selectExpr(
        "'MKT' AS channel_id", sku_expr, "true AS is_sale", "true AS is_counted"
    )
    assert_heavy_skus(
        collect_rows(estimate_heavy_hitters(lines_df)),
        [("MKT", "heavy", 200_000, 2000), ("MKT", "light", 200_000, 1400)],
    )


def test_order_value_quantiles(spark, tables):
    values_by_group = {
        (channel, is_promo): sorted_values
        for channel, is_promo, sorted_values in query(tables, "FROM order_values")
    }
    for channel, is_promo, order_count, *estimates in approx_order_value_quantiles(
        spark, tables
    ).collect():
        sorted_values = values_by_group.pop((channel, is_promo))
        assert order_count == len(sorted_values)
        for quantile, estimate in zip(
            (0.25, 0.5, 0.75, 0.9, 0.99), estimates, strict=True
        ):
            min_rank = bisect_left(sorted_values, estimate) + 1
            max_rank = bisect_right(sorted_values, estimate)
            tolerance = 0.005 * order_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * order_count
                <= max_rank + tolerance
            )
    assert not values_by_group


def test_audit_sample_is_complete_unbiased_and_deterministic(spark, tables):
    orders_by_id = {row[0]: row for row in query(tables, "FROM order_strata")}
    sample = collect_rows(audit_order_sample(spark, tables))
    assert all(row[:5] == orders_by_id[row[0]][:5] for row in sample)
    assert sum(row[5] for row in sample) == pytest.approx(len(orders_by_id))
    for col_index in (5, 6):
        assert abs(
            sum(orders_by_id[row[0]][col_index] for row in sample) / len(sample) - 0.5
        ) <= 2 / math.sqrt(len(sample))
    repartitioned_sample_df = stratified_sample(
        Shop.from_parquet(spark, tables).orders.repartition(7)
    )
    assert_same_rows(
        repartitioned_sample_df.select("order_id"), [row[:1] for row in sample]
    )


def test_linked_accounts_match_connected_components(spark, tables):
    components = {}
    for src, dst in query(tables, "FROM account_links"):
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    excluded_ids = {
        customer_id
        for (customer_id,) in query(tables, "SELECT customer_id FROM exclusion_list")
    }
    assert_same_rows(
        linked_accounts(spark, tables),
        [
            (
                customer_id,
                min(members),
                len(members),
                customer_id in excluded_ids,
                bool(members & excluded_ids),
            )
            for customer_id, members in components.items()
        ],
    )


def test_anchor_scores_match_reference_pagerank(spark, tables):
    weights = {}
    for sku, neighbor, weight in query(tables, "FROM basket_graph"):
        weights.setdefault(sku, {})[neighbor] = weight
    total_weights = {sku: sum(neighbors.values()) for sku, neighbors in weights.items()}
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(100):
        score_per_weight = {
            sku: score / total_weights[sku] for sku, score in scores.items()
        }
        scores = {
            sku: 0.15 / len(weights)
            + 0.85
            * sum(
                score_per_weight[neighbor] * weight
                for neighbor, weight in neighbors.items()
            )
            for sku, neighbors in weights.items()
        }
    expected = [
        (
            sku,
            len(weights[sku]),
            total_weights[sku],
            pytest.approx(scores[sku], rel=0.001),
        )
        for sku in sorted(weights)
    ]
    assert sorted(collect_rows(anchor_product_rank(spark, tables))) == expected
