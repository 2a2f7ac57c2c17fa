"""Tests for model accuracy on held-out data and for data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyline.plans.ledger.shop import Shop
from tallyline.plans.models.cancellations import (
    cancellation_risk,
    build_placed_orders,
    score_recent_orders,
)
from tallyline.plans.models.cannibalization import marketplace_cannibalization
from tallyline.plans.models.categories import (
    missing_category_prediction,
    propose_categories,
)
from tallyline.plans.models.chance import add_probability
from tallyline.plans.models.demand import (
    backtest_forecast,
    channel_demand_forecast,
    price_elasticity,
)
from tallyline.plans.models.recommendations import (
    backtest_recommendations,
    next_product_recommendations,
)
from tallyline.plans.models.repeat_purchases import (
    repeat_purchase_propensity,
    score_customers,
)
from tallyline.plans.models.segments import customer_segments
from tests.support import (
    CATALOG,
    CHANNELS,
    assert_same_rows,
    line,
    query,
    collect_rows,
    write_tables,
)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def assert_same_estimates(actual_df, expected: pd.DataFrame, *columns: str) -> None:
    assert_same_rows(actual_df.select(*columns), collect_rows(expected[list(columns)]))


def test_cancellation_risk(spark, medium_tables):
    scored = cancellation_risk(spark, medium_tables).toPandas()
    assert_same_rows(
        collect_rows(scored.iloc[:, :3]), query(medium_tables, "FROM recent_orders")
    )
    assert compute_roc_auc(scored.risk, scored.was_canceled) >= 0.65
    assert abs(scored.risk.mean() - scored.was_canceled.mean()) <= 0.02

    shop = Shop.from_parquet(spark, medium_tables)
    flipped = F.col("was_canceled") != (F.col("order_date") >= scored.order_date.min())
    orders_df = build_placed_orders(
        shop.kept_lines, shop.table("exclusion_list")
    ).withColumn("was_canceled", flipped)
    assert_same_estimates(
        score_recent_orders(orders_df.repartition(5)), scored, "order_id", "risk"
    )


def test_repeat_purchase_propensity(spark, medium_tables):
    scored = repeat_purchase_propensity(spark, medium_tables).toPandas()
    assert_same_rows(
        collect_rows(scored.iloc[:, :4]),
        query(medium_tables, "FROM customers_at_cutoff"),
    )
    assert compute_roc_auc(scored.propensity, scored.came_back) >= 0.75
    assert abs(scored.propensity.mean() - scored.came_back.mean()) <= 0.1

    orders_df = Shop.from_parquet(spark, medium_tables).orders.dropna(
        subset="customer_id"
    )
    cutoff = orders_df.select(F.max("order_date")).first()[0] - timedelta(days=90)
    masked_customer_id = F.when(F.col("order_date") > cutoff, "stranger").otherwise(
        F.col("customer_id")
    )
    rescored_df = score_customers(
        orders_df.withColumn("customer_id", masked_customer_id)
    )
    assert_same_estimates(rescored_df, scored, "customer_id", "propensity")


def test_demand_forecast(spark, medium_tables):
    backtest = channel_demand_forecast(spark, medium_tables).toPandas()
    assert_same_rows(
        collect_rows(backtest.iloc[:, :4]), query(medium_tables, "FROM held_out_days")
    )
    errors = (
        backtest[["forecast_orders", "baseline_orders"]]
        .sub(backtest.actual_orders, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_orders <= 0.95 * errors.baseline_orders

    shop = Shop.from_parquet(spark, medium_tables)
    doubled_holdout_df = shop.orders.union(
        shop.orders.where(F.col("order_date") >= backtest.date.min())
    )
    forecast_df = backtest_forecast(doubled_holdout_df, shop.table("promo_periods"))
    assert_same_estimates(
        forecast_df, backtest, "date", "channel_id", "forecast_orders"
    )


@pytest.mark.parametrize("size", ["small_tables", "medium_tables"])
def test_customer_segments(spark, request, size):
    tables = request.getfixturevalue(size)
    customers = customer_segments(spark, tables).toPandas()
    features = np.log1p(customers[["recency_days", "orders", "gmv"]].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert centroids.index.tolist() == [1, 2, 3, 4, 5]
    assert (
        distances[np.arange(len(features)), customers.segment - 1].sum()
        <= 0.36 * features.size
    )
    assert (distances.argmin(axis=1) == customers.segment - 1).mean() >= 0.9
    assert_same_estimates(
        customer_segments(spark, tables), customers, "customer_id", "segment"
    )


def test_category_prediction(spark, medium_tables):
    predicted = missing_category_prediction(spark, medium_tables).toPandas()
    assert_same_rows(
        collect_rows(predicted.iloc[:, :3]),
        query(medium_tables, "FROM products_to_categorize"),
    )
    held_out = predicted.dropna(subset="known_category")
    assert (held_out.known_category == held_out.predicted_category).mean() >= 0.6

    perturbed_catalog_df = (
        Shop.from_parquet(spark, medium_tables)
        .table("product_catalog")
        .withColumns(
            {
                "category": F.when(
                    F.col("sku").isin(*held_out.sku), "Secret"
                ).otherwise(F.col("category")),
                "item_name": F.concat(
                    F.lit("\u00a0"), F.translate("item_name", "aeT", "AEt"), F.lit("\t")
                ),
            }
        )
    )
    assert_same_estimates(
        propose_categories(perturbed_catalog_df), predicted, "sku", "predicted_category"
    )


def test_category_prediction_on_large_catalog(spark, large_tables):
    held_out = (
        missing_category_prediction(spark, large_tables)
        .toPandas()
        .dropna(subset="known_category")
    )
    assert (held_out.known_category == held_out.predicted_category).mean() >= 0.8


def test_add_probability_handles_rare_unseen_and_null_categories(spark):
    common_df = spark.range(12_000).selectExpr(
        "string(id % 120) AS channel", "id < 1200 AS canceled"
    )
    train_df = common_df.union(spark.range(50).selectExpr("'rare'", "true"))
    test_df = spark.createDataFrame(
        [("0",), ("rare",), ("unseen",), (None,)], "channel string"
    )
    probabilities = dict(
        add_probability(
            test_df, "chance", train_df, "canceled", {"channel": "channel"}
        ).collect()
    )
    assert probabilities.pop("rare") > 0.7
    assert all(0.08 < value < 0.13 for value in probabilities.values())


@pytest.mark.parametrize("size", ["large_tables", "medium_tables", "odd_tables"])
def test_recommendations(spark, request, size):
    tables = request.getfixturevalue(size)
    purchased = defaultdict(set)
    held_out = set()
    recommended = defaultdict(list)
    for customer, sku, is_held_out in query(tables, "FROM customer_purchases"):
        if is_held_out:
            held_out.add((customer, sku))
        else:
            purchased[customer].add(sku)
    buyer_counts = Counter(sku for skus in purchased.values() for sku in skus)
    ranked_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))

    recommendation_rows = sorted(
        collect_rows(next_product_recommendations(spark, tables))
    )
    for customer, rank_no, sku, was_bought in recommendation_rows:
        recommended[customer].append(sku)
        assert (rank_no, was_bought) == (
            len(recommended[customer]),
            (customer, sku) in held_out,
        )
    assert recommended.keys() == {
        customer for customer, skus in purchased.items() if len(skus) < len(ranked_skus)
    }
    baseline_hits = 0
    for customer, skus in recommended.items():
        candidates = [sku for sku in ranked_skus if sku not in purchased[customer]]
        assert (
            len(set(skus).intersection(candidates))
            == len(skus)
            == min(5, len(candidates))
        )
        baseline_hits += sum((customer, sku) in held_out for sku in candidates[:5])
    assert (
        size == "odd_tables"
        or sum(row[3] for row in recommendation_rows) > baseline_hits
    )


def test_recommendations_ignore_held_out_lines(spark, small_tables):
    lines_df = Shop.from_parquet(spark, small_tables).lines.where(
        "is_counted AND is_sale AND customer_id IS NOT NULL"
    )
    cutoff = lines_df.select(F.max("date")).first()[0] - timedelta(days=90)
    masked_df = lines_df.withColumn(
        "sku", F.when(F.col("date") > cutoff, "novelty").otherwise(F.col("sku"))
    )
    expected = backtest_recommendations(lines_df).toPandas()
    assert_same_estimates(
        backtest_recommendations(masked_df), expected, "customer_id", "rank_no", "sku"
    )


@pytest.mark.parametrize(
    ("job", "is_valid"),
    [
        (cancellation_risk, "risk BETWEEN 0 AND 1"),
        (repeat_purchase_propensity, "propensity BETWEEN 0 AND 1"),
        (channel_demand_forecast, "forecast_orders BETWEEN 0 AND 1000"),
        (customer_segments, "segment BETWEEN 1 AND 5"),
        (missing_category_prediction, "predicted_category IS NOT NULL"),
    ],
)
def test_models_handle_edge_case_and_tiny_datasets(
    spark, odd_tables, tmp_path, job, is_valid
):
    catalog = [*CATALOG, {"ingest_seq": 3, "sku": "C", "item_name": "???"}]
    lines = [line(1), line(2, created_at="2024-05-05")]
    tiny_tables = write_tables(
        tmp_path, order_transaction=lines, product_catalog=catalog
    )
    for tables in (odd_tables, tiny_tables):
        assert collect_rows(job(spark, tables).selectExpr(is_valid).distinct()) == [
            (True,)
        ]


def test_elasticity_requires_price_and_quantity_variance(spark, tmp_path):
    lines = [
        line(1),
        line(2, quantity=2),
        line(3, sku="B", unit_price="10"),
        line(4, sku="B", unit_price="20"),
    ]
    elasticity_df = price_elasticity(
        spark, write_tables(tmp_path, order_transaction=lines, product_catalog=CATALOG)
    )
    assert_same_rows(
        elasticity_df, [("Lighting", 2, None, None, None), ("Parts", 2, 0.0, 0.0, None)]
    )


def test_recapture_uses_customer_channel_history(spark, tmp_path):
    """With a 50% own-store order share, the recapture probability is (2 + 1) / (2 + 2) for U1 and 0.5 for U2."""
    web_channel = {
        "ingest_seq": 2,
        "channel_id": "WEB",
        "channel_name": "Web",
        "is_own_store": "TRUE",
    }
    tables = write_tables(
        tmp_path,
        order_transaction=[
            line(1),
            line(2, channel_id="WEB"),
            line(3, channel_id="WEB"),
            line(4, customer_id="U2"),
        ],
        product_catalog=CATALOG,
        channel_master=[*CHANNELS, {**web_channel, "commission_rate": Decimal("0.02")}],
        traffic_funnel=[
            {"channel_id": "WEB", "visitors": 80, "paid_orders": 2},
            {"channel_id": "MKT", "visitors": 999},
        ],
    )
    expected = (
        "MKT",
        "Market",
        200.0,
        60.0,
        125.0,
        47.5,
        -12.5,
        62.5,
        100 * 60 / 76,
        50.0,
    )
    assert_same_rows(marketplace_cannibalization(spark, tables), [expected])
