"""Tests for boundary values, ties and invariants that random data rarely covers."""

from __future__ import annotations

from datetime import date, datetime

from tallyline.plans.customers.value import customer_value_scores
from tallyline.plans.ledger.shop import Shop
from tallyline.plans.products.assortment import product_abc_classes
from tallyline.plans.products.baskets import build_basket_items, bundles
from tallyline.plans.quality.counters import find_spikes
from tallyline.plans.reports.funnel import funnel_step_rates
from tallyline.plans.reports.headline import kpi_summary, monthly_trend
from tallyline.plans.returns.reversals import build_missing_reversals
from tests.support import CATALOG, CHANNELS, assert_same_rows, line, write_tables


def write_shop(output_dir, lines, **tables) -> str:
    return write_tables(
        output_dir,
        **{
            "order_transaction": lines,
            "product_catalog": CATALOG,
            "channel_master": CHANNELS,
            **tables,
        },
    )


def test_scores_skip_levels_when_most_customers_tie(spark, tmp_path):
    lines = [line(seq, customer_id=f"U{min(seq, 9)}") for seq in range(11)]
    scores_df = customer_value_scores(spark, write_shop(tmp_path, lines))
    assert_same_rows(
        scores_df.select("orders", "recency_score", "frequency_score").distinct(),
        [(1, 1, 1), (2, 1, 5)],
    )


def test_abc_classes_at_exact_share_thresholds(spark, tmp_path):
    prices = {"A": "80", "B": "15", "C": "5"}
    lines = [
        line(seq, sku=sku, unit_price=price)
        for seq, (sku, price) in enumerate(prices.items())
    ]
    tables = write_shop(
        tmp_path, lines, product_catalog=[*CATALOG, {"ingest_seq": 3, "sku": "C"}]
    )
    assert_same_rows(
        product_abc_classes(spark, tables).select("sku", "abc_class"),
        [(sku, sku) for sku in prices],
    )


def test_spike_must_exceed_five_times_four_week_baseline(spark):
    exports_df = spark.createDataFrame(
        [
            (date(2024, 1, 1), 300, 1, 1),
            (date(2024, 1, 29), 300, 5, 6),
            (date(2024, 2, 27), 300, 300, 300),
        ],
        "exported_on date, raw_order_rows long, fivefold long, sixfold long",
    )
    spikes_df = find_spikes(exports_df).filter("is_spike")
    assert_same_rows(
        spikes_df.select("exported_on", "metric"), [(date(2024, 1, 29), "sixfold")]
    )


def test_step_rates_round_half_away_from_zero(spark, tmp_path):
    traffic = [{"visitors": 16, "views": 17, "add_to_cart": 0, "paid_orders": 1}]
    rates_df = funnel_step_rates(
        spark, write_shop(tmp_path, [], traffic_funnel=traffic)
    ).drop("stage", "count")
    assert_same_rows(
        rates_df, [(1, 106.3, -6.3), (2, 0.0, 100.0), (3, None, None), (4, None, None)]
    )


def test_bundles_require_minimum_relative_support(spark, tmp_path):
    lines = [line(seq) for seq in range(11)] + [
        line(20 + n, order_id=f"O{n}", sku="B") for n in range(5)
    ]
    basket_items_df = build_basket_items(
        Shop.from_parquet(spark, write_shop(tmp_path, lines)).lines
    )
    assert_same_rows(
        bundles(basket_items_df, one_in=3), [("A", "B", None, None, 2, 5, 5 / 11)]
    )
    assert bundles(basket_items_df, one_in=2).isEmpty()


def test_reversal_offsets_all_amounts_except_gross_gmv(spark, tmp_path):
    lines = [
        line(1, status="returned"),
        line(2, order_id="O1", status="reversal", quantity=-1),
    ]
    kpi = kpi_summary(spark, write_shop(tmp_path, lines)).first()
    assert (
        kpi.gross_gmv,
        kpi.commission_paid,
        kpi.net_revenue,
        kpi.contribution_margin,
    ) == (100, 0, 0, 0)


def test_reversal_backfill_is_idempotent(spark, tmp_path):
    notices = [
        {"order_item_id": "L1", "returned_at": datetime(2024, 2, day)}
        for day in (9, 3, 3)
    ]
    lines = [line(1, status="returned"), line(2, order_item_id="R-1")]
    shop = Shop.from_parquet(spark, write_shop(tmp_path, lines, return_notices=notices))
    reversals_df = build_missing_reversals(
        shop.kept_lines, shop.table("return_notices")
    )
    assert_same_rows(
        reversals_df.select("order_item_id", "created_at", "quantity"),
        [("RR-1", "2024-02-03 00:00:00", -1)],
    )
    assert build_missing_reversals(
        shop.kept_lines.union(reversals_df), shop.table("return_notices")
    ).isEmpty()


def test_report_scans_order_lines_once_with_column_pruning(spark, small_tables):
    plan = (
        monthly_trend(spark, small_tables)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    (scan,) = (
        node
        for node in plan.splitlines()
        if "FileScan" in node and "order_item_id" in node
    )
    assert "item_name" not in scan and "promo_label" not in scan
    assert "SortMergeJoin" not in plan
