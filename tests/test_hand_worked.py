"""Check job outputs against hand-calculated results for nine raw order lines. All data is synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyline.jobs import all_jobs
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.shop import Shop
from tests.support import (
    CATALOG,
    CHANNELS,
    assert_same_rows,
    line,
    make_redemption,
    write_tables,
)

# A lamp sells for 100 and costs 60. MKT charges 10% commission, and WEB is missing from channel_master.
LINES = [
    line(1),
    line(2, order_id="O1", quantity=2, status="returned", unit_price="฿100"),
    line(
        3,
        created_at="10/03/2024 09:00",
        channel_id="WEB",
        unit_price="80",
        promo_label="Spring",
    ),
    line(
        4,
        created_at="2024-03-11 09:00:00",
        customer_id="U2",
        unit_price="90",
        quantity=2,
        promo_label="Spring",
    ),
    line(5, created_at="2024-01-20 09:00:00", customer_id="U3", status="Canceled"),
    line(
        6,
        created_at="2024-02-01 09:00:00",
        order_id="O1",
        quantity=-2,
        status="reversal",
    ),
    line(7, order_id="O4", customer_id="U2", status="canceled"),
    line(8, unit_price="free", customer_id="U4"),
    line(9, order_item_id="L1", unit_price="-5"),
]

EXPECTED = {
    "repeat_customer_rate": [
        ("all", None, 3, 1, 100 / 3),
        ("channel", "MKT", 3, 0, 0.0),
        ("channel", "WEB", 1, 0, 0.0),
    ],
    "cohort_retention": [
        ("2024-01", 0, 2, 2, 2, 400.0, 100.0),
        ("2024-01", 2, 2, 1, 1, 80.0, 50.0),
        ("2024-03", 0, 1, 1, 1, 180.0, 100.0),
    ],
    "repurchase_intervals": [
        ("O1", "U1", datetime(2024, 1, 5, 10), 1, None, 300.0),
        ("O3", "U1", datetime(2024, 3, 10, 9), 2, 65, 380.0),
        ("O4", "U2", datetime(2024, 3, 11, 9), 1, None, 180.0),
        ("O5", "U3", datetime(2024, 1, 20, 9), 1, None, 100.0),
    ],
    "channel_switching": [("MKT", "WEB", 1, 1, 80.0, 1.0)],
    "campaign_scorecard": [
        (None, 2, 400.0, 4, 120.0, 200.0, 30.0, 0.0, 0.0),
        ("Spring", 2, 260.0, 3, 62.0, 130.0, 6200 / 260, -70.0, 30 - 6200 / 260),
    ],
    # The first period's baseline is January 5-19; the second period's is 28 days with no sales.
    "campaign_daily_uplift": [
        (1, "Winter", 2, 15, 1, 100.0, 1, 300.0, 2.5),
        (2, "Spring", 2, 28, 2, 260.0, 0, 0.0, None),
    ],
    "discount_depth": [
        (None, "MKT", False, 3, 400.0, 0.0, 0.0, 1.0),
        (None, "MKT", True, 1, 200.0, 20.0, 10.0, 0.9),
        (None, "WEB", True, 1, 100.0, 20.0, 20.0, 0.8),
    ],
    "voucher_spend": [("V1", "Tenth", 0.1, 1, 300.0, 30.0)],
    "complete_monthly_trend": [
        ("2024-01", 400.0, 4, 360.0, 120.0, 2),
        ("2024-02", 0.0, 0, -180.0, -60.0, 1),
        ("2024-03", 260.0, 3, 242.0, 62.0, 2),
    ],
    "category_performance": [("Lighting", None, 1, 7, 660.0, 602.0, 58.0, 182.0, 27.6)],
    "unrecognized_values": [
        ("status", "Canceled", 1, 100.0),
        ("channel_id", "WEB", 1, 80.0),
    ],
    "inconsistent_orders": [("O4", 2, False, False, True, 180.0)],
    "lookup_conflicts": [("product_catalog", "A", "category", 2, "Lighting", "Decor")],
    "export_format_profile": [(date(2024, 1, 6), 9, 1, 1, 1, 1)],
    "return_notice_audit": [
        ("L2", "O1", "returned", 0, None, "no_notice"),
        ("L3", "O3", "delivered", 2, datetime(2024, 3, 20), "not_marked_returned"),
        ("L99", None, None, 1, None, "unknown_line"),
    ],
    "multi_item_orders": [
        ("kept", 8, 0, 5, 2, 5, 3, 60.0),
        ("counted", 6, 0, 4, 1, 3, 3, 50.0),
        ("sales", 5, 0, 4, 1, 2, 2, 25.0),
    ],
    "report_lineage": [
        (1, 1, True, 1, 1, 1, 1),
        (2, 2, True, 1, 1, 1, 1),
        (3, 3, True, 2, 1, None, 2),
        (4, 4, True, 2, 1, 1, 2),
        (5, 5, True, 1, 1, 1, 1),
        (6, 6, True, None, None, 1, None),
        *(
            (seq, retained_seq, False, None, None, None, None)
            for seq, retained_seq in ((7, 7), (8, 8), (9, 1))
        ),
    ],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("hand"),
        order_transaction=LINES,
        product_catalog=[
            *CATALOG,
            {**CATALOG[0], "ingest_seq": 3, "category": "Decor"},
        ],
        channel_master=CHANNELS,
        voucher_usage=[
            make_redemption(1, "O1"),
            make_redemption(2, "O1"),
            make_redemption(3, "O4"),
        ],
        voucher_terms=[
            {
                "ingest_seq": 1,
                "voucher_id": "V1",
                "voucher_name": "Tenth",
                "discount_value": Decimal("0.1"),
            }
        ],
        promo_periods=[
            {
                "ingest_seq": 1,
                "label": "Winter",
                "start_date": date(2024, 1, 20),
                "end_date": date(2024, 1, 21),
            },
            {
                "ingest_seq": 2,
                "label": "Spring",
                "start_date": date(2024, 3, 10),
                "end_date": date(2024, 3, 11),
            },
        ],
        return_notices=[
            *(
                {"order_item_id": "L3", "returned_at": datetime(2024, 3, day)}
                for day in (25, 20)
            ),
            {"order_item_id": "L99"},
        ],
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, tables, job):
    assert_same_rows(all_jobs()[job](spark, tables), EXPECTED[job])


def test_reconciliation_reports_differences_from_reversal_and_unknown_channel(
    spark, tables
):
    reconciliation_rows = all_jobs()["reconcile_reports"](spark, tables).collect()
    assert {
        (row.report, row.measure): row.difference
        for row in reconciliation_rows
        if row.difference
    } == {
        ("monthly", "net_revenue"): 180,
        ("monthly", "contribution_margin"): 60,
        ("product", "net_revenue"): 180,
        ("product", "contribution_margin"): 60,
        ("product", "commission"): 20,
        ("channel", "gross_gmv"): -280,
        ("channel", "units"): -3,
        ("channel", "net_revenue"): -80,
        ("channel", "contribution_margin"): -20,
        ("channel", "orders"): -1,
    }


def test_conditional_average(spark, tables):
    averages = {
        "spring": m.average_of("gmv", "promo_label = 'Spring'"),
        "none": m.average_of("gmv", "units > 9"),
    }
    assert_same_rows(
        m.summarize(Shop.from_parquet(spark, tables).orders, **averages), [(130, None)]
    )


def test_flags_account_with_mostly_zero_price_orders(spark, tmp_path):
    prices_by_customer = {
        "FREE": "0009",
        "RARE": "00",
        "PAYS": "0009999",
        "STAFF": "000",
    }
    sales = [
        (customer_id, price)
        for customer_id, prices in prices_by_customer.items()
        for price in prices
    ]
    lines = [
        line(seq, customer_id=customer_id, unit_price=price)
        for seq, (customer_id, price) in enumerate(sales)
    ]
    exclusions = [{"customer_id": "STAFF"}]
    tables_dir = write_tables(
        tmp_path,
        order_transaction=lines,
        product_catalog=CATALOG,
        exclusion_list=exclusions,
    )
    assert_same_rows(
        all_jobs()["unlisted_test_accounts"](spark, tables_dir),
        [("FREE", 4, 3, 1, 9.0)],
    )


def test_placeholder_list_price_does_not_overflow(spark, tmp_path):
    catalog = [{**CATALOG[0], "list_price": Decimal("9999999999999.99")}]
    tables_dir = write_tables(
        tmp_path, order_transaction=[line(1)], product_catalog=catalog
    )
    assert all_jobs()["discount_depth"](
        spark, tables_dir
    ).first().median_price_ratio == pytest.approx(1e-11, abs=1e-20)
    assert (
        all_jobs()["price_elasticity"](spark, tables_dir).first().category == "Lighting"
    )
