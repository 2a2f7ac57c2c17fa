"""End-to-end tests of the full refresh on a synthetic shop dataset small enough to verify by hand."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest

from tallyline.__main__ import main
from tallyline.functions.money import cast_decimals_to_double
from tallyline.plans.ledger.shop import Shop
from tallyline.plans.publishing import refresh as refresh_job
from tallyline.plans.reports.channels import channel_report
from tallyline.plans.reports.headline import kpi_summary, monthly_report
from tallyline.sources.csv_files import InputError
from tests.support import assert_same_rows

# The third row is a conflicting duplicate of the first, L5 is the only line in its month, L10 has an
# invalid date, and L11 has no status and an unknown channel.
EXPORTS = {
    "raw_order_transaction.csv": """\
order_item_id,order_id,created_at,customer_id,channel_id,sku,item_name,quantity,unit_price,cost_price,status,promo_label
L1,O1,2024-01-05 10:00:00,U1,MKT,A,Lamp,2,"฿1,000",600,delivered,
L2,O1,"05/01/2024 10:05  ",U1,MKT,B,Bulb,1,200,50,delivered,Winter
L1,O1,2024-01-05 10:00:00,U1,MKT,A,Lamp,9,1000,600,delivered,
L3,O2,2024-01-06 09:00:00,U2,MKT,A,Lamp,1,1000,600,canceled,Winter
L4,O3,2024-02-27 12:00:00,U2,MKT,A,Lamp,1,900,600,returned,
L5,O3,2024-03-03 12:00:00,U2,MKT,A,Lamp,-1,900,600,reversal,
L6,O4,2024-02-01 08:00:00,STAFF,WEB,B,Bulb,1,200,50,delivered,
L7,O5,2024-02-02 08:00:00,U3,WEB,B,Bulb,1,free,50,delivered,
L8,O6,2024-02-03 08:00:00,U3,WEB,,,1,200,50,delivered,
L9,O7,2024-02-04 08:00:00,U3,WEB,Z,Gone,1,200,50,delivered,
L10,O8,31/02/2024 08:00,U1,WEB,B,Bulb,5,200,50,delivered,
L11,O9,2024-02-10 08:00:00,U4,POPUP,B,Bulb,1,100,50,,
""",
    "raw_product_catalog.csv": """\
sku,item_name,category,brand,cost_price,list_price
A,Lamp,Lighting,North,999,1000
B,Bulb,Parts,North,99,200
""",
    "raw_channel_master.csv": """\
channel_id,channel_name,commission_rate,is_own_store
MKT,Market,0.10,FALSE
WEB,Web shop,0.00,true
""",
    "raw_voucher_usage.csv": """\
voucher_id,order_id,redeemed_at,customer_id
V2,O1,2024-01-05 10:05:00,U1
V1,O1,2024-01-05 10:00:00,U1
V3,O2,2024-01-06 09:00:00,U2
V4,O99,2024-01-07 09:00:00,U9
""",
    "raw_traffic_funnel.csv": """\
date,channel_id,visitors,views,add_to_cart,paid_orders
2024-01-05,MKT,120,50,12,0
2024-01-05,WEB,80,30,8,0
""",
    "exclusion_list.csv": "customer_id,reason\nSTAFF,test account\n",
}

EXPECTED_REPORTS = {
    "kpi": [
        ["2024-01-05", "2024-03-03", 4200, 220, 3080, 1750, 1530, 36.4, 4, 3, 10, 1050]
    ],
    "monthly": [["2024-01", 2200, 3, 1980, 730, 1], ["2024-02", 1000, 2, 910, 260, 2]],
    "product": [
        ["A", "Lamp", "Lighting", 3, 2900, 2610, 290, 810, 27.9],
        ["B", "Bulb", "Parts", 7, 1300, 1280, 20, 930, 71.5],
    ],
    "channel": [
        ["MKT", "Market", False, 2200, 220, 1980, 730, 2, 3, 33.2, 1100],
        ["WEB", "Web shop", True, 1000, 0, 1000, 750, 1, 5, 75, 1000],
    ],
    "promotion": [
        ["No Promotion", 3, 2000, 7, 666.67],
        ["Promotion", 1, 2200, 3, 2200],
    ],
    "funnel": [
        ["Visitors", 200],
        ["Product Views", 80],
        ["Add to Cart", 20],
        ["Orders (Paid)", 4],
    ],
}


def write_exports(export_dir: Path, **overrides: str) -> Path:
    export_dir.mkdir(exist_ok=True)
    for name, text in {
        **EXPORTS,
        **{f"{name}.csv": text for name, text in overrides.items()},
    }.items():
        (export_dir / name).write_text(text, "utf-8")
    return export_dir


def records(csv_dir: Path) -> list[dict]:
    part_files = sorted(csv_dir.glob("part-*"))
    return [
        record
        for part in part_files
        for record in csv.DictReader(part.read_text("utf-8").splitlines(keepends=True))
    ]


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("output")
    totals = refresh_job.refresh(
        spark, str(write_exports(tmp_path_factory.mktemp("input"))), str(output_dir)
    )
    return output_dir, totals


def test_dashboard_document(published):
    document = json.loads((published[0] / "dashboard_data.json").read_text("utf-8"))
    assert list(document) == [*EXPECTED_REPORTS, "data_quality"]
    assert list(document.pop("data_quality").values()) == [12, 1, 1, 1, 1, 2, 1, 1, 1]
    document["kpi"] = [document["kpi"]]
    assert {
        name: [list(record.values()) for record in report]
        for name, report in document.items()
    } == EXPECTED_REPORTS


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_files(published, name):
    expected = [
        [cell if isinstance(cell, str) else json.dumps(cell) for cell in record]
        for record in EXPECTED_REPORTS[name]
    ]
    assert [
        list(record.values())
        for record in records(published[0] / refresh_job.REPORT_FILES[name])
    ] == expected


def test_layers_retain_flagged_lines_and_use_first_voucher(published):
    clean_rows, master_rows = (
        records(published[0] / name)
        for name in ("clean_order_item", "master_order_item")
    )
    assert (
        len(clean_rows),
        len(clean_rows[0]),
        len(master_rows),
        len(master_rows[0]),
    ) == (11, 25, 11, 37)
    assert {
        row["order_item_id"]: row["voucher_id"]
        for row in master_rows
        if row["voucher_id"]
    } == {"L1": "V2", "L2": "V2"}


def test_control_totals(published):
    assert_same_rows(
        published[1],
        [
            ("clean_order_item", 11, 4900.0),
            ("master_order_item", 11, 4900.0),
            ("out_kpi_summary", 1, 4200.0),
            ("out_monthly", 2, 3200.0),
            ("out_product", 2, 4200.0),
            ("out_channel", 2, 3200.0),
            ("out_promotion", 2, 4200.0),
            ("out_funnel", 4, None),
            ("dashboard_data", 1, 4200.0),
        ],
    )


def test_complete_reports_reconcile_with_kpi_summary(spark, tmp_path):
    ledger = Shop.from_csv(spark, str(write_exports(tmp_path))).ledger
    monthly_df = cast_decimals_to_double(monthly_report(ledger, complete=True)).select(
        "year_month", "net_revenue"
    )
    assert_same_rows(
        monthly_df,
        [("2024-01", 1980.0), ("2024-02", 910.0), ("2024-03", -810.0), (None, 1000.0)],
    )
    channel_df = cast_decimals_to_double(channel_report(ledger, complete=True)).select(
        "channel_id", "net_revenue"
    )
    assert_same_rows(channel_df, [("MKT", 1980.0), ("WEB", 1000.0), ("POPUP", 100.0)])


def test_daily_imports_continue_ingest_seq_and_are_idempotent(spark, tmp_path):
    header = EXPORTS["raw_order_transaction.csv"].splitlines()[0]
    late_lines = [
        header,
        "L1,O1,2024-01-05,U1,MKT,A,Lamp,2,1,1,canceled,",
        "L12,O10,2024-03-04,U1,WEB,A,Lamp,1,50,1,,",
    ]
    first_export = write_exports(tmp_path / "first")
    second_export = write_exports(
        tmp_path / "second", raw_order_transaction="\n".join(late_lines)
    )
    tables_dir = str(tmp_path / "tables")
    for export_dir, day in [
        (first_export, "2024-03-04"),
        (second_export, "2024-03-05"),
        (second_export, "2024-03-05"),
    ]:
        assert (
            main(
                [
                    "import",
                    "--input",
                    str(export_dir),
                    "--tables",
                    tables_dir,
                    "--day",
                    day,
                ]
            )
            == 0
        )
    latest_df = Shop.from_parquet(spark, tables_dir).raw_lines.filter("ingest_seq > 11")
    assert_same_rows(
        latest_df.select("ingest_seq", "order_item_id"),
        [(12, "L11"), (13, "L1"), (14, "L12")],
    )
    assert kpi_summary(spark, tables_dir).first().gross_gmv == 4250

    additional_lines = "\n".join(late_lines).replace("L12", "L13")
    empty_exclusions = "customer_id,reason\n"
    additional_export = write_exports(
        tmp_path / "other",
        raw_order_transaction=additional_lines,
        exclusion_list=empty_exclusions,
    )
    same_day_args = [
        "import",
        "--input",
        str(additional_export),
        "--tables",
        tables_dir,
        "--day",
        "2024-03-05",
    ]
    assert main(same_day_args) == 1
    assert kpi_summary(spark, tables_dir).first().gross_gmv == 4250
    assert main([*same_day_args, "--additional"]) == 0
    assert kpi_summary(spark, tables_dir).first().gross_gmv == 4500


def test_failed_refresh_preserves_outputs_and_retry_overwrites_them(
    spark, tmp_path, monkeypatch, capsys
):
    output_dir = tmp_path / "output"
    refresh_job.refresh(spark, str(write_exports(tmp_path / "first")), str(output_dir))
    second_export = write_exports(
        tmp_path / "second", exclusion_list="customer_id,reason\n"
    )

    with monkeypatch.context() as patch:
        patch.setattr(refresh_job, "write_dashboard", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh_job.refresh(spark, str(second_export), str(output_dir))
    assert [
        record["gross_gmv"] for record in records(output_dir / "out_kpi_summary")
    ] == ["4200"]

    assert (
        main(["refresh", "--input", str(second_export), "--output", str(output_dir)])
        == 0
    )
    assert [
        record["gross_gmv"] for record in records(output_dir / "out_kpi_summary")
    ] == ["4400"]
    assert len(records(output_dir / "master_order_item")) == 11
    assert "4,400" in capsys.readouterr().out
    assert (
        json.loads((output_dir / "dashboard_data.json").read_text("utf-8"))["kpi"][
            "gross_gmv"
        ]
        == 4400
    )
    assert (second_export / "raw_order_transaction.csv").read_text("utf-8") == EXPORTS[
        "raw_order_transaction.csv"
    ]


def test_missing_input_or_column_fails_before_writing(spark, tmp_path, capsys):
    output_dir = tmp_path / "output"
    with pytest.raises(
        InputError, match=r"exclusion_list\.csv lacks the column customer_id"
    ):
        refresh_job.refresh(
            spark,
            str(write_exports(tmp_path / "input", exclusion_list="id,reason\n")),
            str(output_dir),
        )
    assert (
        main(
            [
                "refresh",
                "--input",
                str(tmp_path / "nowhere"),
                "--output",
                str(output_dir),
            ]
        )
        == 1
    )
    assert "raw_order_transaction.csv is missing" in capsys.readouterr().err
    assert not output_dir.exists()
