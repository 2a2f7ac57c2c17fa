from __future__ import annotations

import csv
import re
import shutil
from pathlib import Path

import pytest

from tallyline.__main__ import main
from tallyline.jobs import all_jobs
from tests.support import assert_matches_definition, query


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_jobs().keys()


def test_documented_jobs_match_registered_jobs():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert set(re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE)) == all_jobs().keys()


def test_run_prints_result_or_writes_parquet(spark, small_tables, tmp_path, capsys):
    assert main(["run", "conversion_funnel", "--tables", small_tables]) == 0
    assert "Add to Cart" in capsys.readouterr().out
    assert (
        main(
            ["run", "clean_layer", "--tables", small_tables, "--output", str(tmp_path)]
        )
        == 0
    )
    assert_matches_definition(
        spark.read.parquet(str(tmp_path / "clean_layer")), "clean_layer", small_tables
    )


def test_run_reports_missing_table_by_name(spark, tmp_path, capsys):
    assert main(["run", "kpi_summary", "--tables", str(tmp_path)]) == 1
    assert "order_transaction.parquet is missing" in capsys.readouterr().err


def test_run_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--tables", "anywhere"])


def test_run_and_report_read_from_stored_master(spark, odd_tables, tmp_path):
    assert (
        main(
            [
                "run",
                "master_layer",
                "--tables",
                odd_tables,
                "--output",
                str(tmp_path / "stored"),
            ]
        )
        == 0
    )
    for table in ("traffic_funnel", "exclusion_list"):
        shutil.copy(f"{odd_tables}/{table}.parquet", tmp_path)
    output_dir = tmp_path / "output"
    path_args = [
        "--stored-master",
        str(tmp_path / "stored" / "master_order_item"),
        "--tables",
        str(tmp_path),
    ]
    path_args += ["--output", str(output_dir)]
    for job in ("channel_performance", "crosswalk_kpi_check", "unlisted_test_accounts"):
        assert main(["run", job, *path_args]) == 0
        assert_matches_definition(
            spark.read.parquet(str(output_dir / job)), job, odd_tables
        )

    assert main(["report", *path_args]) == 0
    assert [path.name for path in output_dir.glob("out_*") if not path.is_file()] == [
        "out_product"
    ]
    with open(output_dir / "out_monthly.csv", encoding="utf-8", newline="") as file:
        monthly_gmv = [
            (record["year_month"], float(record["gross_gmv"]))
            for record in csv.DictReader(file)
        ]
    assert monthly_gmv == query(
        odd_tables, "SELECT year_month, gross_gmv FROM monthly_trend ORDER BY 1"
    )


def test_trace_exports_source_rows_for_monthly_report_row(spark, odd_tables, tmp_path):
    path_args = ["--tables", odd_tables, "--output", str(tmp_path)]
    assert main(["run", "report_lineage", *path_args]) == 0
    assert main(["trace", "monthly", "2", "--reports", str(tmp_path), *path_args]) == 0
    traced_rows = query(
        odd_tables, f"SELECT ingest_seq FROM read_csv('{tmp_path}/monthly_row_2/*.csv')"
    )
    assert traced_rows == query(
        odd_tables,
        "SELECT ingest_seq FROM counted_lines WHERE year_month = '2024-02' ORDER BY 1",
    )
