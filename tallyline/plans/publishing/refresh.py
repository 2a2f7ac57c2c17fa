"""Full refresh: rebuild two data layers, six reports and the dashboard document from six CSV exports."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallyline.plans.intake.csv_inputs import export_inputs, open_inputs
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.cleaning import CLEAN_COLUMNS
from tallyline.plans.ledger.layers import CLEAN_LAYER, MASTER_LAYER
from tallyline.plans.ledger.shop import Shop
from tallyline.plans.publishing.bundle import (
    DASHBOARD_FILE,
    REPORT_FILES,
    read_published,
    six_reports,
    write_dashboard,
    write_reports,
)
from tallyline.plans.quality.counters import quality_report
from tallyline.session import run_concurrently
from tallyline.sinks.csv_files import exceeds_spreadsheet_limit, write_csv
from tallyline.sinks.json_document import read_records
from tallyline.sinks.publish import publishing
from tallyline.sources.schemas import LOAD_COLUMNS
from tallyline.workspace import new_folder, materialize_parquet

_GMV_COLUMNS = ("line_gmv", "gross_gmv", "gmv")


def refresh(
    spark: SparkSession, input_dir: str, output_dir: str, *, gzipped: bool | None = None
) -> DataFrame:
    """Rebuild all nine outputs from the CSV exports in `input_dir`.

    The job fails fast on a missing input or column. Existing outputs are replaced only once all
    the new ones are complete. Returns a control total for each output, as read back from the
    published files.

    If `gzipped` is None, the two layers' part files are gzipped when the layers exceed the spreadsheet row limit.
    """
    shop = open_inputs(spark, input_dir)
    master = materialize_parquet(shop.master)
    gzipped = exceeds_spreadsheet_limit(master) if gzipped is None else gzipped
    layers = {
        CLEAN_LAYER: master.selectExpr(
            *(name for name in CLEAN_COLUMNS if name not in LOAD_COLUMNS)
        ),
        MASTER_LAYER: master.drop(*LOAD_COLUMNS),
    }
    quality = quality_report(shop.raw_lines, master, shop.table("voucher_usage"))
    with publishing(spark, output_dir) as staging_dir:
        write_tasks = (
            partial(write_csv, layer, f"{staging_dir}/{name}", gzipped=gzipped)
            for name, layer in layers.items()
        )
        reports, *_ = run_concurrently(
            spark,
            [partial(six_reports, master, shop.table("traffic_funnel")), *write_tasks],
        )
        run_concurrently(
            spark,
            [
                partial(write_reports, reports, staging_dir),
                partial(write_dashboard, reports, quality, staging_dir),
            ],
        )

    tables = {
        **layers,
        **{REPORT_FILES[name]: report for name, report in reports.items()},
    }
    totals_tasks = [
        partial(_table_totals, name, table, output_dir)
        for name, table in tables.items()
    ]
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [*totals_tasks, partial(_dashboard_totals, spark, output_dir)]
        ),
    )


def _table_totals(name: str, table: DataFrame, folder: str) -> DataFrame:
    gmv_columns = [column for column in _GMV_COLUMNS if column in table.columns]
    records = read_published(table, f"{folder}/{name}")
    return _control_totals(
        records, name, m.sum_of(gmv_columns[0]) if gmv_columns else "NULL"
    )


def _dashboard_totals(spark: SparkSession, folder: str) -> DataFrame:
    kpi = read_records(spark, f"{folder}/{DASHBOARD_FILE}").filter("section = 'kpi'")
    return _control_totals(
        kpi, DASHBOARD_FILE.removesuffix(".json"), "sum(double(record:gross_gmv))"
    )


def _control_totals(records: DataFrame, name: str, gmv_total: str) -> DataFrame:
    return m.summarize(
        records,
        output_name=f"'{name}'",
        row_count="count(*)",
        gmv_total=f"double({gmv_total})",
    )


def run_reporting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the Parquet tables as CSV, run the full refresh on them, and return its control totals."""
    input_dir = new_folder(spark, "exports")
    export_inputs(Shop.from_parquet(spark, data_dir), input_dir)
    return refresh(spark, input_dir, output_dir or new_folder(spark, "refresh"))
