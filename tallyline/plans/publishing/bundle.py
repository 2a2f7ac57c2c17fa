"""Build the six reports as one consistent set, and write them as CSV files or the dashboard JSON document."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyline.operators.firsts import with_global_row_number
from tallyline.operators.running import with_running_aggregates
from tallyline.plans.ledger.measures import summarize_stored
from tallyline.plans.ledger.orders import roll_up_orders
from tallyline.plans.ledger.shop import Shop
from tallyline.plans.quality.counters import quality_report
from tallyline.plans.reports.channels import channel_report
from tallyline.plans.reports.funnel import funnel_report
from tallyline.plans.reports.headline import kpi_report, monthly_report
from tallyline.plans.reports.products import product_report
from tallyline.plans.reports.promotion import promotion_report
from tallyline.session import run_concurrently
from tallyline.sinks.csv_files import write_csv, write_csv_file
from tallyline.sinks.json_document import read_scalars, write_document
from tallyline.sinks.publish import publishing
from tallyline.sources.csv_files import read_written_csv
from tallyline.workspace import checkpoint_df, new_folder, materialize_parquet

REPORT_FILES = {
    "kpi": "out_kpi_summary",
    "monthly": "out_monthly",
    "product": "out_product",
    "channel": "out_channel",
    "promotion": "out_promotion",
    "funnel": "out_funnel",
}
# The product report grows with the catalog, so it is the only one kept as a directory of part files.
SPREADSHEET_FILES = {
    name: file if name == "product" else f"{file}.csv"
    for name, file in REPORT_FILES.items()
}
DASHBOARD_FILE = "dashboard_data.json"

_REPORTED_COLUMNS = (
    "ingest_seq",
    "order_id",
    "customer_id",
    "status",
    "promo_label",
    "created_ts",
    "date",
    "year_month",
    "channel_id",
    "channel_name",
    "is_own_store_bool",
    "sku",
    "item_name",
    "category",
    "is_blank_sku",
    "is_ghost_sku",
    "is_excluded",
    "is_canceled",
    "is_reversal",
    "is_sale",
    "is_counted",
    "quantity",
    "line_gmv",
    "line_commission",
    "line_net_revenue",
    "line_gross_profit",
    "line_contribution_margin",
)


def report_lines(ledger: DataFrame) -> DataFrame:
    """Materialize the ledger's reporting columns, so that reports read the same rows without recomputing them."""
    return materialize_parquet(ledger.selectExpr(*_REPORTED_COLUMNS))


def six_reports(lines: DataFrame, traffic: DataFrame) -> dict[str, DataFrame]:
    """Compute the six reports from a materialized ledger, with each row's position as `row_no`."""
    return build_line_reports(
        lines,
        funnel=lambda: funnel_report(traffic, lines).withColumnRenamed(
            "stage_no", "row_no"
        ),
    )


def build_line_reports(
    lines: DataFrame, **extra_builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Concurrently compute the five reports that need no traffic data, plus any from `extra_builders`."""
    builders = {
        "kpi": lambda: kpi_report(lines, summarize=summarize_stored).withColumn(
            "row_no", F.lit(1)
        ),
        "monthly": lambda: with_global_row_number(
            monthly_report(lines, summarize=summarize_stored), ["year_month"], "row_no"
        ),
        "product": lambda: product_report(lines).withColumnRenamed("rank_no", "row_no"),
        "channel": lambda: with_global_row_number(
            channel_report(lines, summarize=summarize_stored), ["channel_id"], "row_no"
        ),
        "promotion": lambda: with_global_row_number(
            promotion_report(roll_up_orders(lines)), ["label"], "row_no"
        ),
        **extra_builders,
    }
    reports = run_concurrently(
        lines.sparkSession,
        (
            lambda builder=builder: checkpoint_df(builder())
            for builder in builders.values()
        ),
    )
    return dict(zip(builders, reports))


def write_reports(
    reports: Mapping[str, DataFrame],
    folder: str,
    files: Mapping[str, str] = REPORT_FILES,
) -> None:
    """Write each report sorted by `row_no`: as a single file if its name ends in `.csv`, otherwise as part files."""

    def write_report(name: str) -> None:
        writer = write_csv_file if files[name].endswith(".csv") else write_csv
        writer(
            reports[name].orderBy("row_no").drop("row_no"), f"{folder}/{files[name]}"
        )

    run_concurrently(
        reports["kpi"].sparkSession, (partial(write_report, name) for name in reports)
    )


def write_dashboard(
    reports: Mapping[str, DataFrame], quality: DataFrame, folder: str
) -> None:
    """Write `six_reports` and the data quality counters as the dashboard document."""
    sections = {**reports, "data_quality": quality.withColumn("row_no", F.lit(1))}
    write_document(
        sections, f"{folder}/{DASHBOARD_FILE}", objects=("kpi", "data_quality")
    )


def read_published(source_df: DataFrame, path: str) -> DataFrame:
    """Read back a published CSV using the schema of `source_df`, with each record's position as `place`."""
    return read_written_csv(
        source_df.sparkSession, path, source_df.drop("row_no").schema
    )


def read_report_cells(reports: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Read the published report files and unpivot them to one row per numeric cell."""
    metric_dfs = (
        _build_metric_map(
            name, read_published(report, f"{folder}/{REPORT_FILES[name]}")
        )
        for name, report in reports.items()
    )
    numbered = with_running_aggregates(
        reduce(DataFrame.union, metric_dfs), ["place"], partition_by=["report"]
    )
    return numbered.select(
        "report", "row_no", "row_label", F.explode("numbers").alias("measure", "value")
    )


def _build_metric_map(name: str, records: DataFrame) -> DataFrame:
    fields = records.drop("place").schema.fields
    label_sql = "string(NULL)" if name == "kpi" else fields[0].name
    map_entries = (
        f"'{field.name}', double({field.name})"
        for field in fields
        if isinstance(field.dataType, NumericType)
    )
    return records.selectExpr(
        f"'{name}' AS report",
        "place",
        f"{label_sql} AS row_label",
        f"map({', '.join(map_entries)}) AS numbers",
    )


def report_bundle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the six reports as CSV, and return every numeric cell as read back from the files."""
    output_dir = output_dir or new_folder(spark, "reports")
    shop = Shop.from_parquet(spark, data_dir)
    reports = six_reports(report_lines(shop.ledger), shop.table("traffic_funnel"))
    with publishing(spark, output_dir) as staging_dir:
        write_reports(reports, staging_dir)
    return read_report_cells(reports, output_dir)


def dashboard_payload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish reports and data quality counters as one JSON document, and return its values as read back."""
    output_dir = output_dir or new_folder(spark, "dashboard")
    shop = Shop.from_parquet(spark, data_dir)
    lines = report_lines(shop.ledger)
    quality = quality_report(shop.raw_lines, lines, shop.table("voucher_usage"))
    with publishing(spark, output_dir) as staging_dir:
        write_dashboard(
            six_reports(lines, shop.table("traffic_funnel")), quality, staging_dir
        )
    return read_scalars(spark, f"{output_dir}/{DASHBOARD_FILE}")
