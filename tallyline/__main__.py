"""Command-line entry point. Run `python -m tallyline --help`, or pass this file to spark-submit."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs import all_jobs, writes_files
from tallyline.plans.intake.csv_inputs import (
    CAMPAIGN_AND_RETURN_TABLES,
    import_inputs,
    import_tables,
)
from tallyline.plans.ledger.shop import STORED_MASTER_SETTING, read_master
from tallyline.plans.publishing.bundle import DASHBOARD_FILE
from tallyline.plans.publishing.lineage import TRACEABLE_REPORTS, get_source_rows
from tallyline.plans.publishing.refresh import refresh
from tallyline.plans.publishing.spreadsheets import publish_spreadsheets
from tallyline.session import build_session, overriding
from tallyline.sinks.csv_files import write_csv
from tallyline.sinks.json_document import read_scalars
from tallyline.sinks.publish import list_expired_versions, publishing
from tallyline.sources.csv_files import InputError
from tallyline.sources.tables import read_table
from tallyline.streaming.follow import start_export_streams
from tallyline.workspace import tidying_up


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in sorted(all_jobs().items()):
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return 0

    spark = build_session(arguments.master)
    try:
        with tidying_up(spark):
            arguments.action(spark, arguments)
    except InputError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _refresh_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    refresh(spark, arguments.input, arguments.output).show(truncate=False)
    metrics_df = read_scalars(spark, f"{arguments.output}/{DASHBOARD_FILE}").filter(
        "section IN ('kpi', 'data_quality')"
    )
    value_expr = (
        "coalesce(text_value, format_number(number_value, '#,##0.##')) AS value"
    )
    metrics_df.selectExpr("section", "field", value_expr).orderBy(
        "section", "field"
    ).show(50, truncate=False)


def _import_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    import_inputs(
        spark,
        arguments.input,
        arguments.tables,
        arguments.day,
        additional=arguments.additional,
    )


def _import_tables_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    import_tables(
        spark,
        arguments.input,
        arguments.tables,
        arguments.only or CAMPAIGN_AND_RETURN_TABLES,
    )


def _report_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    traffic_df = read_table(spark, arguments.tables, "traffic_funnel")
    publish_spreadsheets(
        read_master(spark, arguments.stored_master), traffic_df, arguments.output
    )


def _trace_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    raw_lines_df = read_table(spark, arguments.tables, "order_transaction")
    source_df = get_source_rows(
        raw_lines_df, arguments.reports, arguments.report, arguments.row
    )
    _show_or_save(
        source_df.orderBy("ingest_seq"),
        f"{arguments.report}_row_{arguments.row}",
        arguments,
    )


def _expired_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for path in list_expired_versions(spark, arguments.folder, arguments.keep):
        print(path)


def _run_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = all_jobs()[arguments.job]
    job_dirs = (
        (arguments.tables, arguments.output)
        if writes_files(job)
        else (arguments.tables,)
    )
    with overriding(
        spark,
        (
            {STORED_MASTER_SETTING: arguments.stored_master}
            if arguments.stored_master
            else {}
        ),
    ):
        _show_or_save(job(spark, *job_dirs), arguments.job, arguments)


def _show_or_save(df: DataFrame, name: str, arguments: argparse.Namespace) -> None:
    if arguments.output is None:
        df.show(truncate=40)
        return
    with publishing(df.sparkSession, arguments.output) as staging_dir:
        if arguments.format == "csv":
            write_csv(df, f"{staging_dir}/{name}")
        else:
            df.write.parquet(f"{staging_dir}/{name}")
    print(f"Saved to {arguments.output}/{name}")


def _follow_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    queries = start_export_streams(
        spark,
        arguments.tables,
        arguments.output,
        arguments.every,
        arguments.batch_bytes,
    )
    if arguments.every:
        # These queries terminate only on failure, which should fail the whole application.
        spark.streams.awaitAnyTermination()
    for query in queries:
        query.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyline", description="Multi-channel sales reporting on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    refresh_parser = subparsers.add_parser(
        "refresh", help="rebuild layers, reports and dashboard data from CSV exports"
    )
    refresh_parser.add_argument(
        "--input", required=True, help="folder of the six CSV exports"
    )
    refresh_parser.add_argument("--output", required=True, help="folder to publish to")
    refresh_parser.set_defaults(action=_refresh_command)

    import_parser = subparsers.add_parser(
        "import", help="take one day's CSV exports into the Parquet tables"
    )
    import_parser.add_argument(
        "--input", required=True, help="folder of the six CSV exports"
    )
    import_parser.add_argument(
        "--tables", required=True, help="folder of the raw tables"
    )
    import_parser.add_argument(
        "--day",
        required=True,
        type=date.fromisoformat,
        help="day of the export, as YYYY-MM-DD",
    )
    import_parser.add_argument(
        "--additional",
        action="store_true",
        help="append to a day that has other exports already",
    )
    import_parser.set_defaults(action=_import_command)

    import_tables_parser = subparsers.add_parser(
        "import-tables", help="replace campaign, voucher and return tables from CSV"
    )
    import_tables_parser.add_argument(
        "--input", required=True, help="folder of the files, each named <table>.csv"
    )
    import_tables_parser.add_argument(
        "--tables", required=True, help="folder of the raw tables"
    )
    import_tables_parser.add_argument(
        "--only",
        nargs="+",
        choices=CAMPAIGN_AND_RETURN_TABLES,
        help="import just these",
    )
    import_tables_parser.set_defaults(action=_import_tables_command)

    run_parser = subparsers.add_parser("run", help="run one job on Parquet tables")
    run_parser.add_argument(
        "job", choices=sorted(all_jobs()), metavar="job", help="a name from `list`"
    )
    run_parser.add_argument("--tables", required=True, help="folder of the raw tables")
    run_parser.add_argument(
        "--output",
        help="folder for the result and the job's files; without it, show the first rows",
    )
    run_parser.add_argument(
        "--format",
        choices=["parquet", "csv"],
        default="parquet",
        help="format of the saved result",
    )
    run_parser.add_argument(
        "--stored-master",
        help="start from this master layer instead of cleaning the lines again",
    )
    run_parser.set_defaults(action=_run_command)

    report_parser = subparsers.add_parser(
        "report",
        help="publish the six reports for spreadsheets from a stored master layer",
    )
    report_parser.add_argument(
        "--stored-master", required=True, help="folder of the master layer"
    )
    report_parser.add_argument(
        "--tables", required=True, help="folder that holds the traffic table"
    )
    report_parser.add_argument("--output", required=True, help="folder to publish to")
    report_parser.set_defaults(action=_report_command)

    trace_parser = subparsers.add_parser(
        "trace", help="give the raw rows behind one record of a report"
    )
    trace_parser.add_argument("report", choices=TRACEABLE_REPORTS)
    trace_parser.add_argument(
        "row", type=int, help="the record's place in the report, from 1"
    )
    trace_parser.add_argument(
        "--tables", required=True, help="folder of the raw tables"
    )
    trace_parser.add_argument(
        "--reports", required=True, help="output folder of the job report_lineage"
    )
    trace_parser.add_argument(
        "--output", help="folder for the rows; without it, show the first ones"
    )
    trace_parser.set_defaults(action=_trace_command, format="csv")

    expired_parser = subparsers.add_parser(
        "expired",
        help="list the replaced versions in an output folder that may be deleted",
    )
    expired_parser.add_argument("folder")
    expired_parser.add_argument(
        "--keep",
        type=int,
        default=1,
        help="how many replaced versions to leave off the list",
    )
    expired_parser.set_defaults(action=_expired_command)

    follow_parser = subparsers.add_parser(
        "follow", help="keep the streamed tables current as the raw tables grow"
    )
    follow_parser.add_argument(
        "--tables",
        required=True,
        help="folder of the raw tables; those that grow must be folders",
    )
    follow_parser.add_argument(
        "--output",
        required=True,
        help="folder for the tables and the streams' progress",
    )
    follow_parser.add_argument(
        "--every", help='an interval such as "5 minutes"; without it, catch up and stop'
    )
    follow_parser.add_argument(
        "--batch-bytes", type=int, help="cut a backlog into batches of about this size"
    )
    follow_parser.set_defaults(action=_follow_command)
    return parser


if __name__ == "__main__":
    sys.exit(main())
