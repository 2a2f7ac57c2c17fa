"""Write, read, import and profile CSV exports."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.filesystem import Location
from tallyline.functions.money import cast_decimals_to_double
from tallyline.operators.digests import content_digest
from tallyline.operators.firsts import ROW_ORDER_COLUMN
from tallyline.operators.running import with_running_aggregates
from tallyline.operators.sizes import has_large_source, small_tasks_for
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.shop import Shop
from tallyline.session import run_concurrently
from tallyline.sinks.csv_files import exceeds_spreadsheet_limit, write_csv
from tallyline.sinks.publish import (
    append_once,
    list_appended_batches,
    batch_path,
    publishing,
)
from tallyline.sources.csv_files import InputError
from tallyline.sources.schemas import LOAD_COLUMNS, SCHEMAS, exported_schema
from tallyline.sources.tables import (
    CSV_EXPORTS,
    export_path,
    read_export,
    read_table,
    table_path,
)
from tallyline.workspace import new_folder, materialize_parquet

CAMPAIGN_AND_RETURN_TABLES = ("promo_periods", "voucher_terms", "return_notices")

_APPENDED_TABLES = ("order_transaction", "voucher_usage", "traffic_funnel")


def export_inputs(
    shop: Shop, folder: str, tables: Iterable[str] = tuple(CSV_EXPORTS)
) -> None:
    """Export raw tables to CSV, by default the six refresh inputs. File order replaces `ingest_seq`.

    Part files are gzipped if the table exceeds the spreadsheet row limit.
    """
    exports = {table: shop.table(table) for table in tables}

    def export_table(table: str, staging: str) -> None:
        df = exports[table]
        sorted_df = (
            df.orderBy(ROW_ORDER_COLUMN) if ROW_ORDER_COLUMN in df.columns else df
        )
        write_csv(
            sorted_df.drop(*LOAD_COLUMNS),
            export_path(staging, table),
            gzipped=exceeds_spreadsheet_limit(df),
        )

    spark = next(iter(exports.values())).sparkSession
    with publishing(spark, folder) as staging:
        run_concurrently(
            spark, (partial(export_table, table, staging) for table in exports)
        )


def open_inputs(spark: SparkSession, folder: str) -> Shop:
    """Load a `Shop` from a folder of CSV exports, failing fast with `InputError` on a missing file or column."""
    shop = Shop.from_csv(spark, folder)
    run_concurrently(spark, (partial(shop.table, table) for table in CSV_EXPORTS))
    return shop


def import_inputs(
    spark: SparkSession,
    input_dir: str,
    data_dir: str,
    exported_on: date,
    *,
    additional: bool = False,
) -> None:
    """Ingest one day's six CSV exports into the stored tables that all jobs and streams read.

    Order lines, redemptions and traffic are appended, continuing any stored sequence numbers. The
    catalog, channels and exclusion list are overwritten first, so that a running stream processes
    the new lines against the updated reference data.

    An export already imported for that day is skipped. A different one raises `InputError` before
    anything is written, unless `additional` is set to append it as another batch.
    """
    shop = open_inputs(spark, input_dir)
    pending_batches = {}
    for table in _APPENDED_TABLES:
        imported_digests = _get_batch_digests(spark, data_dir, table, exported_on)
        if content_digest(shop.table(table).drop(ROW_ORDER_COLUMN)) in imported_digests:
            continue
        if imported_digests and not additional:
            raise InputError(
                f"Input {export_path(input_dir, table)} differs from the one imported for {exported_on}."
            )
        pending_batches[table] = f"{exported_on}.{len(imported_digests) + 1}"

    with publishing(spark, data_dir) as staging:
        for table in CSV_EXPORTS.keys() - set(_APPENDED_TABLES):
            shop.table(table).select(SCHEMAS[table].names).write.parquet(
                table_path(staging, table)
            )
    for table, batch_name in pending_batches.items():
        df = shop.table(table).withColumn("exported_on", F.lit(exported_on))
        if ROW_ORDER_COLUMN in SCHEMAS[table].names:
            df = _assign_ingest_seq(
                df, after=_get_max_ingest_seq(spark, data_dir, table)
            )
        append_once(
            df.select(SCHEMAS[table].names), table_path(data_dir, table), batch_name
        )


def import_tables(
    spark: SparkSession, input_dir: str, data_dir: str, tables: Iterable[str]
) -> None:
    """Overwrite stored tables with their CSV exports, all or nothing. Records are numbered from 1 in file order."""

    def import_table(table: str, staging: str) -> None:
        df = read_export(spark, input_dir, table)
        df = (
            _assign_ingest_seq(df, after=0)
            if ROW_ORDER_COLUMN in SCHEMAS[table].names
            else df
        )
        df.select(SCHEMAS[table].names).write.parquet(table_path(staging, table))

    with publishing(spark, data_dir) as staging:
        run_concurrently(
            spark, (partial(import_table, table, staging) for table in tables)
        )


def _assign_ingest_seq(df: DataFrame, after: int) -> DataFrame:
    return with_running_aggregates(df, [ROW_ORDER_COLUMN]).withColumn(
        ROW_ORDER_COLUMN, F.col("row_no") + after
    )


def _get_batch_digests(
    spark: SparkSession, data_dir: str, table: str, exported_on: date
) -> list[str]:
    folder = table_path(data_dir, table)
    reader = spark.read.schema(exported_schema(table))
    batches = list_appended_batches(spark, folder, exported_on.isoformat())
    return [
        content_digest(reader.parquet(batch_path(folder, batch))) for batch in batches
    ]


def _get_max_ingest_seq(spark: SparkSession, data_dir: str, table: str) -> int:
    if not Location(spark, table_path(data_dir, table)).exists():
        return 0
    return (
        read_table(spark, data_dir, table).select(F.max(ROW_ORDER_COLUMN)).first()[0]
        or 0
    )


def profile_inputs(shop: Shop) -> DataFrame:
    """Compute row, null and distinct counts for every column of the six inputs, scanning each input once."""
    columns = [
        (table, name) for table in CSV_EXPORTS for name in exported_schema(table).names
    ]
    # Every distinct value is buffered and shuffled, so key it by column index rather than table and column name.
    unpivoted = reduce(
        DataFrame.union,
        (_cells(shop.table(table), table, columns) for table in CSV_EXPORTS),
    )
    value_counts = m.summarize(unpivoted, "column_no", "value", cells="sum(cells)")
    profile = m.summarize(
        value_counts,
        "column_no",
        row_count="sum(cells)",
        null_count=m.sum_of("cells", "value IS NULL"),
        distinct_count="count(value)",
    )
    if has_large_source(unpivoted):
        with small_tasks_for(unpivoted):
            profile = materialize_parquet(profile)
    table, column = (F.lit(list(names))[F.col("column_no")] for names in zip(*columns))
    return profile.select(
        table.alias("input_name"), column.alias("column_name"), *profile.columns[1:]
    )


def _cells(df: DataFrame, table: str, columns: list[tuple[str, str]]) -> DataFrame:
    column_names = exported_schema(table).names
    string_values = df.selectExpr(
        "1 AS cells", *(f"string({name}) AS {name}" for name in column_names)
    )
    # A zero-weight placeholder row keeps the columns of an empty input in the profile.
    placeholder_row = df.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        "0 AS cells"
    )
    stack_args = ", ".join(
        f"{columns.index((table, name))}, {name}" for name in column_names
    )
    stack_expr = f"stack({len(column_names)}, {stack_args}) AS (column_no, value)"
    return string_values.unionByName(
        placeholder_row, allowMissingColumns=True
    ).selectExpr("cells", stack_expr)


def load_raw_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored tables to CSV, read them back and profile each column."""
    folder = output_dir or new_folder(spark, "exports")
    export_inputs(Shop.from_parquet(spark, data_dir), folder)
    return profile_inputs(open_inputs(spark, folder))


def import_campaigns_and_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export campaign periods, voucher terms and return notices to CSV, import them and return the stored records."""
    export_dir, output_dir = new_folder(spark, "exports"), output_dir or new_folder(
        spark, "tables"
    )
    export_inputs(
        Shop.from_parquet(spark, data_dir), export_dir, CAMPAIGN_AND_RETURN_TABLES
    )
    import_tables(spark, export_dir, output_dir, CAMPAIGN_AND_RETURN_TABLES)
    imported_tables = (
        read_table(spark, output_dir, table).select(
            F.lit(table).alias("input_name"), "*"
        )
        for table in CAMPAIGN_AND_RETURN_TABLES
    )
    records = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), imported_tables
    )
    return cast_decimals_to_double(
        records.withColumnRenamed(ROW_ORDER_COLUMN, "row_no")
    )
