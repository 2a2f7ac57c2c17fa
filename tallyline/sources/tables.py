"""Read raw tables from a directory of Parquet tables or CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.filesystem import Location
from tallyline.sources.csv_files import InputError, read_csv
from tallyline.sources.schemas import SCHEMAS, exported_schema

# File names of the reporting job's six input tables.
CSV_EXPORTS = {
    "order_transaction": "raw_order_transaction.csv",
    "product_catalog": "raw_product_catalog.csv",
    "voucher_usage": "raw_voucher_usage.csv",
    "traffic_funnel": "raw_traffic_funnel.csv",
    "channel_master": "raw_channel_master.csv",
    "exclusion_list": "exclusion_list.csv",
}


def export_path(folder: str, table: str) -> str:
    """Return the path of a table's CSV export, which may be a file or a directory."""
    return f"{folder}/{CSV_EXPORTS.get(table, f'{table}.csv')}"


def table_path(folder: str, table: str) -> str:
    """Return the path of a Parquet table, which may be a file or a directory."""
    return f"{folder}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table with exactly its declared columns, regardless of partitioning."""
    path = table_path(folder, table)
    schema = SCHEMAS[table]
    if not Location(spark, path).exists():
        raise InputError(f"Input {path} is missing.")
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def read_export(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table's CSV export from a file or directory, recording source order in `ingest_seq`."""
    return read_csv(spark, export_path(folder, table), exported_schema(table))
