"""Publish spreadsheet-friendly CSV reports from a master layer persisted by an earlier run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyline.operators.running import with_running_aggregates
from tallyline.plans.ledger.layers import write_master
from tallyline.plans.ledger.shop import Shop, read_master
from tallyline.plans.publishing.bundle import (
    SPREADSHEET_FILES,
    read_published,
    six_reports,
    write_reports,
)
from tallyline.sinks.publish import publishing
from tallyline.workspace import new_folder


def publish_spreadsheets(
    master: DataFrame, traffic: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite and return the six reports in `output_dir`. Only the product report, which can grow large, uses part files."""
    reports = six_reports(master, traffic)
    with publishing(master.sparkSession, output_dir) as staging_dir:
        write_reports(reports, staging_dir, SPREADSHEET_FILES)
    return reports


def _cells(name: str, records: DataFrame) -> DataFrame:
    cell_exprs = []
    for field in records.drop("place").schema:
        number_sql, text_sql = (
            (field.name, "NULL")
            if isinstance(field.dataType, NumericType)
            else ("NULL", field.name)
        )
        values_sql = f"double({number_sql}) AS number_value, nullif(string({text_sql}), '') AS text_value"
        cell_exprs.append(f"struct('{field.name}' AS field, {values_sql})")
    return records.selectExpr(
        f"'{name}' AS output_name", "place", f"array({', '.join(cell_exprs)}) AS cells"
    )


def reports_from_stored_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the master layer, publish spreadsheet reports from it, and return every cell as read back."""
    output_dir = output_dir or new_folder(spark, "spreadsheets")
    shop = Shop.from_parquet(spark, data_dir)
    master = read_master(spark, write_master(shop.master, output_dir))
    reports = publish_spreadsheets(master, shop.table("traffic_funnel"), output_dir)
    cell_dfs = (
        _cells(
            file.removesuffix(".csv"),
            read_published(reports[name], f"{output_dir}/{file}"),
        )
        for name, file in SPREADSHEET_FILES.items()
    )
    numbered = with_running_aggregates(
        reduce(DataFrame.union, cell_dfs), ["place"], partition_by=["output_name"]
    )
    return numbered.select("output_name", "row_no", F.inline("cells"))
