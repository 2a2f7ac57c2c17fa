"""Validation and ingestion of manually uploaded order exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import cast_decimals_to_double
from tallyline.operators.lookup import lookup
from tallyline.plans.ledger import measures as m
from tallyline.sinks.publish import publishing
from tallyline.sources.schemas import ORDER_COLUMNS
from tallyline.sources.tables import read_table
from tallyline.sources.uploads import read_records, split_files
from tallyline.workspace import new_folder, materialize_parquet

UPLOADED_LINES = "uploaded_lines"
QUARANTINE = "quarantine"


def split_valid_and_quarantined(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid records as typed order lines, and quarantined rows with a `reason`.

    An invalid file is quarantined as one row with a null `record_no`; invalid records are quarantined individually.
    """
    parsed_files = split_files(files)
    records = materialize_parquet(
        read_records(parsed_files).withColumn(
            "record", F.expr("IF(fault IS NULL, NULL, record)")
        )
    )
    invalid_records = records.filter("fault IS NOT NULL").selectExpr(
        "file_id", "record_no", "fault", "record"
    )
    invalid_files = parsed_files.filter("file_status <> 'ok'").selectExpr(
        "file_id", "NULL", "concat_ws(': ', file_status, missing_columns)", "content"
    )
    valid_records = records.filter("fault IS NULL").select(
        "file_id", "record_no", *ORDER_COLUMNS
    )
    return valid_records, invalid_records.union(invalid_files).toDF(
        "file_id", "record_no", "reason", "text"
    )


def validate_uploads(files: DataFrame) -> DataFrame:
    """Return one validation result per file. Duplicates are detected by SHA-256 to avoid joining on file content."""
    parsed_files = split_files(files)
    file_metadata = materialize_parquet(
        parsed_files.selectExpr(
            "file_id",
            "file_name",
            "file_status",
            "missing_columns",
            "bigint(size(records)) AS record_count",
            "sha2(content, 256) AS digest",
        )
    )
    first_uploads = m.summarize(file_metadata, "digest", first_file_id="min(file_id)")
    valid_counts = m.summarize(
        read_records(parsed_files), "file_id", good="count_if(fault IS NULL)"
    )
    results = lookup(file_metadata, first_uploads, "digest", spread_by="file_id").join(
        valid_counts, "file_id", "left"
    )
    return results.selectExpr(
        "* EXCEPT (digest, first_file_id, good)",
        "coalesce(good, 0) AS good_records",
        "record_count - coalesce(good, 0) AS rejected_records",
        "nullif(first_file_id, file_id) AS same_as_file_id",
    )


def ingest_order_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid uploaded records as typed order lines, and quarantine the rest with a reason."""
    output_dir = output_dir or new_folder(spark, "uploads")
    valid_records, quarantined = split_valid_and_quarantined(
        read_table(spark, data_dir, "order_files")
    )
    with publishing(spark, output_dir) as staging:
        valid_records.write.parquet(f"{staging}/{UPLOADED_LINES}")
        quarantined.hint("rebalance").write.parquet(f"{staging}/{QUARANTINE}")
    return cast_decimals_to_double(
        spark.read.schema(valid_records.schema).parquet(
            f"{output_dir}/{UPLOADED_LINES}"
        )
    )


def validate_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's header status, valid record count, and whether it duplicates an earlier upload."""
    return validate_uploads(read_table(spark, data_dir, "order_files"))
