"""Consolidate the regular export and manually uploaded files into one deduplicated ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import cast_decimals_to_double
from tallyline.plans.intake.order_files import QUARANTINE, split_valid_and_quarantined
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.shop import Shop
from tallyline.sinks.publish import publishing
from tallyline.sinks.stored_table import read_stored, write_partitioned
from tallyline.sources.schemas import ORDER_COLUMNS
from tallyline.workspace import new_folder

COMBINED_MASTER = "combined_master"


def combined_master(shop: Shop, uploaded: DataFrame) -> DataFrame:
    """Build the master layer from the export followed by the uploads, in file and record order.

    Exported lines keep their `ingest_seq`; uploaded lines have `file_id` and `record_no` instead.
    """
    # Nulls sort first, so these structs order the export before all uploads without renumbering rows.
    sort_key_template = "struct({} AS file_id, {} AS place) AS ingest_seq"
    exported_lines = shop.raw_lines.selectExpr(
        sort_key_template.format("bigint(NULL)", "ingest_seq"),
        "exported_on",
        *ORDER_COLUMNS,
    )
    uploaded_lines = uploaded.selectExpr(
        sort_key_template.format("file_id", "record_no"), *ORDER_COLUMNS
    )
    master = shop.replacing(
        order_transaction=exported_lines.unionByName(
            uploaded_lines, allowMissingColumns=True
        )
    ).master
    return master.withColumnRenamed("ingest_seq", "origin").selectExpr(
        "IF(origin.file_id IS NULL, origin.place, NULL) AS ingest_seq",
        "origin.file_id",
        "IF(origin.file_id IS NULL, NULL, origin.place) AS record_no",
        "* EXCEPT (origin)",
    )


def compute_file_contributions(input_counts: DataFrame, master: DataFrame) -> DataFrame:
    """Compute each file's contribution to the combined master layer, given its input count in `offered_rows`.

    A null `file_id` denotes the regular export.
    """
    master_totals = m.summarize(
        master,
        "file_id",
        kept_lines=m.LINES,
        duplicates_dropped=f"-{m.LINES}",
        counted_lines="count_if(is_counted)",
        gross_gmv=m.sum_of("line_gmv", "is_counted AND is_sale"),
        net_revenue=m.sum_of("line_net_revenue", "is_counted"),
        contribution_margin=m.sum_of("line_contribution_margin", "is_counted"),
    )
    totals = m.merge_totals([input_counts, master_totals], "file_id")
    return totals.withColumn(
        "duplicates_dropped", F.expr("offered_rows + duplicates_dropped")
    )


def consolidate_uploaded_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a combined master layer of exported and uploaded lines and report each file's contribution."""
    output_dir = output_dir or new_folder(spark, "consolidated")
    shop = Shop.from_parquet(spark, data_dir)
    files = shop.table("order_files")
    uploaded, quarantined = split_valid_and_quarantined(files)
    master = combined_master(shop, uploaded)
    with publishing(spark, output_dir) as staging:
        write_partitioned(master, f"{staging}/{COMBINED_MASTER}", "year_month")
        quarantined.hint("rebalance").write.parquet(f"{staging}/{QUARANTINE}")

    input_counts = (
        m.summarize(shop.raw_lines, file_id="bigint(NULL)", offered_rows=m.LINES)
        .union(m.summarize(uploaded, "file_id", offered_rows=m.LINES))
        .union(files.selectExpr("file_id", "0L"))
    )
    return cast_decimals_to_double(
        compute_file_contributions(
            input_counts, read_stored(spark, f"{output_dir}/{COMBINED_MASTER}")
        )
    )
