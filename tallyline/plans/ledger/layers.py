"""Jobs that build the data layers or run a single cleaning step in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import (
    zero_if_null,
    cast_decimals_to_double,
    try_read_price,
)
from tallyline.operators.sieve import split_duplicate_candidates
from tallyline.plans.ledger.cleaning import (
    CLEAN_COLUMNS,
    add_times,
    flag_orphan_vouchers,
)
from tallyline.plans.ledger.shop import Shop, read_master
from tallyline.sinks.publish import publishing
from tallyline.sinks.stored_table import write_partitioned
from tallyline.workspace import new_folder

CLEAN_LAYER = "clean_order_item"
MASTER_LAYER = "master_order_item"


def write_master(master: DataFrame, output_dir: str) -> str:
    """Overwrite the entire master layer in `output_dir`, unrounded and partitioned by month, and return its path."""
    with publishing(master.sparkSession, output_dir) as staging:
        write_partitioned(master, f"{staging}/{MASTER_LAYER}", "year_month")
    return f"{output_dir}/{MASTER_LAYER}"


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's price string and flag whether parsing succeeded."""
    prices = Shop.from_parquet(spark, data_dir).raw_lines.withColumn(
        "price", try_read_price("unit_price")
    )
    return cast_decimals_to_double(
        prices.select(
            "ingest_seq",
            zero_if_null("price").alias("unit_price_num"),
            F.isnotnull("price").alias("is_readable"),
        )
    )


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's ISO or day-first timestamp string into a timestamp, date and month."""
    return add_times(Shop.from_parquet(spark, data_dir).raw_lines).select(
        "ingest_seq", "created_ts", "date", "year_month"
    )


def dedupe_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per line id, with the number of times that id occurs in the exports."""
    unique_rows, candidates = split_duplicate_candidates(
        Shop.from_parquet(spark, data_dir).raw_lines, "order_item_id"
    )
    grouped = candidates.groupBy("order_item_id")
    first_rows = grouped.agg(
        F.min_by(F.struct("*"), "ingest_seq").alias("first"),
        F.count("*").alias("copies"),
    )
    return cast_decimals_to_double(
        first_rows.select("first.*", "copies").union(unique_rows.selectExpr("*", "1L"))
    )


def clean_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean layer as Parquet: all deduplicated lines, typed and flagged, including uncounted ones."""
    output_dir = output_dir or new_folder(spark, "clean")
    clean_lines = Shop.from_parquet(spark, data_dir).lines.selectExpr(*CLEAN_COLUMNS)
    with publishing(spark, output_dir) as staging:
        clean_lines.write.parquet(f"{staging}/{CLEAN_LAYER}")
    return cast_decimals_to_double(
        spark.read.schema(clean_lines.schema).parquet(f"{output_dir}/{CLEAN_LAYER}")
    )


def clean_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all redemptions, flagging those on canceled orders because they would overstate voucher usage."""
    shop = Shop.from_parquet(spark, data_dir)
    return flag_orphan_vouchers(shop.table("voucher_usage"), shop.kept_lines).drop(
        "exported_on"
    )


def master_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the master layer as month-partitioned Parquet: clean lines with product, channel, voucher and margin."""
    path = write_master(
        Shop.from_parquet(spark, data_dir).master,
        output_dir or new_folder(spark, "master"),
    )
    return cast_decimals_to_double(read_master(spark, path))


def order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, with its GMV, units, promo label, customer, channel and timestamp."""
    return cast_decimals_to_double(Shop.from_parquet(spark, data_dir).orders)
