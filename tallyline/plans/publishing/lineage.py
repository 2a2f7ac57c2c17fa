"""Row-level lineage from report rows back to the raw rows they aggregate."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.lookup import HotKeyStats, lookup
from tallyline.operators.sieve import split_duplicate_candidates
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.orders import roll_up_orders
from tallyline.plans.ledger.shop import Shop
from tallyline.plans.publishing.bundle import (
    build_line_reports,
    report_lines,
    write_reports,
)
from tallyline.plans.reports.products import PRODUCT_KEYS
from tallyline.plans.reports.promotion import promotion_class
from tallyline.sinks.publish import complete_publishing, publishing
from tallyline.workspace import new_folder, materialize_parquet

LINEAGE = "report_links"
TRACEABLE_REPORTS = ("kpi", "monthly", "product", "channel", "promotion")

_RECORD_KEYS = {
    "monthly": ["year_month"],
    "channel": ["channel_id"],
    "product": list(PRODUCT_KEYS),
}


def build_row_lineage(
    raw_lines: DataFrame, lines: DataFrame, reports: Mapping[str, DataFrame]
) -> DataFrame:
    """Map each raw row to the row retained when deduplicating its line id, and to the `row_no` it feeds in each report."""

    def build_row_index(name: str, keys: list[str]) -> DataFrame:
        return materialize_parquet(
            reports[name].selectExpr(*keys, f"row_no AS {name}_row")
        )

    counted_lines = m.counted(lines)
    hot_key_stats = HotKeyStats(counted_lines, "order_id")
    for name, keys in _RECORD_KEYS.items():
        counted_lines = lookup(
            counted_lines,
            build_row_index(name, keys),
            keys,
            census=hot_key_stats,
            minor=True,
        )
    orders = roll_up_orders(lines).select("order_id", promotion_class().alias("label"))
    order_promotions = lookup(
        orders, build_row_index("promotion", ["label"]), "label", spread_by="order_id"
    )
    counted_lines = lookup(
        counted_lines, order_promotions, "order_id", census=hot_key_stats
    )

    unique_rows, duplicate_candidates = split_duplicate_candidates(
        raw_lines, "order_item_id"
    )
    # Wrap the id in a struct to make the join key null-safe.
    keyed = duplicate_candidates.select(
        "ingest_seq", F.struct("order_item_id").alias("id")
    )
    dedup_mapping = lookup(
        keyed, m.summarize(keyed, "id", kept_seq="min(ingest_seq)"), "id"
    ).drop("id")
    dedup_mapping = dedup_mapping.union(
        unique_rows.selectExpr("ingest_seq", "ingest_seq AS kept_seq")
    )
    return dedup_mapping.join(counted_lines, "ingest_seq", "left").selectExpr(
        "ingest_seq",
        "kept_seq",
        "is_counted IS NOT NULL AS in_kpi",
        "monthly_row",
        "IF(is_sale, product_row, NULL) AS product_row",
        "channel_row",
        "IF(is_sale, promotion_row, NULL) AS promotion_row",
    )


def get_source_rows(
    raw_lines: DataFrame, output_dir: str, report: str, row_no: int
) -> DataFrame:
    """Return the unmodified raw rows that feed row `row_no` (1-based) of a report published by `report_lineage`."""
    if report not in TRACEABLE_REPORTS:
        raise ValueError(
            f"The report must be one of {', '.join(TRACEABLE_REPORTS)}, not {report}."
        )
    spark = raw_lines.sparkSession
    complete_publishing(spark, output_dir)
    row_no_col = F.expr("IF(in_kpi, 1, NULL)" if report == "kpi" else f"{report}_row")
    lineage = spark.read.parquet(f"{output_dir}/{LINEAGE}").filter(row_no_col == row_no)
    return raw_lines.join(lineage, "ingest_seq", "left_semi")


def report_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish five reports and a lineage table mapping each raw order row to the report rows it feeds."""
    output_dir = output_dir or new_folder(spark, "lineage")
    shop = Shop.from_parquet(spark, data_dir)
    lines = report_lines(shop.ledger)
    reports = build_line_reports(lines)
    lineage = build_row_lineage(shop.raw_lines, lines, reports)
    with publishing(spark, output_dir) as staging_dir:
        write_reports(reports, staging_dir)
        lineage.write.parquet(f"{staging_dir}/{LINEAGE}")
    return spark.read.schema(lineage.schema).parquet(f"{output_dir}/{LINEAGE}")
