"""Audits of the raw rows that are dropped as duplicates or filtered out of reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import parse_price, cast_decimals_to_double
from tallyline.operators.lookup import HotKeyStats, lookup
from tallyline.operators.sieve import split_duplicate_candidates
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.cleaning import flag_lines
from tallyline.plans.ledger.shop import Shop
from tallyline.sinks.publish import publishing
from tallyline.sources.schemas import ORDER_COLUMNS
from tallyline.workspace import new_folder, materialize_parquet

# Evaluated in order: each raw row is assigned the first matching outcome.
OUTCOMES = {
    "duplicate": "is_repeat",
    "canceled": "is_canceled",
    "listed_customer": "is_listed_customer",
    "zero_priced": "is_zero_priced",
    "blank_sku": "is_blank_sku",
    "ghost_sku": "is_ghost_sku",
    "counted_reversal": "is_reversal",
    "counted_sale": "true",
}
UNCOUNTED_ROWS = "uncounted_rows"

_COMPARED = [name for name in ORDER_COLUMNS if name != "order_item_id"]


def classify_rows(
    raw_lines: DataFrame, catalog: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Return every raw row, including duplicates, with typed columns and an `outcome`."""
    unique_rows, candidates = split_duplicate_candidates(raw_lines, "order_item_id")
    first_seqs = m.summarize(
        candidates, "order_item_id", kept_seq="min(ingest_seq)"
    ).select("kept_seq")
    # Join on the unique `ingest_seq` so that a heavily duplicated line ID does not become a hot key.
    marked = candidates.join(first_seqs, F.expr("ingest_seq = kept_seq"), "left")
    marked = marked.union(unique_rows.withColumn("kept_seq", F.col("ingest_seq")))
    key_stats = HotKeyStats(raw_lines, "customer_id", "sku")
    flagged = flag_lines(
        marked.withColumn("is_repeat", F.isnull("kept_seq")),
        catalog,
        exclusions,
        key_stats,
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{outcome}'" for outcome, condition in OUTCOMES.items()
    )
    return flagged.withColumn("outcome", F.expr(f"CASE {when_clauses} END"))


def find_conflicting_duplicates(raw_lines: DataFrame) -> DataFrame:
    """Return the dropped duplicates whose values differ from the retained row."""
    _, candidates = split_duplicate_candidates(raw_lines, "order_item_id")
    candidates = materialize_parquet(candidates)
    id_stats = m.summarize(
        candidates, "order_item_id", ingest_seq="min(ingest_seq)", copies="count(*)"
    )
    # Null IDs count as a single ID, so build a null-safe join key from two non-null columns.
    keyed = candidates.selectExpr(
        "*", "order_item_id IS NULL AS _no_id", "coalesce(order_item_id, '') AS _id"
    )
    originals = keyed.join(id_stats.filter("copies > 1"), "ingest_seq", "left_semi")
    originals = materialize_parquet(
        originals.select(
            "_no_id", "_id", F.struct("ingest_seq", *_COMPARED).alias("kept")
        )
    )
    duplicates = lookup(keyed, originals, ["_no_id", "_id"]).filter(
        "ingest_seq > kept.ingest_seq"
    )

    differing_columns = F.concat_ws(
        ",",
        *(F.expr(f"IF({name} <=> kept.{name}, NULL, '{name}')") for name in _COMPARED),
    )
    gmv, kept_gmv = (
        parse_price(f"{prefix}unit_price") * F.col(f"{prefix}quantity")
        for prefix in ("", "kept.")
    )
    return duplicates.select(
        "ingest_seq",
        "order_item_id",
        F.col("kept.ingest_seq").alias("kept_seq"),
        differing_columns.alias("differing_columns"),
        F.col("kept.status").alias("kept_status"),
        F.col("status").alias("dropped_status"),
        (gmv - kept_gmv).alias("gmv_difference"),
    ).filter("differing_columns <> ''")


def raw_to_counted_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return row counts and GMV by month and outcome, and write uncounted rows with their outcome to Parquet."""
    shop = Shop.from_parquet(spark, data_dir)
    classified = classify_rows(
        shop.raw_lines, shop.table("product_catalog"), shop.table("exclusion_list")
    )
    uncounted_row = F.when(
        F.expr("is_repeat OR NOT is_counted"), F.struct(*shop.raw_lines.columns)
    )
    classified = materialize_parquet(
        classified.select(
            "year_month", "outcome", "line_gmv", uncounted_row.alias("raw_row")
        )
    )
    with publishing(spark, output_dir or new_folder(spark, "bridge")) as staging_dir:
        classified.filter("raw_row IS NOT NULL").select(
            "raw_row.*", "outcome"
        ).write.parquet(f"{staging_dir}/{UNCOUNTED_ROWS}")
    return cast_decimals_to_double(
        m.summarize(
            classified, "year_month", "outcome", row_count=m.LINES, gmv=m.NET_GMV
        )
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicates that conflict with the retained line, such as a later cancellation lost in deduplication."""
    return cast_decimals_to_double(
        find_conflicting_duplicates(Shop.from_parquet(spark, data_dir).raw_lines)
    )
