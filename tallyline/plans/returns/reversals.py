"""Reconcile returns and reversals in the signed ledger: each returned line should be reversed exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import cast_decimals_to_double
from tallyline.operators.lookup import mark_matches
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.cleaning import (
    RETURNED,
    REVERSAL,
    add_amounts,
    filter_by_status,
)
from tallyline.plans.ledger.shop import Shop
from tallyline.sources.schemas import ORDER_COLUMNS
from tallyline.workspace import materialize_parquet

# A reversal has its own line ID, so it is joined to its return on order ID and SKU.
RETURN_KEYS = ("order_id", "sku")

_IS_RETURN = f"status = '{RETURNED}'"
_IS_REVERSAL = f"status = '{REVERSAL}'"


def build_missing_reversals(kept: DataFrame, notices: DataFrame) -> DataFrame:
    """Build a reversal for each returned line that has a return notice but no reversal yet.

    Each reversal uses the earliest notice's timestamp and the source line's `ingest_seq`. Its line ID
    is `R-<ingest_seq>`, with one more leading R than any exported ID of that form to avoid collisions.
    """
    prefixed_lines = kept.filter("order_item_id LIKE 'R%'")
    prefix = prefixed_lines.selectExpr(
        "'R' || coalesce(max(regexp_extract(order_item_id, '^(R+)-')), '') || '-'"
    ).scalar()
    earliest_notices = m.summarize(
        notices.dropna(), "order_item_id", returned_at="min(returned_at)"
    )
    returns = (
        filter_by_status(kept, RETURNED)
        .dropna(subset=RETURN_KEYS)
        .join(earliest_notices, "order_item_id")
    )
    flagged_returns = mark_matches(
        returns, filter_by_status(kept, REVERSAL), RETURN_KEYS, "_reversed"
    )
    reversal_columns = {
        "order_item_id": F.concat(prefix, "ingest_seq"),
        "created_at": F.expr("left(string(returned_at), 19)"),
        "quantity": -F.col("quantity"),
        "status": F.lit(REVERSAL),
        "promo_label": F.lit(None).cast("string"),
    }
    return (
        flagged_returns.filter("NOT _reversed")
        .withColumns(reversal_columns)
        .selectExpr(*kept.columns)
    )


def compute_return_balances(kept: DataFrame) -> DataFrame:
    """Aggregate returns and reversals per order and SKU. Uses a single aggregation, so it supports streaming."""
    return m.summarize(
        add_amounts(return_lines(kept)),
        *RETURN_KEYS,
        returned_lines=f"count_if({_IS_RETURN})",
        reversal_lines=f"count_if({_IS_REVERSAL})",
        returned_units=m.sum_of("quantity", _IS_RETURN),
        reversed_units="-" + m.sum_of("quantity", _IS_REVERSAL),
        open_gmv=m.NET_GMV,
        first_seen_on=f"min(IF({_IS_RETURN}, exported_on, NULL))",
    )


def return_lines(kept: DataFrame) -> DataFrame:
    """Select the rows and columns required by `compute_return_balances`."""
    lines = filter_by_status(kept, RETURNED, REVERSAL).dropna(subset=RETURN_KEYS)
    return lines.select(
        *RETURN_KEYS, "status", "quantity", "unit_price", "cost_price", "exported_on"
    )


def reconcile_return_notices(kept: DataFrame, notices: DataFrame) -> DataFrame:
    """Return one reconciliation row per line ID that has a return notice or is marked as returned."""
    notice_summary = m.summarize(
        notices, "order_item_id", notices="count(*)", first_notice_at="min(returned_at)"
    )
    joined = kept.select("order_item_id", "ingest_seq", "order_id", "status").join(
        notice_summary, "order_item_id", "full"
    )
    finding = f"""
        CASE WHEN ingest_seq IS NULL THEN 'unknown_line'
             WHEN notices IS NULL THEN 'no_notice'
             WHEN {_IS_RETURN} THEN 'matched'
             ELSE 'not_marked_returned' END AS finding
    """
    return joined.filter(
        f"order_item_id IS NOT NULL AND (notices > 0 OR {_IS_RETURN})"
    ).selectExpr(
        "order_item_id",
        "order_id",
        "status",
        "coalesce(notices, 0) AS notices",
        "first_notice_at",
        finding,
    )


def append_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated lines, plus a reversal for each return with a notice but no exported reversal."""
    shop = Shop.from_parquet(spark, data_dir)
    kept = materialize_parquet(shop.kept_lines)
    new_reversals = build_missing_reversals(kept, shop.table("return_notices"))
    ledger = kept.withColumn("is_added", F.lit(False)).union(
        new_reversals.withColumn("is_added", F.lit(True))
    )
    return cast_decimals_to_double(
        ledger.selectExpr("ingest_seq AS source_seq", "is_added", *ORDER_COLUMNS)
    )


def return_notice_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile return notices with the order export to find unmarked returns and returns without a notice."""
    shop = Shop.from_parquet(spark, data_dir)
    return reconcile_return_notices(shop.kept_lines, shop.table("return_notices"))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order and SKU as fully reversed, under-reversed, over-reversed or reversed without a return."""
    finding = """
        CASE WHEN returned_lines = 0 THEN 'no_return'
             WHEN reversed_units < returned_units THEN 'under_reversed'
             WHEN reversed_units > returned_units THEN 'over_reversed'
             ELSE 'matched' END AS finding
    """
    balances = compute_return_balances(Shop.from_parquet(spark, data_dir).kept_lines)
    return cast_decimals_to_double(
        balances.selectExpr("* EXCEPT (first_seen_on)", finding)
    )
