"""Match order lines to campaign periods by date or by label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.dates import tag_period
from tallyline.operators.firsts import first_per_key
from tallyline.operators.lookup import lookup
from tallyline.plans.ledger.cleaning import add_times
from tallyline.plans.ledger.orders import is_promoted
from tallyline.plans.ledger.shop import Shop


def tag_campaign_by_date(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the campaign active on each line's `date`. If periods overlap, use the first one ingested."""
    return tag_period(lines, periods).selectExpr(
        "* EXCEPT (period)",
        "period.label AS campaign_label",
        "period.voucher_id AS campaign_voucher_id",
    )


def add_campaign_by_label(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Flag whether each line's label matches a known campaign, and add that campaign's voucher ID."""
    campaigns = first_per_key(periods, "label", ["voucher_id"]).selectExpr(
        "label AS promo_label", "true AS is_known", "voucher_id AS campaign_voucher_id"
    )
    return lookup(lines, campaigns, "promo_label").fillna({"is_known": False})


def tag_promo_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each row of `Shop.kept_lines` with the campaign active on its date and that campaign's voucher."""
    shop = Shop.from_parquet(spark, data_dir)
    tagged_lines = tag_campaign_by_date(
        add_times(shop.kept_lines), shop.table("promo_periods")
    )
    return tagged_lines.select(
        "ingest_seq", "order_item_id", "date", "campaign_label", "campaign_voucher_id"
    )


def campaign_voucher_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the campaign voucher for each promoted line, and flag labels that match no campaign."""
    shop = Shop.from_parquet(spark, data_dir)
    promoted_lines = shop.kept_lines.filter(is_promoted()).select(
        "ingest_seq", "order_id", "promo_label"
    )
    return add_campaign_by_label(promoted_lines, shop.table("promo_periods"))
