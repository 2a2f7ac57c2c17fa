"""Data quality issues that pass every business rule and reach the reports without incrementing a quality counter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import (
    CURRENCY_SIGN,
    cast_decimals_to_double,
    try_read_price,
)
from tallyline.functions.times import is_day_first
from tallyline.operators.lookup import mark_matches
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.cleaning import DELIVERED, RETURNED, REVERSAL
from tallyline.plans.ledger.orders import is_promoted
from tallyline.plans.ledger.shop import Shop

# Lookup tables that are deduplicated by keeping the first row per key, mapped to their key column.
LOOKUP_KEYS = {
    "product_catalog": "sku",
    "channel_master": "channel_id",
    "voucher_terms": "voucher_id",
}


def find_undefined_values(
    lines: DataFrame, channels: DataFrame, promo_periods: DataFrame
) -> DataFrame:
    """Return one row per column and undefined value on counted lines. Null counts as undefined."""
    combinations = m.summarize(
        m.counted(lines),
        "status",
        "channel_id",
        "promo_label",
        line_count=m.LINES,
        gmv=m.NET_GMV,
    )
    campaigns = promo_periods.selectExpr("label AS promo_label")
    flagged = mark_matches(
        combinations, channels, "channel_id", "is_channel", spread_by="promo_label"
    )
    flagged = mark_matches(
        flagged, campaigns, "promo_label", "is_campaign", spread_by="channel_id"
    )
    undefined_conditions = {
        "status": ~F.coalesce(
            F.col("status").isin(DELIVERED, RETURNED, REVERSAL), F.lit(False)
        ),
        "channel_id": ~F.col("is_channel"),
        "promo_label": is_promoted() & ~F.col("is_campaign"),
    }
    checks = [
        F.struct(F.lit(name), F.col(name).alias("value"), condition)
        for name, condition in undefined_conditions.items()
    ]
    undefined_values = flagged.select(
        "*", F.inline(F.array(*checks)).alias("column_name", "value", "is_stray")
    ).filter("is_stray")
    return m.summarize(
        undefined_values,
        "column_name",
        "value",
        line_count="sum(line_count)",
        counted_gmv="sum(gmv)",
    )


def find_suspect_accounts(lines: DataFrame, min_lines: int = 3) -> DataFrame:
    """Return unlisted customers with at least `min_lines` zero-priced lines that make up half or more of their lines."""
    accounts = m.summarize(
        lines.filter("customer_id IS NOT NULL AND NOT is_listed_customer"),
        "customer_id",
        line_count=m.LINES,
        zero_priced_lines="count_if(is_zero_priced)",
        counted_lines="count_if(is_counted)",
        counted_gmv=m.sum_of("line_gmv", "is_counted"),
    )
    return accounts.filter(
        f"zero_priced_lines >= {min_lines} AND 2 * zero_priced_lines >= line_count"
    )


def find_inconsistent_orders(lines: DataFrame) -> DataFrame:
    """Return the orders with mixed customers or channels, or with only some lines canceled.

    A null customer or channel does not count as a conflict, and reversals are ignored.
    """
    orders = m.summarize(
        lines.filter("order_id IS NOT NULL AND is_sale"),
        "order_id",
        line_count=m.LINES,
        mixed_customers="coalesce(min(customer_id) <> max(customer_id), false)",
        mixed_channels="coalesce(min(channel_id) <> max(channel_id), false)",
        partly_canceled="min(is_canceled) <> max(is_canceled)",
        counted_gmv=m.sum_of("line_gmv", "is_counted"),
    )
    return orders.filter("mixed_customers OR mixed_channels OR partly_canceled")


def find_key_conflicts(table: DataFrame, key: str) -> DataFrame:
    """Return one row per key and column with conflicting values. Null conflicts with any non-null value."""
    value_columns = [name for name in table.columns if name not in (key, "ingest_seq")]
    stringified = table.filter(f"{key} IS NOT NULL").selectExpr(
        "ingest_seq",
        f"{key} AS key",
        *(f"string({name}) AS {name}" for name in value_columns),
    )
    value_stats = m.summarize(
        stringified.unpivot(["ingest_seq", "key"], None, "column_name", "value"),
        "key",
        "column_name",
        row_count="count(*)",
        used_value="min_by(value, ingest_seq)",
        latest_value="max_by(value, ingest_seq)",
        differs="min(struct(value)) <> max(struct(value))",
    )
    return value_stats.filter("differs").drop("differs")


def count_format_variants(raw_lines: DataFrame) -> DataFrame:
    """Count the raw rows with each non-standard timestamp or price format, per export date."""
    flagged = raw_lines.select(
        "exported_on",
        is_day_first("created_at").alias("is_day_first"),
        F.col("unit_price").contains(CURRENCY_SIGN).alias("has_sign"),
        try_read_price("unit_price").alias("price"),
    )
    return m.summarize(
        flagged,
        "exported_on",
        row_count=m.LINES,
        day_first_times="count_if(is_day_first)",
        currency_prices="count_if(has_sign)",
        unreadable_prices="count_if(price IS NULL)",
        negative_prices="count_if(price < 0)",
    )


def unrecognized_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unknown statuses, channels and promo labels with their GMV. A misspelled cancellation counts as a sale."""
    shop = Shop.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        find_undefined_values(
            shop.lines, shop.table("channel_master"), shop.table("promo_periods")
        )
    )


def unlisted_test_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exclusion list candidates: accounts with mostly zero-priced lines, and their lines and GMV still counted."""
    shop = Shop.from_parquet(spark, data_dir)
    return cast_decimals_to_double(find_suspect_accounts(shop.with_listing(shop.lines)))


def inconsistent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose lines conflict on customer, channel or cancellation, which order-level aggregates hide."""
    return cast_decimals_to_double(
        find_inconsistent_orders(Shop.from_parquet(spark, data_dir).lines)
    )


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate product, channel and voucher keys with conflicting values, which keep-first deduplication ignores."""
    shop = Shop.from_parquet(spark, data_dir)
    conflict_dfs = (
        find_key_conflicts(shop.table(table), key).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table, key in LOOKUP_KEYS.items()
    )
    return reduce(DataFrame.union, conflict_dfs)


def export_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export's timestamp and price formats. An unparseable price otherwise shows only as an exclusion."""
    return count_format_variants(Shop.from_parquet(spark, data_dir).raw_lines)
