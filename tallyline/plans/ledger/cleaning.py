"""Business rules for cleaning order lines. Invalid lines are flagged once and retained; only duplicates are removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.money import parse_price
from tallyline.functions.text import is_blank
from tallyline.functions.times import read_timestamp, year_month
from tallyline.operators.firsts import first_per_key, deduplicate_keep_first
from tallyline.operators.lookup import HotKeyStats, lookup, mark_matches
from tallyline.sources.schemas import SCHEMAS

# Statuses are matched exactly. A returned line is still a sale: its reversal line offsets the amount.
DELIVERED = "delivered"
CANCELED = "canceled"
RETURNED = "returned"
REVERSAL = "reversal"

# Either flag excludes a line. The rule applies per line, not per order.
IS_INTERNAL = "is_listed_customer OR is_zero_priced"

CLEAN_COLUMNS = (
    *SCHEMAS["order_transaction"].names,
    "unit_price_num",
    "created_ts",
    "date",
    "year_month",
    "is_blank_sku",
    "is_ghost_sku",
    "is_excluded",
    "is_canceled",
    "is_reversal",
    "is_sale",
    "is_counted",
    "line_gmv",
    "line_cogs",
)


def deduplicate_lines(raw_lines: DataFrame, *, shared: bool = False) -> DataFrame:
    """Keep the first row per line id, even if later rows differ. Set `shared` if the plan reads the result twice."""
    return deduplicate_keep_first(raw_lines, "order_item_id", shared=shared)


def add_times(lines: DataFrame) -> DataFrame:
    """Add `created_ts`, `date` and `year_month`; all are null if the timestamp cannot be parsed."""
    with_timestamp = lines.withColumn("created_ts", read_timestamp("created_at"))
    return with_timestamp.withColumns(
        {"date": F.to_date("created_ts"), "year_month": year_month("created_ts")}
    )


def add_amounts(lines: DataFrame) -> DataFrame:
    """Add the parsed unit price, GMV and COGS. Reversals have negative GMV and COGS."""
    return lines.withColumn("unit_price_num", parse_price("unit_price")).selectExpr(
        "*",
        "unit_price_num * quantity AS line_gmv",
        "cost_price * quantity AS line_cogs",
    )


def flag_status(lines: DataFrame) -> DataFrame:
    """Add `is_canceled`, `is_reversal` and `is_sale`. Every status except reversal is a sale, including null."""
    return lines.selectExpr(
        "*",
        f"status <=> '{CANCELED}' AS is_canceled",
        f"status <=> '{REVERSAL}' AS is_reversal",
        f"NOT status <=> '{REVERSAL}' AS is_sale",
    )


def match_catalog(
    lines: DataFrame, catalog: DataFrame, census: HotKeyStats | None = None
) -> DataFrame:
    """Join the catalog to add product attributes, `is_blank_sku` and `is_ghost_sku` (non-blank but unmatched)."""
    products = first_per_key(
        catalog, "sku", ["category", "brand", "list_price"]
    ).selectExpr("*", "true AS _known")
    return (
        lookup(lines, products, "sku", census=census, minor=True)
        .withColumn("is_blank_sku", is_blank("sku"))
        .selectExpr(
            "* EXCEPT (_known)", "_known IS NULL AND NOT is_blank_sku AS is_ghost_sku"
        )
    )


def flag_listed_customers(
    lines: DataFrame, exclusions: DataFrame, census: HotKeyStats | None = None
) -> DataFrame:
    """Add `is_listed_customer`: the customer is on the exclusion list, indicating a staff or test order."""
    return mark_matches(
        lines,
        exclusions,
        "customer_id",
        "is_listed_customer",
        census=census,
        minor=True,
    )


def flag_zero_priced(lines: DataFrame) -> DataFrame:
    """Add `is_zero_priced`: a positive quantity at zero price, indicating a staff or test order."""
    return lines.selectExpr(
        "*", "coalesce(unit_price_num = 0 AND quantity > 0, false) AS is_zero_priced"
    )


def set_excluded(lines: DataFrame, rule: str = IS_INTERNAL) -> DataFrame:
    """Set `is_excluded` and derive `is_counted`. Lines with an invalid date or unknown channel still count."""
    is_disqualified = F.expr(
        "is_canceled OR is_ghost_sku OR is_blank_sku OR is_excluded"
    )
    return lines.withColumn("is_excluded", F.expr(rule)).withColumn(
        "is_counted", ~is_disqualified
    )


def flag_lines(
    deduped_lines: DataFrame,
    catalog: DataFrame,
    exclusions: DataFrame,
    census: HotKeyStats | None = None,
) -> DataFrame:
    """Parse and flag deduplicated order lines. `census` provides hot key statistics for the lookups."""
    census = census or HotKeyStats(deduped_lines, "customer_id", "sku")
    # Join first so that rows are still narrow if they have to be shuffled.
    return (
        deduped_lines.transform(flag_listed_customers, exclusions, census)
        .transform(match_catalog, catalog, census)
        .transform(add_times)
        .transform(add_amounts)
        .transform(flag_zero_priced)
        .transform(flag_status)
        .transform(set_excluded)
    )


def reflag_exclusions(layer: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Recompute the exclusion flags of a stored clean or master layer using the given exclusion list."""
    return set_excluded(flag_zero_priced(flag_listed_customers(layer, exclusions)))


def filter_by_status(lines: DataFrame, *statuses: str) -> DataFrame:
    """Return the lines whose status exactly matches one of `statuses`."""
    return lines.filter(F.col("status").isin(*statuses))


def flag_orphan_vouchers(vouchers: DataFrame, deduped_lines: DataFrame) -> DataFrame:
    """Add `orphan_voucher`: the redemption's order has a canceled line. Unknown orders are not flagged."""
    return mark_matches(
        vouchers,
        filter_by_status(deduped_lines, CANCELED),
        "order_id",
        "orphan_voucher",
    )
