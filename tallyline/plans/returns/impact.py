"""Attribution of refunds to their original sales, and their impact on product margins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import cast_decimals_to_double
from tallyline.functions.times import year_month
from tallyline.operators.lookup import mark_matches
from tallyline.operators.running import with_running_aggregates
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.cleaning import REVERSAL, filter_by_status
from tallyline.plans.ledger.shop import Shop
from tallyline.plans.returns.reversals import RETURN_KEYS
from tallyline.workspace import materialize_parquet


def trace_reversals(lines: DataFrame) -> DataFrame:
    """Return counted reversals with `sold_ts`, the timestamp of the latest preceding sale of the same order and SKU.

    This is an as-of join, implemented as a running maximum over sales and reversals in time order. A join
    on order and SKU would produce the Cartesian product of a bulk order's reversals and sales.
    """
    events = m.counted(lines).selectExpr(
        *RETURN_KEYS,
        "ingest_seq",
        "created_ts",
        "is_reversal",
        "quantity",
        "line_gmv",
        "IF(is_sale AND order_id IS NOT NULL, created_ts, NULL) AS _sale_ts",
    )
    sort_keys = ["created_ts", "is_reversal", "ingest_seq"]
    with_sold_ts = with_running_aggregates(
        events, sort_keys, partition_by=RETURN_KEYS, maxima={"sold_ts": "_sale_ts"}
    )
    return with_sold_ts.filter("is_reversal").drop("_sale_ts", "row_no", "is_reversal")


def aggregate_refunds_by_month(reversals: DataFrame) -> DataFrame:
    """Aggregate `trace_reversals` by sale month and reversal month. `sale_month` is null for unmatched reversals."""
    return m.summarize(
        reversals,
        year_month("sold_ts").alias("sale_month"),
        year_month("created_ts").alias("reversal_month"),
        reversal_lines=m.LINES,
        returned_units=f"-{m.NET_UNITS}",
        returned_gmv=f"-{m.NET_GMV}",
        mean_days=m.average_of("datediff(date(created_ts), date(sold_ts))"),
    )


def compute_return_rates(ledger: DataFrame) -> DataFrame:
    """Compute units sold, units returned and return rate per SKU, with margin before and after returns.

    Only reversals count as returns: a line marked as returned but never reversed is treated as a sale.
    """
    products = m.summarize(
        m.counted(ledger),
        "sku",
        "category",
        units_sold=m.UNITS_SOLD,
        units_returned="-" + m.sum_of("quantity", "is_reversal"),
        margin_before_returns=m.sum_of("line_contribution_margin", "is_sale"),
        margin_after_returns=m.MARGIN,
    )
    return_pct = F.expr(
        "IF(units_sold > 0, 100 * units_returned / units_sold, NULL) AS return_pct"
    )
    return products.select(*products.columns[:4], return_pct, *products.columns[4:])


def returns_by_sale_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report refunds by sale month and refund month, with the mean number of days from sale to refund."""
    shop = Shop.from_parquet(spark, data_dir)
    # Few sales are ever reversed, so use the raw reversal rows as a cheap prefilter.
    raw_reversals = filter_by_status(shop.raw_lines, REVERSAL)
    marked = mark_matches(
        shop.kept_lines, raw_reversals, RETURN_KEYS, "has_reversal", census=shop.census
    )
    # This small subset has different hot keys than the full dataset, so materialize it and recompute hot key stats.
    candidate_lines = shop.flag(
        materialize_parquet(marked.filter(f"has_reversal OR status = '{REVERSAL}'"))
    )
    return cast_decimals_to_double(
        aggregate_refunds_by_month(trace_reversals(candidate_lines))
    )


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each SKU's unit return rate and its margin before and after returns."""
    return cast_decimals_to_double(
        compute_return_rates(Shop.from_parquet(spark, data_dir).ledger)
    )
