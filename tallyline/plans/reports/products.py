"""Product reports and rankings. All measures are before returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import margin_pct, round_amounts, cast_decimals_to_double
from tallyline.operators.firsts import top
from tallyline.operators.running import with_running_aggregates
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.shop import Shop

PRODUCT_KEYS = ("sku", "item_name", "category")

_MEASURES = {
    "units": m.UNITS_SOLD,
    "gross_gmv": m.SALES_GMV,
    "net_revenue": m.NET_REVENUE,
    "commission": m.COMMISSION,
    "contribution_margin": m.MARGIN,
}


def product_totals(
    ledger: DataFrame, *, complete: bool = False, **extra_measures: str
) -> DataFrame:
    """Return unrounded totals per product. Names come from the order lines, so a renamed SKU has multiple rows.

    Lines with a null name or category are dropped unless `complete` is set.
    """
    lines = m.sales(ledger) if complete else m.sales(ledger).dropna(subset=PRODUCT_KEYS)
    totals = m.summarize(lines, *PRODUCT_KEYS, **_MEASURES, **extra_measures)
    return totals.withColumn(
        "margin_pct", margin_pct("contribution_margin", "gross_gmv")
    )


def product_report(ledger: DataFrame) -> DataFrame:
    """Return rounded totals for every product, with its GMV rank in `rank_no`."""
    totals = product_totals(ledger)
    return round_amounts(
        with_running_aggregates(
            totals, _descending_sort_keys("gross_gmv"), number="rank_no"
        ).select("rank_no", *totals.columns)
    )


def get_best_sellers(ledger: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` products by GMV. Ties at the cutoff do not add rows."""
    top_products = round_amounts(
        top(product_totals(ledger), _descending_sort_keys("gross_gmv"), limit)
    )
    return top_products.select(
        "rank_no", *PRODUCT_KEYS, "gross_gmv", "net_revenue", "contribution_margin"
    )


def get_top_margin_products(
    ledger: DataFrame, limit: int = 10, min_units: int = 5
) -> DataFrame:
    """Return the top `limit` products by rounded margin percentage, breaking ties by GMV.

    `min_units` prevents low-volume outliers from topping the ranking.
    """
    eligible_products = product_totals(ledger).filter(F.col("units") >= min_units)
    top_products = round_amounts(
        top(eligible_products, _descending_sort_keys("margin_pct", "gross_gmv"), limit)
    )
    return top_products.select(
        "rank_no",
        *PRODUCT_KEYS,
        "units",
        "gross_gmv",
        "contribution_margin",
        "margin_pct",
    )


def rank_by_revenue_and_margin(ledger: DataFrame) -> DataFrame:
    """Return every product with its COGS, ranked by rounded revenue and by rounded margin.

    A negative `rank_gap` means the product ranks higher by revenue than by margin.
    """
    products = round_amounts(product_totals(ledger, cogs=m.COST_OF_GOODS)).select(
        *PRODUCT_KEYS,
        "units",
        "gross_gmv",
        "commission",
        "net_revenue",
        "cogs",
        "contribution_margin",
    )
    revenue_ranked = with_running_aggregates(
        products, _descending_sort_keys("net_revenue"), number="revenue_rank"
    )
    ranked = with_running_aggregates(
        revenue_ranked,
        _descending_sort_keys("contribution_margin"),
        number="margin_rank",
    )
    return ranked.selectExpr("*", "revenue_rank - margin_rank AS rank_gap")


def category_report(ledger: DataFrame) -> DataFrame:
    """Aggregate the product measures by category and brand. A null category or brand forms its own group."""
    totals = m.summarize(
        m.sales(ledger), "category", "brand", skus=m.distinct_count("sku"), **_MEASURES
    )
    return round_amounts(
        totals.withColumn("margin_pct", margin_pct("contribution_margin", "gross_gmv"))
    )


def count_products(lines: DataFrame) -> DataFrame:
    """Return one row with counts of product report rows, distinct SKUs and SKUs sold under multiple names."""
    names_per_sku = (
        m.sales(lines).select(*PRODUCT_KEYS).dropna().distinct().groupBy("sku").count()
    )
    return m.summarize(
        names_per_sku,
        products_sold=m.sum_of("count"),
        distinct_skus="count(*)",
        split_skus="count_if(count > 1)",
    )


def _descending_sort_keys(*measures: str) -> list[Column | str]:
    return [*map(F.desc, measures), "sku", "item_name"]


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, GMV, revenue, commission and margin for every product, ranked by GMV."""
    return cast_decimals_to_double(
        product_report(Shop.from_parquet(spark, data_dir).ledger)
    )


def top_products_by_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by GMV."""
    return cast_decimals_to_double(
        get_best_sellers(Shop.from_parquet(spark, data_dir).ledger)
    )


def top_products_by_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by margin percentage among those with at least five units sold."""
    return cast_decimals_to_double(
        get_top_margin_products(Shop.from_parquet(spark, data_dir).ledger)
    )


def ranked_product_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product with its COGS, revenue rank, margin rank and the gap between the two ranks."""
    return cast_decimals_to_double(
        rank_by_revenue_and_margin(Shop.from_parquet(spark, data_dir).ledger)
    )


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, GMV, revenue, commission and margin by category and brand."""
    return cast_decimals_to_double(
        category_report(Shop.from_parquet(spark, data_dir).ledger)
    )


def products_sold_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the product report's rows, its distinct SKUs and the SKUs that span multiple rows."""
    return count_products(Shop.from_parquet(spark, data_dir).lines)
