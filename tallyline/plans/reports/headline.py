"""Headline KPIs, monthly trends and cube subtotals."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import (
    average_order_value,
    margin_pct,
    round_amounts,
    cast_decimals_to_double,
)
from tallyline.operators.sieve import split_duplicate_candidates
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.shop import Shop
from tallyline.workspace import materialize_parquet

CUBE_DIMENSIONS = {
    "by_month": "year_month",
    "by_channel": "channel_id",
    "by_sku": "sku",
}


def kpi_report(ledger: DataFrame, *, summarize: Callable = m.summarize) -> DataFrame:
    """Return the KPIs as a single row. GMV and units are before returns; all other measures are net of returns."""
    totals = summarize(
        m.counted(ledger),
        period_start=m.FIRST_DAY,
        period_end=m.LAST_DAY,
        gross_gmv=m.SALES_GMV,
        commission_paid=m.COMMISSION,
        net_revenue=m.NET_REVENUE,
        gross_profit=m.GROSS_PROFIT,
        contribution_margin=m.MARGIN,
        orders=m.ORDERS,
        unique_customers=m.CUSTOMERS,
        units_sold=m.UNITS_SOLD,
    )
    report = totals.select(
        "period_start",
        "period_end",
        "gross_gmv",
        "commission_paid",
        "net_revenue",
        "gross_profit",
        "contribution_margin",
        margin_pct("contribution_margin", "gross_gmv").alias("margin_pct"),
        "orders",
        "unique_customers",
        "units_sold",
        average_order_value("gross_gmv", "orders").alias("aov"),
    )
    return round_amounts(report)


def monthly_report(
    ledger: DataFrame, *, complete: bool = False, summarize: Callable = m.summarize
) -> DataFrame:
    """Return one row per month with sales. Reversals are attributed to their own month, not the month of sale.

    Set `complete` to include reversal-only months, and undated lines under a null month. This is
    required for the amounts to reconcile with the headline KPIs.
    """
    monthly_totals = summarize(
        m.counted(ledger), "year_month", **m.TREND_MEASURES, sales_lines=m.SALES_LINES
    )
    if not complete:
        monthly_totals = monthly_totals.filter(
            "IF(year_month IS NULL, 0, sales_lines) > 0"
        )
    return round_amounts(monthly_totals.drop("sales_lines"))


def compute_subtotals(ledger: DataFrame) -> DataFrame:
    """Compute the trend measures for every grouping set of month, channel and SKU.

    The `by_` flags distinguish subtotal rows from groups whose dimension value is null in the data.
    """
    dimensions = list(CUBE_DIMENSIONS.values())
    additive_measures = {
        name: measure for name, measure in m.TREND_MEASURES.items() if name != "orders"
    }
    lines = materialize_parquet(
        m.counted(ledger).select(*dimensions, "order_id", *m.TREND_AMOUNTS)
    )
    grouping_flags = [
        (F.grouping(column) == 0).alias(flag)
        for flag, column in CUBE_DIMENSIONS.items()
    ]
    non_sku_dims = [name for name in dimensions if name != "sku"]
    sets_without_sku = [
        list(subset)
        for size in range(len(non_sku_dims) + 1)
        for subset in combinations(non_sku_dims, size)
    ]
    sets_with_sku = [[*subset, "sku"] for subset in sets_without_sku]

    # Sums roll up from the finest grain. Order counts do too, but only for orders that fall in a single group.
    lines_with_order = lines.filter("order_id IS NOT NULL")
    unique_lines, candidate_lines = split_duplicate_candidates(lines, "order_id", "sku")
    order_groups = materialize_parquet(
        lines_with_order.select(*non_sku_dims, "order_id").distinct()
    ).withColumn("sku", F.lit(None).cast("string"))
    unique_orders, candidate_orders = split_duplicate_candidates(
        order_groups, "order_id"
    )
    additive_lines = unique_lines.union(
        candidate_lines.withColumn("order_id", F.lit(None))
    )
    base_totals = m.summarize(
        additive_lines, *dimensions, **additive_measures, orders="count(order_id)"
    )
    cube_totals = base_totals.cube(*dimensions).agg(
        *grouping_flags, *(F.sum(name).alias(name) for name in m.TREND_MEASURES)
    )

    def count_orders(
        df: DataFrame, grouping_sets: list[list[str]], count_expr: str
    ) -> DataFrame:
        return df.groupingSets(grouping_sets, *dimensions).agg(
            *grouping_flags, *m.as_columns(orders=count_expr)
        )

    partial_totals = [
        cube_totals.withColumn("orders", F.expr("IF(by_sku, orders, 0)")),
        count_orders(candidate_lines, sets_with_sku, m.ORDERS),
        count_orders(unique_orders, sets_without_sku, m.LINES),
        count_orders(candidate_orders, sets_without_sku, m.ORDERS),
    ]
    return m.merge_totals(partial_totals, *CUBE_DIMENSIONS, *dimensions)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs: GMV, commission, revenue, profit, margin, orders, customers and units."""
    return cast_decimals_to_double(
        kpi_report(Shop.from_parquet(spark, data_dir).ledger)
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GMV, units, revenue, margin and orders for each month with sales."""
    return cast_decimals_to_double(
        monthly_report(Shop.from_parquet(spark, data_dir).ledger)
    ).orderBy("year_month")


def complete_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trend including refund-only months and undated lines, so it reconciles with the KPIs."""
    return cast_decimals_to_double(
        monthly_report(Shop.from_parquet(spark, data_dir).ledger, complete=True)
    ).orderBy("year_month")


def measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core measures by month, channel and SKU with all subtotals, for slicing in a BI tool."""
    return cast_decimals_to_double(
        compute_subtotals(Shop.from_parquet(spark, data_dir).ledger)
    )
