"""Shared measure definitions for reports.

Counted lines pass every business rule and include reversals, which are negative. Sales lines are
the counted lines that are not reversals. Every measure here is an aggregate over counted lines;
sales measures exclude reversals, and the others are net of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_of(amount: str, condition: str = "true") -> str:
    """Build a conditional SQL sum that ignores nulls and returns 0 when there are no values."""
    return f"coalesce(sum(IF({condition}, {amount}, NULL)), 0)"


def distinct_count(column: str, condition: str = "true") -> str:
    """Build a SQL count of distinct non-null values over rows matching `condition`."""
    return f"count(DISTINCT IF({condition}, {column}, NULL))"


def average_of(amount: str, condition: str = "true") -> str:
    """Build a conditional SQL average that returns null when no rows match."""
    return f"avg(IF({condition}, {amount}, NULL))"


SALES_GMV = sum_of("line_gmv", "is_sale")
REVERSAL_GMV = sum_of("line_gmv", "NOT is_sale")
NET_GMV = sum_of("line_gmv")
UNITS_SOLD = sum_of("quantity", "is_sale")
NET_UNITS = sum_of("quantity")
COMMISSION = sum_of("line_commission")
NET_REVENUE = sum_of("line_net_revenue")
COST_OF_GOODS = sum_of("line_cogs")
GROSS_PROFIT = sum_of("line_gross_profit")
MARGIN = sum_of("line_contribution_margin")
LINES = "count(*)"
SALES_LINES = "count_if(is_sale)"
ORDERS = distinct_count("order_id")
CUSTOMERS = distinct_count("customer_id")
FIRST_DAY = "string(min(date))"
LAST_DAY = "string(max(date))"

# GMV and units exclude reversals; revenue, margin and orders include them.
TREND_MEASURES = {
    "gross_gmv": SALES_GMV,
    "units": UNITS_SOLD,
    "net_revenue": NET_REVENUE,
    "contribution_margin": MARGIN,
    "orders": ORDERS,
}
# Input columns required by the sums in TREND_MEASURES.
TREND_AMOUNTS = (
    "is_sale",
    "quantity",
    "line_gmv",
    "line_net_revenue",
    "line_contribution_margin",
)


def counted(lines: DataFrame) -> DataFrame:
    """Return the lines that pass every business rule, including reversals."""
    return lines.filter("is_counted")


def sales(lines: DataFrame) -> DataFrame:
    """Return the counted lines, excluding reversals."""
    return lines.filter("is_sale AND is_counted")


def as_columns(**measures: str) -> list[Column]:
    """Convert SQL expressions to aliased columns."""
    return [F.expr(f"{aggregate} AS {name}") for name, aggregate in measures.items()]


def summarize(lines: DataFrame, /, *keys: Column | str, **measures: str) -> DataFrame:
    """Compute `measures` grouped by `keys` in one aggregation: `summarize(counted(ledger), "brand", gmv=SALES_GMV)`."""
    return lines.groupBy(*keys).agg(*as_columns(**measures))


def summarize_stored(lines: DataFrame, /, *keys: str, **measures: str) -> DataFrame:
    """Aggregate like `summarize`, for input that is cheap to rescan.

    Each distinct count gets its own scan, to avoid shuffling the other measures once per distinct value.
    """
    distinct_measures = [
        {name: measure} for name, measure in measures.items() if "DISTINCT" in measure
    ]
    other_measures = {
        name: measure for name, measure in measures.items() if "DISTINCT" not in measure
    }
    aggregates = [
        summarize(lines, *keys, **group)
        for group in (other_measures, *distinct_measures)
        if group
    ]
    return summarize(
        _union_by_name(aggregates), *keys, **{name: f"max({name})" for name in measures}
    )


def merge_totals(aggregates: Sequence[DataFrame], *keys: str) -> DataFrame:
    """Sum partial aggregates by key, including null keys. Missing measure columns count as 0."""
    unioned = _union_by_name(aggregates)
    return summarize(
        unioned,
        *keys,
        **{name: sum_of(name) for name in unioned.columns if name not in keys},
    )


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
