"""Multi-item order statistics, including how much a line count would overstate the order count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.shop import Shop

POPULATIONS = {
    "kept": "true",
    "counted": "is_counted",
    "sales": "is_counted AND is_sale",
}


def compute_order_sizes(lines: DataFrame) -> DataFrame:
    """Return one row of order size statistics for each of the three populations, including empty ones."""
    order_sizes = m.summarize(
        lines,
        "order_id",
        **{name: f"count_if({predicate})" for name, predicate in POPULATIONS.items()},
    )
    totals = m.summarize(
        order_sizes,
        populations=f"array({', '.join(map(_population_stats_sql, POPULATIONS))})",
    )
    inflation_expr = "coalesce(try_divide(100 * (multi_item_lines - multi_item_orders), orders), 0) AS inflation_pct"
    return totals.selectExpr("inline(populations)").selectExpr("*", inflation_expr)


def _population_stats_sql(size: str) -> str:
    is_multi_item = f"order_id IS NOT NULL AND {size} > 1"
    return f"""struct(
        '{size}' AS population,
        {m.sum_of(size)} AS line_count,
        {m.sum_of(size, "order_id IS NULL")} AS lines_without_order,
        count_if(order_id IS NOT NULL AND {size} > 0) AS orders,
        count_if({is_multi_item}) AS multi_item_orders,
        {m.sum_of(size, is_multi_item)} AS multi_item_lines,
        coalesce(max(IF(order_id IS NULL, 0, {size})), 0) AS max_lines
    )"""


def multi_item_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count multi-item orders among the deduplicated, counted and sales lines."""
    return compute_order_sizes(Shop.from_parquet(spark, data_dir).lines)
