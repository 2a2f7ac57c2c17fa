"""Data quality counters: totals, alerts, drift between runs and per-export spikes."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.money import safe_divide
from tallyline.operators.dates import trailing_days_window
from tallyline.operators.lookup import lookup
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.cleaning import add_times, match_catalog
from tallyline.plans.ledger.shop import Shop
from tallyline.workspace import materialize_parquet

# Predicate for each counter, evaluated on the deduplicated lines. A line can match several counters.
LINE_COUNTERS = {
    "unparseable_dates": "created_ts IS NULL",
    "blank_sku_rows": "is_blank_sku",
    "ghost_sku_rows": "is_ghost_sku",
    "excluded_rows": "is_excluded",
    "canceled_rows": "is_canceled",
    "reversal_rows": "is_reversal",
}
COUNTERS = ("raw_order_rows", "duplicates_dropped", *LINE_COUNTERS, "orphan_vouchers")

# Overview page counters in display order, mapped to whether a count above 0 raises an alert.
OVERVIEW = {
    "raw_order_rows": False,
    "duplicates_dropped": True,
    "blank_sku_rows": True,
    "ghost_sku_rows": True,
    "canceled_rows": False,
    "reversal_rows": False,
    "excluded_rows": False,
    "orphan_vouchers": True,
}

# Data errors in the export itself, as opposed to business events.
EXPORT_ERROR_COUNTERS = ("unparseable_dates", "blank_sku_rows", "ghost_sku_rows")

# Grouping key that gives each canceled order its own group and lets all other lines pre-aggregate before the shuffle.
_CANCELED_ORDER = "IF(is_canceled, order_id, NULL) AS order_id"


def compute_line_counters(
    raw_lines: DataFrame,
    lines: DataFrame,
    *keys: str,
    counters: Collection[str] = tuple(LINE_COUNTERS),
) -> DataFrame:
    """Compute the order line counters. `lines` holds the deduplicated, flagged rows from `raw_lines`."""
    return m.merge_totals(
        [
            _count_raw_rows(raw_lines, *keys),
            _count_flagged_lines(lines, counters, *keys),
        ],
        *keys,
    )


def quality_report(
    raw_lines: DataFrame, lines: DataFrame, vouchers: DataFrame
) -> DataFrame:
    """Return one row with all nine counters.

    Voucher redemptions are matched to cancellations in an aggregation, so `lines` is scanned only once.
    """
    redemptions = m.summarize(
        vouchers.filter("order_id IS NOT NULL"), "order_id", orphan_vouchers=m.LINES
    )
    orders = m.merge_totals(
        [
            _count_flagged_lines(lines, LINE_COUNTERS, F.expr(_CANCELED_ORDER)),
            redemptions,
        ],
        "order_id",
    )
    orders = orders.withColumn(
        "orphan_vouchers", F.expr("IF(canceled_rows > 0, orphan_vouchers, 0)")
    )
    return m.merge_totals([_count_raw_rows(raw_lines), orders.drop("order_id")])


def _count_raw_rows(raw_lines: DataFrame, *keys: str) -> DataFrame:
    return m.summarize(
        raw_lines, *keys, raw_order_rows=m.LINES, duplicates_dropped=m.LINES
    )


def _count_flagged_lines(
    lines: DataFrame, counters: Collection[str], *keys: Column | str
) -> DataFrame:
    count_exprs = {name: f"count_if({LINE_COUNTERS[name]})" for name in counters}
    return m.summarize(lines, *keys, duplicates_dropped=f"-{m.LINES}", **count_exprs)


def build_alerts(report: DataFrame) -> DataFrame:
    """Unpivot `quality_report` into one row per overview counter, with an alert flag."""
    stack_args = ", ".join(
        f"{row_no}, '{name}', {name}, {alert_enabled} AND {name} > 0"
        for row_no, (name, alert_enabled) in enumerate(OVERVIEW.items(), 1)
    )
    return report.selectExpr(
        f"stack({len(OVERVIEW)}, {stack_args}) AS (row_no, metric, count, alert)"
    )


def compute_counter_history(
    raw_lines: DataFrame, lines: DataFrame, vouchers: DataFrame
) -> DataFrame:
    """Compute the cumulative counters as of each export date, in a single pass rather than one per date."""
    line_counts = materialize_parquet(
        _count_flagged_lines(
            lines, LINE_COUNTERS, "exported_on", F.expr(_CANCELED_ORDER)
        )
    )
    cancellations = m.summarize(line_counts, "order_id", canceled_on="min(exported_on)")
    orphans = lookup(vouchers, cancellations, "order_id").filter(
        "canceled_on IS NOT NULL"
    )
    orphaned_on = F.expr("greatest(exported_on, canceled_on) AS exported_on")
    new_orphans = m.summarize(orphans, orphaned_on, orphan_vouchers="count(*)")
    voucher_dates = vouchers.select("exported_on").distinct()
    raw_counts = _count_raw_rows(raw_lines, "exported_on")
    deltas = m.merge_totals(
        [raw_counts, line_counts.drop("order_id"), new_orphans, voucher_dates],
        "exported_on",
    )

    metric_window = Window.partitionBy("metric").orderBy("exported_on")
    return deltas.unpivot("exported_on", COUNTERS, "metric", "added").select(
        F.col("exported_on").alias("run_date"),
        "metric",
        F.sum("added").over(metric_window).alias("count"),
        F.when(F.row_number().over(metric_window) > 1, F.col("added")).alias("change"),
    )


def find_spikes(
    export_counts: DataFrame,
    lookback_days: int = 28,
    spike_factor: int = 5,
    min_hits: int = 5,
) -> DataFrame:
    """Flag spikes in each export's error rates relative to the preceding `lookback_days`.

    `export_counts` is the output of `compute_line_counters`, grouped by export date.
    """
    baseline_window = trailing_days_window(
        ["metric"], lookback_days, day="exported_on", ending=-1
    )
    metric_counts = (
        export_counts.withColumnRenamed("raw_order_rows", "row_count")
        .unpivot(["exported_on", "row_count"], None, "metric", "hit_count")
        .withColumns(
            {
                "hits_before": F.sum("hit_count").over(baseline_window),
                "rows_before": F.sum("row_count").over(baseline_window),
            }
        )
    )
    # Cross-multiply as decimals to stay exact at the threshold and avoid overflow on very large exports.
    exceeds_threshold = F.expr(
        f"hit_count * 1BD * rows_before > hits_before * {spike_factor}BD * row_count"
    )
    return metric_counts.select(
        "exported_on",
        "metric",
        "row_count",
        "hit_count",
        safe_divide("hit_count", "row_count").alias("hit_rate"),
        safe_divide("hits_before", "rows_before").alias("baseline_rate"),
        F.coalesce(
            (F.col("hit_count") >= min_hits) & exceeds_threshold, F.lit(False)
        ).alias("is_spike"),
    )


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine counters that summarize duplicate, unparseable and filtered rows in the exports."""
    shop = Shop.from_parquet(spark, data_dir)
    return quality_report(shop.raw_lines, shop.lines, shop.table("voucher_usage"))


def data_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the overview page counters, with an alert on those that indicate a data quality issue."""
    return build_alerts(data_quality_summary(spark, data_dir))


def data_quality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter as of every export date, with its change since the previous export."""
    shop = Shop.from_parquet(spark, data_dir)
    return compute_counter_history(
        shop.raw_lines, shop.lines, shop.table("voucher_usage")
    )


def export_quality_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's duplicate, invalid date and invalid SKU rates, flagging spikes above 5x the baseline."""
    shop = Shop.from_parquet(spark, data_dir)
    lines = add_times(
        match_catalog(shop.kept_lines, shop.table("product_catalog"), shop.census)
    )
    return find_spikes(
        compute_line_counters(
            shop.raw_lines, lines, "exported_on", counters=EXPORT_ERROR_COUNTERS
        )
    )
