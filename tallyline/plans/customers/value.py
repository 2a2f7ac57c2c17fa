"""Recency, frequency and monetary value (RFM) scoring of customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import cast_decimals_to_double
from tallyline.operators.running import with_running_aggregates
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.shop import Shop
from tallyline.workspace import checkpoint_df

SCORE_LEVELS = 5
# The metric expression for each score, signed so that higher is better.
_RFM_METRICS = {
    "recency_score": "-recency_days",
    "frequency_score": "orders",
    "value_score": "gmv",
}


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute each customer's order count, GMV before returns and recency in days as of the shop's latest order."""
    valid_orders = orders.dropna(subset=["customer_id", "order_date"])
    totals = checkpoint_df(
        m.summarize(
            valid_orders,
            "customer_id",
            orders="count(*)",
            gmv="sum(gmv)",
            last="max(order_date)",
        )
    )
    as_of_date = totals.select(F.max("last")).scalar()
    return totals.withColumn("recency_days", F.datediff(as_of_date, "last")).drop(
        "last"
    )


def add_rfm_scores(customers: DataFrame) -> DataFrame:
    """Add scores from 1 to 5 based on the share of customers ranked strictly lower, so ties score equally.

    Only distinct metric values are ranked. This yields at most four thresholds per score, which are
    then applied to customers without a join or a sort.
    """
    metric_exprs = {
        score: f"CAST({metric} AS decimal(38,6))"
        for score, metric in _RFM_METRICS.items()
    }
    metric_values = customers.select(m.as_columns(**metric_exprs)).unpivot(
        [], None, "score", "merit"
    )
    value_counts = m.summarize(metric_values, "score", "merit", holders="count(*)")
    ranked = with_running_aggregates(
        value_counts, ["merit"], partition_by=["score"], sums={"no_better": "holders"}
    )
    levels = ranked.withColumn(
        "level",
        F.expr(f"{SCORE_LEVELS} * (no_better - holders) DIV {customers.count()}"),
    )
    thresholds = m.summarize(
        levels.filter("level > 0"), "score", "level", merit="min(merit)"
    ).collect()

    scores = dict.fromkeys(metric_exprs, F.lit(1))
    for score, level, threshold in sorted(thresholds):
        scores[score] = F.when(
            F.expr(metric_exprs[score]) >= threshold, level + 1
        ).otherwise(scores[score])
    return customers.withColumns(scores)


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary value scores from 1 to 5 for each customer."""
    return cast_decimals_to_double(
        add_rfm_scores(compute_rfm_metrics(Shop.from_parquet(spark, data_dir).orders))
    )
