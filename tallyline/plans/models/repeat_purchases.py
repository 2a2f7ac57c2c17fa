"""Repeat-purchase propensity model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.shop import Shop
from tallyline.plans.models.chance import add_probability
from tallyline.workspace import checkpoint_df

FEATURES = {
    "recency": "round(sqrt(recency_days))",
    "tenure": "round(sqrt(tenure_days) / 2)",
    "orders": "round(2 * log2(past_orders))",
    "recent_orders": "round(2 * log2(1 + recent_orders))",
}


def score_customers(orders: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Score customers as of a cutoff `horizon_days` before the latest order.

    The model is trained on a snapshot taken another `horizon_days` earlier and labeled with the
    orders in between, so no order after the cutoff leaks into training.
    """
    order_dates = checkpoint_df(orders.select("customer_id", "order_date").dropna())
    order_ages = order_dates.withColumn(
        "age",
        F.datediff(
            F.lit(order_dates.select(F.max("order_date")).first()[0]), "order_date"
        ),
    )
    scoring_df = _build_customer_snapshot(order_ages, horizon_days, horizon_days)
    training_df = _build_customer_snapshot(order_ages, 2 * horizon_days, horizon_days)
    scored = add_probability(
        scoring_df, "propensity", training_df, "came_back", FEATURES
    )
    return scored.select(
        "customer_id", "past_orders", "recency_days", "came_back", "propensity"
    )


def _build_customer_snapshot(
    order_ages: DataFrame, days_ago: int, horizon_days: int
) -> DataFrame:
    """Aggregate each customer's history as of `days_ago`, and label whether they reordered within `horizon_days`."""
    customers = m.summarize(
        order_ages.withColumn("age", F.col("age") - days_ago),
        "customer_id",
        past_orders="count_if(age >= 0)",
        recent_orders=f"count_if(age >= 0 AND age < {horizon_days})",
        recency_days="min(IF(age >= 0, age, NULL))",
        tenure_days="max(age)",
        came_back=f"bool_or(age < 0 AND age >= -{horizon_days})",
    )
    return customers.filter("past_orders > 0")


def repeat_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability of reordering within 90 days, with the actual outcome."""
    return score_customers(Shop.from_parquet(spark, data_dir).orders)
