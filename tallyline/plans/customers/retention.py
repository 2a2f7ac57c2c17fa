"""Customer retention metrics: repeat rates, cohorts, repurchase intervals and channel transitions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.money import cast_decimals_to_double
from tallyline.functions.times import month_index, year_month
from tallyline.operators.running import with_running_aggregates
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.shop import Shop


def compute_repeat_rates(lines: DataFrame) -> DataFrame:
    """Compute the repeat customer rate, with one overall row and one row per channel."""
    valid_lines = m.counted(lines).dropna(subset=["customer_id", "order_id"])
    # A customer has at least two orders if and only if their min and max order ids differ.
    order_id_ranges = m.summarize(
        valid_lines,
        "customer_id",
        "channel_id",
        lowest="min(order_id)",
        highest="max(order_id)",
    )
    scoped_ranges = order_id_ranges.withColumn(
        "channel_id", F.expr("explode(array_distinct(array(NULL, channel_id)))")
    )
    customers = m.summarize(
        scoped_ranges,
        "channel_id",
        "customer_id",
        came_back="min(lowest) <> max(highest)",
    )
    overall_row = lines.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        "string(NULL) AS channel_id"
    )
    scope_counts = m.summarize(
        customers.unionByName(overall_row, allowMissingColumns=True),
        "channel_id",
        customers="count(customer_id)",
        repeat_customers="count_if(came_back)",
    )
    return scope_counts.selectExpr(
        "IF(channel_id IS NULL, 'all', 'channel') AS scope",
        "*",
        "coalesce(try_divide(100 * repeat_customers, customers), 0) AS repeat_pct",
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute retention by first-order month and months elapsed, omitting periods with no orders."""
    valid_orders = orders.dropna(subset=["customer_id", "order_date"]).withColumn(
        "month", F.trunc("order_date", "month")
    )
    # Aggregating to month grain keeps window partitions small, even for a shared guest account.
    monthly_activity = m.summarize(
        valid_orders, "customer_id", "month", orders="count(*)", gmv="sum(gmv)"
    )
    cohort_activity = m.summarize(
        monthly_activity.withColumn(
            "joined", F.min("month").over(Window.partitionBy("customer_id"))
        ),
        year_month("joined").alias("cohort_month"),
        (month_index("month") - month_index("joined")).alias("months_since"),
        active_customers="count(*)",
        orders="sum(orders)",
        gmv="sum(gmv)",
    )
    # The whole cohort is active in its first month, so the max active count is the cohort size.
    with_cohort_size = cohort_activity.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return with_cohort_size.selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "orders",
        "gmv",
        "100 * active_customers / cohort_size AS retention_pct",
    )


def build_order_histories(orders: DataFrame) -> DataFrame:
    """Sequence each customer's orders by time, dropping those with a null id, customer, timestamp or GMV."""
    valid_orders = orders.select("order_id", "customer_id", "order_ts", "gmv").dropna()
    history = _add_order_sequence(
        valid_orders,
        previous={"previous_ts": "order_ts"},
        sums={"cumulative_gmv": "gmv"},
    )
    return history.selectExpr(
        "order_id",
        "customer_id",
        "order_ts",
        "order_no",
        "datediff(date(order_ts), date(previous_ts)) AS days_since_previous",
        "cumulative_gmv",
    )


def compute_channel_transitions(orders: DataFrame) -> DataFrame:
    """Count transitions per channel pair, with their share of all transitions from the source channel.

    Each pair of consecutive orders by a customer is one transition, even if the channel is unchanged.
    """
    valid_orders = orders.selectExpr(
        "order_id", "customer_id", "order_ts", "gmv", "channel_id AS to_channel_id"
    ).dropna()
    transitions = _add_order_sequence(
        valid_orders, previous={"from_channel_id": "to_channel_id"}
    ).filter("order_no > 1")
    pair_totals = m.summarize(
        transitions,
        "from_channel_id",
        "to_channel_id",
        moves="count(*)",
        customers=m.CUSTOMERS,
        next_gmv="sum(gmv)",
    )
    return pair_totals.withColumn(
        "share",
        F.col("moves") / F.sum("moves").over(Window.partitionBy("from_channel_id")),
    )


def _add_order_sequence(
    orders: DataFrame, **aggregates: Mapping[str, str]
) -> DataFrame:
    return with_running_aggregates(
        orders,
        ["order_ts", "order_id"],
        partition_by=["customer_id"],
        number="order_no",
        **aggregates,
    )


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of customers with at least two orders, overall and per channel."""
    return compute_repeat_rates(Shop.from_parquet(spark, data_dir).lines)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customers, orders and GMV for each monthly cohort by months since first order."""
    return cast_decimals_to_double(
        compute_cohort_retention(Shop.from_parquet(spark, data_dir).orders)
    )


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's per-customer sequence number, days since the previous order and cumulative GMV."""
    return cast_decimals_to_double(
        build_order_histories(Shop.from_parquet(spark, data_dir).orders)
    )


def channel_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often customers stay on a channel or switch channels between consecutive orders."""
    return cast_decimals_to_double(
        compute_channel_transitions(Shop.from_parquet(spark, data_dir).orders)
    )
