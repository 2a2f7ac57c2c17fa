"""Demand models: order forecasts per channel and price elasticity per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.operators.dates import explode_date_range, explode_period_dates
from tallyline.plans.campaigns.results import with_list_price
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.shop import Shop
from tallyline.workspace import checkpoint_df

_HALF_LIFE_DAYS = 21
_DECIMAL_PLACES = 6


def backtest_forecast(
    orders: DataFrame, periods: DataFrame, horizon_days: int = 28
) -> DataFrame:
    """Forecast the last `horizon_days` days from earlier data, alongside actuals and a flat baseline.

    The forecast is the channel's level times the day's factor. The level is exponentially weighted orders
    divided by equally weighted day factors, so that a recent campaign does not inflate it.
    """
    daily = checkpoint_df(
        m.summarize(
            orders, F.col("order_date").alias("date"), "channel_id", orders=m.LINES
        ).dropna()
    )
    # `age` is the number of days before the last training date; it is negative for holdout dates.
    age = (
        F.datediff(F.lit(daily.select(F.max("date")).first()[0]), "date") - horizon_days
    )
    daily = daily.withColumn("age", age)
    calendar = daily.agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    ).select(explode_date_range("first", "last"))
    factors = checkpoint_df(
        _compute_day_factors(
            calendar.withColumn("age", age), daily.filter("age >= 0"), periods
        )
    )

    decay_weight = f"pow(0.5, age / {_HALF_LIFE_DAYS})"
    forecast_factors = factors.selectExpr(
        f"struct(sum(IF(age >= 0, factor * {decay_weight}, 0)) AS exposure,"
        " collect_list(IF(age < 0, struct(date, factor), NULL)) AS days)"
    ).scalar()
    channels = m.summarize(
        daily.filter("age >= 0"),
        "channel_id",
        faded_orders=f"sum(orders * {decay_weight})",
        baseline_orders=f"{m.sum_of('orders', f'age < {horizon_days}')} / {horizon_days}",
    )
    return (
        channels.withColumn("ahead", forecast_factors)
        .selectExpr("*", "inline(ahead.days)")
        .join(daily, ["date", "channel_id"], "left")
        .selectExpr(
            "date",
            "channel_id",
            "coalesce(orders, 0) AS actual_orders",
            "baseline_orders",
            f"round(faded_orders / ahead.exposure * factor, {_DECIMAL_PLACES}) AS forecast_orders",
        )
    )


def _compute_day_factors(
    calendar: DataFrame, history: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute each day's `factor`: baseline orders for its weekday, multiplied by the lift on campaign days.

    Both are estimated across all channels, because small channels have too few orders for a reliable estimate.
    """
    daily = (
        calendar.join(
            m.summarize(history, "date", orders="sum(orders)"), "date", "left"
        )
        .join(explode_period_dates(periods), "date", "left")
        .withColumn("orders", F.expr("IF(age >= 0, coalesce(orders, 0), NULL)"))
    )
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(F.dayofweek("date"))
    non_campaign_avg = F.avg(F.expr("IF(in_period IS NULL, orders, NULL)"))
    baseline = F.greatest(
        F.coalesce(
            non_campaign_avg.over(weekday_window), F.avg("orders").over(global_window)
        ),
        F.lit(0.01),
    )
    is_past_campaign = F.expr("in_period AND age >= 0")
    observed = F.sum(F.when(is_past_campaign, F.col("orders")).otherwise(0)).over(
        global_window
    )
    expected = F.sum(F.when(is_past_campaign, F.col("usual")).otherwise(0)).over(
        global_window
    )
    lift = F.when(F.col("in_period"), (observed + 1) / (expected + 1)).otherwise(1)
    return daily.withColumn("usual", baseline).select(
        "date", "age", (F.col("usual") * lift).alias("factor")
    )


def estimate_price_elasticities(lines: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log(quantity) on log(price / list price) for each category."""
    points = with_list_price(lines).selectExpr(
        "category", "ln(price_ratio) AS x", "ln(quantity) AS y"
    )
    return m.summarize(
        points.filter("category IS NOT NULL"),
        "category",
        line_count=m.LINES,
        elasticity="IF(min(x) < max(x), regr_slope(y, x), NULL)",
        intercept="IF(min(x) < max(x), regr_intercept(y, x), NULL)",
        r_squared="IF(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL)",
    )


def channel_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each channel's daily orders for the last four weeks from earlier data and the campaign schedule."""
    shop = Shop.from_parquet(spark, data_dir)
    return backtest_forecast(shop.orders, shop.table("promo_periods"))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentage change in line quantity for a 1% price increase, per category."""
    return estimate_price_elasticities(Shop.from_parquet(spark, data_dir).lines)
