"""Campaign impact on order value, margin, daily sales and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import zero_if_null, safe_divide, cast_decimals_to_double
from tallyline.operators.dates import (
    explode_date_range,
    fill_missing_dates,
    explode_period_dates,
    filter_valid_periods,
)
from tallyline.operators.lookup import lookup
from tallyline.operators.running import with_running_aggregates
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.orders import is_promoted, roll_up_orders
from tallyline.plans.ledger.shop import Shop
from tallyline.workspace import checkpoint_df, materialize_parquet

_DISCOUNT_GROUP_COLUMNS = ("brand", "channel_id", "is_promo")


def score_campaigns(ledger: DataFrame) -> DataFrame:
    """Aggregate order metrics per campaign label. Non-promoted orders are the baseline, with a null label."""
    campaign_totals = m.summarize(
        roll_up_orders(ledger, margin=m.MARGIN),
        F.when(is_promoted(), F.col("promo_label")).alias("campaign_label"),
        orders="count(*)",
        gmv="sum(gmv)",
        units="sum(units)",
        contribution_margin="sum(margin)",
    )
    ratio_metrics = {
        "aov": safe_divide("gmv", "orders"),
        "margin_pct": zero_if_null(100 * safe_divide("contribution_margin", "gmv")),
    }
    scorecard = checkpoint_df(campaign_totals.withColumns(ratio_metrics))
    baseline = (
        scorecard.filter("campaign_label IS NULL")
        .select(F.struct(*ratio_metrics))
        .scalar()
    )
    return scorecard.withColumn("baseline", baseline).selectExpr(
        "* EXCEPT (baseline)",
        "aov - baseline.aov AS aov_lift",
        "baseline.margin_pct - margin_pct AS margin_drag",
    )


def compute_daily_uplift(
    orders: DataFrame, periods: DataFrame, baseline_days: int = 28
) -> DataFrame:
    """Compare order count and GMV against the baseline, with one row per valid period.

    The baseline is the campaign-free days in the preceding `baseline_days` that fall within the order history.
    """
    periods = filter_valid_periods(periods).withColumnRenamed(
        "ingest_seq", "period_seq"
    )
    daily_totals = m.summarize(
        orders, F.col("order_date").alias("date"), orders="count(*)", gmv="sum(gmv)"
    ).dropna()
    period_days = (
        periods.select(
            "*", explode_date_range(F.date_sub("start_date", baseline_days), "end_date")
        )
        .join(explode_period_dates(periods), "date", "left")
        .join(fill_missing_dates(daily_totals), "date", "left")
    )
    is_campaign_day = "date >= start_date"
    is_baseline_day = "in_period IS NULL AND orders IS NOT NULL"
    period_totals = m.summarize(
        period_days,
        "period_seq",
        "label",
        campaign_days=f"count_if({is_campaign_day})",
        baseline_days=f"count_if({is_baseline_day})",
        campaign_orders=m.sum_of("orders", is_campaign_day),
        campaign_gmv=m.sum_of("gmv", is_campaign_day),
        baseline_orders=m.sum_of("orders", is_baseline_day),
        baseline_gmv=m.sum_of("gmv", is_baseline_day),
    )
    uplift = safe_divide(
        safe_divide("campaign_gmv", "campaign_days"),
        safe_divide("baseline_gmv", "baseline_days"),
    )
    return period_totals.withColumn(
        "gmv_ratio", F.when(F.col("baseline_gmv") > 0, uplift)
    )


def with_list_price(lines: DataFrame) -> DataFrame:
    """Keep sales lines with positive quantity and prices, and add `price_ratio` (unit price / list price)."""
    priced_lines = m.sales(lines).filter(
        "quantity > 0 AND list_price > 0 AND unit_price_num > 0"
    )
    # Integer micro-units are exact as doubles, so equivalent ratios of different prices compare equal.
    price_micros = (
        F.expr(f"double({price} * 1000000)")
        for price in ("unit_price_num", "list_price")
    )
    return priced_lines.withColumn("price_ratio", safe_divide(*price_micros))


def summarize_discounts(lines: DataFrame) -> DataFrame:
    """Aggregate list value, discount and median price ratio by brand, channel and promotion flag.

    The median is exact. It is derived from cumulative counts per ratio, so no group is collected in one task.
    """
    ratio_totals = m.summarize(
        with_list_price(lines).withColumn("is_promo", is_promoted()),
        *_DISCOUNT_GROUP_COLUMNS,
        "price_ratio",
        lines=m.LINES,
        list_value="sum(list_price * quantity)",
        gmv=m.NET_GMV,
    )
    ranked = with_running_aggregates(
        ratio_totals,
        ["price_ratio"],
        partition_by=_DISCOUNT_GROUP_COLUMNS,
        sums={"lines_so_far": "lines"},
    )
    # Use a struct as the join key so groups with a null brand or channel still match.
    ranked = ranked.withColumn("grp", F.struct(*_DISCOUNT_GROUP_COLUMNS))
    group_totals = m.summarize(
        ranked,
        "grp",
        line_count="sum(lines)",
        list_value="sum(list_value)",
        gmv="sum(gmv)",
    )
    is_median_row = (
        "2 * lines_so_far >= line_count AND 2 * (lines_so_far - lines) <= line_count"
    )
    with_totals = lookup(
        ranked.drop("list_value", "gmv"),
        materialize_parquet(group_totals),
        "grp",
        spread_by="price_ratio",
    )
    medians = m.summarize(
        with_totals.filter(is_median_row),
        *group_totals.columns,
        median_price_ratio="avg(price_ratio)",
    )
    return medians.withColumn("discount_amount", F.expr("list_value - gmv")).select(
        "grp.*",
        "line_count",
        "list_value",
        "discount_amount",
        (100 * safe_divide("discount_amount", "list_value")).alias("discount_pct"),
        "median_price_ratio",
    )


def campaign_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's average order value lift and margin drag relative to non-promoted orders."""
    return cast_decimals_to_double(
        score_campaigns(Shop.from_parquet(spark, data_dir).ledger)
    )


def campaign_daily_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily orders and GMV in each campaign period with campaign-free days in the prior four weeks."""
    shop = Shop.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        compute_daily_uplift(shop.orders, shop.table("promo_periods"))
    )


def discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the discount from list price by brand and channel, with and without a promotion."""
    return cast_decimals_to_double(
        summarize_discounts(Shop.from_parquet(spark, data_dir).lines)
    )
