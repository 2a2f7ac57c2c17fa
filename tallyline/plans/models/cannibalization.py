"""Estimates the sales that own stores would recapture if the marketplace listings were closed.

The exports contain no experimental data, so this is a scenario and not a measured effect. It assumes that a
marketplace order's switch probability is the own-store share of that customer's other
orders. `break_even_pct` does not rely on this assumption: it is the recapture rate needed to break even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import (
    AMOUNT_TYPE,
    zero_if_null,
    safe_divide,
    cast_decimals_to_double,
)
from tallyline.operators.lookup import lookup
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.shop import Shop
from tallyline.plans.reports.funnel import traffic_totals
from tallyline.workspace import materialize_parquet

# Prior weight, in orders, for smoothing a customer's own-store share toward the global share. Anonymous and
# one-time customers get the global share.
_PRIOR_ORDERS = 2


def build_recapture_scenario(ledger: DataFrame, traffic: DataFrame) -> DataFrame:
    """Return recapture estimates with one row per named marketplace.

    Recaptured sales keep their price and cost and use the own-store commission rate. `visitors_needed` is
    the additional own-store traffic they would require at the current conversion rate.
    """
    customer_totals = materialize_parquet(_aggregate_by_customer_channel(ledger))
    own_totals = customer_totals.filter("is_own")
    own_commission_rate = own_totals.select(
        zero_if_null(safe_divide(F.sum("commission"), F.sum("gmv")))
    ).scalar()
    own_traffic = traffic_totals(traffic, "channel_id").join(
        own_totals.select("channel_id").distinct(), "channel_id"
    )
    visitors_per_line = own_traffic.select(
        safe_divide(F.sum("visitors"), F.sum("paid_orders"))
    ).scalar()

    marketplaces = m.summarize(
        _add_switch_probability(customer_totals).withColumn(
            "own_margin",
            F.col("gross_profit") - own_commission_rate * F.col("costed_gmv"),
        ),
        "channel_id",
        "channel_name",
        net_gmv="sum(gmv)",
        contribution_margin="sum(margin)",
        moved_gmv=f"sum(CAST(chance * gmv AS {AMOUNT_TYPE}))",
        moved_margin=f"sum(CAST(chance * own_margin AS {AMOUNT_TYPE}))",
        moved_lines=f"sum(CAST(chance * paid_lines AS {AMOUNT_TYPE}))",
        margin_if_all_moved=f"sum(CAST(own_margin AS {AMOUNT_TYPE}))",
    )
    return marketplaces.withColumns(
        {
            "margin_change": F.expr("moved_margin - contribution_margin"),
            "recapture_pct": 100 * safe_divide("moved_gmv", "net_gmv"),
            "break_even_pct": 100
            * safe_divide("contribution_margin", "margin_if_all_moved"),
            "visitors_needed": F.col("moved_lines") * visitors_per_line,
        }
    ).drop("moved_lines", "margin_if_all_moved")


def _aggregate_by_customer_channel(ledger: DataFrame) -> DataFrame:
    """Aggregate counted lines by customer and named channel."""
    return m.summarize(
        m.counted(ledger).filter("channel_name IS NOT NULL"),
        "customer_id",
        "channel_id",
        "channel_name",
        F.col("is_own_store_bool").alias("is_own"),
        orders=m.ORDERS,
        paid_lines=m.SALES_LINES,
        gmv=m.NET_GMV,
        costed_gmv=m.sum_of("line_gmv", "line_cogs IS NOT NULL"),
        commission=m.COMMISSION,
        gross_profit=m.GROSS_PROFIT,
        margin=m.MARGIN,
    )


def _add_switch_probability(customer_totals: DataFrame) -> DataFrame:
    """Return the marketplace rows with `chance`, the smoothed own-store share of the customer's other orders."""
    measures = {"own_orders": m.sum_of("orders", "is_own"), "all_orders": "sum(orders)"}
    global_share = (
        m.summarize(customer_totals, **measures)
        .select(zero_if_null(safe_divide("own_orders", "all_orders")))
        .scalar()
    )
    order_counts = m.summarize(customer_totals, "customer_id", **measures)
    marketplace_totals = lookup(
        customer_totals.filter("NOT is_own"),
        order_counts,
        "customer_id",
        spread_by="channel_id",
    )
    other_orders = zero_if_null(F.expr("greatest(all_orders - 1, own_orders)"))
    probability = (zero_if_null("own_orders") + _PRIOR_ORDERS * global_share) / (
        other_orders + _PRIOR_ORDERS
    )
    return marketplace_totals.withColumn("chance", probability)


def marketplace_cannibalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the GMV and margin own stores would recapture from each marketplace, and the break-even share."""
    shop = Shop.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        build_recapture_scenario(shop.ledger, shop.table("traffic_funnel"))
    )
