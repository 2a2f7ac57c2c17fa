"""Top SKUs by sales value, margin and line count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import safe_divide, cast_decimals_to_double
from tallyline.functions.times import next_month
from tallyline.operators.running import with_running_aggregates
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.shop import Shop

# The frequent-items sketch overcounts by at most 3.5 / 4096 of a channel's lines, under 0.1%.
_SKETCH_ITEMS = 4096
_SKETCH_ERROR = 0.001


def assign_abc_classes(lines: DataFrame) -> DataFrame:
    """Rank the SKUs with positive sales value, and add their cumulative share and ABC class.

    Class A is the SKUs needed to reach 80% of value, B those up to 95%, and C the long tail.
    """
    skus = m.summarize(m.sales(lines), "sku", gross_gmv=m.NET_GMV).filter(
        "gross_gmv > 0"
    )
    ranked = with_running_aggregates(
        skus,
        [F.desc("gross_gmv"), "sku"],
        number="rank_no",
        sums={"so_far": "gross_gmv"},
    )
    abc_class_sql = """
        CASE WHEN 100 * (so_far - gross_gmv) < 80 * overall THEN 'A'
             WHEN 100 * (so_far - gross_gmv) < 95 * overall THEN 'B'
             ELSE 'C' END AS abc_class
    """
    return ranked.withColumn(
        "overall", ranked.select(F.sum("gross_gmv")).scalar()
    ).select(
        "sku",
        "gross_gmv",
        "rank_no",
        safe_divide("so_far", "overall").alias("cumulative_share"),
        F.expr(abc_class_sql),
    )


def rank_monthly_top_skus(ledger: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` SKUs by margin per month and category, with their previous month's rank.

    All SKUs are ranked, since a top SKU may have had any rank the month before.
    """
    group_keys = ["year_month", "category"]
    sku_margins = m.summarize(
        m.sales(ledger), *group_keys, "sku", contribution_margin=m.MARGIN
    ).dropna()
    ranked = with_running_aggregates(
        sku_margins,
        [F.desc("contribution_margin"), "sku"],
        partition_by=group_keys,
        number="rank_no",
    )
    previous_ranks = ranked.select(
        next_month("year_month").alias("year_month"),
        "sku",
        F.col("rank_no").alias("previous_rank_no"),
    )
    top_skus = ranked.filter(F.col("rank_no") <= top_n).join(
        previous_ranks, ["year_month", "sku"], "left"
    )
    return top_skus.select(
        *group_keys, "rank_no", "sku", "contribution_margin", "previous_rank_no"
    )


def estimate_heavy_hitters(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every SKU on at least `min_share` of a channel's lines, and possibly a few just below it.

    One small sketch per channel and task is shuffled, instead of a count for every SKU.
    """
    if min_share <= 2 * _SKETCH_ERROR:
        raise ValueError(
            f"The sketch cannot tell shares of {2 * _SKETCH_ERROR} or less apart."
        )
    threshold = min_share - _SKETCH_ERROR
    channels = m.summarize(
        m.sales(lines).filter("channel_id IS NOT NULL"),
        "channel_id",
        channel_lines=m.LINES,
        frequent=f"approx_top_k(sku, {int(1 / (threshold - _SKETCH_ERROR)) + 1}, {_SKETCH_ITEMS})",
    )
    skus = channels.selectExpr(
        "channel_id", "channel_lines", "inline(frequent) AS (sku, approx_lines)"
    )
    return skus.filter(f"approx_lines >= {threshold} * channel_lines").select(
        "channel_id", "sku", "channel_lines", "approx_lines"
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's rank, cumulative share of sales value and ABC class."""
    return cast_decimals_to_double(
        assign_abc_classes(Shop.from_parquet(spark, data_dir).lines)
    )


def category_monthly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three SKUs by margin per category and month, with their previous month's rank."""
    return cast_decimals_to_double(
        rank_monthly_top_skus(Shop.from_parquet(spark, data_dir).ledger)
    )


def approx_heavy_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKUs that make up 1% or more of a channel's lines, with estimated line counts."""
    return estimate_heavy_hitters(Shop.from_parquet(spark, data_dir).lines)
