"""Month-end close: payout statements, restatements and the monthly price-volume bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.money import AMOUNT_TYPE, cast_decimals_to_double
from tallyline.functions.times import next_month
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.shop import Shop
from tallyline.sinks.csv_files import write_csv
from tallyline.sinks.publish import publishing
from tallyline.workspace import checkpoint_df, new_folder

STATEMENTS = "statements"
STATEMENT_COLUMNS = (
    "channel_id",
    "year_month",
    "ingest_seq",
    "order_item_id",
    "order_id",
    "created_ts",
    "sku",
    "is_sale",
    "quantity",
    "line_gmv",
    "commission_rate",
    "line_commission",
    "line_net_revenue",
)


def compute_statement_totals(lines: DataFrame) -> DataFrame:
    """Aggregate counted ledger lines into statement totals per channel and month."""
    return m.summarize(
        lines,
        "channel_id",
        "year_month",
        "commission_rate",
        line_count=m.LINES,
        sales_gmv=m.SALES_GMV,
        reversal_gmv=m.REVERSAL_GMV,
        commission_charged=m.sum_of("line_commission", "is_sale"),
        commission_refunded=m.sum_of("line_commission", "NOT is_sale"),
        payout=m.NET_REVENUE,
    )


def write_statements(lines: DataFrame, path: str) -> None:
    """Write CSV partitioned as `channel=<id>/month=<YYYY-MM>`. Files include both values so each is self-contained.

    A channel id that is unsafe as a directory name is replaced by its MD5 digest in the path.
    """
    is_path_safe = F.col("channel_id").rlike(r"\A\p{Alnum}[\w-]{0,63}\z")
    channel = F.when(is_path_safe, F.col("channel_id")).otherwise(
        F.concat(F.lit("~"), F.md5("channel_id"))
    )
    with_partition_cols = lines.withColumns(
        {"channel": channel, "month": F.col("year_month")}
    )
    write_csv(
        with_partition_cols.hint("rebalance", "channel", "month"),
        path,
        partition_by=["channel", "month"],
    )


def compute_restatements(ledger: DataFrame) -> DataFrame:
    """Compute each month's totals at close and after including late-arriving lines.

    The cutoff is the export on the first day of the following month, inclusive.
    """
    lines = m.counted(ledger).withColumn(
        "is_late", F.col("exported_on") > F.date_add(F.last_day("date"), 1)
    )
    monthly_totals = m.summarize(
        lines,
        "year_month",
        late_lines="count_if(is_late)",
        gmv_at_close=m.sum_of("line_gmv", "is_sale AND NOT is_late"),
        gmv_final=m.SALES_GMV,
        net_revenue_at_close=m.sum_of("line_net_revenue", "NOT is_late"),
        net_revenue_final=m.NET_REVENUE,
        last_changed_on="max(exported_on)",
    )
    return monthly_totals.filter("year_month IS NOT NULL")


def build_price_volume_bridge(lines: DataFrame) -> DataFrame:
    """Decompose the GMV change from the previous calendar month into three effects, omitting the first month.

    Volume and price effects cover SKUs sold in both months; the remainder is the assortment effect.
    """
    sku_sales = m.summarize(
        m.sales(lines), "year_month", "sku", gmv=m.NET_GMV, units=m.NET_UNITS
    ).dropna()
    # Explode each row into its own month and the next to pair consecutive months without a self-join.
    exploded = sku_sales.select(
        "*",
        F.posexplode(F.array("year_month", next_month("year_month"))).alias(
            "age", "month"
        ),
    )
    month_pairs = m.summarize(
        exploded,
        "month",
        "sku",
        was_sold="bool_or(age = 0)",
        gmv=m.sum_of("gmv", "age = 0"),
        units=m.sum_of("units", "age = 0"),
        gmv_before=m.sum_of("gmv", "age = 1"),
        units_before=m.sum_of("units", "age = 1"),
    )
    sold_in_both_months = "units > 0 AND units_before > 0"
    volume_effect_expr = f"CAST(double(gmv_before * (units - units_before)) / units_before AS {AMOUNT_TYPE})"
    monthly_totals = m.summarize(
        month_pairs,
        F.col("month").alias("year_month"),
        has_sales="bool_or(was_sold)",
        gross_gmv="sum(gmv)",
        previous_gmv="sum(gmv_before)",
        volume_effect=m.sum_of(volume_effect_expr, sold_in_both_months),
        continuing_change=m.sum_of("gmv - gmv_before", sold_in_both_months),
        assortment_effect=m.sum_of("gmv - gmv_before", f"NOT ({sold_in_both_months})"),
    )
    numbered = monthly_totals.filter("has_sales").withColumn(
        "month_no", F.row_number().over(Window.orderBy("year_month"))
    )
    return numbered.filter("month_no > 1").selectExpr(
        "year_month",
        "gross_gmv",
        "previous_gmv",
        "volume_effect",
        f"CAST(continuing_change AS {AMOUNT_TYPE}) - CAST(volume_effect AS {AMOUNT_TYPE}) AS price_effect",
        "assortment_effect",
    )


def commission_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the monthly payout due from each channel and write the underlying lines for reconciliation."""
    lines = checkpoint_df(
        m.counted(Shop.from_parquet(spark, data_dir).ledger).selectExpr(
            *STATEMENT_COLUMNS
        )
    )
    with publishing(spark, output_dir or new_folder(spark, "statements")) as staging:
        write_statements(lines, f"{staging}/{STATEMENTS}")
    return cast_decimals_to_double(compute_statement_totals(lines))


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's GMV and net revenue at close and as restated after late exports."""
    return cast_decimals_to_double(
        compute_restatements(Shop.from_parquet(spark, data_dir).ledger)
    )


def monthly_price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month GMV change split into volume, price and assortment effects."""
    return cast_decimals_to_double(
        build_price_volume_bridge(Shop.from_parquet(spark, data_dir).lines)
    )
