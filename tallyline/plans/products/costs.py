"""Unit cost history (SCD Type 2), derived from order lines because the catalog holds only the current cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.money import cast_decimals_to_double
from tallyline.operators.running import with_running_aggregates
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.shop import Shop


def build_cost_periods(lines: DataFrame) -> DataFrame:
    """Return one row per run of a SKU's consecutive sales at one cost. Reverting to an earlier cost starts a new run."""
    cost_lines = (
        m.sales(lines).select("sku", "created_ts", "ingest_seq", "cost_price").dropna()
    )
    sequenced = with_running_aggregates(
        cost_lines,
        ["created_ts", "ingest_seq"],
        partition_by=["sku"],
        number="line_no",
        previous={"cost_before": "cost_price"},
    )
    period_starts = sequenced.filter("NOT cost_price <=> cost_before").selectExpr(
        "sku", "line_no", "struct(line_no, cost_price, created_ts) AS run"
    )
    # Each boundary closes the previous period, so add a sentinel after each SKU's last line.
    end_sentinels = m.summarize(sequenced, "sku", line_no="count(*) + 1")
    boundaries = period_starts.unionByName(end_sentinels, allowMissingColumns=True)
    periods = with_running_aggregates(
        boundaries, ["line_no"], partition_by=["sku"], previous={"closed": "run"}
    )
    return periods.filter("row_no > 1").selectExpr(
        "sku",
        "row_no - 1 AS version_no",
        "closed.cost_price",
        "closed.created_ts AS valid_from",
        "run.created_ts AS valid_to",
        "line_no - closed.line_no AS line_count",
    )


def sku_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's unit costs as versioned validity periods; `valid_to` is null for the current one."""
    return cast_decimals_to_double(
        build_cost_periods(Shop.from_parquet(spark, data_dir).lines)
    )
