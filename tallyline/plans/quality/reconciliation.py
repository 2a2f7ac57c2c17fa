"""Reconciliation of the headline KPIs against report totals and the spreadsheet's business rules."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import round_amounts, cast_decimals_to_double
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.cleaning import set_excluded
from tallyline.plans.ledger.orders import roll_up_orders
from tallyline.plans.ledger.shop import Shop
from tallyline.plans.publishing.bundle import report_lines
from tallyline.plans.reports.channels import channel_report
from tallyline.plans.reports.headline import kpi_report, monthly_report
from tallyline.plans.reports.products import product_totals
from tallyline.plans.reports.promotion import promotion_report

RECONCILED_MEASURES = (
    "gross_gmv",
    "units",
    "net_revenue",
    "contribution_margin",
    "commission",
    "orders",
)
SPREADSHEET_METRICS = (
    "gross_gmv",
    "net_revenue",
    "contribution_margin",
    "commission_paid",
    "orders",
    "unique_customers",
    "units_sold",
    "aov",
    "margin_pct",
)


def tie_out(ledger: DataFrame) -> DataFrame:
    """Compare the sum of each rounded report column with its KPI, returning one row per report and measure.

    Differences are expected: the reports handle returns, invalid dates and unmatched keys differently.
    """
    lines = report_lines(ledger)
    reports = {
        "monthly": monthly_report(lines),
        "product": round_amounts(product_totals(lines)),
        "channel": channel_report(lines),
        "promotion": promotion_report(roll_up_orders(lines)).withColumnRenamed(
            "gmv", "gross_gmv"
        ),
    }
    totals = [
        _column_totals(report).withColumn("report", F.lit(name))
        for name, report in reports.items()
    ]
    kpis = kpi_report(lines).withColumnsRenamed(
        {"units_sold": "units", "commission_paid": "commission"}
    )
    return (
        reduce(DataFrame.union, totals)
        .join(
            _unpivot_measures(kpis, RECONCILED_MEASURES, "measure", "kpi_value"),
            "measure",
        )
        .selectExpr(
            "report",
            "measure",
            "report_total",
            "kpi_value",
            "report_total - kpi_value AS difference",
        )
    )


def compare_with_spreadsheet(ledger: DataFrame) -> DataFrame:
    """Return one row per KPI, computed under both the library's and the spreadsheet's exclusion rules.

    The spreadsheet excludes only customers on the exclusion list, so it also counts zero-priced lines.
    """
    sheet_ledger = set_excluded(ledger, "is_listed_customer")
    code_kpis = _unpivot_measures(
        kpi_report(ledger), SPREADSHEET_METRICS, "metric", "code_value"
    )
    sheet_kpis = _unpivot_measures(
        kpi_report(sheet_ledger), SPREADSHEET_METRICS, "metric", "sheet_value"
    )
    return code_kpis.join(sheet_kpis, "metric").selectExpr(
        "*",
        "sheet_value - code_value AS difference",
        "sheet_value = code_value AS agrees",
    )


def _column_totals(report: DataFrame) -> DataFrame:
    measures = [name for name in RECONCILED_MEASURES if name in report.columns]
    totals = m.summarize(report, **{name: m.sum_of(name) for name in measures})
    return _unpivot_measures(totals, measures, "measure", "report_total")


def _unpivot_measures(
    df: DataFrame, columns: Sequence[str], variable_col: str, value_col: str
) -> DataFrame:
    decimal_measures = df.selectExpr(
        *(f"CAST({name} AS decimal(30,2)) AS {name}" for name in columns)
    )
    return decimal_measures.unpivot([], None, variable_col, value_col)


def reconcile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each report's column totals against the corresponding KPIs."""
    return cast_decimals_to_double(tie_out(Shop.from_parquet(spark, data_dir).ledger))


def crosswalk_kpi_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the KPIs computed under the library's rules with those under the spreadsheet's rules."""
    shop = Shop.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        compare_with_spreadsheet(shop.with_listing(shop.ledger))
    )
