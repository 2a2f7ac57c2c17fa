"""Audits of order lines against the product catalog: unmatched SKUs and cost discrepancies."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import cast_decimals_to_double
from tallyline.functions.text import is_blank, strip
from tallyline.operators.firsts import first_per_key
from tallyline.operators.lookup import lookup
from tallyline.operators.near_match import find_nearest_code
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.shop import Shop
from tallyline.workspace import checkpoint_df


def find_ghost_skus(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per SKU missing from the catalog, with its line count, lost GMV and closest catalog SKU.

    Fuzzy matching ignores surrounding whitespace and case, and allows an edit distance of 1.
    """
    lost_gmv = m.sum_of("line_gmv", "NOT is_canceled AND NOT is_excluded")
    unmatched_skus = m.summarize(
        lines.filter("is_ghost_sku"), "sku", line_count=m.LINES, lost_gmv=lost_gmv
    )
    unmatched_skus = checkpoint_df(
        unmatched_skus.withColumn("code", _normalize_sku("sku"))
    )
    catalog_skus = catalog.filter(~is_blank("sku")).select(
        _normalize_sku("sku").alias("code"), F.col("sku").alias("label")
    )
    return unmatched_skus.join(
        find_nearest_code(unmatched_skus, catalog_skus), "code", "left"
    ).selectExpr(
        "sku",
        "line_count",
        "lost_gmv",
        "label AS suggested_sku",
        "distance AS edit_distance",
    )


def _normalize_sku(sku_col: str) -> Column:
    return F.translate(strip(sku_col), ascii_lowercase, ascii_uppercase)


def compute_cost_gaps(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare booked COGS with COGS at catalog cost for each counted SKU.

    Reports use the cost on the order line; `cogs_gap` is catalog COGS minus booked COGS.
    """
    totals_by_cost = m.summarize(
        m.counted(lines),
        "sku",
        "cost_price",
        line_count=m.LINES,
        units=m.NET_UNITS,
        cogs=m.COST_OF_GOODS,
    )
    catalog_costs = first_per_key(catalog, "sku", ["cost_price"]).withColumnRenamed(
        "cost_price", "catalog_cost"
    )
    sku_totals = m.summarize(
        lookup(
            checkpoint_df(totals_by_cost), catalog_costs, "sku", spread_by="cost_price"
        ),
        "sku",
        "catalog_cost",
        line_count="sum(line_count)",
        uncosted_lines=m.sum_of("line_count", "cost_price IS NULL"),
        differing_lines=m.sum_of("line_count", "cost_price <> catalog_cost"),
        booked_cogs="sum(cogs)",
        catalog_cogs="catalog_cost * sum(units)",
    )
    return sku_totals.selectExpr("*", "catalog_cogs - booked_cogs AS cogs_gap")


def ghost_sku_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ordered SKUs missing from the catalog, with the GMV omitted from reports and a suggested match."""
    shop = Shop.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        find_ghost_skus(shop.lines, shop.table("product_catalog"))
    )


def catalog_cost_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per SKU whose cost is missing or differs from the catalog, and report the COGS impact."""
    shop = Shop.from_parquet(spark, data_dir)
    return cast_decimals_to_double(
        compute_cost_gaps(shop.lines, shop.table("product_catalog"))
    )
