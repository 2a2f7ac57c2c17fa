"""Predicts missing catalog categories from product name tokens."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.text import WHITESPACE_PATTERN, is_blank
from tallyline.operators.firsts import first_per_key
from tallyline.operators.lookup import lookup
from tallyline.operators.running import with_running_aggregates
from tallyline.plans.ledger import measures as m
from tallyline.sources.tables import read_table
from tallyline.workspace import materialize_parquet


def predict_categories(products: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add `predicted_category` to `products`, training on the `item_name` and `category` of `train_df`.

    Each word votes for the categories it appears in, weighted by the cube of its share of occurrences in each,
    so category-specific nouns outweigh brands and colours that span categories. Names with no
    known words fall back to the most common category.
    """
    word_counts = m.summarize(
        _words(train_df, "category"), "word", "category", uses="count(*)"
    )
    word_stats = m.summarize(
        word_counts,
        "word",
        total="sum(uses)",
        seen="collect_list(struct(category, uses))",
    )
    votes = lookup(
        _words(products, "sku"), word_stats, "word", spread_by="sku"
    ).selectExpr("sku", "total", "inline(seen)")
    # Integer votes keep the sum deterministic regardless of row order.
    scores = m.summarize(
        votes, "sku", "category", votes="sum(bigint(1e12 * pow(uses / (total + 1), 3)))"
    )
    top_category = "min(struct(-votes, category)).category"
    most_common = m.summarize(
        m.summarize(train_df, "category", votes="count(*)"), category=top_category
    ).scalar()
    predictions = products.join(
        m.summarize(scores, "sku", predicted_category=top_category), "sku", "left"
    )
    return predictions.withColumn(
        "predicted_category", F.coalesce("predicted_category", most_common)
    )


def _words(products: DataFrame, key_col: str) -> DataFrame:
    name = F.translate("item_name", ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(
        name, F.lit(rf"[^{WHITESPACE_PATTERN}\p{{Punct}}]+"), 0
    )
    return products.select(key_col, F.explode(F.array_distinct(words)).alias("word"))


def propose_categories(catalog: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Predict categories for uncategorized SKUs and for a holdout set with `known_category` for measuring accuracy."""
    products = first_per_key(catalog, "sku", ["item_name", "category"]).filter(
        ~is_blank("item_name")
    )
    labelled = materialize_parquet(
        with_running_aggregates(products.filter("category IS NOT NULL"), ["sku"])
    )
    is_held_out = F.col("row_no") % hold_out_every == 0
    scoring_df = (
        labelled.filter(is_held_out)
        .drop("row_no")
        .union(products.filter("category IS NULL"))
    )
    return predict_categories(
        scoring_df.withColumnRenamed("category", "known_category"),
        labelled.filter(~is_held_out),
    )


def missing_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each uncategorized product, and for every fifth labelled product as validation."""
    return propose_categories(read_table(spark, data_dir, "product_catalog"))
