"""Probability estimation for binary outcomes using logistic regression."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.lookup import lookup
from tallyline.workspace import checkpoint_df, materialize_parquet

# Pseudo-count that smooths the rate of a rare category toward the base rate.
_PRIOR_EXAMPLES = 20


def add_probability(
    scoring_df: DataFrame,
    output_col: str,
    train_df: DataFrame,
    label_col: str,
    features: Mapping[str, str],
) -> DataFrame:
    """Train on the boolean `label_col` of `train_df` and add the predicted probability to `scoring_df` as `output_col`.

    `features` are SQL expressions valid for both DataFrames. String features are treated as categorical and
    target-encoded with smoothing. Numeric features should be coarsely binned: identical training
    rows are aggregated into one weighted row, so that the solver iterates over a table whose size
    does not depend on the number of training rows.
    """
    feature_cols = {
        f"_{feature}": F.expr(expression) for feature, expression in features.items()
    }
    train_counts = checkpoint_df(
        train_df.withColumns(feature_cols).groupBy(*feature_cols, label_col).count()
    )
    positives, total = (
        train_counts.selectExpr(f"sum(IF({label_col}, count, 0))", "sum(count)")
        .fillna(0)
        .first()
    )
    if positives in (0, total):
        return scoring_df.withColumn(output_col, F.lit((positives + 1) / (total + 2)))

    scoring_features = scoring_df.withColumns(feature_cols)
    for column in (name for name, dtype in train_counts.dtypes if dtype == "string"):
        effects = _compute_log_odds_effects(
            train_counts, column, label_col, positives / total
        )
        train_counts, scoring_features = (
            _encode_with_effect(df, effects, column)
            for df in (train_counts, scoring_features)
        )

    inputs = [F.col(column).cast("double") for column in feature_cols]
    grouped = train_counts.groupBy(
        F.array(*inputs).alias("inputs"), F.col(label_col).cast("double").alias("label")
    )
    # The table is bounded in size; sort it in a single partition so the fitted coefficients are reproducible.
    weighted_df = (
        grouped.agg(F.sum("count").alias("weight"))
        .repartition(1)
        .sortWithinPartitions("inputs", "label")
    )
    estimator = LogisticRegression(weightCol="weight", regParam=1 / total, tol=1e-5)
    model = estimator.fit(weighted_df.withColumn("features", array_to_vector("inputs")))
    log_odds = sum(
        (value * weight for value, weight in zip(inputs, model.coefficients.tolist())),
        model.intercept,
    )
    probability = 1 / (1 + F.exp(-log_odds))
    return scoring_features.select(*scoring_df.columns, probability.alias(output_col))


def _compute_log_odds_effects(
    train_counts: DataFrame, column: str, label_col: str, base_rate: float
) -> DataFrame:
    """Compute the smoothed log odds ratio of each category, including null, relative to `base_rate`."""
    positive_expr = f"sum(IF({label_col}, count, 0)) / {base_rate}D + {_PRIOR_EXAMPLES}"
    negative_expr = (
        f"sum(IF({label_col}, 0, count)) / {1 - base_rate}D + {_PRIOR_EXAMPLES}"
    )
    effect = F.expr(f"round(ln(({positive_expr}) / ({negative_expr})), 2) AS _effect")
    return materialize_parquet(
        train_counts.groupBy(F.struct(column).alias("_category")).agg(effect)
    )


def _encode_with_effect(df: DataFrame, effects: DataFrame, column: str) -> DataFrame:
    keyed = df.withColumns(
        {"_category": F.struct(column), "_row": F.xxhash64(*df.columns)}
    )
    joined = lookup(keyed, effects, "_category", spread_by="_row")
    return joined.withColumn(column, F.coalesce("_effect", F.lit(0.0))).select(
        df.columns
    )
