"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import cast_decimals_to_double
from tallyline.plans.customers.value import compute_rfm_metrics
from tallyline.plans.ledger.shop import Shop
from tallyline.session import run_concurrently
from tallyline.workspace import checkpoint_df

# Log-transform the features, because a few customers buy orders of magnitude more than the rest.
_FEATURE_EXPRS = ("log1p(recency_days)", "log1p(orders)", "log1p(greatest(gmv, 0))")
_CELLS_PER_STDDEV = 10
_GRID_PARTITIONS = 2
# K-means converges to a local optimum, so keep the best of several initializations.
_KMEANS_RUNS = 4


def add_segments(customers: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a `segment` column, numbered from 1 (highest spend) to `num_segments`.

    K-means runs on a weighted grid of the standardized features, whose size does not grow with the
    number of customers. Each customer is then assigned to the centroid nearest their own feature vector.
    """
    stats_exprs = (
        f"struct(avg({expr}), IF(min({expr}) < max({expr}), stddev_pop({expr}), 1))"
        for expr in _FEATURE_EXPRS
    )
    feature_stats = customers.selectExpr(*stats_exprs).first()
    scaled_features = [
        (F.expr(expr) - (mean or 0)) / stddev
        for expr, (mean, stddev) in zip(_FEATURE_EXPRS, feature_stats)
    ]
    cell = F.array(
        *(
            F.round(feature * _CELLS_PER_STDDEV) / _CELLS_PER_STDDEV
            for feature in scaled_features
        )
    )
    grid = customers.groupBy(cell.alias("cell")).count()
    # Initial centroids are sampled per partition, so reproducible clusters need deterministic partitioning and order.
    grid = checkpoint_df(
        grid.repartition(_GRID_PARTITIONS, "cell").sortWithinPartitions("cell")
    )

    centroids = sorted(
        _fit_centroids(grid, num_segments),
        key=lambda centroid: centroid[::-1],
        reverse=True,
    )
    distances = (
        sum((feature - mean) ** 2 for feature, mean in zip(scaled_features, centroid))
        for centroid in centroids
    )
    candidates = [
        F.struct(distance, F.lit(segment_no).alias("no"))
        for segment_no, distance in enumerate(distances, 1)
    ]
    return customers.withColumn(
        "segment", F.array_min(F.array(*candidates))["no"] if candidates else F.lit(1)
    )


def _fit_centroids(grid: DataFrame, num_clusters: int) -> list[list[float]]:
    cells = grid.take(num_clusters + 1)
    if len(cells) <= num_clusters:
        return [row.cell for row in cells]
    training_df = grid.withColumn("features", array_to_vector("cell"))
    estimators = (
        KMeans(k=num_clusters, weightCol="count", seed=seed, tol=0.01)
        for seed in range(_KMEANS_RUNS)
    )
    models = run_concurrently(
        grid.sparkSession,
        (partial(estimator.fit, training_df) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    customers = add_segments(
        compute_rfm_metrics(Shop.from_parquet(spark, data_dir).orders)
    )
    return cast_decimals_to_double(
        customers.select("customer_id", "recency_days", "orders", "gmv", "segment")
    )
