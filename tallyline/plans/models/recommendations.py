"""Next-product recommendations using MinHash-based collaborative filtering.

Customers are clustered into overlapping buckets (the `circle` column) by MinHash of their full
purchase histories (Das et al., 2007), and each purchase counts in all of its buyer's buckets. The
cost is therefore linear in the number of purchases, even for a shared guest account. A SKU's score
is its global popularity plus its highest affinity across the customer's buckets. Each bucket's SKUs
are ranked once, so a customer needs only the top of each candidate list, and the result is
equivalent to scoring the whole catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.firsts import top_per_key
from tallyline.operators.lookup import HotKeyStats, lookup
from tallyline.operators.running import with_running_aggregates
from tallyline.plans.ledger import measures as m
from tallyline.plans.ledger.shop import Shop
from tallyline.workspace import materialize_parquet

# Bucket affinity counts only the buyers above the expected count plus this many standard deviations.
_DEVIATIONS = 1.5
# Pseudo-count added to the bucket size, which shrinks the affinities of small buckets.
_PRIOR_MEMBERS = 5
_AFFINITY_WEIGHT = 0.75

# Longer histories are more diverse, so affinity is down-weighted. Lists are ranked per rounded log2 of history length.
_LENGTH_CLASS_SQL = "int(round(log2(owns)))"
_CANDIDATE_LIST_KEYS = ["circle", "length_class"]
_GLOBAL_LIST_EXPRS = ("0 AS circle", "-1 AS length_class")
# Histories up to this length are collected into one array; longer ones stay as rows to avoid task skew.
_SHORT_HISTORY = 512


def recommend(purchases: DataFrame, top_n: int = 5, hashes: int = 16) -> DataFrame:
    """Return the `top_n` highest-scoring SKUs that each customer has not bought, with their `rank_no`.

    `purchases` has one row per `customer_id` and `sku`. `hashes` is the number of MinHash functions,
    each of which assigns a customer to one bucket.
    """
    # Encode SKUs as integer ids in sort order, which preserves tie-breaking and takes far less space.
    skus = materialize_parquet(
        m.summarize(purchases, "sku", popularity=f"count(*) / {purchases.count()}")
    )
    skus = materialize_parquet(
        with_running_aggregates(skus, ["sku"]).selectExpr(
            "sku", "int(row_no) AS item", "popularity"
        )
    )
    sku_index = skus.drop("popularity")
    item_popularity = skus.drop("sku")
    purchased_items = with_running_aggregates(
        purchases.select("customer_id", "sku"), ["sku"], partition_by=["customer_id"]
    )
    purchased_items = materialize_parquet(
        lookup(purchased_items, sku_index, "sku", spread_by="customer_id", minor=True)
    )
    signature = ", ".join(
        f"min_by(item, xxhash64({seed}, sku))" for seed in range(hashes)
    )
    customers = materialize_parquet(
        m.summarize(
            purchased_items,
            "customer_id",
            owns=m.LINES,
            circles=f"array_distinct(array({signature}))",
            history=f"collect_list(IF(row_no <= {_SHORT_HISTORY}, item, NULL))",
        )
    )
    # These rows are about to be exploded, so partitioning by their stored size would give too few tasks.
    num_partitions = int(
        purchases.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    short_histories = customers.filter(f"owns <= {_SHORT_HISTORY}")
    repartitioned = short_histories.select("circles", "history").repartition(
        num_partitions
    )
    long_histories = customers.filter(f"owns > {_SHORT_HISTORY}").drop("history")
    long_histories = materialize_parquet(
        lookup(
            purchased_items.drop("sku"),
            materialize_parquet(long_histories),
            "customer_id",
            spread_by="item",
        ).filter("owns IS NOT NULL")
    )

    history_items = repartitioned.selectExpr(
        "circles", "explode(history) AS item"
    ).union(long_histories.select("circles", "item"))
    bucket_items = history_items.selectExpr("explode(circles) AS circle", "item")
    scored = _score_bucket_candidates(bucket_items, customers, item_popularity).union(
        item_popularity.selectExpr(*_GLOBAL_LIST_EXPRS, "item", "popularity")
    )
    candidate_lists = materialize_parquet(
        with_running_aggregates(
            scored,
            [F.desc("score"), "item"],
            partition_by=_CANDIDATE_LIST_KEYS,
            number="place",
        )
    )
    top_items = materialize_parquet(
        _top_items_for_short_histories(
            short_histories, candidate_lists, top_n, num_partitions
        ).union(_top_items_for_long_histories(long_histories, candidate_lists, top_n))
    )
    return lookup(
        top_items, sku_index, "item", spread_by="customer_id", minor=True
    ).select("customer_id", "rank_no", "sku")


def _top_items_for_short_histories(
    customers: DataFrame, candidate_lists: DataFrame, top_n: int, num_partitions: int
) -> DataFrame:
    """Return each customer's `top_n` unpurchased items, joining one array row per candidate list."""
    max_history_sql = f"IF(length_class < 0, {_SHORT_HISTORY}, least(ceil(pow(2, length_class + 0.5)), {_SHORT_HISTORY}))"
    sorted_items_sql = "sort_array(collect_list(struct(place, item, score)))"
    top_candidates = m.summarize(
        candidate_lists.filter(f"place <= {max_history_sql} + {top_n}"),
        *_CANDIDATE_LIST_KEYS,
        head=sorted_items_sql,
    )
    top_candidates = materialize_parquet(
        top_candidates.selectExpr(
            *_CANDIDATE_LIST_KEYS, "head.item AS items", "head.score AS scores"
        )
    )
    customer_buckets = customers.selectExpr(
        "customer_id", "history", "explode(circles) AS circle", _LENGTH_CLASS_SQL
    )
    customer_buckets = customers.selectExpr(
        "customer_id", "history", *_GLOBAL_LIST_EXPRS
    ).union(customer_buckets)
    joined = lookup(
        customer_buckets, top_candidates, _CANDIDATE_LIST_KEYS, spread_by="customer_id"
    )

    unpurchased_sql = f"slice(array_except(slice(items, 1, size(history) + {top_n}), history), 1, {top_n})"
    score_sql = "element_at(scores, int(array_position(items, item)))"
    scored_items_sql = f"transform({unpurchased_sql}, item -> named_struct('negated_score', -{score_sql}, 'item', item))"
    candidates = joined.selectExpr(
        "customer_id", f"{scored_items_sql} AS offers"
    ).repartition(num_partitions, "customer_id")
    ranked = m.summarize(
        candidates, "customer_id", offers="sort_array(flatten(collect_list(offers)))"
    )
    top_items = ranked.selectExpr(
        "customer_id", f"posexplode(slice(array_distinct(offers.item), 1, {top_n}))"
    )
    return top_items.selectExpr("customer_id", "pos + 1 AS rank_no", "col AS item")


def _top_items_for_long_histories(
    purchased_items: DataFrame, candidate_lists: DataFrame, top_n: int
) -> DataFrame:
    """Return each customer's `top_n` unpurchased items, reading `top_n` plus one per purchase from each list."""
    positions_sql = f"explode(sequence(IF(row_no = 1, 1, row_no + {top_n}), row_no + {top_n})) AS place"
    customer_buckets = purchased_items.selectExpr(
        "customer_id", "row_no", "explode(circles) AS circle", _LENGTH_CLASS_SQL
    )
    customer_buckets = purchased_items.selectExpr(
        "customer_id", "row_no", *_GLOBAL_LIST_EXPRS
    ).union(customer_buckets)
    eligible_lists = candidate_lists.filter(
        f"length_class < 0 OR length_class >= floor(log2({_SHORT_HISTORY}))"
    )
    candidates = lookup(
        customer_buckets.selectExpr("*", positions_sql),
        eligible_lists,
        [*_CANDIDATE_LIST_KEYS, "place"],
        spread_by="customer_id",
    ).dropna()
    combined = candidates.unionByName(purchased_items, allowMissingColumns=True)
    scored = m.summarize(
        combined,
        "customer_id",
        "item",
        is_owned="bool_or(score IS NULL)",
        score="max(score)",
    )
    top_items = top_per_key(
        scored.filter("NOT is_owned"), ["customer_id"], [F.desc("score"), "item"], top_n
    )
    return top_items.select("customer_id", "rank_no", "item")


def _score_bucket_candidates(
    bucket_items: DataFrame, customers: DataFrame, item_popularity: DataFrame
) -> DataFrame:
    """Score the items with positive affinity in each bucket, for each history length class among its members."""
    bucket_stats = m.summarize(
        customers.selectExpr("owns", "explode(circles) AS circle"),
        "circle",
        members=m.LINES,
        purchases="sum(owns - 1)",
        length_classes=f"collect_set({_LENGTH_CLASS_SQL})",
    )
    buyer_counts = materialize_parquet(
        m.summarize(bucket_items, "circle", "item", buyers=m.LINES).filter(
            f"buyers > {_DEVIATIONS}"
        )
    )
    hot_key_stats = HotKeyStats(buyer_counts, "circle", "item")
    item_stats = (
        buyer_counts.transform(
            lookup,
            materialize_parquet(bucket_stats),
            "circle",
            spread_by="item",
            census=hot_key_stats,
        )
        .transform(
            lookup,
            item_popularity,
            "item",
            spread_by="circle",
            census=hot_key_stats,
            minor=True,
        )
        .withColumn("by_chance", F.expr("purchases * popularity"))
        .withColumn(
            "excess",
            F.expr(f"buyers - by_chance - {_DEVIATIONS} * sqrt(1 + by_chance)"),
        )
    )
    candidates = item_stats.filter("excess > 0").withColumn(
        "length_class", F.explode("length_classes")
    )
    affinity_sql = f"{_AFFINITY_WEIGHT} * excess / (members + {_PRIOR_MEMBERS}) / pow(2, length_class)"
    return candidates.selectExpr(
        *_CANDIDATE_LIST_KEYS, "item", f"popularity + {affinity_sql} AS score"
    )


def backtest_recommendations(lines: DataFrame, days: int = 90) -> DataFrame:
    """Recommend with the last `days` held out, and flag whether each SKU `was_bought` in the holdout period."""
    purchases = m.summarize(
        m.sales(lines),
        "customer_id",
        "sku",
        first_ts="min(created_ts)",
        last_day="max(date)",
    )
    purchases = materialize_parquet(purchases.dropna())
    cutoff = F.date_sub(F.lit(purchases.select(F.max("last_day")).first()[0]), days)
    holdout = purchases.filter(F.col("last_day") > cutoff).selectExpr(
        "customer_id", "sku", "true AS was_bought"
    )
    recommendations = recommend(purchases.filter(F.to_date("first_ts") <= cutoff))
    return recommendations.join(holdout, ["customer_id", "sku"], "left").selectExpr(
        "customer_id", "rank_no", "sku", "was_bought IS NOT NULL AS was_bought"
    )


def next_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per customer, flagging those bought in the held-out last 90 days."""
    return backtest_recommendations(Shop.from_parquet(spark, data_dir).lines)
