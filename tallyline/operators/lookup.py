"""Many-to-one joins that handle large lookup tables and skewed join keys.

Adaptive query execution cannot split a skewed join whose other side has just been grouped by the join
key, which is how most lookup tables are built. This module salts the hot keys instead.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.firsts import ROW_ORDER_COLUMN
from tallyline.operators.sieve import BloomFilter, hash_keys
from tallyline.operators.sizes import fits_broadcast, fits_memory, has_large_source
from tallyline.workspace import materialize_parquet

# Each salt bucket of a key holds at most this fraction of an average partition's rows.
_PARTITION_FRACTION_PER_SALT = 0.25

# A sketch finds every key with a frequency above 1/n if it tracks this many times n keys.
_SKETCH_ENTRIES_PER_HOT_KEY = 8
_MAX_HOT_KEYS = 16_384
_SKETCH_MERGE_GROUPS = 512


class HotKeyStats:
    """Hot key frequencies, estimated lazily with frequent-items sketches when a salted join first needs them.

    All `expected_keys` are sketched in the same scan, so later joins on them need no extra scan.
    """

    def __init__(self, df: DataFrame, *expected_keys: str | Sequence[str]):
        self._rows = df
        self._expected = [tuple(_as_list(keys)) for keys in expected_keys]
        self._shares: dict[tuple[str, ...], dict[int, float]] = {}

    def shares(self, keys: Sequence[str]) -> dict[int, float]:
        """Return the estimated fraction of rows for each of the most frequent keys, indexed by key hash."""
        if tuple(keys) not in self._shares:
            self._sketch(sorted({tuple(keys), *self._expected} - self._shares.keys()))
        return self._shares[tuple(keys)]

    def _sketch(self, key_sets: list[tuple[str, ...]]) -> None:
        top_k = min(_max_salt_buckets(self._rows), _MAX_HOT_KEYS)
        max_tracked = top_k * _SKETCH_ENTRIES_PER_HOT_KEY
        sketches = (
            F.expr(
                f"approx_top_k_accumulate(xxhash64({', '.join(keys)}), {max_tracked}) AS sketch_{i}"
            )
            for i, keys in enumerate(key_sets)
        )
        partial_sketches = self._rows.groupBy(
            F.spark_partition_id() % _SKETCH_MERGE_GROUPS
        ).agg(F.count("*").alias("n"), *sketches)
        merged_sketches = (
            f"approx_top_k_combine(sketch_{i}, {max_tracked})"
            for i in range(len(key_sets))
        )
        estimates = (
            F.expr(f"approx_top_k_estimate({sketch}, {top_k})")
            for sketch in merged_sketches
        )
        result = (
            partial_sketches.repartition(1)
            .groupBy(F.lit(0).alias("all"))
            .agg(F.sum("n"), *estimates)
            .collect()
        )
        _, total_rows, *frequent_items = (
            result[0] if result else (0, 0, *([] for _ in key_sets))
        )
        for keys, items in zip(key_sets, frequent_items):
            self._shares[keys] = {
                key_hash: count / total_rows for key_hash, count in items
            }


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    *,
    spread_by: str = ROW_ORDER_COLUMN,
    census: HotKeyStats | None = None,
    minor: bool = False,
) -> DataFrame:
    """Left join `facts` to `table`, which must have one row per key. Unmatched and null keys yield nulls.

    A table under the session's broadcast threshold is broadcast. Otherwise each hot key is salted by a
    hash of `spread_by`, and its lookup row is replicated to every salt bucket. Hot keys are detected in
    `facts`; if that is expensive to compute twice, pass the stats of a table with similar keys as `census`.

    Set `minor` if `table` is much smaller than `facts`, to broadcast it whenever it passes `fits_memory`.
    """
    keys = _as_list(on)
    if fits_broadcast(table) or (minor and fits_memory(table)):
        joined = facts.join(F.broadcast(table), keys, "left")
    else:
        joined = _salted_join(
            facts, table, keys, spread_by, census or HotKeyStats(facts)
        )
    return joined.selectExpr(
        *facts.columns, *(name for name in table.columns if name not in keys)
    )


def sparse_lookup(
    facts: DataFrame,
    table: DataFrame,
    key: str,
    *,
    spread_by: str = ROW_ORDER_COLUMN,
    census: HotKeyStats | None = None,
) -> DataFrame:
    """Run a `lookup` with a low match rate. Large `facts` are scanned twice, and only likely matches are shuffled."""
    if (
        not has_large_source(facts)
        or facts.schema[key].dataType != table.schema[key].dataType
    ):
        return lookup(facts, table, key, spread_by=spread_by, census=census)
    if fits_broadcast(table) or fits_broadcast(table := materialize_parquet(table)):
        return lookup(facts, table, key)
    bloom_filter = BloomFilter(hash_keys(table, [key]))
    joined = lookup(bloom_filter.caught(facts, [key]), table, key, spread_by=spread_by)
    return joined.unionByName(
        bloom_filter.cleared(facts, [key]), allowMissingColumns=True
    )


def mark_matches(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    flag: str,
    *,
    spread_by: str = ROW_ORDER_COLUMN,
    census: HotKeyStats | None = None,
    minor: bool = False,
) -> DataFrame:
    """Add a non-null boolean column to every row, indicating whether its key exists in `table`."""
    distinct_keys = table.select(_as_list(on)).distinct().withColumn(flag, F.lit(True))
    joined = lookup(
        facts, distinct_keys, on, spread_by=spread_by, census=census, minor=minor
    )
    return joined.withColumn(flag, F.isnotnull(flag))


def prefilter_by_keys(df: DataFrame, target_keys: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key, including null, may be in `target_keys`, without shuffling `df`.

    A few false positive keys pass the Bloom filter too, each with all of its rows.
    """
    return BloomFilter(hash_keys(target_keys, [key])).caught(df, [key])


def anti_join(df: DataFrame, exclusions: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is not in `exclusions`. If few rows match, few are shuffled."""
    if not has_large_source(df):
        return df.join(exclusions, key, "left_anti").select(df.columns)
    excluded_keys = (
        exclusions.select(key).distinct().withColumn("_unwanted", F.lit(True))
    )
    return (
        sparse_lookup(df, excluded_keys, key)
        .filter("_unwanted IS NULL")
        .drop("_unwanted")
    )


def assign_salt(spread_by: str, num_buckets: Column) -> Column:
    """Compute the salt for the many side of a salted join. It is deterministic across task retries."""
    return F.pmod(F.xxhash64(spread_by), num_buckets)


def explode_salts(num_buckets: Column) -> Column:
    """Replicate a row to every salt bucket, for the lookup side of a salted join."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), num_buckets - 1))


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _max_salt_buckets(df: DataFrame) -> int:
    return int(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        / _PARTITION_FRACTION_PER_SALT
    )


def _salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: list[str],
    spread_by: str,
    census: HotKeyStats,
) -> DataFrame:
    # Each key gets its share of `max_buckets`, rounded up to a power of two so only a few IN predicates are needed.
    max_buckets = _max_salt_buckets(facts)
    hashes_by_bucket_count = defaultdict(list)
    for key_hash, share in census.shares(keys).items():
        if max_buckets * share > 1:
            hashes_by_bucket_count[
                2 ** math.ceil(math.log2(max_buckets * share))
            ].append(f"{key_hash}L")
    dtypes = dict(facts.dtypes)
    hash_sql = (
        f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)})"
    )
    when_clauses = " ".join(
        f"WHEN {hash_sql} IN ({', '.join(hashes)}) THEN {count}"
        for count, hashes in hashes_by_bucket_count.items()
    )
    num_buckets = F.expr(
        f"CASE {when_clauses} ELSE 1 END" if hashes_by_bucket_count else "1"
    )

    has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in keys))
    salted_facts = facts.withColumn(
        "_lane",
        assign_salt(
            spread_by, F.when(has_null_key, max_buckets).otherwise(num_buckets)
        ),
    )
    return salted_facts.join(
        table.withColumn("_lane", explode_salts(num_buckets)), [*keys, "_lane"], "left"
    )
