"""A broadcast Bloom filter for isolating the few rows that need to be shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.sizes import has_large_source, small_tasks_for
from tallyline.workspace import delete_materialized, materialize_parquet

_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4
_MOST_WORDS = 1 << 21


class BloomFilter:
    """A Bloom filter built from the output of `hash_keys`, which is scanned twice.

    It has no false negatives and a false positive rate of up to about 3%. Rows with the same key always
    get the same result. Its size is capped, so the false positive rate rises beyond 16 million keys.
    """

    def __init__(self, hashes: DataFrame):
        self._words = min(
            1 << (hashes.count() // _KEYS_PER_WORD).bit_length(), _MOST_WORDS
        )
        word_index, mask = self._place("_hash")
        self._bits = materialize_parquet(
            hashes.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        )

    def caught(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return rows whose key may be in the filter."""
        return self._sift(df, keys, "left_semi")

    def cleared(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return rows whose key is definitely not in the filter."""
        return self._sift(df, keys, "left_anti")

    def _sift(self, df: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        word_index, mask = self._place(_key_hash_sql(keys))
        all_bits_set = mask.bitwiseAND(F.bitwise_not("_bits")) == 0
        return df.join(
            F.broadcast(self._bits), (word_index == F.col("_word")) & all_bits_set, how
        )

    def _place(self, hash_sql: str) -> tuple[Column, Column]:
        bits = (
            f"shiftleft(1L, int(shiftright({hash_sql}, {6 * i}) & 63))"
            for i in range(_BITS_PER_KEY)
        )
        return F.expr(f"shiftright({hash_sql}, 32) & {self._words - 1}"), F.expr(
            " | ".join(bits)
        )


def hash_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash key columns to build a `BloomFilter`. Key types must match those of the DataFrame being filtered."""
    return df.selectExpr(f"{_key_hash_sql(keys)} AS _hash")


def split_duplicate_candidates(
    df: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with a definitely unique key and possible duplicates. Null keys are treated as equal.

    Only key hashes are shuffled. Small tables are not scanned; all their rows are returned as possible duplicates.
    """
    if not has_large_source(df):
        return df.filter("false"), df
    with small_tasks_for(df):
        duplicate_hashes = materialize_parquet(
            hash_keys(df, keys)
            .groupBy("_hash")
            .count()
            .filter("count > 1")
            .drop("count")
        )
    bloom_filter = BloomFilter(duplicate_hashes)
    delete_materialized(duplicate_hashes)
    return bloom_filter.cleared(df, keys), bloom_filter.caught(df, keys)


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
