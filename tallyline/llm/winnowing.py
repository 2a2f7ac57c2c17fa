"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every n-gram of `ngram_size` code points is hashed. From each sliding window of `window_size` hashes, the
minimum is selected with its position, with ties going to the rightmost. Selection depends only on the window,
so texts with a common substring of `ngram_size + window_size - 1` code points share a hash within it.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.tasks import sanitize_text, with_computed_columns
from tallyline.llm.texts import (
    GOLDEN_RATIO_64,
    to_list_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_NO_HASH = np.iinfo(np.uint64).max


def with_fingerprints(
    docs_df: DataFrame,
    columns: Mapping[str, str] | None = None,
    *,
    ngram_size: int = 16,
    window_size: int = 25,
) -> DataFrame:
    """Add fingerprint columns: structs of `hashes` and their `positions` (ascending, 0-based code point offsets).

    `columns` maps each output column to its text column, by default `fingerprint` to `text`. Existing
    columns with the same name are replaced. Texts are not truncated or normalized. A null or empty text
    has no hashes, a text shorter than `ngram_size` is hashed whole, and a text with fewer than
    `window_size` hashes keeps the minimum. Identical texts have identical fingerprints. Empty input
    produces empty output.
    """
    if ngram_size < 1 or window_size < 1:
        raise ValueError("The gram and the window must both be at least 1.")
    columns = columns or {"fingerprint": "text"}
    schema = ", ".join(
        f"{name} struct<hashes array<bigint>, positions array<int>>" for name in columns
    )

    def compute_fingerprints(*text_arrays: pa.Array) -> list[pa.Array]:
        return [
            winnow(texts.to_pylist(), ngram_size, window_size) for texts in text_arrays
        ]

    return with_computed_columns(
        docs_df,
        [sanitize_text(name) for name in columns.values()],
        compute_fingerprints,
        schema,
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two fingerprints' hashes. Two empty texts have similarity 1."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    return F.coalesce(
        F.try_divide(
            intersection_size, F.size(F.array_union(left["hashes"], right["hashes"]))
        ),
        F.lit(1.0),
    )


def winnow(texts: list[str], ngram_size: int, window_size: int) -> pa.StructArray:
    """Fingerprint a batch of texts, concatenated with enough padding that no window spans two texts."""
    padding = ngram_size + window_size
    lengths = np.array([len(text) for text in texts])
    offsets = counts_to_offsets(lengths + padding)
    starts = offsets[:-1]
    padded_lengths = lengths + padding
    symbols = np.frombuffer(
        ("\0" * padding).join([*texts, "\0" * padding]).encode("utf-32-le"), "<u4"
    ) + np.uint64(1)
    symbols[concat_ranges(starts + lengths, padded_lengths - lengths)] = 0
    hashes = rolling_hashes(symbols, ngram_size)

    # Compare hashes by their high 32 bits. The low 32 bits store the inverted position, so ties go to the rightmost.
    sort_keys = (hashes | _LOW_32_BITS_MASK) - np.arange(len(hashes), dtype=np.uint64)
    ngram_counts = np.maximum(lengths - ngram_size + 1, np.minimum(lengths, 1))
    sort_keys[concat_ranges(starts + ngram_counts, padded_lengths - ngram_counts)] = (
        _NO_HASH
    )
    minima = _window_minima(sort_keys, window_size)[: offsets[-1]]

    is_new = np.concatenate([[True], minima[1:] != minima[:-1]])
    is_new[starts] = True
    window_counts = np.maximum(
        ngram_counts - window_size + 1, np.minimum(ngram_counts, 1)
    )
    is_new[concat_ranges(starts + window_counts, padded_lengths - window_counts)] = (
        False
    )
    selected_idx = (~minima[np.flatnonzero(is_new)] & _LOW_32_BITS_MASK).view(np.int64)

    counts = np.diff(np.searchsorted(selected_idx, offsets))
    positions = (selected_idx - np.repeat(starts, counts)).astype(np.int32)
    fields = [
        to_list_array(counts, hashes[selected_idx].view(np.int64)),
        to_list_array(counts, positions),
    ]
    return pa.StructArray.from_arrays(fields, ["hashes", "positions"])


def rolling_hashes(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every n-gram, each in constant time from two prefix sums."""
    powers, inverse_powers = (
        np.cumprod(np.broadcast_to(base, len(symbols)))
        for base in (GOLDEN_RATIO_64, _GOLDEN_RATIO_64_INVERSE)
    )
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[ngram_size:] - prefix_sums[:-ngram_size])
        * inverse_powers[: len(prefix_sums) - ngram_size]
    )


def _window_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
