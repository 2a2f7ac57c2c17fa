"""Sets of word shingles and their SetSketches (Ertl, 2021).

Each element generates a sequence of exponentially spaced points, each assigned to a random register. A
register stores its minimum point, quantised to a 16-bit negative logarithm. The sketch of a union is thus the
register-wise maximum, and two sketches match in a register with probability close to their Jaccard similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyline.llm.texts import (
    GOLDEN_RATIO_64,
    TextBuffer,
    mix64,
    counts_to_offsets,
    concat_ranges,
    find_runs,
)

REGISTER_DTYPE = np.dtype("<u2")

# The base of the logarithm and the rate of points per register; they cover sets of up to 10^18 elements.
BASE = 1.001
_RATE = 20

# Fixed-point scale. Gaps are summed as integers so that a point does not depend on the rest of the batch.
_TICKS = 2.0**40


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words
    yields one shingle of all its words, and a text without words yields none.
    """
    buffer = TextBuffer(pc.ascii_lower(texts))
    starts, ends = find_runs(
        (buffer.data != 0x20) & ((buffer.data < 0x09) | (buffer.data > 0x0D))
    )
    word_counts = buffer.counts(starts)
    offsets = counts_to_offsets(word_counts + width)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = buffer.hashes(starts, ends)

    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        hashes = mix64(hashes + padded[shift : shift + len(hashes)])
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return [
        _deduplicate_sorted(hashes[start : start + count])
        for start, count in zip(offsets.tolist(), shingle_counts.tolist())
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def compute_sketches(sets: list[np.ndarray], num_registers: int) -> np.ndarray:
    """Return one row of registers per set. The registers of an empty set are 0."""
    sizes = np.array([len(elements) for elements in sets])
    min_points = np.full((len(sets), num_registers), np.iinfo(np.int64).max)
    rng_state = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    last_points = np.zeros(len(rng_state), np.int64)
    points_per_pass = -(-2 * num_registers // np.maximum(sizes, 1))

    while len(rng_state):
        counts = points_per_pass[set_ids]
        offsets = counts_to_offsets(counts)
        random_bits = mix64(
            np.repeat(rng_state, counts)
            + concat_ranges(1, counts).astype(np.uint64) * GOLDEN_RATIO_64
        )
        uniform = ((random_bits >> np.uint64(20)).view(np.int64) + 0.5) / 2.0**44
        register = (random_bits.view(np.int64) & 0xFFFFF) * num_registers >> 20
        cumulative_gaps = counts_to_offsets(
            (np.log(uniform) * -_TICKS).astype(np.int64) + 1
        )
        points = cumulative_gaps[1:] + np.repeat(
            last_points - cumulative_gaps[offsets[:-1]], counts
        )
        np.minimum.at(
            min_points.ravel(),
            np.repeat(set_ids * num_registers, counts) + register,
            points,
        )

        # Stop processing an element once its points are too large to update any register of its set.
        rng_state = rng_state + counts.astype(np.uint64) * GOLDEN_RATIO_64
        last_points = points[offsets[1:] - 1]
        active = np.flatnonzero(last_points < min_points.max(axis=1)[set_ids])
        rng_state = rng_state[active]
        set_ids = set_ids[active]
        last_points = last_points[active]

    levels = np.floor(
        1 - np.log(min_points / (_TICKS * _RATE * num_registers)) / math.log(BASE)
    )
    return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(first, second)


@dataclass(frozen=True)
class JointEstimate:
    """Sketch-based estimator of the Jaccard similarity J between one set and each of several others.

    With `share` = |A| / (|A| + |B|), a register of the first set A is greater than that of B with
    probability share - (1 - share) J, equal with probability J, and smaller
    otherwise. Quantisation with `BASE` changes these probabilities by less than 0.0005.
    """

    greater: np.ndarray
    lesser: np.ndarray
    equal: np.ndarray
    share: np.ndarray

    @classmethod
    def of(
        cls,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ) -> JointEstimate:
        greater = (registers > other_registers).sum(axis=1)
        lesser = (registers < other_registers).sum(axis=1)
        return cls(
            greater,
            lesser,
            len(registers) - greater - lesser,
            size / (size + other_sizes),
        )

    def similarity(self) -> np.ndarray:
        """Return the maximum-likelihood estimate: the smaller root of the quadratic likelihood equation."""
        share, other_share = self.share, 1 - self.share
        quadratic = share * other_share * (self.greater + self.lesser + self.equal)
        linear = share**2 * (self.equal + self.lesser) + other_share**2 * (
            self.equal + self.greater
        )
        return (
            linear
            - np.sqrt(
                np.maximum(
                    linear**2 - 4 * quadratic * share * other_share * self.equal, 0
                )
            )
        ) / (2 * quadratic)

    def log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        share, other_share = self.share, 1 - self.share
        probabilities = (
            share - other_share * similarity,
            other_share - share * similarity,
            similarity,
        )
        counts = (self.greater, self.lesser, self.equal)
        return sum(
            count * np.log(np.maximum(p, 1e-12))
            for count, p in zip(counts, probabilities)
        )

    def may_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Apply a likelihood-ratio test that rejects less than `miss_rate` of the pairs at or above `threshold`."""
        mle = self.similarity()
        return self.log_likelihood(np.maximum(mle, threshold)) - self.log_likelihood(
            mle
        ) >= math.log(miss_rate)
