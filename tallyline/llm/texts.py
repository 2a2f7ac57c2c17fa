"""Flat array representation of a batch of texts, for vectorized tokenization and hashing."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Character classes. Values >= LOWER are word characters; LOWER includes caseless letters and combining marks.
OTHER, SPACE, LOWER, UPPER, DIGIT = range(5)

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def hash_combine(*arrays: np.ndarray) -> np.ndarray:
    """Combine integer arrays into element-wise hashes. The result depends on argument order."""
    hashes = np.zeros(1, np.uint64)
    for array in arrays:
        hashes = mix64(
            hashes + GOLDEN_RATIO_64 + np.asarray(array).astype(np.uint64, copy=False)
        )
    return hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + counts[i])`."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values in `mask`."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split `values` into consecutive Arrow lists with the lengths in `counts`."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


class TextBuffer:
    """Contiguous UTF-8 buffer of non-null texts. Each is newline-terminated, so no word spans two texts."""

    def __init__(self, texts: pa.Array):
        empty, newline = pa.array(["", "\n"], pa.large_string())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_string()), empty, newline
        )
        self.offsets = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        self.data = np.frombuffer(terminated.buffers()[2], np.uint8, self.offsets[-1])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def counts(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte positions in each text. `positions` must be sorted in ascending order."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def code_point_offsets(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions to code point offsets relative to the start of the containing text."""
        starts = self.offsets[self.owners(positions)]
        extra_bytes = np.searchsorted(self._continuations, positions) - np.searchsorted(
            self._continuations, starts
        )
        return positions - starts - extra_bytes

    @cached_property
    def kinds(self) -> np.ndarray:
        """The character class of each byte. All bytes of a multibyte character share its class."""
        return self.classified(character_kinds())

    def classified(self, lookup_table: np.ndarray) -> np.ndarray:
        """Classify each byte by looking up its character's code point in `lookup_table`."""
        classes = lookup_table.take(self.data)
        non_ascii = np.flatnonzero(self.data >= 0x80)
        code_points = np.frombuffer(
            self.data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = lookup_table[code_points][
            np.cumsum(self.data[non_ascii] >= 0xC0) - 1
        ]
        return classes

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span, in 8-byte blocks."""
        lengths = ends - starts
        hashes = mix64(self._eight_bytes(starts, lengths))
        long_spans = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_spans] - 1) // 8
        span = np.repeat(long_spans, extra_blocks)
        offset = 8 * concat_ranges(1, extra_blocks)
        np.add.at(
            hashes,
            span,
            hash_combine(
                offset, self._eight_bytes(starts[span] + offset, lengths[span] - offset)
            ),
        )
        return mix64(hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64)

    def _eight_bytes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        return (
            self._overlapping_words[starts]
            & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
        )

    @cached_property
    def _overlapping_words(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)


@cache
def character_kinds() -> np.ndarray:
    by_category = {"Lu": UPPER, "Lt": UPPER, "Nd": DIGIT}
    by_category |= dict.fromkeys(["Ll", "Lm", "Lo", "Mn", "Mc"], LOWER) | dict.fromkeys(
        ["Zs", "Zl", "Zp"], SPACE
    )
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    kinds = np.fromiter(
        (by_category.get(category, OTHER) for category in categories), np.uint8
    )
    kinds[0x09:0x0E] = SPACE
    return kinds
