"""Candidate segment generation and segment-level feature extraction for unstructured PII."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyline.llm.fitting import lookup_feature_indices
from tallyline.llm.texts import (
    DIGIT,
    LOWER,
    TextBuffer,
    character_kinds,
    hash_combine,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

MAX_ENTITY_TOKENS = 9
_MAX_TOKEN_GAP = 2

# The bits of a word feature's hash that depend only on where its segment starts.
PREFIX_MASK = np.uint64(0xFFFFFFFF << 32)

# Character classes for caseless letters. Han characters and hiragana are written without spaces, so each is a token.
_CASELESS, _UNSPACED = DIGIT + 1, DIGIT + 2
_UNSPACED_RANGES = (
    (0x3041, 0x3097),
    (0x3400, 0x4DC0),
    (0x4E00, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x323B0),
)

# Gazetteer of PII indicator words in English, German, French and Spanish. They are features, not rules.
WORD_CLASSES = {
    "given_name": """aisha alice amanda ana andrew anna barbara camille carlos carmen charles chloe claire daniel david
        diego elena elizabeth emily emma fatima george hannah hans isabel ivan jacques james jane javier jean jennifer
        jessica john joseph juan julia karen katrin klaus laura linda lucas lucia luis marie maria mary matthew michael
        miguel mohammed nicolas oliver olivia patricia paul pedro peter pierre priya rachel richard robert sarah sofia
        sophie stefan susan thomas wei william""".split(),
    "title": "mr mrs ms miss dr prof herr frau mme madame monsieur sr sra".split(),
    "street": "street st avenue ave road rd lane drive boulevard blvd straße weg platz rue calle avenida".split(),
    "month": "january february march april may june july august september october november december".split(),
    "birth": "born birth birthday dob geboren geburtsdatum naissance nacimiento".split(),
    "identity": "ssn passport security dni ausweis".split(),
    "account": "iban account konto compte cuenta".split(),
    "secret": "token password passwd secret key apikey bearer".split(),
    "call": "phone tel telephone mobile call fax telefon téléphone teléfono".split(),
}


class Segments:
    """All candidate entity spans in a batch of texts.

    Tokens are runs of letters and digits. A segment has up to `MAX_ENTITY_TOKENS` tokens on one line,
    at most `_MAX_TOKEN_GAP` bytes apart. Letter case is used as a feature, not as a filter.
    Segments are ordered by first token, then by length.
    """

    def __init__(self, texts: pa.Array):
        self._flat = TextBuffer(texts)
        char_classes = self._flat.classified(_build_character_classes())
        self._starts, self._ends = _find_token_offsets(self._flat.data, char_classes)
        self.token_counts = self._flat.counts(self._starts)

        self._digits = np.bincount(
            self._token_after(char_classes == DIGIT) - 1, minlength=len(self._starts)
        )
        self._opens_line = np.zeros(len(self._starts) + 1, bool)
        self._opens_line[
            np.append(self._token_after(self._flat.data == ord("\n")), 0)
        ] = True
        self._words = TextBuffer(pc.ascii_lower(texts)).hashes(self._starts, self._ends)
        vocab, word_classes = _build_word_classes()
        self._classes, self._shapes = word_classes[
            lookup_feature_indices(self._words, vocab)
        ], self._token_shapes(char_classes)
        # Hash of the separator before each token, or 0 for the first token on a line.
        self._gaps = np.zeros(len(self._opens_line), np.uint64)
        self._gaps[1:-1] = self._flat.hashes(self._ends[:-1], self._starts[1:])
        self._gaps[self._opens_line] = 0

        tokens = np.arange(len(self._starts))
        self._reach = self._longest_from(tokens)
        self.first, self.last = np.repeat(tokens, self._reach), concat_ranges(
            tokens, self._reach
        )
        self.texts = np.repeat(self._flat.owners(self._starts), self._reach)

    def __len__(self) -> int:
        return len(self.first)

    def spans(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the given segments, in code points within their texts."""
        offsets = self._flat.code_point_offsets
        return offsets(self._starts[self.first[indices]]), offsets(
            self._ends[self.last[indices]]
        )

    def features(self, indices: slice | np.ndarray = slice(None)) -> np.ndarray:
        """Return one row of feature hashes per segment, covering its shape and words with and without context."""
        form_hashes, segment_hashes = self._form_features(indices)
        start_hashes = self._openings(self.first[indices])
        return np.hstack([form_hashes, start_hashes ^ (segment_hashes & ~PREFIX_MASK)])

    def forms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a representative segment per form and each segment's form id. A form determines all `form_features`."""
        tokens = np.arange(len(self._starts))
        (_, prev_class, prev_shape), (_, prev2_class, _) = self._preceding(tokens)
        _, next_class, next_shape = self._describe(tokens + 1, ~self._opens_line[1:])
        token_hashes = hash_combine(
            self._gaps[:-1], self._shapes, self._classes, self._digits
        )
        next_hashes = hash_combine(self._gaps[1:], next_class, next_shape)
        running_hashes = hash_combine(prev_class, prev_shape, prev2_class)
        rows = counts_to_offsets(self._reach)[:-1]
        hashes = np.empty(len(self), np.uint64)
        for offset in range(MAX_ENTITY_TOKENS):
            in_range = self._reach[tokens] > offset
            tokens, rows = tokens[in_range], rows[in_range]
            running_hashes = mix64(
                running_hashes[in_range] + token_hashes[tokens + offset]
            )
            hashes[rows + offset] = running_hashes ^ next_hashes[tokens + offset]
        encoded = pc.dictionary_encode(pa.array(hashes))
        form_ids = encoded.indices.to_numpy()
        representatives = np.empty(len(encoded.dictionary), np.int64)
        representatives[form_ids] = np.arange(len(self))
        return representatives, form_ids

    def form_features(self, indices: np.ndarray) -> np.ndarray:
        """Return the non-lexical features, which use shapes, separators and word classes but no specific words."""
        return self._form_features(indices)[0]

    def openings(self) -> np.ndarray:
        """Return, per token, the `PREFIX_MASK` bits shared by the word features of all segments that start there."""
        return self._openings(np.arange(len(self._starts))) & PREFIX_MASK

    def _form_features(
        self, indices: slice | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the form features and the segment-level hashes to combine with each column of `_openings`."""
        first = self.first[indices]
        last = self.last[indices]
        length = last - first + 1
        tokens = concat_ranges(first, length)
        position = concat_ranges(0, length)
        offsets = counts_to_offsets(length)[:-1]
        word_class = self._classes[tokens]
        shape = self._shapes[tokens]
        gap = np.where(position > 0, self._gaps[tokens], 0)
        pattern = np.add.reduceat(hash_combine(position, gap, shape), offsets)
        class_pattern = np.add.reduceat(
            hash_combine(position, gap, shape, word_class), offsets
        )
        coarse_pattern = np.add.reduceat(
            hash_combine(position, self._digits[tokens] > 0, word_class), offsets
        )
        class_mask = np.bitwise_or.reduceat(1 << word_class, offsets)
        digit_count = np.minimum(np.add.reduceat(self._digits[tokens], offsets), 12)

        (_, prev_class, prev_shape), (_, prev2_class, _) = self._preceding(first)
        _, next_class, next_shape = self._describe(
            last + 1, ~self._opens_line[last + 1]
        )
        left_gap = self._gaps[first]
        right_gap = self._gaps[last + 1]
        boundary_shapes = hash_combine(shape[offsets], shape[offsets + length - 1])
        templates = [
            (length,),
            (pattern,),
            (class_pattern,),
            (coarse_pattern, boundary_shapes),
            (class_mask, digit_count),
            (prev_class, left_gap, boundary_shapes),
            (prev_class, prev2_class, pattern),
            (prev_class, prev2_class, digit_count, length),
            (prev_shape, left_gap, shape[offsets], word_class[offsets]),
            (
                shape[offsets + length - 1],
                word_class[offsets + length - 1],
                right_gap,
                next_shape,
                next_class,
            ),
        ]
        form_hashes = np.column_stack(
            [
                hash_combine([template_id], *parts)
                for template_id, parts in enumerate(templates)
            ]
        )
        return form_hashes, np.column_stack(
            [boundary_shapes, pattern, hash_combine(length)]
        )

    def _openings(self, first: np.ndarray) -> np.ndarray:
        (prev_word, _, _), (prev2_word, _, _) = self._preceding(first)
        templates = [
            (prev_word, prev2_word, self._gaps[first]),
            (prev_word, self._gaps[first]),
            (self._words[first],),
        ]
        return np.column_stack(
            [
                hash_combine([template_id], *parts)
                for template_id, parts in enumerate(templates)
            ]
        )

    def _token_after(self, mask: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._starts, np.flatnonzero(mask), side="right")

    def _longest_from(self, tokens: np.ndarray) -> np.ndarray:
        is_continuation = ~self._opens_line
        is_continuation[1:-1] &= self._starts[1:] - self._ends[:-1] <= _MAX_TOKEN_GAP
        breaks = np.flatnonzero(~is_continuation)
        return np.minimum(
            breaks[np.searchsorted(breaks, tokens, side="right")] - tokens,
            MAX_ENTITY_TOKENS,
        )

    def _token_shapes(self, char_classes: np.ndarray) -> np.ndarray:
        """Encode each token's shape, based on letter case for words and on length for tokens containing digits."""
        size = self._ends - self._starts
        word_shape = (
            char_classes[self._starts] * 8
            + char_classes[self._ends - 1]
            + 64 * (size == 1)
        )
        mixed_shape = 300 + np.digitize(size, [4, 5, 8, 12, 20, 30])
        digit_shape = np.where(
            self._digits == size, 200 + np.minimum(size, 20), mixed_shape
        )
        return np.where(self._digits > 0, digit_shape, word_shape)

    def _preceding(
        self, tokens: np.ndarray
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return the attributes of the two preceding tokens on the same line, nearest first."""
        has_prev = ~self._opens_line[tokens]
        has_prev2 = has_prev & ~self._opens_line[tokens - 1]
        return self._describe(tokens - 1, has_prev), self._describe(
            tokens - 2, has_prev2
        )

    def _describe(self, tokens: np.ndarray, exists: np.ndarray) -> list[np.ndarray]:
        """Return each token's hash, word class and shape, or 0 where `exists` is false."""
        attributes = self._words, self._classes, self._shapes
        return [
            np.where(exists, values.take(tokens, mode="clip"), 0)
            for values in attributes
        ]


def _find_token_offsets(
    data: np.ndarray, char_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of each token."""
    in_word = char_classes >= LOWER
    unspaced = char_classes == _UNSPACED
    after_word = np.roll(in_word, 1)
    is_boundary = (in_word != after_word) | (
        (unspaced | np.roll(unspaced, 1)) & (data & 0xC0 != 0x80)
    )
    return np.flatnonzero(is_boundary & in_word), np.flatnonzero(
        is_boundary & after_word
    )


@cache
def _build_character_classes() -> np.ndarray:
    """Map each code point to its character class, distinguishing caseless letters from lowercase ones."""
    char_classes = character_kinds().copy()
    letters = np.flatnonzero(char_classes == LOWER)
    char_classes[
        letters[
            [unicodedata.category(chr(letter)) == "Lo" for letter in letters.tolist()]
        ]
    ] = _CASELESS
    for start, end in _UNSPACED_RANGES:
        char_classes[start:end] = _UNSPACED
    return char_classes


@cache
def _build_word_classes() -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the gazetteer words and their 1-based class ids, plus a final 0 for unknown words."""
    class_by_word = {
        word: class_id
        for class_id, words in enumerate(WORD_CLASSES.values(), 1)
        for word in words
    }
    buffer = TextBuffer(pa.array(list(class_by_word)))
    return buffer.hashes(buffer.offsets[:-1], buffer.offsets[1:] - 1), np.array(
        [*class_by_word.values(), 0]
    )
