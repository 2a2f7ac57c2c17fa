"""Vectorized pre-tokenization: split texts into the pieces within which BPE merges are applied."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyline.llm.texts import TextBuffer, counts_to_offsets, find_runs

# The split used to train the 50k vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = [
    alternative.encode()
    for alternative in SPLIT_PATTERN.split("|")
    if alternative.startswith("'")
]
_SIGN, _SPACE, _LETTER, _NUMBER, _END_OF_TEXT = range(5)


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all `SPLIT_PATTERN` matches in order as a flat binary array, and the match count per text."""
    buffer = TextBuffer(texts)
    data = buffer.data
    classes = buffer.classified(_build_character_classes())
    text_ends = buffer.offsets[1:] - 1
    classes[text_ends] = _END_OF_TEXT
    is_boundary = np.concatenate([[True], classes[1:] != classes[:-1], [True]])
    is_boundary[text_ends] = True

    # Split the last character off each whitespace run. If it is a plain space, attach it to the next piece.
    run_ends = find_runs(classes == _SPACE)[1]
    run_ends = run_ends[classes[run_ends] != _END_OF_TEXT]
    last_char_starts = run_ends - 1
    while (is_continuation_byte := data[last_char_starts] & 0xC0 == 0x80).any():
        last_char_starts -= is_continuation_byte
    is_boundary[last_char_starts] = True
    is_boundary[run_ends[data[last_char_starts] == ord(" ")]] = False

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for contraction in _CONTRACTIONS:
        match_starts = apostrophes
        for offset, byte in enumerate(contraction):
            match_starts = match_starts[data[match_starts + offset] == byte]
        is_boundary[match_starts + 1], is_boundary[match_starts + len(contraction)] = (
            False,
            True,
        )

    offsets = np.flatnonzero(is_boundary)
    return (
        _to_binary_array(data, offsets).filter(classes[offsets[:-1]] != _END_OF_TEXT),
        buffer.counts(offsets) - 1,
    )


@cache
def _build_character_classes() -> np.ndarray:
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    utf8_bytes = code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
    offsets = counts_to_offsets(np.digitize(code_points, [0, 0x80, 0x800, 0x10000]))
    characters = _to_binary_array(utf8_bytes, offsets).cast(pa.large_string())
    classes = np.full(sys.maxunicode + 1, _SIGN, np.uint8)
    for char_class, predicate in (
        (_SPACE, pc.utf8_is_space),
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
    ):
        classes[code_points[np.asarray(predicate(characters))]] = char_class
    # Arrow treats the four information separators as whitespace, but Unicode does not.
    classes[0x1C:0x20] = _SIGN
    return classes


def _to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
