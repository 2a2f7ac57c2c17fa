"""Byte-level BPE as a finite-state transducer, and a decoder for token streams.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in
isolation, yields the same two tokens (Berglund, Martens and van der Merwe, 2024). This defines a
nondeterministic transducer: each thread traverses the vocabulary trie and may complete its token if
it is compatible with the previous one. The subset construction makes it deterministic. A state is
the set of active threads and their buffered tokens. A token is emitted once all threads agree on
it, which requires a lookahead bounded by the vocabulary. There are too many states to enumerate,
so they are built lazily as the input reaches them.
"""

from __future__ import annotations

import base64
import math
from array import array
from collections.abc import Iterable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyline.llm.texts import to_list_array, counts_to_offsets, concat_ranges

START_STATE = 0
# Sentinel symbol that follows the last byte of each piece.
END = 256

# Below this many unfinished pieces, a scalar loop is faster than a vectorized step.
_MIN_VECTORIZED_BATCH_SIZE = 32
_THREAD_CACHE_SIZE = 1 << 16
_NO_EDGES = array("i", [0] * 16)
_NO_ROWS = array("i", [0] * (END // 16 + 1))
_SINGLE_BYTES = [bytes([value]) for value in range(256)]

# The offset of a thread's partial token in the pending bytes, and the completed tokens before it.
Thread = tuple[int, tuple[bytes, ...]]


class Vocabulary:
    """Token ranks, compiled into a merge table and a trie of all tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        if sorted(ranks.values()) != list(range(len(ranks))) or not all(
            byte in ranks for byte in _SINGLE_BYTES
        ):
            raise ValueError(
                "A byte-level vocabulary needs gapless ranks from 0, and a token for each byte."
            )
        self.ranks = ranks
        self._halves = {
            token: self._last_merge(token) for token in ranks if len(token) > 1
        }
        prefixes = {
            token[:length] for token in ranks for length in range(1, len(token))
        }
        self.trie = {
            node: (node in ranks, node in prefixes) for node in ranks.keys() | prefixes
        }
        token_bytes = [
            *sorted(ranks, key=ranks.get),
            "\N{REPLACEMENT CHARACTER}".encode(),
        ]
        self._bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._lengths = np.array([len(token) for token in token_bytes])
        self._starts = counts_to_offsets(self._lengths)

    @classmethod
    def from_lines(cls, lines: Iterable[str]) -> Vocabulary:
        """Parse a rank file in which each line holds a Base64-encoded token and its rank."""
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(str.split, filter(None, lines))
            }
        )

    def spell(self, ids: np.ndarray) -> bytes:
        """Return the concatenated bytes of the tokens, substituting U+FFFD for unknown ids."""
        ids = np.where((ids >= 0) & (ids < len(self.ranks)), ids, len(self.ranks))
        return self._bytes[
            concat_ranges(self._starts[ids], self._lengths[ids])
        ].tobytes()

    def fit_together(self, left: bytes, right: bytes) -> bool:
        """Return whether BPE encodes the two tokens' bytes without merging across their boundary.

        Merges are undone in reverse order. The two parts adjacent to the boundary must never form a
        merge that takes priority over the one last undone. On equal ranks, the leftmost merge goes first.
        """
        rank_limit = math.inf
        while self.ranks.get(left + right, math.inf) >= rank_limit:
            left_rank = self._age(left)
            right_rank = self._age(right)
            if left_rank > right_rank:
                rank_limit = left_rank
                left = self._halves[left][1]
            elif right_rank >= 0:
                rank_limit = right_rank + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _age(self, token: bytes) -> int:
        return self.ranks[token] if len(token) > 1 else -1

    def _last_merge(self, token: bytes) -> tuple[bytes, ...]:
        parts = [_SINGLE_BYTES[value] for value in token]
        while len(parts) > 2:
            ranks = [
                self.ranks.get(left + right, math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            index = ranks.index(min(ranks))
            if ranks[index] > self.ranks[token]:
                raise ValueError(
                    f"Token {token!r} is not the merge of two earlier ones."
                )
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return tuple(parts)


class Transducer:
    """Deterministic BPE transducer. Each state is keyed by its pending bytes, which determine its threads.

    Edges are numbered from 1 in creation order. A state allocates a row of 16 edges for each high
    nibble it has seen, which keeps the transition table small and allows vectorized lookups.
    Once the state cache exceeds `most_states`, it is cleared before the next batch.
    """

    def __init__(self, vocabulary: Vocabulary, most_states: int = 400_000):
        self._ranks = vocabulary.ranks
        self._most_states = most_states
        self._subsets = _SubsetConstruction(vocabulary)
        self._forget()

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each byte string in `pieces`, processing all pieces in lockstep."""
        if len(self._pending) > self._most_states:
            self._forget()
        lengths = pc.binary_length(pieces).to_numpy()
        offsets = counts_to_offsets(lengths + 1)
        symbols = np.full(offsets[-1], END, np.int32)
        edges = np.zeros(offsets[-1], np.int32)
        (joined,) = pc.binary_join(
            to_list_array([len(pieces)], pieces), pa.scalar(b"", pieces.type)
        )
        symbols[concat_ranges(offsets[:-1], lengths)] = np.frombuffer(
            joined.as_py(), np.uint8
        )

        positions = offsets[:-1]
        states = np.full(len(pieces), START_STATE)
        while len(positions) >= _MIN_VECTORIZED_BATCH_SIZE:
            step_symbols = symbols[positions]
            edges[positions] = step_edges = self._edges(states, step_symbols)
            active = np.flatnonzero(step_symbols != END)
            positions = positions[active] + 1
            states = _as_numpy_view(self._targets)[step_edges[active]]
        for pos, state, end in zip(
            positions,
            states.tolist(),
            offsets[np.searchsorted(offsets, positions, "right")],
        ):
            edges[pos:end] = self._walk(state, symbols[pos:end].tolist())[1]
        counts, ids = self._emitted(edges)
        return to_list_array(np.diff(counts_to_offsets(counts)[offsets]), ids)

    def run(self, state: int, symbols: Iterable[int]) -> tuple[int, np.ndarray]:
        """Consume symbols (bytes or `END`) and return the new state and the emitted token ids.

        `state` must be `START_STATE` or the most recently returned state.
        """
        state, edges = self._walk(state, symbols)
        return state, self._emitted(np.array(edges, np.int32))[1]

    def lookahead(self, state: int) -> int:
        """Return the number of bytes consumed but not yet emitted as tokens."""
        return len(self._pending[state])

    def _forget(self) -> None:
        self._pending, self._states = [b""], {b"": START_STATE}
        self._rows, self._cells = array("i", _NO_ROWS), array("i", _NO_EDGES)
        self._targets, self._output_ends, self._outputs = (
            array("i", [START_STATE]),
            array("i", [0]),
            array("i"),
        )

    def _edges(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        edges = _as_numpy_view(self._cells)[
            _as_numpy_view(self._rows)[states * len(_NO_ROWS) + (symbols >> 4)]
            + (symbols & 15)
        ]
        missing = np.flatnonzero(edges == 0)
        edges[missing] = list(
            map(self._edge, states[missing].tolist(), symbols[missing].tolist())
        )
        return edges

    def _walk(self, state: int, symbols: Iterable[int]) -> tuple[int, array]:
        edges = array("i")
        for symbol in symbols:
            edges.append(self._edge(state, symbol))
            state = self._targets[edges[-1]]
        return state, edges

    def _emitted(self, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = _as_numpy_view(self._output_ends)[edges - 1]
        ends = _as_numpy_view(self._output_ends)[edges]
        return (
            ends - starts,
            _as_numpy_view(self._outputs)[concat_ranges(starts, ends - starts)],
        )

    def _edge(self, state: int, symbol: int) -> int:
        row = state * len(_NO_ROWS) + (symbol >> 4)
        if not self._rows[row]:
            self._rows[row] = len(self._cells)
            self._cells += _NO_EDGES
        cell = self._rows[row] + (symbol & 15)
        if not self._cells[cell]:
            self._cells[cell] = len(self._targets)
            tokens, remaining = self._subsets.step(self._pending[state], symbol)
            if remaining not in self._states:
                self._states[remaining] = len(self._pending)
                self._pending.append(remaining)
                self._rows += _NO_ROWS
            self._targets.append(self._states[remaining])
            self._outputs.extend([self._ranks[token] for token in tokens])
            self._output_ends.append(len(self._outputs))
        return self._cells[cell]


class _SubsetConstruction:
    """Computes the active threads for the pending bytes, and the token prefix they have in common."""

    def __init__(self, vocabulary: Vocabulary):
        self._trie = vocabulary.trie
        self._fit_together = lru_cache(_THREAD_CACHE_SIZE)(vocabulary.fit_together)
        self._recent: dict[bytes, Sequence[Thread]] = {}

    def step(self, pending: bytes, symbol: int) -> tuple[tuple[bytes, ...], bytes]:
        """Consume one symbol and return the tokens to emit and the bytes that remain pending."""
        if len(self._recent) > _THREAD_CACHE_SIZE:
            self._recent.clear()
        if symbol == END:
            return self._threads(pending)[-1][1], b""
        pending += _SINGLE_BYTES[symbol]
        (_, common_prefix), *other_threads = self._threads(pending)
        for _, tokens in other_threads:
            while tokens[: len(common_prefix)] != common_prefix:
                common_prefix = common_prefix[:-1]
        return common_prefix, pending[sum(map(len, common_prefix)) :]

    def _threads(self, pending: bytes) -> Sequence[Thread]:
        """Advance each thread through the trie by the last byte.

        Exactly one thread can complete its token, and it is returned last.
        """
        if not pending:
            return [(0, ())]
        if pending not in self._recent:
            active_threads, encoding = [], None
            for thread in self._threads(pending[:-1]):
                start, prev_tokens = thread
                token = pending[start:]
                is_token, is_prefix = self._trie.get(token, (False, False))
                if is_prefix:
                    active_threads.append(thread)
                if (
                    is_token
                    and encoding is None
                    and (not prev_tokens or self._fit_together(prev_tokens[-1], token))
                ):
                    encoding = prev_tokens + (token,)
            self._recent[pending] = (*active_threads, (len(pending), encoding))
        return self._recent[pending]


def _as_numpy_view(values: array) -> np.ndarray:
    return np.frombuffer(values, np.intc)


class StreamDecoder:
    """Incrementally decodes token ids to text, buffering the trailing bytes when a token ends mid-character.

    Unknown ids and invalid UTF-8 are replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._held = b""

    def feed(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode the next token ids and return the characters they complete."""
        data = self._held + self._vocabulary.spell(np.asarray(ids, np.int64))
        complete_length = len(data) - _count_incomplete_utf8_bytes(data[-3:])
        self._held = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at the end of the stream, replacing an incomplete character with U+FFFD."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")


def _count_incomplete_utf8_bytes(tail: bytes) -> int:
    """Return the number of trailing bytes that belong to an incomplete UTF-8 character.

    The state machine tracks the bytes seen and still expected for the current character. Any
    non-continuation byte resets it, so the last three bytes of a stream determine its final state.
    """
    seen = remaining = 0
    for byte in tail:
        if 0xC2 <= byte <= 0xF4:
            seen = 1
            remaining = 1 + (byte >= 0xE0) + (byte >= 0xF0)
        elif 0x80 <= byte <= 0xBF and remaining > 1:
            seen, remaining = seen + 1, remaining - 1
        else:
            seen = remaining = 0
    return seen
