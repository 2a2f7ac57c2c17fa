"""Byte-level BPE encoding and decoding, backed by the transducer in `bpe_transducer`."""

from __future__ import annotations

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.bpe_pieces import pretokenize
from tallyline.llm.bpe_transducer import StreamDecoder, Transducer, Vocabulary
from tallyline.llm.tasks import sanitize_text, with_computed_columns
from tallyline.llm.texts import counts_to_offsets

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

_IDS_PER_FEED = 4096


class Tokenizer:
    """Byte-level BPE tokenizer for vocabularies trained with the pre-tokenization in `bpe_pieces`."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    @classmethod
    def from_file(cls, path: str | None = None) -> Tokenizer:
        """Load a rank file on the driver. Defaults to the 50k vocabulary in the TOKENIZER_DIR directory."""
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        return cls(Vocabulary.from_lines(rank_file.read_text("ascii").splitlines()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. Duplicate pieces are encoded once; special tokens are treated as plain text."""
        pieces, piece_counts = pretokenize(texts)
        dict_encoded = pieces.dictionary_encode()
        ids = self._transducer.encode(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(counts_to_offsets(piece_counts)), ids.values
        )

    def decode(self, ids: np.ndarray) -> str:
        decoder = StreamDecoder(self.vocabulary)
        chunks = [
            decoder.feed(ids[start : start + _IDS_PER_FEED])
            for start in range(0, len(ids), _IDS_PER_FEED)
        ]
        return "".join(chunks) + decoder.finish()

    @cached_property
    def _transducer(self) -> Transducer:
        """Build the transducer once per worker, so that its tasks share the cached states."""
        return Transducer(self.vocabulary)

    def __reduce__(self) -> tuple:
        return Tokenizer, (self.vocabulary,)


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    round_trip: bool = False,
    text: str = "text",
) -> DataFrame:
    """Add `token_ids` and `n_tokens`, replacing any existing columns with those names.

    With `round_trip`, the ids are also decoded into a `decoded` column in the same pass. A null or
    empty text has no tokens. Each row is encoded independently and in full, and empty input
    produces an empty result.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_texts(texts: pa.Array) -> list:
        ids = broadcast_tokenizer.value.encode(texts)
        return [
            ids,
            ids.value_lengths(),
            *([_decode_batch(broadcast_tokenizer.value, ids)] if round_trip else []),
        ]

    schema = "token_ids array<int>, n_tokens bigint" + (
        ", decoded string" if round_trip else ""
    )
    return with_computed_columns(docs, [sanitize_text(text)], encode_texts, schema)


def decode(df: DataFrame, tokenizer: Tokenizer, *, ids: str = "token_ids") -> DataFrame:
    """Decode token ids into a `decoded` column, replacing any existing column with that name.

    A null array decodes to an empty string. Null or unknown ids and invalid UTF-8 bytes become U+FFFD.
    """
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)
    return with_computed_columns(
        df,
        [F.col(ids)],
        lambda id_lists: [_decode_batch(broadcast_tokenizer.value, id_lists)],
        "decoded string",
    )


def _decode_batch(tokenizer: Tokenizer, id_lists: pa.Array) -> list[str]:
    return [
        tokenizer.decode(row.values.fill_null(-1).to_numpy()) if row.is_valid else ""
        for row in id_lists
    ]
