from __future__ import annotations

import os
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm.bpe import Tokenizer, decode, encode
from tallyline.llm.bpe_pieces import SPLIT_PATTERN, pretokenize
from tallyline.llm.bpe_transducer import END, START_STATE, StreamDecoder, Transducer
from tallyline.llm.jobs import token_round_trip
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    sha256,
    add_extra_columns,
    random_words,
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file()


@pytest.fixture(scope="module")
def by_merging(tokenizer):
    return build_reference_encoder(tokenizer)


def build_reference_encoder(tokenizer: Tokenizer):
    ranks = tokenizer.vocabulary.ranks
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_to_ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return tokenizer.encode(pa.array([text]))[0].values.to_numpy()


@settings(deadline=None, max_examples=600)
@given(
    st.lists(
        st.text("''strevlmdS  \n\x1c\x85\u3000.0é", min_size=8), min_size=1, max_size=4
    )
)
def test_pretokenize_matches_split_pattern(texts):
    matches = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    pieces, counts = pretokenize(pa.array(texts))
    assert pieces.to_pylist() == [
        match.encode() for text_matches in matches for match in text_matches
    ]
    assert counts.tolist() == list(map(len, matches))


@settings(deadline=None, max_examples=400)
@given(st.text() | st.text("aeinst' \n\x1c\x85 .=-0é"))
def test_encoding_matches_reference_and_round_trips(tokenizer, by_merging, text):
    ids = encode_to_ids(tokenizer, text)
    assert ids.tolist() == by_merging(text)
    assert tokenizer.decode(ids) == text


def test_repeated_characters_merge_left_to_right(tokenizer, by_merging):
    runs = (
        "".join(chars)
        for pair in ("ao", ".-", "01")
        for chars in product(pair, repeat=9)
    )
    text = " ".join(
        [
            *runs,
            *(char * length for char in "a=-.0\n" for length in range(150)),
            "<|endoftext|>",
        ]
    )
    assert encode_to_ids(tokenizer, text).tolist() == by_merging(text)


def test_basic_multilingual_plane_matches_reference(tokenizer, by_merging):
    text = "".join(
        f"{chr(codepoint)}'s" for codepoint in (*range(0xD800), *range(0xE000, 0x10000))
    )
    assert encode_to_ids(tokenizer, text).tolist() == by_merging(text)


def test_alternate_vocabulary_matches_reference():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    )
    text = b"".join(Random(1).choices(list(tokenizer.vocabulary.ranks), k=5000)).decode(
        errors="ignore"
    )
    assert encode_to_ids(tokenizer, text).tolist() == build_reference_encoder(
        tokenizer
    )(text)


def test_transducer_emits_tokens_with_bounded_lookahead(tokenizer, by_merging):
    text = "".join(Random(1).choices("aeinrst", k=3000)) + "a" * 1000
    transducer = Transducer(tokenizer.vocabulary)
    state = START_STATE
    ids = []
    for symbol in (*text.encode(), END):
        state, emitted = transducer.run(state, [symbol])
        ids += emitted.tolist()
        assert transducer.lookahead(state) < 20
    assert ids == by_merging(text)


def test_state_eviction_does_not_change_output(tokenizer, by_merging):
    transducer = Transducer(tokenizer.vocabulary, most_states=50)
    for seed in range(3):
        pieces = random_words(Random(seed), 200)
        assert transducer.encode(pa.array(pieces, pa.binary())).to_pylist() == list(
            map(by_merging, pieces)
        )


@settings(deadline=None)
@given(
    st.lists(st.binary(max_size=3) | st.text(max_size=2).map(str.encode)).map(b"".join)
)
def test_incremental_decoding_matches_full_decoding(tokenizer, data):
    decoder = StreamDecoder(tokenizer.vocabulary)
    chunks = [
        decoder.feed([tokenizer.vocabulary.ranks[bytes([byte])]]) for byte in data
    ]
    assert "".join(chunks) + decoder.finish() == data.decode(errors="replace")


def test_decoder_buffers_only_incomplete_characters(tokenizer):
    decoder = StreamDecoder(tokenizer.vocabulary)
    ids = [tokenizer.vocabulary.ranks[bytes([byte])] for byte in "a😀é".encode()]
    assert [decoder.feed([token_id]) for token_id in ids] == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        "é",
    ]


def test_encode_and_decode_handle_edge_case_texts(spark, tokenizer, by_merging):
    texts = [text or "" for text in EDGE_CASE_TEXTS * 2]
    encoded = encode(
        add_extra_columns(
            documents(spark, EDGE_CASE_TEXTS * 2), "token_ids", "decoded"
        ),
        tokenizer,
    )
    rows = sorted(
        decode(encoded, tokenizer).select("doc_id", "token_ids", "decoded").collect()
    )
    assert [(row.token_ids, row.decoded) for row in rows] == [
        (by_merging(text), text) for text in texts
    ]
    assert encode(documents(spark, []), tokenizer).collect() == []


def test_decode_handles_null_and_invalid_token_ids(spark, tokenizer):
    df = spark.createDataFrame(
        [(0, None), (1, [64, None, 10**6, 127])], "doc_id int, token_ids array<int>"
    )
    assert collect_by_doc_id(decode(df.coalesce(1), tokenizer), "decoded") == [
        "",
        "a���",
    ]


def test_token_round_trip_on_sample_documents(spark, small_tables, by_merging):
    expected = {}
    for row in pq.read_table(f"{small_tables}/documents.parquet").to_pylist():
        ids = by_merging(row["text"])
        expected[row["doc_id"]] = (
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(row["text"]),
        )
    assert {
        row[0]: row[1:] for row in token_round_trip(spark, small_tables).collect()
    } == expected
