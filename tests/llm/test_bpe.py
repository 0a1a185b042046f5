"""Tests for the backtracking BPE encoder against tiktoken, and for the encode/decode round trip."""

from __future__ import annotations

import hashlib
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.llm import bpe, queries
from footfall.llm.bpe import (
    SPLIT_PATTERN,
    Encoder,
    decode,
    encode,
    read_vocabulary,
    round_trip,
)
from tests.llm.corpus import assert_same_rows, frame, edge_case_documents, prose, stored

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u3000'sStrel1٣,-éß日😀",
    "'ll",
    "'re",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_vocabulary(spark, queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS)
            | st.characters(exclude_categories=["Cs", "Cn"])
        ).map("".join)
    )
)
def test_encoder_matches_tiktoken_on_arbitrary_text(encoder, expected_ids, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        pack_token_ids(expected_ids(text)) for text in texts
    ]


def test_encodes_long_pieces_and_handles_full_cache(
    vocabulary, expected_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "_MEMO_ENTRIES", 50)
    texts = [
        "a" * 20_001,
        "-" * 9_999,
        " " * 5_000 + "x",
        prose(1, 3_000).replace(" ", ""),
        prose(2, 500),
    ]
    assert Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == [
        pack_token_ids(expected_ids(text)) for text in texts
    ]


def test_edge_case_documents_round_trip(spark, vocabulary, expected_ids):
    encoded = encode(frame(spark, edge_case_documents()), vocabulary)
    expected = [
        (i, ",".join(map(str, expected_ids(text))), len(expected_ids(text)))
        for i, text in edge_case_documents()
    ]
    token_ids_csv = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    assert_same_rows(encoded.select("doc_id", token_ids_csv, "n_tokens"), expected)
    decoded = decode(encoded, vocabulary).select(
        "doc_id", F.col("decoded").cast("string")
    )
    assert_same_rows(
        decoded, [(doc_id, text or "") for doc_id, text in edge_case_documents()]
    )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = list(enumerate([None, [None], [-1], [1, 10**6], []]))
    tokens_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    decoded = decode(tokens_df.coalesce(1), vocabulary).select(
        F.col("decoded").cast("string")
    )
    assert_same_rows(decoded, [(None,)] * 4 + [("",)])


def test_round_trip_handles_empty_input(spark, vocabulary):
    assert round_trip(frame(spark, []), vocabulary).isEmpty()


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every byte"):
        Encoder([b"a"])


def test_token_round_trip_query_matches_tiktoken(spark, medium_dir, expected_ids):
    def expected_count_and_digests(text):
        ids = expected_ids(text)
        return (
            len(ids),
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    documents = stored(medium_dir, "documents", "doc_id", "text")
    assert_same_rows(
        queries.token_round_trip(spark, medium_dir),
        [(i, *expected_count_and_digests(text)) for i, text in documents],
    )
