"""Tests for suffix arrays and byte-level deduplication against brute-force sorting and counting."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.suffix_arrays import build_plcp_array, build_suffix_array
from footfall.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import assert_same_rows, frame, edge_case_documents, prose, stored


def deduplicate_brute_force(documents, window):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    counts = Counter(
        text[i : i + window]
        for _, text in encoded_docs
        for i in range(len(text) - window + 1)
    )
    for doc_id, text in encoded_docs:
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                removed_mask[i : i + window] = True
        deduplicated = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        span_count = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        yield doc_id, len(text), len(text) - len(
            deduplicated
        ), span_count, hashlib.sha256(deduplicated).hexdigest()


def check(spark, documents, window, **options):
    result_df = remove_repeated_bytes(frame(spark, documents), window, **options)
    digests_df = result_df.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans"), F.sha2("kept", 256)
    )
    assert_same_rows(digests_df, deduplicate_brute_force(documents, window))


def assert_suffix_and_lcp_arrays(text: bytes):
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(commonprefix([text[i:], text[j:]]))
        for i, j in zip(expected, [len(text), *expected])
    ]
    assert build_plcp_array(data, suffix_array)[suffix_array].tolist() == expected_lcp


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=200).map(bytes) | st.binary(),
    st.integers(1, 4),
)
def test_induced_sorting_handles_arbitrary_bytes(text, repeats):
    assert_suffix_and_lcp_arrays(text * repeats)


@pytest.mark.parametrize(
    "text",
    [prose(1, 1_500), "a" * 700, "ab" * 400 + "b" * 300],
    ids=["prose", "run", "period"],
)
def test_induced_sorting_handles_long_inputs(text):
    assert_suffix_and_lcp_arrays(text.encode())


def test_handles_length_threshold_self_repeats_and_edge_cases(spark):
    passage = prose(1, 400).encode("ascii", "ignore").decode()
    documents = [
        (1, f"<{passage[:400]}>"),
        (2, f"[{passage[:400]}]"),
        (3, f"<{passage[500:899]}>"),
        (4, f"[{passage[500:899]}]"),
        (5, "z" * 400),
        (6, "y" * 401),
        (7, "éx" * 5_000),
        (8, passage[1000:1200]),
        (9, passage[1200:1400]),
        (10, passage[1000:1400]),
    ]
    check(spark, documents + edge_case_documents(), 400)


def test_matches_brute_force_with_skewed_anchors_and_small_shards(spark):
    rng = random.Random(0)
    random_docs = [
        (i, "".join(rng.choices("ab", k=rng.randint(0, 150)))) for i in range(40)
    ]
    overlapping_docs = [
        (100 + i, prose(i, 5) + prose(-1, 12)[: 20 + i] + prose(50 + i, 5))
        for i in range(40)
    ]
    check(spark, random_docs + overlapping_docs, 25, shard_bytes=300, crowd=3)


def test_handles_empty_input(spark):
    check(spark, [], 400)


def test_repeated_bytes_query_matches_brute_force(spark, small_dir):
    expected = deduplicate_brute_force(
        stored(small_dir, "documents", "doc_id", "text"), 400
    )
    assert_same_rows(queries.repeated_bytes(spark, small_dir), expected)
