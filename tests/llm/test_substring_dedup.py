"""Tests for word-level substring deduplication against a brute-force index of all windows."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.substring_dedup import remove_repeated_words
from tests.llm.corpus import assert_same_rows, frame, edge_case_documents, prose, stored


def deduplicate_brute_force(documents, window):
    tokenized_docs = [
        (i, math.inf if i is None else i, (text or "").encode().split())
        for i, text in documents
    ]
    min_rank = {}
    for _, rank, words in sorted(tokenized_docs, key=lambda doc: doc[1]):
        for i in range(len(words) - window + 1):
            min_rank.setdefault(tuple(words[i : i + window]), rank)
    for doc_id, rank, words in tokenized_docs:
        starts = [
            i
            for i in range(len(words) - window + 1)
            if min_rank[tuple(words[i : i + window])] < rank
        ]
        removed_positions = {i + offset for i in starts for offset in range(window)}
        deduplicated = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), hashlib.sha256(
            deduplicated
        ).hexdigest()


def check(spark, documents, window, **options):
    result_df = remove_repeated_words(frame(spark, documents), window, **options)
    digests_df = result_df.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256))
    assert_same_rows(digests_df, deduplicate_brute_force(documents, window))
    return result_df


def test_detects_duplicate_window_at_every_block_offset(spark):
    documents = []
    for offset in range(8):
        full_window = prose(offset, 13)
        too_short = prose(20 + offset, 12)
        documents.append(
            (offset, f"{prose(40 + offset, offset)} {full_window} + {too_short}")
        )
        documents.append(
            (100 + offset, f"a b\t{full_window.replace(' ', '  ')}\nc {too_short} d")
        )
    result_df = check(
        spark,
        documents + edge_case_documents() + [(None, prose(906, 50))],
        13,
        group_bytes=20_000,
    )
    spans_df = result_df.where("doc_id BETWEEN 100 AND 107").select(F.inline("spans"))
    assert_same_rows(spans_df, [(2, 15)] * 8)


@pytest.mark.parametrize(("window", "crowd"), [(13, 1_000), (13, 25), (8, 1)])
def test_matches_brute_force_on_two_word_vocabulary(spark, window, crowd):
    rng = random.Random(crowd)
    documents = [
        (rng.randrange(500), " ".join(rng.choices("ab", k=rng.randint(0, 150))))
        for _ in range(60)
    ]
    check(spark, documents, window, group_bytes=1_000, crowd=crowd)


@pytest.mark.parametrize(
    "documents", [[], [(1, None), (2, "too short")]], ids=["no rows", "no windows"]
)
def test_handles_input_without_windows(spark, documents):
    check(spark, documents, 13)


def test_repeated_words_query_matches_brute_force(spark, medium_dir):
    expected = deduplicate_brute_force(
        stored(medium_dir, "documents", "doc_id", "text"), 13
    )
    assert_same_rows(queries.repeated_words(spark, medium_dir), expected)
