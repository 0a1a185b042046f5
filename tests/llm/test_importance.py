"""Tests for importance weights against exact n-gram counts, and for resampling against its expected distribution."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from footfall.llm import queries
from footfall.llm.importance import fit_log_ratios, resample
from tests.llm.corpus import assert_same_rows, frame, edge_case_documents, stored


def grams(text):
    tokens = re.findall(r"\w+|[^\w\s]+", text)
    return [*tokens, *zip(tokens, tokens[1:])]


def test_log_weights_equal_target_to_raw_log_likelihood_ratio(spark):
    texts = ["the cat sat.", "the dog sat, twice", "buy now!!! buy né", "cat"]
    buckets = 1 << 16
    prior = 1e-4
    target, raw = (
        Counter(gram for text in corpus for gram in grams(text))
        for corpus in (texts[:2], texts)
    )

    def log_ratio(gram):
        raw_prob = (raw[gram] + 1) / (raw.total() + buckets)
        return math.log(
            (target[gram] + prior * buckets * raw_prob)
            / (target.total() + prior * buckets)
            / raw_prob
        )

    docs = frame(spark, list(enumerate(texts)))
    weights = resample(
        docs, fit_log_ratios(docs.where("doc_id < 2"), docs, buckets, prior), k=2
    ).orderBy("doc_id")
    expected = [sum(map(log_ratio, grams(text))) for text in texts]
    assert [row.log_weight for row in weights.collect()] == pytest.approx(expected)


def test_samples_documents_in_proportion_to_weights(spark):
    docs = frame(spark, [(i, "a b" if i % 2 else "a") for i in range(40_000)])
    log_ratios = np.full(16, math.log(2))
    sample = (
        resample(docs, log_ratios, k=1_000).where("selected").select("doc_id").collect()
    )
    assert len(sample) == 1_000 and 750 < sum(doc_id % 2 for (doc_id,) in sample) < 850
    repartitioned_sample = (
        resample(docs.repartition(7), log_ratios, k=1_000)
        .where("selected")
        .select("doc_id")
    )
    assert_same_rows(repartitioned_sample, map(tuple, sample))


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = frame(spark, edge_case_documents())
    log_ratios = fit_log_ratios(docs.limit(0), docs)
    assert log_ratios == pytest.approx(0)
    expected = [
        (doc_id, bool((text or "").strip())) for doc_id, text in edge_case_documents()
    ]
    assert_same_rows(
        resample(docs, log_ratios, k=8).select("doc_id", "selected"), expected
    )
    empty_df = frame(spark, [])
    assert resample(empty_df, fit_log_ratios(empty_df, empty_df), k=3).isEmpty()


def test_ties_do_not_exceed_sample_size(spark):
    result = resample(frame(spark, [(1, "same")] * 5), np.zeros(16), k=2)
    assert_same_rows(
        result.select("rank", "selected"), [(rank, rank <= 2) for rank in range(1, 6)]
    )


def test_importance_sample_query_separates_held_out_documents_by_quality(
    spark, medium_dir
):
    rows = {
        row.doc_id: row
        for row in queries.importance_sample(spark, medium_dir).collect()
    }
    labels = stored(medium_dir, "labels", "doc_id", "quality")
    outcomes = [
        (quality, rows[doc_id].selected)
        for doc_id, quality in labels
        if rows[doc_id].held_out
    ]
    assert outcomes.count((1, True)) >= 9 * outcomes.count((1, False))
    assert outcomes.count((0, False)) >= 4 * outcomes.count((0, True))
