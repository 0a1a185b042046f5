"""Tests for quality metrics against a Python reference, individual rules, and rule cascade ordering."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from footfall.llm import quality_rules, queries
from footfall.llm.quality_rules import (
    RULES,
    RuleEstimate,
    Rule,
    apply_rules,
    order_rules,
    plan_cascade,
)
from tests.helpers import get_executed_plan
from tests.llm.corpus import assert_same_rows, frame, edge_case_documents, prose, stored

QUALITY_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_metrics(text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference_on_edge_cases(spark):
    texts = [
        "a a a a a",
        "a a a a a a",
        "a\n\na\n \na \na\r\n",
        "1 2 3 4 5 x 1 2 3 4 5 6 <#>",
        "ha " * 50_000,
    ]
    documents = [*enumerate(texts), *edge_case_documents()]
    result_df = apply_rules(frame(spark, documents), report=QUALITY_METRIC_COLUMNS)
    assert_same_rows(
        result_df.select("doc_id", *QUALITY_METRIC_COLUMNS),
        [(doc_id, *compute_expected_metrics(text)) for doc_id, text in documents],
    )
    assert_same_rows(
        result_df.where("doc_id BETWEEN 900 AND 903").select("kept"),
        [(False,)] * 3 + [(True,)],
    )


def test_each_rule_rejects_matching_document(spark):
    words = prose(1, 60).split()
    texts = {
        None: prose(1, 60),
        "too_few_words": prose(1, 9),
        "repeated_phrases": f"{prose(1, 60)} {prose(1, 10)}",
        "symbols": " | ".join(words),
        "repeated_lines": "\n".join(f"{word}\nmenu\nhome" for word in words),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "shouting": prose(1, 60).upper(),
        "few_letters": " ".join(map(str, range(100, 160))),
        "word_length": " ".join(word * 9 for word in words),
    }
    result_df = apply_rules(frame(spark, list(enumerate(texts.values()))))
    assert texts.keys() - {None} == {rule.name for rule in RULES}
    assert_same_rows(
        result_df.select("rejected_by", "text", "kept"),
        [(k, text, k is None) for k, text in texts.items()],
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    cheap, expensive, redundant, no_op = rules = [Rule(name, None) for name in "abcd"]
    patterns = [
        ([True, False, True, False], 30),
        ([False, True, False, False], 60),
        ([False] * 4, 10),
    ]
    cascade = order_rules(rules, [1.0, 10.0, 2.0, 0.5], patterns)
    expected = [(cheap, 0.3), (expensive, 0.6), (no_op, 0), (redundant, 0)]
    assert [(step.rule, step.rejected_share) for step in cascade] == expected


def test_only_rejecting_rule_is_planned_first(spark):
    docs_df = frame(
        spark, [(i, prose(i, 40).upper() if i % 4 else prose(i, 40)) for i in range(20)]
    )
    first_step = plan_cascade(docs_df)[0]
    assert (first_step.rule.name, first_step.rejected_share) == ("shouting", 0.75)


def test_cascade_short_circuits_after_first_rejection(spark, monkeypatch):
    failing_rule = Rule(
        "failing",
        lambda get_metric: F.raise_error(get_metric("n_words").cast("string")).isNull(),
    )
    cascade = [RuleEstimate(rule, 0, 0) for rule in (RULES[0], failing_rule)]
    monkeypatch.setattr(quality_rules, "plan_cascade", lambda *_: cascade)
    assert (
        apply_rules(frame(spark, [(1, "too short")])).first().rejected_by
        == "too_few_words"
    )


def test_handles_empty_input(spark):
    assert apply_rules(frame(spark, [])).isEmpty()


def test_quality_query_matches_labels_without_shuffles_or_udfs(spark, medium_dir):
    result_df = queries.quality_verdicts(spark, medium_dir)
    assert not re.search("Exchange|Python|Arrow|Pandas", get_executed_plan(result_df))
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text in stored(medium_dir, "documents", "doc_id", "text"):
        metrics = compute_expected_metrics(text)
        assert rows_by_id[doc_id][1:7] == (
            *metrics,
            metrics[0] < 10 or 5 * metrics[4] > metrics[0],
        )
    labels = stored(medium_dir, "labels", "doc_id", "quality")
    misclassified_ids = [
        i
        for i, label in labels
        if rows_by_id[i].kept != (label and not rows_by_id[i].base_failed)
    ]
    assert len(misclassified_ids) <= 0.01 * len(labels)
