"""Tests for strict PII patterns against Python's ``re``, and for the model on sentences unlike its training data.

All addresses, numbers and credentials here are synthetic.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.pii import detect_pii, fit_span_model, redact
from footfall.llm.pii_examples import generate_synthetic_examples
from tests.helpers import get_executed_plan
from tests.llm.corpus import assert_same_rows, frame, edge_case_documents, stored


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_digits = [
        sum(divmod(digit << pos % 2, 10))
        for pos, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


STRICT_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_strict_spans(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(STRICT_PII_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return ",".join(span for *_, span in sorted(matches))


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_strict_spans_match_reference_on_random_text(spark, model):
    rng = random.Random(0)
    fragments = [
        *"0125 .-+@a_(😀\n",
        "255",
        "256",
        "000",
        "1.2.",
        "a@b.c",
        "+49 30 1234",
        "4111 1111 1111 1111",
    ]
    documents = [
        (i, "".join(rng.choices(fragments, k=rng.randint(1, 60)))) for i in range(600)
    ] + edge_case_documents()
    rows = (
        detect_pii(frame(spark, documents), model).select("text", "pii_spans").collect()
    )
    assert len(rows) == len(documents)
    for text, spans in rows:
        assert ",".join(
            f"{s.kind}:{s.start}:{s.stop}" for s in spans if s.certain
        ) == find_strict_spans(text)


def test_redacts_based_on_context_and_format(spark, model):
    pii_cases = {
        "😀 Write to ann@example.com or bo [at] example [dot] org.": "😀 Write to [EMAIL] or [EMAIL].",
        "Ring us on (202) 555-0143, or +1 (202) 555-0199.": "Ring us on [PHONE], or [PHONE].",
        "so +1 (202) 555-0143 4111111111111111 it is": "so [PHONE] [CARD] it is",
        "Her phone: 2025550143": "Her phone: [PHONE]",
        "He was born on 14/03/1980, SSN 078-05-1120.": "He was born on [BIRTH_DATE], SSN [NATIONAL_ID].",
        "Pay to DE89 3704 0044 0532 0130 00 today": "Pay to [IBAN] today",
        "4111-1111-1111-1111 from 10.0.0.1 and 2001:db8::8a2e:370:7334": "[CARD] from [IP] and [IP]",
        'token = "9f86d081884c7d659a2feaa0c55ad015"': 'token = "[SECRET]"',
    }
    non_pii_texts = [
        "Your order: 2025550143",
        "It was published on 14/03/1980 and sold 1 200 000 copies in 1980-1985.",
        'commit = "9f86d081884c7d659a2feaa0c55ad015"',
        "Pi is 3.14159265, we meet at 10:30:00, and the rest is at example.com. Note: everything else stays.",
    ]
    expected = pii_cases | {
        text: text
        for text in [*non_pii_texts, *(text for _, text in edge_case_documents())]
    }
    docs = frame(spark, list(enumerate(expected)))
    redacted = redact(docs, model)
    assert redacted.dtypes == docs.dtypes
    assert_same_rows(redacted.select("doc_id", "text"), enumerate(expected.values()))


def test_recall_and_false_positive_rate_on_held_out_examples(spark, model):
    rows = detect_pii(
        generate_synthetic_examples(spark, 2_000, seed=1), model
    ).collect()
    detected = [
        any(s.start <= t.start and t.stop <= s.stop for s in row.pii_spans)
        for row in rows
        for t in row.spans
    ]
    false_positives = [
        any(not span.certain for span in row.pii_spans) for row in rows if not row.spans
    ]
    assert sum(detected) >= 0.95 * len(detected) and sum(false_positives) <= 0.02 * len(
        false_positives
    )


def test_redact_handles_long_runs_and_many_spans(spark, model):
    texts = [
        "a" * 300_000 + "@",
        "7" * 300_000,
        "1 " * 100_000,
        "x@" + "y." * 100_000 + "z",
        "é a@b.co" * 20_000,
    ]
    redacted = redact(frame(spark, list(enumerate(texts))), model).select(
        "doc_id", F.md5("text")
    )
    expected = [*texts[:3], "[EMAIL]", "é [EMAIL]" * 20_000]
    assert_same_rows(
        redacted, enumerate(hashlib.md5(text.encode()).hexdigest() for text in expected)
    )


def test_redact_handles_empty_input(spark, model):
    assert redact(frame(spark, []), model).isEmpty()


def test_personal_data_query_matches_reference_without_shuffle_or_python_udfs(
    spark, medium_dir
):
    result = queries.personal_data(spark, medium_dir)
    assert not re.search("Exchange|Python|Arrow|Pandas", get_executed_plan(result))
    rows = {row.doc_id: row for row in result.collect()}
    for doc_id, text in stored(medium_dir, "documents", "doc_id", "text"):
        spans = find_strict_spans(text)
        assert rows[doc_id][1:6] == (
            *map(spans.count, STRICT_PII_RULES),
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        all_spans = list(filter(None, rows[doc_id].spans.split(",")))
        assert ",".join(span for span in all_spans if span in spans.split(",")) == spans
        for kind, start, stop in (span.split(":") for span in all_spans):
            value = text[int(start) : int(stop)]
            assert kind == "secret" or f"{kind}:0:{len(value)}" in find_strict_spans(
                value
            )
