"""Tests for parsing the collector's raw event log. All payloads are synthetic and most are deliberately malformed."""

from __future__ import annotations

import json
import random
import re
from datetime import datetime

from footfall.plans.quarantine import (
    LOGGED_EVENTS,
    QUARANTINED_LINES,
    ingest_event_lines,
)
from footfall.schema import EVENT_LINES, EVENTS
from footfall.sources.dataset import Dataset
from footfall.sources.event_log import parse_event_lines
from tests.helpers import (
    collect_rows,
    collect_sorted,
    make_timestamp,
    get_executed_plan,
)

SENT_AT = datetime(2025, 3, 9, 2, 15, 2)


def payload(**overrides: str | None) -> str:
    """Build a JSON line from valid defaults and raw JSON ``overrides``. An override of None omits the field."""
    fields = {
        "event_id": "1",
        "user_id": "2",
        "ts": f'"{SENT_AT.isoformat()}"',
        "event_name": '"a"',
    } | overrides
    return (
        "{"
        + ",".join(
            f'"{name}":{text}' for name, text in fields.items() if text is not None
        )
        + "}"
    )


VALID_PAYLOADS = {
    f" \n{payload()}\t\r\n": (1, 2, SENT_AT, "a", None, None),
    payload(event_id=str(2**63 - 1), user_id=str(-(2**63))): (
        2**63 - 1,
        -(2**63),
        SENT_AT,
        "a",
        None,
        None,
    ),
    payload(ts='"2025-03-09T02:15:02.5"'): (
        1,
        2,
        SENT_AT.replace(microsecond=500000),
        "a",
        None,
        None,
    ),
    payload(event_name='""', device="null", page=r'" é\n\"\\\/ "'): (
        1,
        2,
        SENT_AT,
        "",
        None,
        ' é\n"\\/ ',
    ),
    payload(page=r'"📱}]"'): (1, 2, SENT_AT, "a", None, "\U0001f4f1}]"),
    payload(client='{"event_id":"x","tags":[1e999,{}]}', Page='"/ignored"'): (
        1,
        2,
        SENT_AT,
        "a",
        None,
        None,
    ),
}
INVALID_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        "{}",
        "[]",
        "not json",
        payload()[:-1],
        payload().replace('"', "'"),
    ),
    *(
        payload() + suffix
        for suffix in (
            "x",
            ",",
            "]",
            "}",
            payload(),
            "," + payload(),
            "," + payload() + "]",
        )
    ),
    f"[{payload()}]",
    payload()[:-1] + ",}",
    payload(page='"raw\ttab"'),
    payload(page='"never closed\n'),
    payload(page=r'"bad escape \q'),
    payload(extra="NaN"),
    payload(event_id=None, Event_Id="1"),
    *(payload(**{name: text}) for name in EVENTS.required for text in (None, "null")),
    *(
        payload(user_id=text)
        for text in ('"2"', '""', "2.0", "2e0", "02", "+2", "true", "[2]", str(2**63))
    ),
    *(
        payload(ts=f'"{text}"')
        for text in (
            "2025-02-29T00:00:00",
            "2025-05-28T24:00:00",
            "2025-05-28T23:59:60",
            "0000-01-01T00:00:00",
            "2025-05-28 09:15:02",
            "2025-05-28T09:15",
            "2025-05-28T09:15:02.",
            "2025-05-28T09:15:02.1234567",
            "2025-05-28T09:15:02Z",
            r"2025-05-28T09:15:02\n",
        )
    ),
]


def parse_payloads(make, payloads):
    lines_df = make.table(
        EVENT_LINES,
        [(line_id, make_timestamp(), text) for line_id, text in enumerate(payloads)],
    )
    return collect_rows(
        parse_event_lines(lines_df), "payload", "is_valid", *EVENTS.columns
    )


def test_valid_lines_parse_to_events(make):
    assert parse_payloads(make, VALID_PAYLOADS) == [
        (text, True, *event) for text, event in VALID_PAYLOADS.items()
    ]


def test_invalid_lines_parse_to_nulls(make):
    assert parse_payloads(make, INVALID_PAYLOADS) == [
        (text, False, *[None] * 6) for text in INVALID_PAYLOADS
    ]


def is_valid_in_python(text: str) -> bool:
    try:
        fields = json.loads(text)
        ids = fields["event_id"], fields["user_id"]
        datetime.fromisoformat(fields["ts"][:19])
    except (ValueError, KeyError, TypeError):
        return False
    return (
        all(type(value) is int and -(2**63) <= value < 2**63 for value in ids)
        and isinstance(fields.get("event_name"), str)
        and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?", fields["ts"])
        is not None
    )


def test_fuzzed_line_validation_matches_python_parser(make):
    rng = random.Random(5)

    def mutate(text: str) -> str:
        index = rng.randrange(len(text) + 1)
        return (
            text[:index]
            + rng.choice(["", *'{}[]",:\\ \n/-+.e019'])
            + text[index + rng.randrange(3) :]
        )

    valid_line = payload(
        user_id=str(2**62), client='{"tags":[1,null,"x"]}', page=r'"/a\u00e9\n"'
    )
    fuzzed_lines = [
        mutate(text) for _ in range(4000) for text in (valid_line, mutate(valid_line))
    ]
    assert [
        text
        for text, is_valid, *_ in parse_payloads(make, fuzzed_lines)
        if is_valid != is_valid_in_python(text)
    ] == []


def test_each_line_is_parsed_only_once(spark, small_dir):
    assert (
        get_executed_plan(
            parse_event_lines(Dataset(spark, small_dir).event_lines)
        ).count("from_json")
        == 1
    )


def test_each_line_is_ingested_or_quarantined_exactly_once(make, store):
    lines_df = make.table(
        EVENT_LINES,
        [
            (1, make_timestamp(), payload()),
            (2, make_timestamp(), payload()),
            (3, make_timestamp(), "{cut"),
        ]
        * 2,
    )
    for _ in range(2):
        ingest_event_lines(store, lines_df)
    assert collect_sorted(store.read(LOGGED_EVENTS), "line_id", "event_id") == [
        (1, 1),
        (2, 1),
    ]
    assert collect_sorted(store.read(QUARANTINED_LINES)) == [
        (3, make_timestamp(), "{cut")
    ]
