"""Synthetic e-commerce dataset covering the edge cases that the jobs must handle.

One hot user has a third of the events, and one event has hundreds of duplicates. Ids span the 64-bit range,
timestamps tie or miss a gap threshold by a microsecond, strings have look-alike variants, and stored rows
reference unknown users or have negative amounts.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count

from footfall import schema
from footfall.schema import Table
from tests.helpers import BUY, CART, MICROSECOND, VIEW

HOT_USER_ID = 0
USER_IDS = (HOT_USER_ID, -1, -(2**62), 2**62, *range(60, 90))
UNKNOWN_USER_IDS = (777, -777)

_SESSION_GAP = timedelta(minutes=30)
_EVENT_INTERVALS = (
    timedelta(0),
    MICROSECOND,
    timedelta(minutes=5),
    timedelta(minutes=11),
    _SESSION_GAP,
    _SESSION_GAP + MICROSECOND,
    4 * _SESSION_GAP,
)
_SIGNUP_TIMES = (
    datetime(1969, 12, 31, 23, 20),
    datetime(2025, 3, 9, 1, 45),  # Just before the spring DST transition in New York.
    datetime(2025, 4, 20, 23, 59, 59, 999999),
    datetime(2025, 5, 2),
    datetime(2025, 5, 3),
    datetime(2025, 5, 5, 12),
    datetime(2025, 5, 12, 12),
    datetime(2025, 5, 31, 0, 5),
)
_EVENT_NAMES = (
    VIEW,
    VIEW,
    VIEW,
    CART,
    CART,
    BUY,
    BUY,
    "Purchase",
    "add_to_cart ",
    "",
    "scroll",
)
_DEVICES = (None, "", "phone", "Phone", "～", "\U0001f4f1")
_PAGES = (
    None,
    None,
    "",
    "?only=query",
    "/",
    "/?a=1?b",
    '/it\'s "quoted",\t\n',
    *(f"/item/{n}?x" for n in range(14)),
)
_CHANNELS = (None, "", "ads", "ads ", "café", "café")
_VALID_AMOUNTS = (0.0, -0.0, -0.004, 1.005, 2.675, 0.1 + 0.2, 19.99, 99999999.994)
_INVALID_AMOUNTS = (
    -0.005,
    -3.0,
    99999999.995,
    -1e300,
    float("inf"),
    float("-inf"),
    float("nan"),
)


class _EdgeCaseGenerator:
    def __init__(self) -> None:
        self.random = random.Random(7)
        self.ids = (sign * number for number in count(1) for sign in (1, -1))
        self.arrivals = count(2**40, 3)

    def user(self, user_id: int | None) -> tuple:
        choice = self.random.choice
        return (
            user_id,
            choice(_SIGNUP_TIMES),
            choice((None, "", "XA", "xa")),
            choice(_CHANNELS),
        )

    def visit(self, user_id: int, num_events: int) -> list[tuple]:
        choice = self.random.choice
        ts = choice(_SIGNUP_TIMES) + timedelta(days=choice((-1, 0, 0, 1, 1, 7, 30)))
        events = []
        for _ in range(num_events):
            events.append(
                (
                    next(self.ids),
                    user_id,
                    ts,
                    choice(_EVENT_NAMES),
                    choice(_DEVICES),
                    choice(_PAGES),
                )
            )
            ts += choice(_EVENT_INTERVALS)
        return events

    def order(self, event: tuple, amount: float | Decimal | None) -> tuple:
        return (
            next(self.ids),
            event[1],
            event[2]
            + self.random.choice((*_EVENT_INTERVALS, timedelta(0), -MICROSECOND)),
            amount,
        )

    def deliver(self, batches: dict[int, list[tuple]]) -> list[tuple]:
        """Assign arrival sequence numbers independently of batch order, and duplicate some rows."""
        rows = [
            (batch_no, *row) for batch_no, batch in batches.items() for row in batch
        ]
        self.random.shuffle(rows)
        sequenced_rows = [(next(self.arrivals), *row) for row in rows]
        return sequenced_rows + sequenced_rows[::4]

    def lines(self, events: list[tuple]) -> list[tuple]:
        lines = []
        for line_id, event in enumerate(events):
            fields = dict(zip(schema.EVENTS.columns, event, strict=True)) | {
                "ts": event[2].isoformat()
            }
            valid_line = json.dumps(fields, ensure_ascii=line_id % 2 == 0)
            malformed_lines = (
                None,
                "",
                valid_line[:-1],
                valid_line + "x",
                f"[{valid_line}]",
                json.dumps(fields | {"user_id": 2**63}),
            )
            delay = self.random.choice(
                (
                    *_EVENT_INTERVALS,
                    timedelta(minutes=-5),
                    timedelta(minutes=-5) - MICROSECOND,
                )
            )
            lines.append(
                (
                    line_id,
                    event[2] + delay,
                    self.random.choice((*[valid_line] * 9, *malformed_lines)),
                )
            )
        return lines + lines[::3]


def generate_edge_case_rows() -> dict[Table, list[tuple]]:
    gen = _EdgeCaseGenerator()
    users = [gen.user(user_id) for user_id in USER_IDS]
    events = [
        event
        for user_id in USER_IDS[:-3] + UNKNOWN_USER_IDS
        for _ in range(5)
        for event in gen.visit(user_id, 6)
    ]
    events += [event for _ in range(20) for event in gen.visit(HOT_USER_ID, 25)]
    events += [
        (next(gen.ids), *events[0][1:4], "copy", gen.random.choice(_PAGES))
        for _ in range(200)
    ]
    events.append(
        (2**62, 61, datetime(2025, 5, 19, 12), VIEW, " ", "/long?" + "é" * 40_000)
    )
    stored_amounts = [
        Decimal(text) for text in ("0.00", "0.01", "-7.25", "19.90", "99999999.99")
    ]
    orders = [
        gen.order(event, gen.random.choice(stored_amounts)) for event in events[::5]
    ]
    orders += [(next(gen.ids), *order[1:]) for order in orders[::9]]

    late_events = gen.visit(HOT_USER_ID, 30) + gen.visit(100, 10)
    resent_events = gen.visit(101, 5)
    # Batches 1, 5 and 9 are valid. Batch 2 has missing values, 3 has invalid amounts, 4 references a user from batch 2,
    # and 7 a user from batch 9. Batch 5 is valid despite its unknown user because batch 1 already stored that event id.
    incoming_users = {
        1: [gen.user(100), gen.user(100), gen.user(60)],
        2: [
            gen.user(101),
            gen.user(None),
            (102, None, "XA", "ads"),
            (None, None, None, None),
        ],
        9: [gen.user(101), gen.user(103), gen.user(100)],
    }
    incoming_events = {
        1: [
            *late_events,
            (events[3][0], UNKNOWN_USER_IDS[0], *events[3][2:]),
            (late_events[0][0], *late_events[5][1:]),
        ],
        2: [
            *gen.visit(101, 4),
            (None, *late_events[1][1:]),
            (resent_events[0][0], None, None, None, "phone", "/"),
        ],
        4: resent_events,
        5: [(late_events[2][0], 999, *late_events[2][2:]), *gen.visit(100, 8)],
        7: gen.visit(103, 3),
        9: [*resent_events, *gen.visit(103, 6), *gen.visit(62, 20)],
    }
    incoming_orders = {
        1: [
            gen.order(event, amount)
            for event, amount in zip(late_events[::4], _VALID_AMOUNTS, strict=False)
        ],
        2: [gen.order(late_events[0], None), (None, 999, late_events[0][2], 5.0)],
        3: [
            *(gen.order(late_events[1], amount) for amount in _INVALID_AMOUNTS),
            (next(gen.ids), 999, late_events[0][2], 5.0),
        ],
        9: [(*orders[0][:3], 1.0), gen.order(resent_events[0], 12.345)],
    }
    for rows in (users, events, orders):
        gen.random.shuffle(rows)
    return {
        schema.USERS: users,
        schema.EVENTS: events,
        schema.ORDERS: orders,
        schema.INCOMING_USERS: gen.deliver(incoming_users),
        schema.INCOMING_EVENTS: gen.deliver(incoming_events),
        schema.INCOMING_ORDERS: gen.deliver(incoming_orders),
        schema.EVENT_LINES: gen.lines(events[:300]),
        schema.CHANNEL_PROFILES: [
            ("ads", 3, 1.0, 1.0, 0.5),
            ("", 1, 0.0, 1.0, 1.0),
            ("retired", 0, 0.5, 0.5, 0.5),
        ],
    }
