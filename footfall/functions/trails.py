"""Per-partition Arrow functions for mining frequent journeys from trails (per-session event sequences)."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from datetime import timedelta
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# A sequence of integer-encoded event names.
Journey = tuple[int, ...]

_MAX_LOOKUP_CELLS = 4_000_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def cut_runs(
    batches: Iterator[pa.RecordBatch], gap: timedelta, most_steps: int
) -> Iterator[pa.RecordBatch]:
    """Sessionize sorted events into one row per session and batch. ``whole`` marks rows touching no batch boundary."""
    for events in (
        batch.slice(offset, most_steps)
        for batch in batches
        for offset in range(0, len(batch), most_steps)
    ):
        user_codes = events["user_id"].dictionary_encode("encode").indices.to_numpy()
        num_events = len(events)
        is_new_session = (np.diff(user_codes) != 0) | (
            np.diff(events["ts"].to_numpy()) > np.timedelta64(gap)
        )
        starts = np.flatnonzero(np.r_[True, is_new_session])
        stops = np.r_[starts[1:], num_events]
        purchase_indices = np.r_[
            np.flatnonzero(events["purchase"].to_numpy(zero_copy_only=False)),
            num_events,
        ]
        trail_stops = np.minimum(
            purchase_indices[np.searchsorted(purchase_indices, starts)], stops
        )
        event_names = events["event_name"].filter(
            np.arange(num_events) < np.repeat(trail_stops, stops - starts)
        )
        yield pa.record_batch(
            {
                "user_id": events["user_id"].take(starts),
                "session_start": events["ts"].take(starts),
                "session_end": events["ts"].take(stops - 1),
                "converted": trail_stops < stops,
                "whole": (starts > 0) & (stops < num_events),
                "trail": pa.ListArray.from_arrays(
                    np.r_[0, np.cumsum(trail_stops - starts)], event_names
                ),
            }
        )


def count_in_trails(
    batches: Iterator[pa.RecordBatch], journeys: Sequence[Journey]
) -> Iterator[pa.RecordBatch]:
    """Count the complete trails containing each of the sorted ``journeys``. Shared prefixes are matched only once."""
    num_codes = 1 + max(map(max, journeys))
    prefixes = [
        (prefix, [journey[-1] for journey in group])
        for prefix, group in groupby(journeys, lambda codes: codes[:-1])
    ]
    common_lengths = [
        0,
        *(
            len(commonprefix([previous, prefix]))
            for (previous, _), (prefix, _) in pairwise(prefixes)
        ),
    ]
    totals = np.zeros((2, len(journeys)), np.int64)
    for trails in _slice_batches(batches, max(1, _MAX_LOOKUP_CELLS // num_codes)):
        next_occurrence, starts = _build_next_occurrence_table(
            trails["trail"], num_codes
        )
        trail_converted = np.r_[
            False, trails["converted"].to_numpy(zero_copy_only=False)
        ]
        converted = np.repeat(
            trail_converted, np.diff(np.r_[0, starts, len(next_occurrence)])
        )
        position_stack, counts = [starts], []
        for (prefix, last_codes), common_length in zip(
            prefixes, common_lengths, strict=True
        ):
            del position_stack[common_length + 1 :]
            for code in prefix[common_length:]:
                positions = next_occurrence[position_stack[-1], code]
                position_stack.append(positions[positions > 0])
            matches = next_occurrence.take(position_stack[-1], axis=0).T[last_codes] > 0
            counts.append(
                (
                    matches.sum(axis=1),
                    (matches & converted[position_stack[-1]]).sum(axis=1),
                )
            )
        totals += np.concatenate(counts, axis=1)
    columns = {
        "codes": _to_list_array(np.array(journeys)),
        "sessions": totals[0],
        "converted_sessions": totals[1],
    }
    yield pa.record_batch(columns).filter(totals[0] > 0)


def advance_through_pieces(
    batches: Iterator[pa.RecordBatch], journeys: Sequence[Journey]
) -> Iterator[pa.RecordBatch]:
    """Build a transition table per trail piece and journey: n steps matched before it become ``advance[n]`` after."""
    codes = np.array(journeys)
    journey_length = codes.shape[1]
    for piece in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        next_occurrence, starts = _build_next_occurrence_table(
            piece["trail"], 1 + codes.max()
        )
        transitions = np.tile(np.arange(journey_length + 1), (len(codes), 1))
        positions = np.full(codes.shape, starts[0])
        for step in range(journey_length):
            positions[:, : step + 1] = next_occurrence[
                positions[:, : step + 1], codes[:, [step]]
            ]
            transitions[:, : step + 1] += positions[:, : step + 1] > 0
        rows = piece.select(["session", "piece", "converted"]).take(
            np.zeros(len(codes), int)
        )
        yield rows.append_column("codes", _to_list_array(codes)).append_column(
            "advance", _to_list_array(transitions)
        )


def _build_next_occurrence_table(
    trails: pa.ListArray, num_codes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a lookup from (position, code) to the code's next position in that trail, and each trail's start sentinel.

    Only codes below ``num_codes`` are indexed. Position 0 means "not found" and always maps to 0.
    """
    lengths = trails.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    codes = np.r_[num_codes, np.insert(trails.flatten().to_numpy(), offsets, num_codes)]
    starts = offsets + np.arange(len(trails)) + 1
    positions = np.flatnonzero(codes < num_codes)
    next_occurrence = np.full((len(codes), num_codes), len(codes), np.int32)
    next_occurrence[positions - 1, codes[positions]] = positions
    np.minimum.accumulate(next_occurrence[::-1], out=next_occurrence[::-1])
    next_occurrence[
        next_occurrence > np.r_[0, np.repeat(starts + lengths, lengths + 1)][:, None]
    ] = 0
    return next_occurrence, starts


def _slice_batches(
    batches: Iterator[pa.RecordBatch], target_positions: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that exceed ``target_positions`` lookup positions by at most one trail."""
    for batch in batches:
        slice_ids = (
            np.cumsum(batch["trail"].value_lengths().to_numpy() + 1) // target_positions
        )
        for start, stop in pairwise(
            [*np.unique(slice_ids, return_index=True)[1], len(batch)]
        ):
            yield batch.slice(start, stop - start)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.astype(np.int32).ravel()
    )
