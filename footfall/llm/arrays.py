"""NumPy building blocks for the work inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_BASE = 0x9E3779B97F4A7C15


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    changes = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:])
    return np.flatnonzero(changes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The offsets that bound pieces of these sizes when they are laid end to end."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges that begin at ``starts`` and have these ``sizes``, end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def ranges_to_mask(length: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which of ``length`` positions lie in at least one of the half-open ranges."""
    depth = np.zeros(length + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.add.at(depth, stops, np.int32(-1))
    return np.cumsum(depth[:-1], dtype=np.int32) > 0


def find_true_runs(
    flags: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The maximal runs of true flags within each piece: the piece, and the run's start and stop in it."""
    continues = np.zeros(len(flags) + 1, bool)
    continues[1:-1] = flags[1:] & flags[:-1]
    continues[bounds] = False
    starts = np.flatnonzero(flags & ~continues[:-1])
    stops = np.flatnonzero(flags & ~continues[1:]) + 1
    piece = np.searchsorted(bounds, starts, side="right") - 1
    return piece, starts - bounds[piece], stops - bounds[piece]


def lookup_indices(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The index of each value in ``known``, or -1."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(known))
        .fill_null(-1)
        .to_numpy()
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Let every bit of a 64-bit hash depend on all the others."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_HASH_BASE)
    return mixed ^ (mixed >> np.uint64(29))


class RollingHash:
    """Polynomial hashes of any ranges of ``data``. Equal contents hash alike wherever they lie."""

    def __init__(self, data: np.ndarray):
        powers = np.cumprod(np.full(len(data) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(powers[:-1], data, out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)
        powers *= np.uint64(pow(_HASH_BASE, -len(powers), 2**64))
        self._inverse_powers = powers[::-1]

    def of(self, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
        return (self._sums[stops] - self._sums[starts]) * self._inverse_powers[starts]
