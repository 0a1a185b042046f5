"""Suffix array (SA-IS) and permuted longest-common-prefix (PLCP) array construction for a single shard.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009), and Kärkkäinen,
Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). A suffix is *S-type* if it is smaller than the
suffix starting one symbol later, and *L-type* if it is larger. An *LMS* suffix is the leftmost in an S-type run.
"""

from __future__ import annotations

import numpy as np

from footfall.llm.arrays import sizes_to_offsets, run_starts, concat_ranges

_EMPTY = -1
_MIN_VECTORIZED_RUN = 96


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort suffixes with SA-IS. ``text`` must end with a unique zero sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)

    initial_order = buckets.induce(lms_positions[_stable_argsort(text[lms_positions])])
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        initial_order[is_lms[initial_order]]
    ]
    ranks = _rank_lms_substrings(text, lms_positions, lms_order)
    all_unique = ranks[lms_order[-1]] == len(ranks) - 1
    return buckets.induce(
        lms_positions[lms_order if all_unique else _sort_suffixes(ranks)]
    )


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. Within a run of equal symbols, every suffix has the type of the last one."""
    runs = run_starts(text)
    run_is_s_type = np.append(text[runs[:-1]] < text[runs[1:]], True)
    return np.repeat(run_is_s_type, np.diff(runs, append=len(text)))


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    """Like a stable ``argsort``, but several times faster."""
    return (
        np.sort(symbols.astype(np.int64) << 32 | np.arange(len(symbols))) & 0xFFFFFFFF
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the substrings spanning consecutive LMS positions, given their sorted ``order``."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    differs = np.append(False, lengths[1:] != lengths[:-1])
    same_length_idx = np.flatnonzero(~differs)[1:]
    if len(same_length_idx):
        sizes = lengths[same_length_idx]
        mismatches = (
            text[concat_ranges(starts[same_length_idx], sizes)]
            != text[concat_ranges(starts[same_length_idx - 1], sizes)]
        )
        differs[same_length_idx] = np.logical_or.reduceat(
            mismatches, sizes_to_offsets(sizes)[:-1]
        )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(differs)
    return ranks


class _Buckets:
    """Suffix array slots bucketed by first symbol. Within each bucket, L-type suffixes precede S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self._text = text
        sizes = np.bincount(text * 2 + is_s_type, minlength=2 * (int(text.max()) + 1))
        self._holds_smaller = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        self._bounds = sizes_to_offsets(sizes)[::2]
        no_bucket = np.int32(-1)
        self._larger_before = np.append(
            no_bucket, np.where(is_s_type, no_bucket, text)[:-1]
        )
        self._smaller_before = np.append(
            no_bucket, np.where(is_s_type, text, no_bucket)[:-1]
        )

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the order of the LMS suffixes."""
        starts = self._bounds[:-1]
        stops = self._bounds[1:]
        # Suffix 0 induces nothing, so it is a placeholder for slots the scan should skip.
        suffix_array = np.where(self._holds_smaller, np.int32(0), np.int32(_EMPTY))
        counts = np.bincount(self._text[lms_positions], minlength=len(stops))
        suffix_array[concat_ranges(stops - counts, counts)] = lms_positions
        _induce_suffixes(suffix_array, self._larger_before, starts.copy())

        reversed_array = np.where(self._holds_smaller, np.int32(_EMPTY), suffix_array)[
            ::-1
        ].copy()
        reversed_array[-1] = len(suffix_array) - 1
        _induce_suffixes(
            reversed_array, self._smaller_before, len(suffix_array) - stops
        )
        return reversed_array[::-1].copy()


def _induce_suffixes(
    suffix_array: np.ndarray, predecessor_buckets: np.ndarray, heads: np.ndarray
) -> None:
    """Scan ``suffix_array`` and insert each suffix's predecessor at the head of its bucket, if it has one.

    Suffixes up to the next empty slot are independent of each other, so they are processed as one batch.
    """
    slots = memoryview(suffix_array)
    target_buckets = memoryview(predecessor_buckets)
    next_free = memoryview(heads)
    cursor = batch_size = 0
    while cursor < len(suffix_array):
        lookahead = suffix_array[
            cursor : cursor + 2 * batch_size + 8 * _MIN_VECTORIZED_RUN
        ]
        min_idx = int(lookahead.argmin())
        batch_size = min_idx if lookahead[min_idx] == _EMPTY else len(lookahead)
        if batch_size < _MIN_VECTORIZED_RUN:
            batch_size = _MIN_VECTORIZED_RUN
            for suffix in slots[cursor : cursor + batch_size]:
                if (bucket := target_buckets[suffix]) >= 0:
                    slots[next_free[bucket]] = suffix - 1
                    next_free[bucket] += 1
        else:
            _place(
                suffix_array,
                lookahead[:batch_size],
                predecessor_buckets.take(lookahead[:batch_size]),
                heads,
            )
        cursor += batch_size


def _place(
    suffix_array: np.ndarray, batch: np.ndarray, buckets: np.ndarray, heads: np.ndarray
) -> None:
    inducing_idx = (buckets >= 0).nonzero()[0]
    keys = buckets.take(inducing_idx).astype(np.int64) << 32 | inducing_idx
    keys.sort()
    starts = run_starts(keys >> 32)
    bucket_ids = keys.take(starts) >> 32
    counts = np.concatenate((starts[1:], [len(keys)])) - starts
    suffix_array[
        (heads.take(bucket_ids) - starts).repeat(counts) + np.arange(len(keys))
    ] = (batch.take(keys & 0xFFFFFFFF) - 1)
    heads[bucket_ids] += counts


def build_plcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and the one before it in ``suffix_array``, indexed by position in ``data``.

    If both suffixes are preceded by the same byte, the LCP is one less than at the previous position. Only the
    remaining (irreducible) positions are compared, eight bytes at a time.
    """
    size = len(data)
    previous = np.full(size, size, np.int32)
    previous[suffix_array[1:]] = suffix_array[:-1]
    preceding_byte = np.concatenate([[-1], data[:-1], [-2]], dtype=np.int16)
    pending = np.flatnonzero(preceding_byte[:size] != preceding_byte[previous])
    uint64_view = np.ndarray(
        size + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    match_ends = np.zeros(size, np.int64)
    pos, prev_pos = pending, previous[pending]
    while len(pending):
        difference = uint64_view[pos] ^ uint64_view[prev_pos]
        equal_bytes = np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(pos, prev_pos))
        match_ends[pending] = pos + step
        still_matching = np.flatnonzero(step == 8)
        pending = pending[still_matching]
        pos = pos[still_matching] + 8
        prev_pos = prev_pos[still_matching] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)
