"""Exact substring deduplication: remove long repeated byte strings from a corpus using sharded suffix arrays.

No single machine holds a suffix array of the whole corpus, so identical strings must be co-located in one shard. A
window's *anchor* (its minimizer) is the minimum hash of its fixed-length substrings, so it depends only on content.
Consecutive windows with the same anchor form a *segment*. Segments are partitioned into shards by anchor, and each
shard's suffix array identifies its duplicate windows.

Three optimizations keep shards small. Segments whose anchor occurs only once cannot contain a duplicate and are
filtered out. Identical segments are deduplicated and weighted by their count. Segments with a skewed anchor, such as
those around a widely quoted passage, are split again using a longer anchor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from footfall.llm.arrays import (
    RollingHash,
    ranges_to_mask,
    lookup_indices,
    run_starts,
    concat_ranges,
    find_true_runs,
)
from footfall.llm.batches import flatten_bytes, numbers, slice_batches, rebatch_by_key
from footfall.llm.expressions import doc_id_nulls_last, text_tag
from footfall.llm.staging import passes, text_bytes
from footfall.llm.suffix_arrays import build_plcp_array, build_suffix_array
from footfall.runtime import ScratchSpace, materialize

_TEXT_KEY = ["id", "tag"]
_SEGMENT_KEY = ["anchor", "digest"]
_SEGMENTS_SCHEMA = "id long, tag long, weight long, start int, stop int, anchor long, digest long, recurs boolean"
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame, window: int = 400, shard_bytes: int = 1_000_000, crowd: int = 250
) -> DataFrame:
    """Remove every substring of ``window`` bytes that occurs more than once in the corpus.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as half-open byte offsets, and the
    ``kept`` bytes, which may be cut mid-character. All occurrences are removed, including the first, and overlapping
    occurrences within a document count. Matches never cross document boundaries. Duplicate rows count as occurrences,
    ids do not affect matching, and text that is null, empty or shorter than ``window`` has nothing removed.

    A shard holds about ``shard_bytes`` bytes and at most ``crowd`` segments per anchor. Neither affects the result.
    """
    if window < 1 or crowd < 1:
        raise ValueError("window and crowd must be positive")
    texts = text_bytes(docs).withColumns({"id": doc_id_nulls_last(), "tag": text_tag()})
    anchor_lengths = sorted({max(1, window // 4), window - window // 25, window})
    with passes(docs.sparkSession, "suffix-shards") as scratch:
        search = _DuplicateSearch(scratch, window, shard_bytes, crowd)
        repeats = search.repeats(
            texts.selectExpr(*_TEXT_KEY, "1L AS weight", "text"), anchor_lengths
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "stop")))
        spans = materialize(
            repeats.groupBy(*_TEXT_KEY).agg(sorted_spans.alias("spans")),
            "repeated-bytes",
        )
    # The spans table grows with the corpus, so use a sort-merge join regardless of input size.
    texts_with_spans = texts.join(spans.hint("merge"), _TEXT_KEY, "left")
    return texts_with_spans.selectExpr(
        "doc_id", "text", "coalesce(spans, array()) AS spans"
    ).mapInArrow(_remove_spans, _RESULT_SCHEMA)


class _DuplicateSearch:
    def __init__(
        self, scratch: ScratchSpace, window: int, shard_bytes: int, crowd: int
    ):
        self._keep = scratch.materialize
        self._window = window
        self._shard_bytes = shard_bytes
        self._crowd = crowd

    def repeats(self, texts: DataFrame, anchor_lengths: Sequence[int]) -> DataFrame:
        """Return the maximal ranges (``id``, ``tag``, ``start``, ``stop``) of duplicate windows in weighted texts."""
        anchor_length, *remaining_lengths = anchor_lengths
        candidates = self._candidates(texts, anchor_length)
        distinct = self._distinct_segments(candidates, texts)
        needs_split = F.col("crowded") & F.lit(bool(remaining_lengths))

        shards = (
            distinct.where(~needs_split)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        search = partial(
            _search_shards, window=self._window, shard_bytes=self._shard_bytes
        )
        matches = shards.mapInArrow(
            search, "anchor long, digest long, first long, last long"
        )
        skewed_segments = (
            distinct.where(needs_split)
            .select(*_SEGMENT_KEY, "weight", "text")
            .toDF(*texts.columns)
        )
        if not skewed_segments.isEmpty():
            matches = matches.union(self.repeats(skewed_segments, remaining_lengths))

        ranges = candidates.join(matches, _SEGMENT_KEY)
        ranges = ranges.selectExpr(
            *_TEXT_KEY, "start + first AS start", "start + last AS stop"
        )
        return self._keep(_merge_ranges(ranges), "repeats")

    def _candidates(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        """Return the locations of segments whose anchor occurs more than once, without their bytes."""
        split_texts = partial(
            _split_into_segments, window=self._window, anchor_length=anchor_length
        )
        segments = self._keep(
            texts.mapInArrow(split_texts, _SEGMENTS_SCHEMA), "segments"
        )
        occurrences = F.sum(F.col("weight") + F.col("recurs").cast("int")).alias(
            "occurrences"
        )
        repeated_anchors = (
            segments.groupBy("anchor")
            .agg(occurrences)
            .where("occurrences > 1")
            .select("anchor")
        )
        return self._keep(
            segments.join(
                self._keep(repeated_anchors, "anchors"), "anchor", "left_semi"
            ),
            "candidates",
        )

    def _distinct_segments(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        """Deduplicate segments, returning each with its bytes, total weight and a flag for skewed anchors."""
        first_location = F.min(F.struct(*_TEXT_KEY, "start", "stop")).alias("place")
        distinct = self._keep(
            candidates.groupBy(*_SEGMENT_KEY).agg(
                F.sum("weight").alias("weight"), first_location
            ),
            "places",
        )
        skewed_anchors = (
            distinct.groupBy("anchor")
            .agg((F.count("*") > self._crowd).alias("crowded"))
            .where("crowded")
        )
        flagged = distinct.join(
            self._keep(skewed_anchors, "crowds"), "anchor", "left"
        ).fillna(False, ["crowded"])
        segment_struct = F.struct(
            *_SEGMENT_KEY, "weight", "crowded", "place.start", "place.stop"
        )
        segments_by_text = flagged.groupBy("place.id", "place.tag").agg(
            F.collect_list(segment_struct).alias("wanted")
        )
        source_texts = texts.join(segments_by_text, _TEXT_KEY).select("text", "wanted")
        schema = "anchor long, digest long, weight long, crowded boolean, text binary"
        return self._keep(source_texts.mapInArrow(_copy_segments, schema), "distinct")


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges per text to limit fan-out when a segment is joined to its occurrences."""
    window_spec = Window.partitionBy(*_TEXT_KEY).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = ranges.withColumn(
        "run", F.count_if(F.col("start") > prev_max_stop).over(window_spec)
    )
    return (
        runs.groupBy(*_TEXT_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("run")
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, size=1 << 17):
        data, bounds = flatten_bytes(batch["text"])
        if len(data) < window:
            continue
        rolling_hash = RollingHash(data)
        ngram_hashes = rolling_hash.of(
            slice(None, -anchor_length), slice(anchor_length, None)
        )
        anchors = _sliding_minimum(ngram_hashes, window - anchor_length + 1)

        split_points = np.union1d(run_starts(anchors), bounds)
        row_idx = np.searchsorted(bounds, split_points[:-1], side="right") - 1
        window_counts = np.maximum(
            np.minimum(split_points[1:], bounds[row_idx + 1] - window + 1)
            - split_points[:-1],
            0,
        )
        # Periodic text has the same anchor throughout, so split long runs to bound the segment size.
        segment_counts = -(-window_counts // window)
        run_idx = np.repeat(np.arange(len(segment_counts)), segment_counts)
        row_idx, start = (
            row_idx[run_idx],
            split_points[run_idx] + concat_ranges(0, segment_counts) * window,
        )
        stop = (
            np.minimum(start + window, split_points[run_idx] + window_counts[run_idx])
            + window
            - 1
        )

        yield pa.record_batch(
            {
                **{name: batch[name].take(row_idx) for name in (*_TEXT_KEY, "weight")},
                "start": (start - bounds[row_idx]).astype(np.int32),
                "stop": (stop - bounds[row_idx]).astype(np.int32),
                "anchor": anchors[start].view(np.int64),
                "digest": _hash_segments(data, start, stop),
                "recurs": _has_repeated_anchor(
                    ngram_hashes, anchors[start], start, stop - anchor_length + 1
                ),
            }
        )


def _hash_segments(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    view = memoryview(data)
    digests = [
        xxh3_64_intdigest(view[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return np.array(digests, np.uint64).view(np.int64)


def _has_repeated_anchor(
    ngram_hashes: np.ndarray, anchors: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Check whether each segment contains its anchor more than once, as it must if two of its windows are equal."""
    unique_anchors = np.unique(anchors)
    candidate_positions = np.flatnonzero(ngram_hashes <= unique_anchors.max(initial=0))
    anchor_idx = lookup_indices(
        ngram_hashes[candidate_positions], unique_anchors
    ).astype(np.int64)
    occurrences = np.sort((anchor_idx << 32 | candidate_positions)[anchor_idx >= 0])
    anchor_keys = np.searchsorted(unique_anchors, anchors) << 32
    return (
        np.searchsorted(occurrences, anchor_keys | stops)
        - np.searchsorted(occurrences, anchor_keys | starts)
        > 1
    )


def _copy_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        metadata, texts = (
            pa.RecordBatch.from_struct_array(batch["wanted"].flatten()),
            batch["text"].to_pylist(),
        )
        rows = np.repeat(np.arange(len(texts)), batch["wanted"].value_lengths())
        locations = zip(
            rows.tolist(), metadata["start"].to_pylist(), metadata["stop"].to_pylist()
        )
        segments = pa.array(
            [texts[row][start:stop] for row, start, stop in locations], pa.binary()
        )
        yield metadata.drop_columns(["start", "stop"]).append_column("text", segments)


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows: those where the adjacent suffixes starting with the window have total weight above one."""
    for shard in rebatch_by_key(
        slice_batches(batches, size=shard_bytes // 16 + 1), "anchor", shard_bytes
    ):
        data, bounds = flatten_bytes(shard["text"])
        anchors, digests, weights = numbers(shard, *_SEGMENT_KEY, "weight")
        suffix_array = build_suffix_array(data)
        plcp = build_plcp_array(data, suffix_array)

        is_window_start = ranges_to_mask(
            len(data), bounds[:-1], bounds[1:] - window + 1
        )
        ranks = np.flatnonzero(is_window_start[suffix_array])
        starts = suffix_array[ranks]
        substring_ids = np.cumsum((plcp < window)[suffix_array])[ranks]
        occurrences = np.bincount(
            substring_ids, np.repeat(weights > 1, np.diff(bounds))[starts] + 1
        )
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[starts] = occurrences[substring_ids] > 1

        row_idx, span_start, run_stop = find_true_runs(is_duplicate, bounds)
        span_stop = run_stop + window - 1
        yield pa.record_batch(
            {
                "anchor": anchors[row_idx],
                "digest": digests[row_idx],
                "first": span_start,
                "last": span_stop,
            }
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, size=1 << 22):
        texts = batch["text"].to_pylist()
        deduplicated = [
            _remove_byte_ranges(text, spans)
            for text, spans in zip(texts, batch["spans"].to_pylist())
        ]
        lengths = np.array(list(map(len, texts)))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": lengths,
                "n_removed": lengths - list(map(len, deduplicated)),
                "spans": batch["spans"],
                "kept": pa.array(deduplicated, pa.binary()),
            }
        )


def _remove_byte_ranges(text: bytes, spans: list[dict[str, int]]) -> bytes:
    bounds = [
        0,
        *(offset for span in spans for offset in (span["start"], span["stop"])),
        len(text),
    ]
    return b"".join(text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))
