"""Word-level substring deduplication: remove sequences found in an earlier document, using fixed-block anchors.

Each document is split into non-overlapping *blocks* of half a window, so every window contains a complete block.
The blocks form an index that is probed with every word n-gram of the same length. A block that also occurs in
another document is an *anchor*. Each anchor occurrence is then extended word by word in both directions, and
overlapping extensions are merged into maximal duplicate spans.

Documents are hash-partitioned into *groups* of a few megabytes. Each group emits each distinct hash once, packed
into four bytes. This limits skew: even a very frequent phrase contributes at most one index entry per group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    RollingHash,
    sizes_to_offsets,
    ranges_to_mask,
    lookup_indices,
    run_starts,
    mix_hashes,
    concat_ranges,
    find_true_runs,
)
from footfall.llm.batches import flatten_bytes, numbers, rebatch_by_key
from footfall.llm.expressions import MAX_DOC_ID
from footfall.llm.staging import passes, text_bytes
from footfall.runtime import ScratchSpace, materialize

_GROUPS_PER_BUCKET = 2
_EXTENSION_BYTES = 1 << 22
_PACKS_SCHEMA = "bucket long, group long, blocks binary, probes binary, holders binary"
_HITS_SCHEMA = (
    "group long, position long, owner long, route long, lead long, context binary"
)
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary"


def remove_repeated_words(
    docs: DataFrame, window: int = 13, group_bytes: int = 3_000_000, crowd: int = 2_000
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Returns ``doc_id``, ``n_words``, ``n_removed``, the
    maximal removed ``spans`` as half-open word offsets, and the ``kept`` words joined by spaces. Windows are matched
    against the original input. Rows with the same id are not deduplicated against each other, null ids sort last,
    and null or empty text has no words.

    ``group_bytes`` is the target group size. ``crowd`` is the skew threshold: an anchor that occurs in more documents
    than this is extended one window at a time, across multiple tasks. Neither affects the result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = text_bytes(docs)
    num_groups = (
        1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // group_bytes
    )
    grouped = texts.withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "text"), num_groups)
    ).groupBy("group")
    search = _DuplicateSearch(window, math.ceil(num_groups / _GROUPS_PER_BUCKET), crowd)

    with passes(docs.sparkSession, "word-anchors") as scratch:
        packed_hashes = grouped.applyInArrow(
            lambda group: search.pack(group), _PACKS_SCHEMA
        )
        anchors = packed_hashes.groupBy("bucket").applyInArrow(
            lambda bucket: search.probe(bucket),
            "group long, anchor long, crowded boolean",
        )
        anchors = scratch.materialize(anchors, "anchors").groupBy("group")
        hits = grouped.cogroup(anchors).applyInArrow(
            lambda group, group_anchors: search.hits(group, group_anchors), _HITS_SCHEMA
        )
        repeats = materialize(
            _extend_hits(scratch.materialize(hits, "hits"), search, scratch),
            "repeated-words",
        )

    result = grouped.cogroup(repeats.groupBy("group")).applyInArrow(
        _remove_spans, _RESULT_SCHEMA
    )
    return result.withColumn("kept", F.col("kept").cast("string"))


def _extend_hits(
    hits: DataFrame, search: _DuplicateSearch, scratch: ScratchSpace
) -> DataFrame:
    """Extend hits to spans of at least one window found in earlier documents, as word offsets within each group."""
    digest = F.xxhash64("lead", "context").alias("digest")
    contexts = hits.groupBy("route", "lead", "context").agg(
        F.min("owner").alias("first"), F.max("owner").alias("last")
    )
    contexts = scratch.materialize(contexts, "contexts")
    partitioned = (
        contexts.repartition("route").sortWithinPartitions("route").select("*", digest)
    )
    extended = partitioned.mapInArrow(
        lambda rows: search.extend(rows),
        "route long, digest long, earliest array<long>",
    )
    extended = scratch.materialize(extended, "extended")

    left_lengths = F.array(
        *(
            F.when(F.col("earliest")[length] < F.col("owner"), length)
            for length in range(search.reach + 1)
        )
    )
    start = F.col("position") - F.array_max(left_lengths)
    stop = F.col("position") - F.array_min(left_lengths) + search.window
    matched = hits.select("group", "position", "owner", "route", digest).join(
        extended, ["route", "digest"]
    )
    return matched.select("group", start.alias("start"), stop.alias("stop")).where(
        "start IS NOT NULL"
    )


class _DocumentGroup:
    """A group's documents as one buffer of space-terminated words, sorted so that every pass sees the same order."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["group"][0].as_py()
        self.ids = rows["doc_id"]
        lines = [b" ".join([*text.split(), b""]) for text in rows["text"].to_pylist()]
        self.counts = np.array([line.count(b" ") for line in lines])
        self.bounds = sizes_to_offsets(self.counts)
        self.data = np.frombuffer(b"".join(lines), np.uint8)
        self.offsets = np.append(0, np.flatnonzero(self.data == ord(" ")) + 1)

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        data = self.data.tobytes()
        byte_ranges = zip(
            self.offsets[starts].tolist(), (self.offsets[stops] - 1).tolist()
        )
        return pa.array([data[start:stop] for start, stop in byte_ranges], pa.binary())

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        return mix_hashes(
            RollingHash(self.data).of(
                self.offsets[starts], self.offsets[starts + length]
            )
        )


@dataclass(frozen=True)
class _DuplicateSearch:
    """Executor-side search steps. Each hash stores its bucket in the upper half and 32 more hash bits in the lower."""

    window: int
    buckets: int
    crowd: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend on either side of its block."""
        return self.window - self.block

    def _probes(
        self, group: _DocumentGroup
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each block-length n-gram's document, offset and hash, skipping documents shorter than a window."""
        counts = np.where(group.counts >= self.window, group.counts - self.block + 1, 0)
        doc_idx = np.repeat(np.arange(len(counts)), counts)
        offset = concat_ranges(0, counts)
        hashes = group.hashes(group.bounds[doc_idx] + offset, self.block) % np.uint64(
            self.buckets << 32
        )
        return doc_idx, offset, hashes.view(np.int64)

    def pack(self, rows: pa.Table) -> pa.Table:
        """Pack a group's block and probe hashes by bucket. ``holders`` is 1 iff a probe occurs in a single document."""
        group = _DocumentGroup(rows)
        doc_idx, offset, hashes = self._probes(group)
        blocks = np.sort(hashes[offset % self.block == 0])
        blocks = blocks[run_starts(blocks)]
        order = np.argsort(hashes)
        hashes, doc_idx = hashes[order], doc_idx[order]
        hash_starts = run_starts(hashes)
        is_new_doc = np.diff(doc_idx, prepend=-1) != 0
        is_new_doc[hash_starts] = True
        probes = hashes[hash_starts]
        doc_counts = (
            np.add.reduceat(is_new_doc, hash_starts).clip(max=0xFFFF).astype(np.uint16)
        )
        buckets = probes[run_starts(probes >> 32)] >> 32

        def pack_by_bucket(keys: np.ndarray, values: np.ndarray) -> pa.Array:
            bounds = [*np.searchsorted(keys, buckets << 32).tolist(), len(keys)]
            return pa.array(
                [values[start:stop].tobytes() for start, stop in pairwise(bounds)],
                pa.binary(),
            )

        return pa.table(
            {
                "bucket": buckets,
                "group": np.full(len(buckets), group.number),
                "blocks": pack_by_bucket(blocks, blocks.astype(np.uint32)),
                "probes": pack_by_bucket(probes, probes.astype(np.uint32)),
                "holders": pack_by_bucket(probes, doc_counts),
            }
        )

    def probe(self, packed_hashes: pa.Table) -> pa.Table:
        """Look up a bucket's probes in its block index and return the anchor hashes for each group."""
        index = pc.unique(
            flatten_bytes(packed_hashes["blocks"])[0].view(np.uint32)
        ).to_numpy()
        probe_bytes, bounds = flatten_bytes(packed_hashes["probes"])
        probes = probe_bytes.view(np.uint32)
        doc_counts = flatten_bytes(packed_hashes["holders"])[0].view(np.uint16)
        block_idx = lookup_indices(probes, index)
        hit_idx = np.flatnonzero(block_idx >= 0)
        # A block always matches its own document, so an anchor requires at least two documents.
        doc_counts = np.bincount(block_idx[hit_idx], doc_counts[hit_idx])[
            block_idx[hit_idx]
        ]
        hit_idx = hit_idx[doc_counts > 1]
        doc_counts = doc_counts[doc_counts > 1]
        sources = packed_hashes.select(["group", "bucket"]).take(
            np.searchsorted(bounds, hit_idx * 4, side="right") - 1
        )
        anchors = sources["bucket"].to_numpy() << 32 | probes[hit_idx]
        return pa.table(
            {
                "group": sources["group"],
                "anchor": anchors,
                "crowded": doc_counts > self.crowd,
            }
        )

    def hits(self, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        """Return each anchor occurrence with its context. ``lead`` is the number of context words before the anchor.

        Contexts that may match share the partition key ``route``, which is normally the anchor hash. For skewed
        anchors, each window becomes a separate context keyed by its own hash.
        """
        group = _DocumentGroup(rows)
        anchor_hashes, anchor_is_skewed = numbers(anchors, "anchor", "crowded")
        doc_idx, offset, hashes = self._probes(group)
        anchor_idx = lookup_indices(hashes, anchor_hashes)
        doc_idx = doc_idx[anchor_idx >= 0]
        offset = offset[anchor_idx >= 0]
        anchor_idx = anchor_idx[anchor_idx >= 0]
        position = group.bounds[doc_idx] + offset
        is_skewed = anchor_is_skewed[anchor_idx]
        start = np.maximum(position - self.reach, group.bounds[doc_idx])
        stop = np.minimum(position + self.window, group.bounds[doc_idx + 1])

        window_starts = np.flatnonzero(
            ranges_to_mask(
                group.bounds[-1], start[is_skewed], stop[is_skewed] - self.window + 1
            )
        )
        partition_keys = np.append(
            anchor_hashes[anchor_idx[~is_skewed]],
            group.hashes(window_starts, self.window).view(np.int64),
        )
        position = np.append(position[~is_skewed], window_starts)
        start = np.append(start[~is_skewed], window_starts)
        stop = np.append(stop[~is_skewed], window_starts + self.window)
        return pa.table(
            {
                "group": np.full(len(partition_keys), group.number),
                "position": position,
                "owner": group.ids.fill_null(MAX_DOC_ID).take(
                    np.searchsorted(group.bounds, position, side="right") - 1
                ),
                "route": partition_keys,
                "lead": position - start,
                "context": group.phrases(start, stop),
            }
        )

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find the earliest matching document for each context and each window containing its block.

        Uses partition refinement to avoid pairwise comparisons: contexts with the same block start in one equivalence
        class, which is refined by each additional word.
        """
        for contexts in rebatch_by_key(batches, "route", _EXTENSION_BYTES):
            block_offsets, min_doc_ids, max_doc_ids = numbers(
                contexts, "lead", "first", "last"
            )
            words = pc.split_pattern(contexts["context"], b" ")
            counts = words.value_lengths().to_numpy()
            word_ids = np.full((self.window + self.reach, len(counts)), -1)
            indices = concat_ranges(self.reach - block_offsets, counts), np.repeat(
                np.arange(len(counts)), counts
            )
            word_ids[indices] = words.flatten().dictionary_encode().indices

            right_classes = list(accumulate(word_ids[self.reach :], _refine_classes))[
                self.block - 1 :
            ]
            left_classes = accumulate(
                word_ids[: self.reach][::-1], _refine_classes, initial=right_classes[0]
            )
            earliest = np.full((len(counts), self.reach + 1), MAX_DOC_ID)
            for left_length, (left, right) in enumerate(
                zip(left_classes, reversed(right_classes))
            ):
                valid_idx = np.flatnonzero(
                    (block_offsets >= left_length)
                    & (counts - block_offsets >= self.window - left_length)
                )
                classes = _refine_classes(left[valid_idx], right[valid_idx])
                class_min_ids = np.full(len(valid_idx), MAX_DOC_ID)
                np.minimum.at(class_min_ids, classes, min_doc_ids[valid_idx])
                earliest[valid_idx, left_length] = class_min_ids[classes]

            matched = np.flatnonzero(earliest.min(axis=1) < max_doc_ids)
            earliest_column = pa.ListArray.from_arrays(
                np.arange(len(matched) + 1) * (self.reach + 1),
                earliest[matched].ravel(),
            )
            yield contexts.select(["route", "digest"]).take(matched).append_column(
                "earliest", earliest_column
            )


def _refine_classes(classes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Assign a new class id to each distinct (class, word) pair."""
    return (
        pa.array(classes.astype(np.int64) << 32 | words + 1)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _remove_spans(rows: pa.Table, repeats: pa.Table) -> pa.Table:
    group = _DocumentGroup(rows)
    is_removed = ranges_to_mask(group.bounds[-1], *numbers(repeats, "start", "stop"))
    doc_idx, start, stop = find_true_runs(is_removed, group.bounds)
    spans = pa.StructArray.from_arrays([start, stop], ["start", "stop"])

    lengths = np.diff(group.offsets)
    kept_bytes = group.data[np.repeat(~is_removed, lengths)].tobytes()
    doc_offsets = sizes_to_offsets(lengths * ~is_removed)[group.bounds].tolist()
    return pa.table(
        {
            "doc_id": group.ids,
            "n_words": group.counts,
            "n_removed": np.diff(sizes_to_offsets(is_removed)[group.bounds]),
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(doc_idx, np.arange(len(group.bounds))), spans
            ),
            "kept": pa.array(
                [
                    kept_bytes[start:stop].removesuffix(b" ")
                    for start, stop in pairwise(doc_offsets)
                ],
                pa.binary(),
            ),
        }
    )
