"""Link 64-bit fingerprints within a Hamming distance using a binary trie self-join.

The join traverses node pairs top-down, counts the bits in which their paths differ, and prunes a pair as soon as that
count exceeds ``budget``. Spark traverses the upper levels until both nodes of a pair are small enough for one task to
finish. A dense cluster is therefore distributed across many tasks, however many fingerprints share a prefix.

Pruning is ineffective near the root. However, if the bits are split into ``budget + r`` blocks, two linked
fingerprints must match exactly in ``r`` of them. One trie is built for each combination of ``r`` blocks; those blocks
come first in its paths and allow no mismatches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import run_starts
from footfall.llm.batches import numbers, rebatch_by_key
from footfall.operators.frames import union_by_name
from footfall.runtime import ScratchSpace

_BITS = 64
_BITS_PER_PASS = 2
_MAX_EXACT_BLOCKS = 3
_LEAVES_PER_START = 256
_BYTES_PER_BATCH = 1 << 21
_PAIRS_PER_BATCH = 1 << 16


def link_fingerprints(
    fingerprints: DataFrame,
    budget: int,
    capacity: int,
    scratch: ScratchSpace,
    exact_blocks: int | None = None,
) -> DataFrame:
    """Return edges (``child`` > ``parent``) spanning each connected component of distinct, linked fingerprints.

    Each task handles nodes of up to ``capacity`` leaves and returns a spanning forest rather than every link it
    finds. ``exact_blocks`` is ``r``, and defaults to the smallest value that leaves few fingerprints under each
    starting node. Neither parameter affects the connected components.
    """
    if not 0 <= budget < _BITS // 2 or capacity < 1:
        raise ValueError(
            "The distance must be from 0 to 31, and the capacity positive."
        )
    paths, depth = _trie_paths(
        budget, exact_blocks or _choose_exact_block_count(budget, fingerprints.count())
    )
    leaves = fingerprints.select(
        "fingerprint", F.posexplode(paths).alias("trie", "path")
    )
    pairs = (
        _count_leaves_per_node(leaves, depth)
        .selectExpr("trie", "node AS left", "node AS right", "size")
        .where("size > 1")
    )
    edges = []
    while True:
        pairs = scratch.materialize(pairs, "node-pairs")
        edges.append(
            _join_subtries_in_tasks(
                pairs.where(F.col("size") <= capacity), leaves, depth, budget
            )
        )
        oversized_pairs = pairs.where(F.col("size") > capacity)
        if oversized_pairs.isEmpty():
            return union_by_name(edges)
        remaining_leaves = (
            _with_node_prefix(leaves, depth)
            .join(_explode_pair_nodes(oversized_pairs), ["trie", "node"], "left_semi")
            .drop("node")
        )
        leaves = scratch.materialize(remaining_leaves, "leaves")
        step = min(_BITS_PER_PASS, _BITS - depth)
        depth += step
        pairs = _expand_child_pairs(
            oversized_pairs, _count_leaves_per_node(leaves, depth), step, budget
        )


def _choose_exact_block_count(budget: int, count: int) -> int:
    candidates = (
        r
        for r in range(1, _MAX_EXACT_BLOCKS)
        if count >> _BITS // (budget + r) * r <= _LEAVES_PER_START
    )
    return next(candidates, _MAX_EXACT_BLOCKS)


def _trie_paths(budget: int, exact_blocks: int) -> tuple[Column, int]:
    """Return a fingerprint's path in each trie, and the prefix length that linked paths share in at least one."""
    width = min(_BITS // (budget + exact_blocks), _BITS // 2)
    blocks = range(budget + exact_blocks)

    def build_path(prefix_blocks: tuple[int, ...]) -> Column:
        parts = [
            F.col("fingerprint").bitwiseAND((1 << _BITS - width * len(blocks)) - 1)
        ]
        for position, block in enumerate(
            sorted(blocks, key=lambda block: block not in prefix_blocks)
        ):
            bits = F.shiftrightunsigned(
                "fingerprint", _BITS - width * (block + 1)
            ).bitwiseAND((1 << width) - 1)
            parts.append(F.shiftleft(bits, _BITS - width * (position + 1)))
        return reduce(lambda acc, part: acc.bitwiseOR(part), parts)

    return (
        F.array(*map(build_path, combinations(blocks, exact_blocks))),
        width * exact_blocks,
    )


def _with_node_prefix(leaves: DataFrame, depth: int) -> DataFrame:
    return leaves.withColumn("node", F.shiftrightunsigned("path", _BITS - depth))


def _count_leaves_per_node(leaves: DataFrame, depth: int) -> DataFrame:
    return (
        _with_node_prefix(leaves, depth)
        .groupBy("trie", "node")
        .agg(F.count("*").alias("size"))
    )


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    nodes = F.array_distinct(F.array("left", "right"))
    pair_key = F.xxhash64("trie", "left", "right").alias("pair")
    return pairs.select(
        "trie", "left", "right", pair_key, F.explode(nodes).alias("node")
    )


def _expand_child_pairs(
    pairs: DataFrame, children: DataFrame, step: int, budget: int
) -> DataFrame:
    """Return the pairs of existing nodes ``step`` levels deeper whose Hamming distance is still within ``budget``."""
    for side in ("left", "right"):
        first_child = F.shiftleft(side, step)
        pairs = pairs.withColumn(
            side, F.explode(F.sequence(first_child, first_child + ((1 << step) - 1)))
        )
    pairs = pairs.where(f"left <= right AND bit_count(left ^ right) <= {budget}").drop(
        "size"
    )
    for side in ("left", "right"):
        pairs = pairs.join(children.toDF("trie", side, f"{side}_size"), ["trie", side])
    return pairs.select(
        "trie", "left", "right", F.greatest("left_size", "right_size").alias("size")
    )


def _join_subtries_in_tasks(
    pairs: DataFrame, leaves: DataFrame, depth: int, budget: int
) -> DataFrame:
    pair_leaves = _with_node_prefix(leaves, depth).join(
        _explode_pair_nodes(pairs), ["trie", "node"]
    )
    partitioned = pair_leaves.repartition("pair").sortWithinPartitions(
        "pair", "trie", "left", "right", "node", "path"
    )
    return partitioned.mapInArrow(
        partial(_link_pairs, budget=budget), "child long, parent long"
    )


def _link_pairs(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "pair", _BYTES_PER_BATCH):
        trie, left, right, node = numbers(batch, "trie", "left", "right", "node")
        paths, fingerprints = numbers(batch, "path", "fingerprint")
        starts = reduce(np.union1d, map(run_starts, (trie, left, right, node)))
        left_nodes = np.flatnonzero((node == left)[starts])
        unique_fingerprints, leaf_ids = np.unique(fingerprints, return_inverse=True)
        roots = _Tries(paths.view(np.uint64), starts).join(
            left_nodes,
            left_nodes + (left != right)[starts[left_nodes]],
            leaf_ids,
            budget,
        )
        has_parent = roots != np.arange(len(roots))
        yield pa.record_batch(
            {
                "child": unique_fingerprints[has_parent],
                "parent": unique_fingerprints[roots[has_parent]],
            }
        )


class _Tries:
    """Path-compressed tries over consecutive runs of sorted paths. Node ``i`` is the root of run ``i``.

    A node covers the paths from ``_first`` to ``_last``, which differ only within its ``_open`` bit mask. Its two
    children are the nodes ``_child`` and ``_child + 1``.
    """

    def __init__(self, paths: np.ndarray, starts: np.ndarray):
        first = starts
        last = np.append(starts[1:], len(paths)) - 1
        unique_paths, rank = np.unique(paths, return_inverse=True)
        run_prefix = np.repeat(np.arange(len(starts)), last - first + 1) << 32
        sort_keys = run_prefix | rank
        levels = []
        node_count = 0
        while len(first):
            suffix_mask = paths[first] ^ paths[last]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> np.uint64(shift)
            is_internal = suffix_mask != 0
            node_count += len(first)
            levels.append(
                (
                    first,
                    last,
                    suffix_mask,
                    node_count + 2 * (np.cumsum(is_internal) - 1),
                )
            )
            first = first[is_internal]
            last = last[is_internal]
            split_path = paths[last] & ~(suffix_mask[is_internal] >> np.uint64(1))
            split = np.searchsorted(
                sort_keys, run_prefix[first] | np.searchsorted(unique_paths, split_path)
            )
            first = np.column_stack([first, split]).ravel()
            last = np.column_stack([split - 1, last]).ravel()
        self._first, self._last, self._open, self._child = map(
            np.concatenate, zip(*levels)
        )
        self._path = paths[self._first]

    def join(
        self,
        left_nodes: np.ndarray,
        right_nodes: np.ndarray,
        leaf_ids: np.ndarray,
        budget: int,
    ) -> np.ndarray:
        """Traverse the given node pairs and return, for each leaf id, the smallest id in its connected component."""
        roots = np.arange(leaf_ids.max() + 1)
        node_roots = self._common_root(roots[leaf_ids])
        stack = [(left_nodes, right_nodes)]
        while stack:
            left, right = stack.pop()
            if len(left) > _PAIRS_PER_BATCH:
                stack.append((left[_PAIRS_PER_BATCH:], right[_PAIRS_PER_BATCH:]))
                left = left[:_PAIRS_PER_BATCH]
                right = right[:_PAIRS_PER_BATCH]
            suffix_mask = self._open[left] | self._open[right]
            distances = np.bitwise_count(
                (self._path[left] ^ self._path[right]) & ~suffix_mask
            )
            # Prune pairs whose leaves are all in one component already, since they cannot add connections.
            active = (distances <= budget) & (
                (node_roots[left] < 0) | (node_roots[left] != node_roots[right])
            )
            matches = np.flatnonzero(active & (suffix_mask == 0))
            to_expand = np.flatnonzero(active & (suffix_mask != 0))
            if len(matches):
                roots = _union_components(
                    roots,
                    leaf_ids[self._first[left[matches]]],
                    leaf_ids[self._first[right[matches]]],
                )
                node_roots = self._common_root(roots[leaf_ids])
            if len(to_expand):
                stack.append(self._descend(left[to_expand], right[to_expand]))
        return roots

    def _descend(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split the shallower node of each pair. A node paired with itself yields three pairs of its children."""
        self_child = self._child[left[left == right]]
        left, right = left[left != right], right[left != right]
        shallower = np.where(self._open[left] >= self._open[right], left, right)
        child = self._child[shallower]
        deeper = left + right - shallower
        next_left = [self_child, self_child, self_child + 1, child, child + 1]
        next_right = [self_child, self_child + 1, self_child + 1, deeper, deeper]
        return np.concatenate(next_left), np.concatenate(next_right)

    def _common_root(self, roots: np.ndarray) -> np.ndarray:
        """Return the component root shared by all leaves of each node, or -1 if they differ."""
        run_ids = np.cumsum(np.diff(roots, prepend=roots[0]) != 0)
        return np.where(
            run_ids[self._first] == run_ids[self._last], roots[self._first], -1
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
