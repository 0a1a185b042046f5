"""Finding passages of benchmark items in documents, even where they were edited.

Two strings of length m within k edits share at least m + 1 - q(k + 1) substrings of length q, and these lie on at
most k + 1 neighbouring diagonals of their alignment. So shared q-grams are counted in overlapping bands of
diagonals, and only bands that reach the bound are aligned. No match within the budget is missed. See Rasmussen, Stoye
and Myers, "Efficient q-Gram Filters for Finding All ε-Matches over a Given Length" (2006).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import RollingHash, sizes_to_offsets, run_starts, concat_ranges
from footfall.llm.batches import slice_batches, decode_utf8
from footfall.llm.expressions import unpack_struct, text_or_empty
from footfall.llm.staging import prepare_text_for_arrow
from footfall.operators.frames import union_by_name
from footfall.runtime import ScratchSpace, materialize

_MATCHES_SCHEMA = "array<struct<item_id: long, start: long, stop: long, edits: long>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("item_id", "start", "stop", "edits")])
)
_SPACE = ord(" ")
_CELLS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class OverlapConfig:
    """What counts as a leak. Case is ignored, and any run of characters but letters and digits counts as one space.

    An item is cut into passages of ``passage_chars`` that start every ``stride`` characters, and a shorter item is
    one passage. A document holds a passage if some part of it is within ``error_rate`` edits per character. Items
    under ``min_chars`` would match by chance and are not searched for. ``q`` bears on the speed alone.
    """

    passage_chars: int = 80
    stride: int = 10
    error_rate: float = 0.1
    min_chars: int = 20
    q: int = 8


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    block_chars: int = 2_000_000,
) -> DataFrame:
    """``docs`` with ``contaminated`` and ``leaks``, in place of any columns of those names.

    ``leaks`` has one entry for each benchmark item (``item_id``, ``text``) of which the document holds a passage: the
    item's id, the half-open character offsets of its best match, and that match's edits. Of equal matches the first
    counts. Null and empty texts match nothing on either side, repeated items count once, a null ``item_id`` is
    reported as null, and each row of ``docs`` is judged on its own.

    The benchmark goes to the tasks in blocks of at most ``block_chars``, or of one longer item, and each block takes
    one pass over the texts. All passes but the last write down only their matches, which the last joins back by a
    digest of the text. So the documents are never copied, and with a single block they are not shuffled either.
    """
    found, text = docs.select(F.struct("*").alias("given")), prepare_text_for_arrow(
        docs.sparkSession, "given.text"
    )
    nothing = F.array().cast(_MATCHES_SCHEMA)
    digest = F.sha2(text, 256)
    searches = (
        _find_benchmark_matches(items, overlap, text)
        for items in _iter_benchmark_blocks(benchmark, block_chars)
    )
    leaks = next(searches, nothing)
    with ScratchSpace(docs.sparkSession, "leaks") as scratch:
        matches = (
            found.select(digest.alias("digest"), F.explode(search).alias("leak"))
            for search in searches
        )
        if earlier := [
            scratch.materialize(rows.distinct(), "matches") for rows in matches
        ]:
            per_text = (
                union_by_name(earlier)
                .groupBy("digest")
                .agg(F.collect_list("leak").alias("earlier"))
            )
            found = found.withColumn("digest", digest).join(
                materialize(per_text, "leaks"), "digest", "left"
            )
            leaks = F.concat(leaks, F.coalesce("earlier", nothing))
    found = found.withColumn("leaks", leaks)
    others = unpack_struct(
        "given",
        [
            name
            for name in docs.columns
            if name.lower() not in ("contaminated", "leaks")
        ],
    )
    return found.select(
        *others,
        (F.size("leaks") > 0).alias("contaminated"),
        F.sort_array("leaks").alias("leaks"),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[tuple[int | None, bytes]]]:
    """The distinct items, in blocks whose size is checked before any is fetched."""
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    count = 1
    while True:
        block = F.pmod(F.xxhash64("item_id", "text"), count)
        sizes = items.groupBy(block).agg(
            F.sum(F.length("text") + 1).alias("chars"), F.count("*").alias("items")
        )
        largest = sizes.where("items > 1").agg(F.max("chars")).first()[0] or 0
        if largest <= block_chars:
            break
        count = math.ceil(1.1 * count * largest / block_chars)
    for number in range(count):
        rows = (
            items.where(block == number)
            .select("item_id", F.col("text").cast("binary"))
            .collect()
        )
        if rows:
            yield [(item_id, bytes(text)) for item_id, text in rows]


def _find_benchmark_matches(
    items: Sequence[tuple[int | None, bytes]], overlap: OverlapConfig, text: Column
) -> Column:
    @F.arrow_udf(_MATCHES_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = BenchmarkIndex(
            [(item_id, text.decode(errors="replace")) for item_id, text in items],
            overlap,
        )
        for texts in batches:
            parts = slice_batches([pa.record_batch({"text": texts})], size=1 << 17)
            yield pa.array(
                [
                    leaks
                    for part in parts
                    for leaks in index.search(decode_utf8(part["text"]))
                ],
                _MATCHES_ARROW_TYPE,
            )

    return search(text)


class _NormalizedTexts:
    """Texts in lower case and with single spaces between words, end to end as code points."""

    def __init__(self, texts: Sequence[str], folding: np.ndarray):
        codes = folding.take(
            np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
        )
        spaces = codes == _SPACE
        self._origins = np.flatnonzero(~(spaces[1:] & spaces[:-1]))
        self._origin_bounds = sizes_to_offsets(
            np.array([len(text) + 1 for text in texts])
        )
        self.codes = codes[1:].take(self._origins)
        bounds = np.searchsorted(self._origins, self._origin_bounds)
        self.starts = bounds[:-1]
        self.lengths = np.maximum(np.diff(bounds) - 1, 0)
        self._hashes = RollingHash(self.codes)

    def grams(self, q: int) -> np.ndarray:
        return self._hashes.of(slice(None, -q), slice(q, None))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1

    def windows(self, text: np.ndarray, offset: np.ndarray, width: int) -> np.ndarray:
        """A column of ``width`` code points for each offset, with zeros outside its text."""
        offsets = offset + np.arange(width)[:, None]
        inside = (offsets >= 0) & (offsets < self.lengths[text])
        return self.codes.take(self.starts[text] + offsets, mode="clip") * inside

    def original_offsets(self, text: np.ndarray, offset: np.ndarray) -> np.ndarray:
        return (
            self._origins[self.starts[text] + offset.clip(0, self.lengths[text] - 1)]
            - self._origin_bounds[text]
        )


def _folding() -> np.ndarray:
    """For every code point, its lower case if it is a letter or a digit, and otherwise a space."""
    characters = np.arange(0x110000, dtype=np.uint32).view("U1")
    folded = np.where(np.strings.isalnum(characters), characters, " ")
    capitals = np.strings.istitle(folded)
    folded[capitals] = np.strings.lower(folded[capitals])
    return folded.view(np.uint32)


class _QGramIndex:
    """Where each q-gram of some items lies, in a directory addressed by the top bits of its hash."""

    def __init__(self, items: _NormalizedTexts, members: np.ndarray, q: int):
        self.q = q
        counts = items.lengths[members] - q + 1
        item = np.repeat(members, counts)
        offset = concat_ranges(0, counts)
        hashes = items.grams(q)[items.starts[item] + offset]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.item = item[order]
        self.offset = offset[order]
        bits = min(len(hashes).bit_length() + 4, 23)
        self._shift = np.uint64(64 - bits)
        self._bounds = sizes_to_offsets(
            np.bincount(self._slots(self.hashes), minlength=1 << bits)
        ).astype(np.int32)
        self._taken = np.diff(self._bounds) > 0

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)

    def hits(self, grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in ``grams`` and the entries that they equal, in order of position and a bounded number at once."""
        slots = self._slots(grams)
        positions = np.flatnonzero(self._taken.take(slots))
        first = self._bounds[slots[positions]]
        counts = self._bounds[slots[positions] + 1] - first
        cuts = run_starts(np.cumsum(counts) // _CELLS_AT_ONCE)
        for part in map(slice, cuts, [*cuts[1:], None]):
            position = np.repeat(positions[part], counts[part])
            entry = concat_ranges(first[part], counts[part])
            equal = self.hashes[entry] == grams[position]
            yield position[equal], entry[equal]


class BenchmarkIndex:
    """One block of benchmark items, ready to be searched for inside a task."""

    def __init__(self, items: Sequence[tuple[int | None, str]], overlap: OverlapConfig):
        self._ids = [item_id for item_id, _ in items]
        self._folding = _folding()
        self._stride = overlap.stride
        self._items = _NormalizedTexts([text for _, text in items], self._folding)
        self._sizes = np.minimum(self._items.lengths, overlap.passage_chars)
        self._budgets = np.floor(self._sizes * overlap.error_rate + 1e-9).astype(
            np.int64
        )
        # A short passage takes shorter q-grams, so that its bound stays above zero.
        q = np.minimum(overlap.q, self._sizes // (self._budgets + 1))
        self._bounds = self._sizes + 1 - q * (self._budgets + 1)
        searched = self._items.lengths >= max(overlap.min_chars, 1)
        self._tables = [
            _QGramIndex(self._items, np.flatnonzero(searched & (q == length)), length)
            for length in np.unique(q[searched]).tolist()
        ]
        # Bands are two lanes wide and start at every lane, so any k + 1 neighbouring diagonals share one.
        self._lane = max(int(self._budgets.max()), 1)
        self._margin = int(self._items.lengths.max()) + 2 * self._lane

    def search(
        self, texts: Sequence[str]
    ) -> list[list[tuple[int | None, int, int, int]]]:
        """For each text, the id, start, stop and edits of the best match of each item that it holds."""
        docs = _NormalizedTexts(texts, self._folding)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for table in self._tables:
            for bands in self._dense_bands(docs, table):
                for doc, item, *match in self._verify(docs, *bands):
                    best[doc, item] = min(
                        best.get((doc, item), tuple(match)), tuple(match)
                    )
        leaks = [[] for _ in texts]
        for (doc, item), (edits, start, stop) in best.items():
            leaks[doc].append((self._ids[item], start, stop, edits))
        return leaks

    def _dense_bands(
        self, docs: _NormalizedTexts, table: _QGramIndex
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The document, item and first diagonal of each band that holds as many shared q-grams as the lemma asks."""
        items = len(self._ids)
        origins = docs.starts + (np.arange(len(docs.starts)) + 1) * self._margin
        cells, counts = np.zeros(0, np.int64), np.zeros(0)
        for position, entry in table.hits(docs.grams(table.q)):
            if not len(position):
                continue
            place = position + (docs.owners(position) + 1) * self._margin
            still_open = cells // items >= (place[0] - self._margin) // self._lane
            new = (place - table.offset[entry]) // self._lane * items + table.item[
                entry
            ]
            cells, cell = np.unique(
                np.append(cells[still_open], new), return_inverse=True
            )
            counts = np.bincount(cell, np.append(counts[still_open], np.ones(len(new))))

            above = np.searchsorted(cells, cells + items).clip(max=len(cells) - 1)
            with_above = counts + counts[above] * (cells[above] == cells + items)
            bounds = self._bounds[cells % items]
            bands = np.union1d(
                cells[with_above >= bounds], cells[counts >= bounds] - items
            )
            diagonal = bands // items * self._lane
            doc = np.searchsorted(origins - self._margin, diagonal, side="right") - 1
            yield doc, bands % items, diagonal - origins[doc]

    def _verify(
        self,
        docs: _NormalizedTexts,
        doc: np.ndarray,
        item: np.ndarray,
        diagonal: np.ndarray,
    ) -> Iterator[tuple]:
        """Align each passage of the item within the band. Yields document, item, edits, start and stop."""
        slack = self._items.lengths[item] - self._sizes[item]
        passages = -(-slack // self._stride) + 1
        width = 2 * self._lane
        longest = int(self._sizes.max())

        def align(
            band: np.ndarray, offset: np.ndarray, rows: int
        ) -> tuple[np.ndarray, ...]:
            return banded_alignment(
                self._items.windows(item[band], offset, rows),
                np.minimum(self._sizes[item[band]], rows),
                self._budgets[item[band]],
                docs.windows(doc[band], diagonal[band] + offset, rows + width - 1),
            )

        cuts = run_starts(np.cumsum(passages) * longest // _CELLS_AT_ONCE)
        for part in map(slice, cuts, [*cuts[1:], None]):
            band = np.repeat(np.arange(len(doc))[part], passages[part])
            offset = np.minimum(
                concat_ranges(0, passages[part]) * self._stride, slack[band]
            )
            # Most passages spend their whole budget in their first rows, so the rest is laid out only for the others.
            hopeful, *_ = align(band, offset, min(5 * self._lane // 2, longest))
            if not len(hopeful):
                continue
            band, offset = band[hopeful], offset[hopeful]
            matched, edits, start, stop = align(band, offset, longest)
            band, first = band[matched], (diagonal[band] + offset)[matched]
            start = docs.original_offsets(doc[band], first + start)
            stop = docs.original_offsets(doc[band], first + stop - 1) + 1
            yield from np.column_stack(
                [doc[band], item[band], edits, start, stop]
            ).tolist()


def banded_alignment(
    patterns: np.ndarray, sizes: np.ndarray, budgets: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The columns of ``patterns`` that match part of their window within budget, their edits, and that part's bounds.

    The band has as many diagonals as there are ways to lay a pattern on a window. A cell holds its edits times that
    number plus the diagonal on which its path began.
    """
    width = len(windows) - len(patterns) + 1
    alive = np.arange(len(sizes))
    cells = np.repeat(np.arange(width, dtype=np.int32)[:, None], len(sizes), axis=1)
    for row in range(len(patterns)):
        step = cells + np.int32(width) * (
            windows[row : row + width].take(alive, axis=1) != patterns[row, alive]
        )
        np.minimum(step[:-1], cells[1:] + width, out=step[:-1])
        for inserted in (1 << power for power in range((width - 1).bit_length())):
            np.minimum(
                step[inserted:],
                step[:-inserted] + inserted * width,
                out=step[inserted:],
            )
        cells = np.where(row < sizes[alive], step, cells)
        hopeful = np.flatnonzero(cells.min(axis=0) // width <= budgets[alive])
        cells = cells.take(hopeful, axis=1)
        alive = alive[hopeful]
    edits, start = np.divmod(cells.min(axis=0), width)
    return alive, edits, start, cells.argmin(axis=0) + sizes[alive]
