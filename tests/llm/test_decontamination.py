"""Tests for the q-gram filter and banded alignment against brute-force alignment of every passage and text."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import decontamination, queries
from footfall.llm.decontamination import (
    BenchmarkIndex,
    OverlapConfig,
    detect_contamination,
)
from tests.helpers import get_executed_plan
from tests.llm.corpus import assert_same_rows, frame, edge_case_documents, prose, stored


def min_edit_distance(passage, text):
    code_points = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, character in enumerate(passage, start=1):
        row = np.append(
            i, np.minimum(row[:-1] + (code_points != ord(character)), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def brute_force_match(item, text, overlap):
    item, text = (
        " ".join(re.findall(r"[^\W_]+", raw_text.lower())) for raw_text in (item, text)
    )
    size = min(len(item), overlap.passage_chars)
    starts = {*range(0, len(item) - size, overlap.stride), len(item) - size}
    edits = min(min_edit_distance(item[start : start + size], text) for start in starts)
    return (
        edits
        if len(item) >= overlap.min_chars and edits <= size * overlap.error_rate + 1e-9
        else None
    )


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "x"]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("cells", [500, 1 << 20])
@pytest.mark.parametrize(
    "overlap",
    [OverlapConfig(), OverlapConfig(30, 7, 0.2, 1, 5)],
    ids=["default", "loose"],
)
def test_index_search_matches_brute_force(monkeypatch, overlap, cells):
    monkeypatch.setattr(decontamination, "_CELLS_AT_ONCE", cells)
    rng = random.Random(cells)
    items = [
        prose(seed, num_words) for seed, num_words in enumerate([1, 4, 6, 12, 20, 35])
    ] + ["ab " * 30]
    texts = ["", "?"]
    for seed in range(100, 190):
        item = rng.choice(items)
        edited_item = apply_random_edits(
            rng, item[rng.choice([0, 0, 3, 50]) :], rng.randint(0, len(item) // 4)
        )
        texts.append(
            prose(seed, rng.choice([0, 9]))
            + edited_item
            + prose(-seed, rng.choice([0, 9]))
        )
    matches = BenchmarkIndex(list(enumerate(items)), overlap).search(texts)
    for text, leaks in zip(texts, matches, strict=True):
        expected = {
            item_id: brute_force_match(item, text, overlap)
            for item_id, item in enumerate(items)
        }
        assert {leak[0]: leak[3] for leak in leaks} == {
            k: v for k, v in expected.items() if v is not None
        }
    assert sum(map(bool, matches)) > 20


@pytest.mark.parametrize("block_chars", [300, 1_000_000])
def test_reports_offsets_and_handles_edge_cases_across_block_sizes(
    spark, make, block_chars
):
    first, second = prose(1, 12), prose(908, 40)
    items = [
        (1, first),
        (1, first),
        (None, second),
        (3, None),
        (4, ""),
        (5, "ba"),
        (6, prose(6, 30)),
    ]
    reformatted = first.upper().replace(" ", " ,\n")
    documents = [(1, f"😀 -- {reformatted}!"), *edge_case_documents()]
    benchmark = make.frame(items, item_id="bigint", text="string")
    result = detect_contamination(
        frame(spark, documents), benchmark, block_chars=block_chars
    )
    assert_same_rows(
        result.select("doc_id", "text", "contaminated"),
        [(i, t, i in (1, 908)) for i, t in documents],
    )
    leaks = result.select("doc_id", F.inline("leaks"))
    assert_same_rows(
        leaks,
        [
            (1, 1, 5, 5 + len(reformatted), 0),
            (908, None, 0, 80, 0),
            (908, None, 0, 80, 0),
        ],
    )


def test_merges_matches_across_blocks_without_materializing_documents(
    spark, make, tmp_path
):
    items = [(item_id, prose(item_id, 12)) for item_id in range(4)]
    contaminated_text = " and ".join(text for _, text in items)
    frame(
        spark, [(1, contaminated_text), (2, contaminated_text), (3, prose(9, 50))]
    ).write.parquet(f"{tmp_path}/documents")
    benchmark = make.frame(items, item_id="bigint", text="string")
    result = detect_contamination(
        spark.read.parquet(f"{tmp_path}/documents"), benchmark, block_chars=170
    )
    assert_same_rows(
        result.select("doc_id", F.explode("leaks.item_id")),
        [(i, n) for i in (1, 2) for n in range(4)],
    )
    assert result.count() == 3 and any(
        f"{tmp_path}/documents" in path for path in result.inputFiles()
    )


def test_handles_empty_inputs(spark, make):
    empty_df, null_text_df = (
        make.frame(rows, item_id="bigint", text="string") for rows in ([], [(1, None)])
    )
    for benchmark in (empty_df, null_text_df):
        assert_same_rows(
            detect_contamination(frame(spark, [(1, "a")]), benchmark).select(
                "contaminated"
            ),
            [(False,)],
        )
    assert detect_contamination(frame(spark, []), null_text_df).isEmpty()


def test_benchmark_leaks_query_finds_all_exact_matches_without_shuffle(
    spark, medium_dir
):
    items = [text for (text,) in stored(medium_dir, "benchmark", "text")]
    documents = stored(medium_dir, "documents", "doc_id", "text")
    leaks = queries.benchmark_leaks(spark, medium_dir)
    assert "Exchange" not in get_executed_plan(leaks)
    flagged = {row.doc_id for row in leaks.collect() if row.contaminated}
    assert (
        flagged
        >= {doc_id for doc_id, text in documents if any(item in text for item in items)}
        != set()
    )
    for doc_id, text in documents:
        if doc_id in flagged and not any(item in text for item in items):
            assert any(
                brute_force_match(item, text, OverlapConfig()) is not None
                for item in items
            )
