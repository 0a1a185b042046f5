"""Small synthetic corpora and helpers for the corpus tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Names that the operators use for their own columns.
CONFLICTING_COLUMN_NAMES = """id tag group bucket anchor weight start stop spans kept known given result leaks contaminated fingerprint
    root text_tag copy density score toxic draw rank selected n_words pii_spans token_ids document count""".split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu né pa qui ro su tü va we xi yo".split()


def prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_documents() -> list[Document]:
    """Return documents with null, empty, blank and very long texts, null and duplicate ids, and a duplicate row."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, prose(903, 30_000)),
        (904, "no\u00a0break 😀 \x00 nul\u2003space ÉCOLE " + prose(904, 20)),
        (None, prose(905, 120)),
        (None, None),
        (906, prose(906, 120)),
        (906, prose(907, 120)),
        (908, prose(908, 120)),
        (908, prose(908, 120)),
        (-(2**63), prose(909, 120)),
    ]


def frame(spark: SparkSession, documents: Sequence[Document]) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names collide with those the operators use."""
    ids = [doc_id for doc_id, _ in documents]
    texts = [text for _, text in documents]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
    )


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_same_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    actual_rows = Counter(map(tuple, actual.collect()))
    expected_rows = Counter(expected)
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == (
        Counter(),
        Counter(),
    )
