"""Near-duplicate detection with SimHash (Charikar, 2002): texts sharing most shingles have similar fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from footfall.llm.batches import slice_batches
from footfall.llm.components import find_connected_components
from footfall.llm.expressions import doc_id_nulls_last, text_tag
from footfall.llm.staging import passes, text_bytes
from footfall.llm.trie_join import link_fingerprints
from footfall.runtime import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 60_000


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, distance: int = 4, capacity: int = 50_000
) -> DataFrame:
    """Return ``doc_id``, its 64-bit ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Two fingerprints are connected if their Hamming distance is at most ``distance``. Null or empty text has fingerprint
    zero and is matched like any other. Ids do not affect matching; ``component_id`` is null only if every id in the
    component is null. ``capacity`` limits how many fingerprints of a trie node one task processes, and does not affect
    the result.
    """
    return _cluster_fingerprints(docs, shingle, distance, capacity).select(
        "doc_id", "fingerprint", "component_id"
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle: int, distance: int, capacity: int
) -> DataFrame:
    """Cluster documents, deduplicating fingerprints before matching. ``root`` is a cluster's minimum fingerprint."""

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=1 << 22):
            values = [fingerprint(text, shingle) for text in batch["text"].to_pylist()]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(values, pa.int64())
            )

    tagged = text_bytes(docs).withColumn("text_tag", text_tag())
    with passes(docs.sparkSession, "simhash") as scratch:
        fingerprints = tagged.mapInArrow(
            compute_fingerprints, "doc_id long, text_tag long, fingerprint long"
        )
        fingerprints = scratch.materialize(fingerprints, "fingerprints")
        distinct = scratch.materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
            "distinct",
        )
        roots = find_connected_components(
            link_fingerprints(distinct, distance, capacity, scratch), scratch
        ).toDF("fingerprint", "root")

        def add_root(df: DataFrame) -> DataFrame:
            return df.join(roots, "fingerprint", "left").withColumn(
                "root", F.coalesce("root", "fingerprint")
            )

        component_ids = scratch.materialize(
            add_root(distinct)
            .groupBy("root")
            .agg(F.min("first").alias("component_id")),
            "names",
        )
        return materialize(
            add_root(fingerprints).join(component_ids, "root"), "near-duplicates"
        )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4, capacity: int = 50_000
) -> DataFrame:
    """Return exactly one row of ``docs`` per near-duplicate cluster, preserving all columns.

    Keeps the row with the minimum id, with nulls last. Ties are broken by a hash of the text, then by a hash of the
    whole row.
    """
    clusters = _cluster_fingerprints(docs, shingle, distance, capacity)
    representatives = clusters.groupBy("root").agg(
        F.min(F.struct(doc_id_nulls_last().alias("id"), "text_tag")).alias("keeper")
    )
    keyed = docs.select(
        F.struct("*").alias("given"),
        doc_id_nulls_last().alias("id"),
        text_tag().alias("text_tag"),
    )
    candidates = keyed.join(
        representatives.select("keeper.*"), ["id", "text_tag"], "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("id", "text_tag").orderBy(
            F.xxhash64(F.col("given").cast("string"))
        )
    )
    return candidates.withColumn("copy", row_number).where("copy = 1").select("given.*")


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A shingle is ``shingle`` consecutive
    words (or all words, if there are fewer), ASCII-lowercased and joined by spaces.
    """
    words = text.lower().split()
    shingle_size = min(shingle, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        shifted_words = (
            words[start + offset : start + offset + _SHINGLES_PER_BATCH]
            for offset in range(shingle_size)
        )
        hashes = b"".join(
            [
                xxh64_digest(ngram, _SEED)
                for ngram in map(b" ".join, zip(*shifted_words))
            ]
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )
