"""Select documents that resemble a target corpus using importance resampling.

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's importance weight
is its likelihood ratio under the two models. Taking the top k log-weights after adding Gumbel noise yields a weighted
sample without replacement. See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.draws import KeyedRandom
from footfall.llm.arrays import RollingHash, mix_hashes
from footfall.llm.batches import flatten_bytes, numbers, slice_batches
from footfall.llm.staging import prepare_text_for_arrow, passes, text_bytes
from footfall.operators.frames import add_row_number

_SPACE, _WORD, _SIGN = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _SPACE
            if byte <= 0x20
            else _WORD if byte >= 0x80 or chr(byte).isalnum() else _SIGN
        )
        for byte in range(256)
    ],
    np.uint8,
)


def fit_log_ratios(
    target_df: DataFrame,
    raw_df: DataFrame,
    num_buckets: int = 1 << 16,
    prior: float = 20.0,
) -> np.ndarray:
    """Return the target-to-raw log probability ratio for each n-gram hash bucket of the ``text`` column.

    Both inputs are counted in full, including duplicate rows. The target is smoothed towards the raw distribution
    with an average of ``prior`` pseudo-counts per bucket, so an empty target gives ratios of one.
    """
    target_counts = _count_buckets(target_df, num_buckets)
    raw_counts = _count_buckets(raw_df, num_buckets)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    smoothed_counts = target_counts + prior * num_buckets * raw_probs
    return np.log(smoothed_counts / smoothed_counts.sum() / raw_probs)


def resample(
    docs: DataFrame, log_ratios: np.ndarray, k: int, seed: int = 0
) -> DataFrame:
    """Compute importance weights and flag exactly ``k`` documents as ``selected``, or all if there are fewer.

    Also returns ``doc_id``, ``n_grams``, ``log_weight`` and ``rank`` (the sampling order). Null or empty text has no
    n-grams and a log-weight of zero, and ranks last. The noise is derived from a hash of the seed, ID and text, so
    the sample is deterministic across partitionings and retries. Duplicate rows tie and get consecutive ranks.
    """

    def compute_log_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=1 << 18):
            row_indices, bucket_ids = _hash_ngrams(batch["text"], len(log_ratios))
            ngram_counts = np.bincount(row_indices, minlength=batch.num_rows)
            log_weights = np.bincount(
                row_indices, log_ratios[bucket_ids], batch.num_rows
            ).astype(float)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_grams": ngram_counts,
                    "log_weight": log_weights,
                    "draw": batch["draw"],
                }
            )

    input_df = text_bytes(docs).withColumn(
        "draw", KeyedRandom(seed, "doc_id", "text").uniform("gumbel")
    )
    weighted_df = input_df.mapInArrow(
        compute_log_weights, "doc_id long, n_grams long, log_weight double, draw double"
    )
    sort_key = F.when(F.col("n_grams") > 0, F.col("log_weight") - F.log(-F.log("draw")))
    with passes(docs.sparkSession, "importance") as scratch:
        ranked_df = add_row_number(
            scratch.materialize(weighted_df, "weights"),
            [sort_key.desc_nulls_last(), "draw"],
            "rank",
        )
    return ranked_df.drop("draw").withColumn("selected", F.col("rank") <= k)


def _count_buckets(docs: DataFrame, num_buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in slice_batches(batches, size=1 << 18):
            counts += np.bincount(
                _hash_ngrams(batch["text"], num_buckets)[1], minlength=num_buckets
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = docs.select(
        prepare_text_for_arrow(docs.sparkSession).alias("text")
    ).mapInArrow(count_partition, "bucket long, count long")
    bucket_ids, totals = numbers(
        partial_counts_df.groupBy("bucket")
        .agg(F.sum("count").alias("total"))
        .toArrow(),
        "bucket",
        "total",
    )
    return np.bincount(bucket_ids, totals, num_buckets)


def _hash_ngrams(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and bucket of each unigram and bigram. Tokens are runs of word characters or of symbols."""
    data, offsets = flatten_bytes(texts)
    byte_classes = _BYTE_CLASSES.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(byte_classes[boundaries[:-1]] != _SPACE)
    unigram_hashes = mix_hashes(
        RollingHash(data).of(boundaries[token_indices], boundaries[token_indices + 1])
    )
    row_indices = np.repeat(
        np.arange(len(texts)),
        np.diff(np.searchsorted(boundaries[token_indices], offsets)),
    )
    is_same_row = row_indices[1:] == row_indices[:-1]
    bigram_hashes = mix_hashes(unigram_hashes[:-1] * np.uint64(3) + unigram_hashes[1:])[
        is_same_row
    ]
    hashes = np.append(unigram_hashes, bigram_hashes) >> np.uint64(32)
    return np.append(row_indices, row_indices[1:][is_same_row]), (
        hashes * np.uint64(num_buckets) >> np.uint64(32)
    ).view(np.int64)
