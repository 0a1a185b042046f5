"""Byte-level byte-pair encoding (BPE) and decoding, in time linear in the text length.

Of all possible tokenizations of a piece of text, merging pairs by rank yields the only one in which every adjacent
pair is *compatible*: re-encoding the pair's bytes on their own gives the same two tokens. The encoder therefore skips
the merge loop. It greedily takes the longest token compatible with the previous one and backtracks if there is none.
See van Antwerpen and Neubeck, "So many tokens, so little time" (2024).
"""

from __future__ import annotations

import base64
import math
import os
import struct
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.batches import unflatten_bytes, flatten_bytes, slice_batches
from footfall.llm.staging import text_bytes
from footfall.sources.filesystem import FileSystem

# The GPT-2 pre-tokenization pattern, which splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MEMO_ENTRIES = 600_000
_MAX_CACHED_WORD_LENGTH = 40

# Token bytes, indexed by rank. Unused ranks are ``None``.
Vocabulary = Sequence[bytes | None]


def read_vocabulary(
    spark: SparkSession, name: str, directory: str | None = None
) -> Vocabulary:
    """Read a file of base64 tokens and ranks from any file system, by default from the local ``TOKENIZER_DIR``."""
    directory = directory or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    lines = FileSystem(spark, directory).read_text(f"{directory}/{name}").splitlines()
    tokens_by_rank = {
        int(rank): base64.b64decode(token)
        for token, rank in map(str.split, filter(None, lines))
    }
    return [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids`` and ``n_tokens``.

    No special tokens are used. Null text produces no token ids.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, packed_ids in _encode_batches(batches, vocabulary):
            yield pa.record_batch(
                {"doc_id": doc_ids, "token_ids": _unpack_token_ids(packed_ids)}
            )

    encoded_df = text_bytes(docs).mapInArrow(
        encode_partition, "doc_id long, token_ids array<int>"
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and the ``decoded`` bytes.

    ``decoded`` is null if the list is null or contains a null or unknown id.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(vocabulary, pa.binary())
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": _decode_token_ids(batch["token_ids"], tokens),
                }
            )

    input_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    )
    return input_df.mapInArrow(decode_partition, "doc_id long, decoded binary")


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, so that shards can be verified as they are written.

    Returns ``doc_id``, ``n_tokens``, ``packed_ids`` as little-endian 32-bit integers, and the ``decoded`` bytes.
    """

    def round_trip_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(vocabulary, pa.binary())
        for doc_ids, packed_ids in _encode_batches(batches, vocabulary):
            id_lists = _unpack_token_ids(packed_ids)
            columns = [
                doc_ids,
                id_lists.value_lengths().cast(pa.int64()),
                packed_ids,
                _decode_token_ids(id_lists, tokens),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_tokens", "packed_ids", "decoded"]
            )

    return text_bytes(docs).mapInArrow(
        round_trip_partition,
        "doc_id long, n_tokens long, packed_ids binary, decoded binary",
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple[pa.Array, pa.Array]]:
    encoder = Encoder(vocabulary)
    for batch in slice_batches(batches, size=1 << 21):
        yield batch["doc_id"], encoder.encode(batch["text"])


def _unpack_token_ids(packed_ids: pa.Array) -> pa.ListArray:
    data, offsets = flatten_bytes(packed_ids)
    return pa.ListArray.from_arrays(offsets // 4, data.view("<i4"))


def _decode_token_ids(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    ids = id_lists.values
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
    )
    decoded = pc.binary_join(
        pa.ListArray.from_arrays(id_lists.offsets, tokens.take(valid_ids)), b""
    )
    return pc.if_else(id_lists.is_valid(), decoded, None)


class Encoder:
    """Encodes full texts within a Spark task, deduplicating words per batch and caching short words across batches."""

    def __init__(self, vocabulary: Vocabulary):
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._encode_piece = _BacktrackingEncoder(vocabulary).encode
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each UTF-8 text, packed as little-endian 32-bit integers."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        get_cached = self._known.get
        encoded_words = [
            get_cached(word) or self._encode_word(word)
            for word in words.dictionary.to_numpy(False)
        ]
        ids, id_offsets = flatten_bytes(
            pa.array(encoded_words, pa.large_binary()).take(words.indices)
        )
        return unflatten_bytes(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _encode_word(self, word: bytes) -> bytes:
        ids = b"".join(
            map(self._encode_piece, self._split(word.decode(errors="replace")))
        )
        if len(self._known) >= _MEMO_ENTRIES:
            self._known.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._known[word] = ids
        return ids


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that never split a piece: where ASCII letters end, and at a space not followed by whitespace."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # In UTF-8, non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    maybe_space = (data <= 0x20) | (data == 0xC2) | (data - np.uint8(0xE1) < 3)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[:-2] |= (data[:-1] == 0x20) & ~maybe_space[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _BacktrackingEncoder:
    """Encodes one pre-tokenized piece. Bytes are stored as Latin-1 text because the automaton matches characters."""

    def __init__(self, vocabulary: Vocabulary):
        self._texts = [token and token.decode("latin-1") for token in vocabulary]
        self._ranks = {text: rank for rank, text in enumerate(self._texts) if text}
        if not all(chr(byte) in self._ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        self._lengths = [len(text or "") for text in self._texts]
        self._shorter = [
            self._longest_prefix((text or "")[:-1]) for text in self._texts
        ]
        self._compatible: dict[int, bool] = {}
        self._automaton = ahocorasick.Automaton()
        for text, rank in self._ranks.items():
            self._automaton.add_word(text, (len(text) - 1, rank))
        self._automaton.make_automaton()

    def _longest_prefix(self, text: str) -> int:
        while text and text not in self._ranks:
            text = text[:-1]
        return self._ranks.get(text, -1)

    def encode(self, piece: str) -> bytes:
        """Return the packed token ids of ``piece``.

        Only one sequence of compatible tokens ends at any position, so each position is entered at most once.
        """
        text = piece.encode().decode("latin-1")
        if text in self._ranks:
            return struct.pack("<I", self._ranks[text])
        longest_match = [0] * len(text)
        for end_index, (distance_to_start, token) in self._automaton.iter(text):
            longest_match[end_index - distance_to_start] = token

        lengths = self._lengths
        prefix_tokens = self._shorter
        get_cached = self._compatible.get
        tokens, position, token = [], 0, longest_match[0]
        while True:
            is_compatible = not tokens or get_cached(tokens[-1] << 32 | token)
            if (
                is_compatible
                or is_compatible is None
                and self._is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                position += lengths[token]
                if position == len(text):
                    return struct.pack(f"<{len(tokens)}I", *tokens)
                token = longest_match[position]
            else:
                while prefix_tokens[token] < 0:
                    token = tokens.pop()
                    position -= lengths[token]
                token = prefix_tokens[token]

    def _is_compatible(self, left: int, right: int) -> bool:
        """Check and cache whether BPE merges (lowest rank first, then leftmost) reproduce the pair from its bytes."""
        parts = list(self._texts[left] + self._texts[right])
        get_rank = self._ranks.get
        ranks = [
            get_rank(first + second, math.inf)
            for first, second in zip(parts, parts[1:])
        ]
        while ranks and (min_rank := min(ranks)) < math.inf:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], math.inf)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], math.inf)
        if len(self._compatible) >= _MEMO_ENTRIES:
            self._compatible.clear()
        is_compatible = self._compatible[left << 32 | right] = parts == [
            self._texts[left],
            self._texts[right],
        ]
        return is_compatible
