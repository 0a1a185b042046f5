"""Helpers for processing a task's Arrow batches in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import run_starts


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding at most ``size`` bytes of ``column``, plus at most one extra row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        slice_starts = run_starts((np.cumsum(lengths) - lengths) // size)
        for start, stop in pairwise([*slice_starts.tolist(), batch.num_rows]):
            yield batch.slice(start, stop - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows that are sorted by ``key`` into batches of about ``size`` bytes, never splitting a key."""
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        if buffered_bytes >= size:
            split_index = int(
                np.searchsorted(
                    batch[key].to_numpy(), buffered[-1][key][-1].as_py(), side="right"
                )
            )
            if split_index < batch.num_rows:
                yield pa.concat_batches([*buffered, batch.slice(0, split_index)])
                buffered = []
                buffered_bytes = 0
                batch = batch.slice(split_index)
        buffered.append(batch)
        buffered_bytes += batch.nbytes
    if buffered:
        yield pa.concat_batches(buffered)


def numbers(batch: pa.RecordBatch | pa.Table, *columns: str) -> list[np.ndarray]:
    """Return the given columns as NumPy arrays. The columns must not contain nulls."""
    return [batch[column].to_numpy(zero_copy_only=False) for column in columns]


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from concatenated bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def decode_utf8(values: pa.Array) -> list[str]:
    """Decode values as UTF-8, substituting a replacement character for each malformed sequence."""
    return [value.decode(errors="replace") for value in values.to_pylist()]
