"""Vectorized array helpers for processing a batch of texts inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their ``len(texts) + 1`` offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_bytes(texts: pa.Array, block_bytes: int) -> list[slice]:
    """Split ``texts`` into slices that exceed ``block_bytes`` by at most the size of their last text."""
    starts = find_run_starts(flatten_text_bytes(texts)[1][:-1] // block_bytes)
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches, which Spark sizes by row count, into chunks with about ``block_bytes`` of ``column`` each."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], block_bytes):
            yield batch[row_slice]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert the sizes of consecutive segments to their ``len(counts) + 1`` offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the sizes of consecutive segments, return each element's segment index and position in that segment."""
    segment_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        segment_idx,
        np.arange(len(segment_idx)) - counts_to_offsets(counts)[segment_idx],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
