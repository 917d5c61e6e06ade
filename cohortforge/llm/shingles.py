"""Word shingling with 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortforge.llm.arrays import (
    counts_to_offsets,
    expand_counts,
    mix64,
    sliding_uint64,
    find_run_starts,
    flatten_text_bytes,
)


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``n_words`` consecutive words.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than ``n_words`` words
    produces one shingle containing all of them, and a text with no words produces none.
    """
    word_hashes, word_offsets = _word_hashes(*flatten_text_bytes(pc.ascii_lower(texts)))
    word_counts = np.diff(word_offsets)
    words_left = np.repeat(word_offsets[1:], word_counts) - np.arange(len(word_hashes))
    hashes = word_hashes
    for step in range(1, n_words):
        hashes = mix64(hashes) + np.roll(word_hashes, -step) * (words_left > step)
    hashes = hashes.view(np.int64)
    n_shingles = np.maximum(word_counts - n_words + 1, word_counts > 0)
    ordered = (
        np.sort(hashes[start : start + size])
        for start, size in zip(word_offsets.tolist(), n_shingles.tolist())
    )
    return [shingles[find_run_starts(shingles)] for shingles in ordered]


def _word_hashes(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the offsets that delimit each text's words."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    lengths = np.flatnonzero(in_word & is_boundary[1:]) + 1 - starts

    # Hash each word in 8-byte chunks, mixing in the number of bytes remaining from the start of each chunk.
    n_chunks = (lengths + 7) // 8
    word_idx, chunk_idx = expand_counts(n_chunks)
    bytes_left = (lengths[word_idx] - 8 * chunk_idx).astype(np.uint64)
    chunks = sliding_uint64(data)[starts[word_idx] + 8 * chunk_idx] << (
        64 - 8 * np.minimum(bytes_left, 8)
    )
    hashes = np.add.reduceat(
        mix64(mix64(chunks) + bytes_left), counts_to_offsets(n_chunks)[:-1]
    )
    return hashes, np.searchsorted(starts, text_offsets)
