"""Anchors (minimizers): sliding-window keys shared by all identical windows and by most adjacent ones."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cohortforge.llm.arrays import expand_counts, mix64, sliding_uint64

_MAX_WINDOWS_PER_RUN = 1024


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an ``anchor``. Each covers bytes ``start`` to ``end`` of text ``owner``.

    ``recurs`` marks runs in which the anchor occurs more than once. Only those runs can contain duplicate windows.
    """

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_bytes: int
) -> AnchorRuns:
    """Group each text's windows into runs by anchor: the minimum hash of any ``anchor_bytes`` span in the window."""
    n_windows = len(data) - window_size + 1
    if n_windows <= 0:
        return AnchorRuns(*np.zeros((4, 0), np.int64), np.zeros(0, bool))
    hashes = _sliding_hashes(data, anchor_bytes)
    min_hashes = hashes
    for shift in _doubling_shifts(1, window_size - anchor_bytes + 1):
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])

    is_boundary = np.ones(n_windows + 1, bool)
    is_boundary[1:-1] = min_hashes[1:] != min_hashes[:-1]
    is_boundary[np.clip([offsets, offsets - window_size + 1], 0, n_windows)] = True
    boundaries = np.flatnonzero(is_boundary)
    recurs = np.zeros(len(boundaries) - 1, bool)
    repeat_positions = np.flatnonzero(
        (hashes[:n_windows] == min_hashes) & ~is_boundary[1:]
    )
    recurs[np.searchsorted(boundaries, repeat_positions, "right") - 1] = True

    text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    within_text = boundaries[:-1] + window_size <= offsets[text_idx + 1]
    run_idx, chunk_idx = expand_counts(
        -(-np.diff(boundaries) // _MAX_WINDOWS_PER_RUN) * within_text
    )
    start = boundaries[run_idx] + chunk_idx * _MAX_WINDOWS_PER_RUN
    end = (
        np.minimum(start + _MAX_WINDOWS_PER_RUN, boundaries[run_idx + 1])
        + window_size
        - 1
    )
    base = offsets[text_idx[run_idx]]
    return AnchorRuns(
        text_idx[run_idx],
        start - base,
        end - base,
        min_hashes[start].view(np.int64),
        recurs[run_idx],
    )


def _sliding_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every complete sliding window of ``length`` bytes."""
    prefix_len = min(length, 8)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - prefix_len + 1] << (64 - 8 * prefix_len)
    )
    for shift in _doubling_shifts(prefix_len, length):
        hashes = hashes[:-shift] * (0x9E3779B97F4A7C15 + 2 * shift) + hashes[shift:]
    return hashes


def _doubling_shifts(width: int, target_width: int) -> list[int]:
    """Return the shifts at which to combine a sliding aggregate with itself to grow ``width`` to ``target_width``."""
    shifts = []
    while width < target_width:
        shifts.append(min(width, target_width - width))
        width += shifts[-1]
    return shifts
