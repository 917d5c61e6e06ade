"""Best-fit-decreasing bin packing, planned from a histogram of chunk lengths.

Chunks of equal length are interchangeable, as are sequences with equal free space. Placing them in bulk produces
the same packing as placing them one at a time, in a number of steps that depends only on the capacity.
See Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of ``per_sequence`` equal-length chunks to each of ``n_sequences`` consecutive sequences.

    Chunks are placed starting at ``first_offset`` in each sequence. Their ranks start at ``first_rank``, where all
    chunks are ranked from 0 by descending length.
    """

    length: int
    first_rank: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    first_offset: int


class OpenSequences:
    """Sequence ranges grouped by free space, indexed by a segment tree of the maximum free space per subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._ranges: list[list[range]] = [[] for _ in range(capacity + 1)]

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space that fits ``length``, or None, using a single tree descent."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def put(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._ranges[free_space].append(sequences)
            self._update(free_space)

    def take(self, free_space: int) -> range:
        sequences = self._ranges[free_space].pop()
        self._update(free_space)
        return sequences

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._ranges[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Pack ``counts[length]`` chunks of each length, longest first, each into the best-fitting sequence.

    Each length adds at most three ranges and visits each range at most twice, so the plan size is
    ``O(capacity ** 2)``. In practice it is a small multiple of ``capacity``.
    """
    open_sequences = OpenSequences(capacity)
    plan = []
    n_opened = 0
    rank = 0
    for length, remaining in sorted(counts.items(), reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens cannot go into sequences of {capacity}."
            )
        while remaining:
            if free_space := open_sequences.tightest(length):
                sequences = open_sequences.take(free_space)
            else:
                free_space = capacity
                sequences = range(
                    n_opened, n_opened + max(remaining // (capacity // length), 1)
                )
                n_opened = sequences.stop
            # Once a sequence receives a chunk, it remains the best fit until no more chunks of this length fit.
            per_sequence = min(free_space // length, remaining)
            n_filled = min(len(sequences), remaining // per_sequence)
            plan.append(
                Placement(
                    length,
                    rank,
                    sequences.start,
                    n_filled,
                    per_sequence,
                    capacity - free_space,
                )
            )
            open_sequences.put(free_space, sequences[n_filled:])
            open_sequences.put(free_space - per_sequence * length, sequences[:n_filled])
            rank += n_filled * per_sequence
            remaining -= n_filled * per_sequence
    return plan
