"""A locality-sensitive hashing (LSH) index for approximate substring matching.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string. Each step emits the
current byte, then advances or stays based on a random bit determined by the step and that byte. After an edit, the
walks over two strings diverge until they resynchronize, so a small edit distance maps to a small Hamming distance.
A few sampled positions of the embedding form a hash key, and using multiple keys from multiple walks improves
recall. See also Zhang and Zhang, "EmbedJoin" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, islice, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np

from cohortforge.llm.arrays import counts_to_offsets, expand_counts, find_run_starts

_KEYS_PER_WALK = 24
_POSITIONS_PER_KEY = 5
_MAX_WALKS = 256
_N_TRIALS = 1000
_BYTES_PER_CHUNK = 2 * 1024 * 1024
_HITS_PER_CHUNK = 50_000


class Windows(NamedTuple):
    """A batch of text windows, sorted longest first. ``rows`` holds their zero-padded bytes."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    rows: np.ndarray


class Walk:
    """A single CGK embedding and the positions sampled from it to build hash keys."""

    def __init__(self, max_length: int, rng: np.random.Generator):
        advance_bits = rng.integers(0, 2, (2 * max_length, 256), np.uint8)
        advance_bits[:, 0] = 0
        self._coins = np.packbits(advance_bits, axis=1)
        # Sample one position per segment of the walk; adjacent positions would mostly repeat the same byte.
        stratified_samples = np.arange(_POSITIONS_PER_KEY) + rng.random(
            (_KEYS_PER_WALK, _POSITIONS_PER_KEY)
        )
        self._places = stratified_samples / _POSITIONS_PER_KEY

    def embed(self, windows: Windows) -> np.ndarray:
        """Return embeddings of shape (steps, windows). On average, two steps per byte reach the end of a window."""
        data, (n_windows, width) = windows.rows.ravel(), windows.rows.shape
        embeddings = np.zeros((2 * windows.size[0], n_windows), np.uint8)
        advance_bits = np.unpackbits(self._coins[: len(embeddings)], axis=1)
        active_counts = np.searchsorted(-2 * windows.size, -np.arange(len(embeddings)))
        cursors = np.arange(n_windows) * width
        for step, n_active in enumerate(active_counts.tolist()):
            current = data.take(
                cursors[:n_active], out=embeddings[step, :n_active], mode="clip"
            )
            cursors[:n_active] += np.frombuffer(
                current.tobytes().translate(advance_bits[step]), np.uint8
            )
        return embeddings

    def keys(self, windows: Windows) -> np.ndarray:
        """Return hash keys of shape (keys, windows). Each packs its index, the window size and the sampled bytes."""
        embeddings = self.embed(windows)
        sampled = np.empty((*self._places.shape, len(windows.size)), np.uint8)
        for start, end in pairwise([*find_run_starts(windows.size), len(windows.size)]):
            sampled[:, :, start:end] = embeddings[
                (self._places * 2 * windows.size[start]).astype(int), start:end
            ]
        keys = np.arange(_KEYS_PER_WALK)[:, None] << 16 | windows.size & 0xFFFF
        for position in range(_POSITIONS_PER_KEY):
            keys <<= 8
            keys |= sampled[:, position]
        return keys


class EditIndex:
    """An index that finds non-empty ``items`` in texts, allowing edits to at most ``max_edit_share`` of their bytes.

    Walks are added until the target ``recall`` is reached on trial copies with the maximum number of random edits.
    Exact copies are always found, and every match is verified. Neither items nor texts may contain NUL bytes.

    Embedding a window at every offset would cost thousands of steps per byte. By the pigeonhole principle, ``k``
    edits leave at least one of an item's ``k + 1`` parts intact, so restricting candidate windows to exact matches
    of a part loses no recall.
    """

    def __init__(self, items: Sequence[bytes], max_edit_share: float, recall: float):
        self.items = items
        self.allowances = [int(len(item) * max_edit_share) for item in items]
        layouts: dict[str, set[tuple[int, int]]] = {}
        for item, max_edits, surprisals in zip(
            items, self.allowances, _byte_surprisals(items)
        ):
            for start, end in pairwise(_split_by_surprisal(surprisals, max_edits + 1)):
                layouts.setdefault(item[start:end].decode("latin-1"), set()).add(
                    (end, len(item))
                )
        self._parts = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for part_idx, part in enumerate(layouts):
            self._parts.add_word(part, part_idx)
        self._parts.make_automaton()
        self._layout_bounds = counts_to_offsets(
            [len(part_layouts) for part_layouts in layouts.values()]
        )
        self._layouts = np.array(
            [layout for part_layouts in layouts.values() for layout in part_layouts]
        )
        self._tables: list[tuple[Walk, np.ndarray, np.ndarray]] = []
        self.measured_recall = self._add_walks(recall)

    def search(self, texts: Sequence[bytes]) -> list[dict[int, int]]:
        """Return, for each text, a mapping from matched item index to edit distance."""
        matches: list[dict[int, int]] = [{} for _ in texts]
        for windows in self._windows(texts):
            collisions = {
                pair
                for table in self._tables
                for pair in _find_collisions(table, windows)
            }
            for window_idx, item_idx in collisions:
                item = self.items[item_idx]
                max_edits = self.allowances[item_idx]
                text_idx = windows.text[window_idx]
                start = windows.start[window_idx]
                if best := matches[text_idx].get(item_idx, max_edits + 1):
                    span = texts[text_idx][
                        max(start - max_edits, 0) : start + len(item) + max_edits
                    ]
                    if (
                        _distance_lower_bound(item, span) < best
                        and (distance := substring_distance(item, span)) < best
                    ):
                        matches[text_idx][item_idx] = distance
        return matches

    def _add_walks(self, recall: float) -> float:
        rng = np.random.default_rng(0)
        sizes = np.array([len(item) for item in self.items])
        item_windows = list(
            _extract_windows(
                self.items, np.arange(len(sizes)), np.zeros_like(sizes), sizes
            )
        )
        source_idx = np.resize(rng.permutation(len(sizes)), _N_TRIALS)
        trials = list(
            self._windows(
                [
                    _apply_random_edits(self.items[i], self.allowances[i], rng)
                    for i in source_idx
                ]
            )
        )
        is_found = np.zeros(_N_TRIALS, bool)
        # Recall is estimated from a sample, so it must exceed the target by two standard errors.
        required_recall = min(
            recall + 2 * np.sqrt(recall * (1 - recall) / _N_TRIALS), 1
        )
        while len(self._tables) < _MAX_WALKS:
            walk = Walk(sizes.max(), rng)
            keys = np.concatenate(
                [walk.keys(windows).ravel() for windows in item_windows]
            )
            item_indices = np.concatenate(
                [np.tile(windows.text, _KEYS_PER_WALK) for windows in item_windows]
            )
            order = np.argsort(keys)
            self._tables.append(
                (walk, keys[order], item_indices[order].astype(np.int32))
            )
            for windows in trials:
                for window_idx, item_idx in _find_collisions(self._tables[-1], windows):
                    is_found[windows.text[window_idx]] |= (
                        item_idx == source_idx[windows.text[window_idx]]
                    )
            if is_found.mean() >= required_recall:
                return float(is_found.mean())
        raise ValueError(
            f"{_MAX_WALKS} walks reach a recall of only {is_found.mean():.3f}; allow fewer edits."
        )

    def _windows(self, texts: Sequence[bytes]) -> Iterator[Windows]:
        """Yield candidate windows by aligning each exact part match with every item that has that part."""
        offsets = counts_to_offsets([len(text) + 1 for text in texts])
        hits = self._parts.iter(b"\0".join(texts).decode("latin-1"))
        while (
            chunk := np.fromiter(
                chain.from_iterable(islice(hits, _HITS_PER_CHUNK)), np.int64
            )
        ).size:
            last_byte, part_idx = chunk.reshape(-1, 2).T
            hit, layout_idx = expand_counts(
                self._layout_bounds[part_idx + 1] - self._layout_bounds[part_idx]
            )
            part_end, size = self._layouts[
                self._layout_bounds[part_idx[hit]] + layout_idx
            ].T
            text_idx = np.searchsorted(offsets, last_byte[hit], "right") - 1
            yield from _extract_windows(
                texts,
                text_idx,
                np.maximum(last_byte[hit] + 1 - part_end - offsets[text_idx], 0),
                size,
            )


def substring_distance(item: bytes, text: bytes) -> int:
    """Return the minimum edit distance from ``item`` to any substring of ``text`` (Myers's bit-vector algorithm)."""
    if item in text:
        return 0
    byte_masks = [0] * 256
    for position, byte in enumerate(item):
        byte_masks[byte] |= 1 << position
    full_mask = (1 << len(item)) - 1
    last_bit = len(item) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(item)
    min_distance = len(item)
    for byte in text:
        match_mask = byte_masks[byte]
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & full_mask
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero
    return min_distance


def _byte_surprisals(items: Sequence[bytes]) -> list[np.ndarray]:
    """Return the surprisal of each byte of each item under a byte trigram model fitted on all items."""
    data = np.frombuffer(b"".join([b"  ", *items]), np.uint8).astype(np.int32)
    contexts = data[:-2] << 8 | data[1:-1]
    _, trigram_idx, counts = np.unique(
        contexts << 8 | data[2:], return_inverse=True, return_counts=True
    )
    surprisals = np.log((np.bincount(contexts)[contexts] + 1) / counts[trigram_idx])
    return np.split(surprisals, counts_to_offsets([len(item) for item in items])[1:-1])


def _split_by_surprisal(surprisals: np.ndarray, n_parts: int) -> list[int]:
    """Return the offsets of non-empty parts with roughly equal total surprisal, so that none is a common phrase."""
    cumulative = np.concatenate([[0], np.cumsum(surprisals)])
    idx = np.arange(n_parts)
    slack = np.searchsorted(cumulative, cumulative[-1] * idx / n_parts) - idx
    return [
        *(
            np.minimum(np.maximum.accumulate(slack), len(surprisals) - n_parts) + idx
        ).tolist(),
        len(surprisals),
    ]


def _distance_lower_bound(item: bytes, text: bytes) -> int:
    """Return a cheap lower bound on :func:`substring_distance`: each chunk missing from ``text`` needs an edit."""
    return sum(
        [item[start : start + 5] not in text for start in range(0, len(item), 5)]
    )


def _apply_random_edits(item: bytes, n_edits: int, rng: np.random.Generator) -> bytes:
    """Apply random insertions, substitutions and deletions at distinct positions, so that they don't cancel out."""
    edited = bytearray(item)
    positions = np.sort(rng.choice(len(item), n_edits, replace=False))[::-1].tolist()
    for position, (edit_type, byte) in zip(
        positions, rng.integers([0, 1], [3, 256], (n_edits, 2)).tolist()
    ):
        edited[position : position + (edit_type > 0)] = [byte] * (edit_type < 2)
    return bytes(edited)


def _extract_windows(
    texts: Sequence[bytes], text_idx: np.ndarray, start: np.ndarray, size: np.ndarray
) -> Iterator[Windows]:
    """Deduplicate the windows and copy them from their texts in batches of bounded byte size."""
    unique_windows = sorted(
        set(zip(size.tolist(), text_idx.tolist(), start.tolist())), reverse=True
    )
    n_processed = 0
    while n_processed < len(unique_windows):
        width = unique_windows[n_processed][0] + 1
        chunk = unique_windows[
            n_processed : n_processed + max(_BYTES_PER_CHUNK // width, 1)
        ]
        rows = b"".join(
            [
                texts[i][offset : offset + length].ljust(width, b"\0")
                for length, i, offset in chunk
            ]
        )
        size, text_idx, start = np.array(chunk).T
        yield Windows(
            text_idx, start, size, np.frombuffer(rows, np.uint8).reshape(-1, width)
        )
        n_processed += len(chunk)


def _find_collisions(
    table: tuple[Walk, np.ndarray, np.ndarray], windows: Windows
) -> set[tuple[int, int]]:
    """Return the (window index, item index) pairs that share a hash key."""
    walk, item_keys, item_indices = table
    keys = walk.keys(windows).ravel()
    bucket_starts = np.searchsorted(item_keys, keys)
    hits = np.flatnonzero(item_keys.take(bucket_starts, mode="clip") == keys)
    hit, offset = expand_counts(
        np.searchsorted(item_keys, keys[hits], "right") - bucket_starts[hits]
    )
    return set(
        zip(
            (hits[hit] % len(windows.size)).tolist(),
            item_indices[bucket_starts[hits[hit]] + offset].tolist(),
        )
    )
