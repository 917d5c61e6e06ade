"""Suffix array construction with the DC3 algorithm (difference cover {1, 2} modulo 3).

See Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006).
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. ``symbols`` must be non-negative."""
    return _sort_suffixes(symbols.astype(np.int64) + 1)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array recursively. ``symbols`` must be positive because 0 is the end sentinel."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    n_mod0 = (size + 2) // 3
    text = np.zeros(3 * n_mod0 + 3, np.int64)
    text[:size] = symbols

    # Sort the sampled triples. Positions 1 mod 3 come first, and their last triple always contains a sentinel.
    sample = np.concatenate([np.arange(1, 3 * n_mod0, 3), np.arange(2, size, 3)])
    order, names = _name(
        _composite_sort_key(
            _composite_sort_key(text[sample], text[sample + 1]), text[sample + 2]
        )
    )
    # If the lexicographic names (dense ranks) are not unique, break ties by recursing on the string of names.
    if names[order[-1]] < len(sample):
        order = _sort_suffixes(names)
    sorted_sample = sample[order]
    sorted_sample = sorted_sample[sorted_sample < size]
    rank = np.zeros(len(text), np.int64)
    rank[sorted_sample] = np.arange(1, len(sorted_sample) + 1)

    def build_pair_key(starts: np.ndarray) -> np.ndarray:
        return _composite_sort_key(text[starts], rank[starts + 1])

    def build_triple_key(starts: np.ndarray) -> np.ndarray:
        return _composite_sort_key(
            _composite_sort_key(text[starts], text[starts + 1]), rank[starts + 2]
        )

    # Merge the mod-0 and sampled suffixes. After one or two symbols, both reach sampled positions with known ranks.
    mod0_suffixes = np.arange(0, size, 3)
    mod0_suffixes = mod0_suffixes[_sort_with_indices(build_pair_key(mod0_suffixes))[0]]
    is_mod1 = order[len(order) - len(sorted_sample) :] < n_mod0
    merged_idx = np.arange(n_mod0)
    for build_key, subset in (
        (build_pair_key, sorted_sample[is_mod1]),
        (build_triple_key, sorted_sample[~is_mod1]),
    ):
        keys = build_key(np.concatenate([mod0_suffixes, subset]))
        merged_idx += np.searchsorted(keys[n_mod0:], keys[:n_mod0])
    suffixes = np.empty(size, np.int64)
    is_sampled = np.ones(size, bool)
    is_sampled[merged_idx] = False
    suffixes[merged_idx], suffixes[is_sampled] = mod0_suffixes, sorted_sample
    return suffixes


def _composite_sort_key(primary: np.ndarray, secondary: np.ndarray) -> np.ndarray:
    """Pack two keys into one integer that sorts by ``primary``, then ``secondary``."""
    bits = int(secondary.max()).bit_length()
    if int(primary.max()).bit_length() + bits > 63:
        primary = _name(primary)[1]
    return primary << bits | secondary


def _name(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` and each key's lexicographic name (its 1-based dense rank)."""
    order, sorted_keys = _sort_with_indices(keys)
    names = np.ones(len(keys), np.int64)
    names[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1]) + 1
    return order, names


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` and the sorted keys.

    When a key and its index fit in one int64, sorting the packed values is much faster than ``argsort``.
    """
    bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    packed = np.sort(keys << bits | np.arange(len(keys)))
    return packed & ((1 << bits) - 1), packed >> bits
