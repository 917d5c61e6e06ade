"""Brute-force reference implementations for verifying operators on small inputs."""

from __future__ import annotations

import math
import statistics
from collections.abc import Mapping, Sequence
from functools import cache


def resolve_chain(
    pointers: Mapping[int, int | None], start: int
) -> tuple[int, int | None, str]:
    path = [start]
    while (next_node := pointers[path[-1]]) in pointers:
        if next_node in path:
            return min(path[path.index(next_node) :]), None, "cycle"
        path.append(next_node)
    return path[-1], len(path) - 1, "resolved" if next_node is None else "dangling"


def remove_outliers(values: list[float], deviations: float) -> list[float]:
    if len(set(values)) == 1:
        return values
    mean = statistics.fmean(values)
    threshold = deviations * statistics.stdev(values)
    inliers = [value for value in values if abs(value - mean) <= threshold]
    return values if inliers == values else remove_outliers(inliers, deviations)


@cache
def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    substitution_cost = edit_distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost,
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
    )


def find_whole_word_offsets(text: str, term: str) -> list[int]:
    """Return the offsets where ``term`` occurs in ``text`` with no letter or digit on either side."""

    def is_word_character(pos: int) -> bool:
        return 0 <= pos < len(text) and (text[pos].isalpha() or text[pos].isdecimal())

    offsets = (pos for pos in range(len(text)) if text.startswith(term, pos))
    return [
        pos
        for pos in offsets
        if not is_word_character(pos - 1) and not is_word_character(pos + len(term))
    ]


def cox_log_likelihood(
    subjects: Sequence[tuple[int, bool, Sequence[float]]], coefficients: Sequence[float]
) -> float:
    """Compute Breslow's log partial likelihood for subjects given as (duration, died, covariates)."""
    scores = [
        sum(b * x for b, x in zip(coefficients, covariates))
        for _, _, covariates in subjects
    ]
    return sum(
        score
        - math.log(
            sum(
                math.exp(other_score)
                for (other_duration, _, _), other_score in zip(subjects, scores)
                if other_duration >= duration
            )
        )
        for (duration, died, _), score in zip(subjects, scores)
        if died
    )
