"""Sparse rule ensembles, after Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008).

Shallow boosted trees propose rules: every path from a root is a conjunction of thresholds. A lasso keeps the few
that matter and weighs them. The trees are then forgotten, and the model is one column expression.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, exp, lit, when

from cohortforge.llm.logistic import fit_logistic, sigmoid

_N_BINS = 128
_MIN_LEAF_ROWS = 5
_LEARNING_RATE = 0.3


class Condition(NamedTuple):
    """A feature is above a threshold, or is not."""

    feature: str
    above: bool
    threshold: float

    def holds(self, value: Any) -> Any:
        """Test an array or a column."""
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """The log odds are the intercept plus the weights of the rules that hold."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """The model as an expression over the feature columns."""
        terms = [
            when(_compile_rule(rule), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def reasons(self) -> Column:
        """What lowers the probability, as text: adverse rules that hold, and what keeps favorable ones from holding."""
        against = [rule for rule, weight in self.weights.items() if weight < 0]
        needed = {
            condition
            for rule, weight in self.weights.items()
            if weight > 0
            for condition in rule
        }
        against += [
            (condition._replace(above=not condition.above),)
            for condition in sorted(needed)
        ]
        texts = [
            when(_compile_rule(rule), " and ".join(map(str, rule)))
            for rule in dict.fromkeys(against)
        ]
        return array_compact(array(*texts).cast("array<string>"))


def fit_rule_ensemble(
    names: Sequence[str],
    values: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 30,
    depth: int = 3,
    lasso: float = 0.002,
) -> RuleEnsemble:
    """Learn from the rows of ``values``. Unless the ``labels`` differ, the model is their smoothed rate."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    columns = dict(zip(names, values.T))
    # Of the rules that divide the sample alike, the shortest stands for all.
    distinct: dict[bytes, tuple[Rule, np.ndarray]] = {}
    for rule in sorted(
        _boosted_paths(names, values, labels, prior, n_trees, depth), key=len
    ):
        holds = np.all(
            [condition.holds(columns[condition.feature]) for condition in rule], axis=0
        )
        distinct.setdefault(np.packbits(holds ^ holds[0]).tobytes(), (rule, holds))
    if not distinct:
        return RuleEnsemble(prior, {})
    rules, outcomes = zip(*distinct.values())
    cases, case_of = np.unique(
        np.packbits(outcomes, axis=0).T, axis=0, return_inverse=True
    )
    counts = np.bincount(case_of)
    features = np.unpackbits(cases, axis=1, count=len(rules))
    intercept, weights = fit_logistic(
        features, np.bincount(case_of, labels) / counts, counts, lasso
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def _compile_rule(rule: Rule) -> Column:
    return reduce(
        operator.and_, (condition.holds(col(condition.feature)) for condition in rule)
    )


def _boosted_paths(
    names: Sequence[str],
    values: np.ndarray,
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    depth: int,
) -> Iterator[Rule]:
    """The paths to all nodes of gradient-boosted trees. Each tree sees half the features, for variety."""
    edges = [_candidate_thresholds(column) for column in values.T]
    bins = [
        np.searchsorted(thresholds, column)
        for thresholds, column in zip(edges, values.T)
    ]
    random = np.random.default_rng(0)
    log_odds = np.full(len(labels), prior)
    for _ in range(n_trees):
        seen = random.permutation(len(names))[: (len(names) + 1) // 2]
        predicted = sigmoid(log_odds)
        errors, variances = labels - predicted, predicted * (1 - predicted)
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            usable = seen if len(path) < depth else []
            splits = [
                (*_find_best_split(bins[feature][rows], errors[rows]), feature)
                for feature in usable
            ]
            gain, edge, feature = max(splits, default=(0, 0, 0))
            if gain <= 1e-9:
                log_odds[rows] += (
                    _LEARNING_RATE * errors[rows].sum() / (variances[rows].sum() + 1)
                )
                continue
            is_above = bins[feature][rows] > edge
            # The smaller side comes first, so that a rule names the exception rather than its complement.
            for above in (True, False) if is_above.mean() < 0.5 else (False, True):
                longer = (
                    *path,
                    Condition(names[feature], above, float(edges[feature][edge])),
                )
                nodes.append((longer, rows[is_above == above]))
                yield longer


def _candidate_thresholds(column: np.ndarray) -> np.ndarray:
    """Midpoints between neighboring values: at the quantiles, and in the widest gaps, which quantiles tend to miss."""
    distinct = np.unique(column)
    at_quantiles = np.searchsorted(
        distinct, np.quantile(column, np.linspace(0, 1, _N_BINS), method="lower")
    )
    below = np.union1d(
        at_quantiles[at_quantiles < len(distinct) - 1],
        np.argsort(np.diff(distinct))[-_N_BINS:],
    )
    return (distinct[below] + distinct[below + 1]) / 2


def _find_best_split(bins: np.ndarray, errors: np.ndarray) -> tuple[float, int]:
    """How much squared error the best cut between two bins removes, and the last bin below that cut."""
    below = np.cumsum(np.bincount(bins))
    above = len(bins) - below
    excess = np.cumsum(np.bincount(bins, errors - errors.mean()))
    gains = (
        excess**2
        * len(bins)
        / np.maximum(below * above, 1)
        * (np.minimum(below, above) >= _MIN_LEAF_ROWS)
    )
    return float(gains.max()), int(gains.argmax())
