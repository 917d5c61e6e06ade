"""Survival analysis for subjects with a ``duration`` in whole days and a boolean ``died``.

Subjects are aggregated by day first, so every window partition is bounded by the number of distinct durations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    exp,
    expr,
    product,
    stddev_pop,
)

from cohortforge.session import checkpoint

_MAX_STEPS = 200
# Newton's method converges quadratically, so the remaining error is roughly the square of this step size.
_CONVERGENCE_TOLERANCE = 1e-6
# A standardized coefficient beyond this magnitude indicates a monotone likelihood with no finite maximum.
_MAX_EFFECT = 25.0


def kaplan_meier(subjects: DataFrame, group_col: str) -> DataFrame:
    """Compute ``at_risk``, ``deaths``, ``censored`` and Kaplan-Meier ``survival`` per group and ``duration``."""
    daily_counts = subjects.groupBy(group_col, "duration").agg(
        count_if("died").alias("deaths"), count_if(~col("died")).alias("censored")
    )
    window = Window.partitionBy(group_col)
    at_risk = F.sum(col("deaths") + col("censored")).over(
        window.orderBy(desc("duration"))
    )
    survival = product(1 - col("deaths") / col("at_risk")).over(
        window.orderBy("duration")
    )
    return daily_counts.withColumn("at_risk", at_risk).select(
        group_col,
        "duration",
        "at_risk",
        "deaths",
        "censored",
        survival.alias("survival"),
    )


@dataclass(frozen=True)
class CoxFit:
    """Result of a Cox model fit. ``coefficients`` is None if the likelihood has no unique finite maximum."""

    coefficients: dict[str, float] | None
    subjects: int
    deaths: int


def fit_cox(subjects: DataFrame, covariates: Sequence[str]) -> CoxFit:
    """Maximize the Cox partial likelihood using Newton's method, with the Breslow approximation for ties.

    Each iteration runs one aggregation over the subjects and collects a few sums per day. Raises
    ``ArithmeticError`` if the fit neither converges nor determines that no maximum exists.
    """
    subjects = checkpoint(subjects.select("duration", "died", *covariates))
    count, deaths, means, stddevs = subjects.agg(
        F.count("*"),
        count_if("died"),
        array(*map(avg, covariates)),
        array(*map(stddev_pop, covariates)),
    ).first()
    if not deaths or not all(stddevs):
        return CoxFit(None, count, deaths)
    standardized = [
        (col(name) - mean) / stddev
        for name, mean, stddev in zip(covariates, means, stddevs)
    ]
    subjects = subjects.select("duration", "died", array(*standardized).alias("x"))

    beta = np.zeros(len(covariates))
    step = np.zeros(len(covariates))
    best_log_likelihood = -np.inf
    for _ in range(_MAX_STEPS):
        log_likelihood, score, information = _log_partial_likelihood(
            subjects, beta + step
        )
        if not log_likelihood >= best_log_likelihood - 1e-9 * abs(best_log_likelihood):
            step /= 2
            continue
        beta = beta + step
        best_log_likelihood = log_likelihood
        if (
            np.abs(beta).max() > _MAX_EFFECT
            or np.linalg.eigvalsh(information)[0] < 1e-10 * deaths
        ):
            return CoxFit(None, count, deaths)
        step = np.linalg.solve(information, score)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return CoxFit(
                dict(zip(covariates, ((beta + step) / stddevs).tolist())), count, deaths
            )
    raise ArithmeticError(f"The Cox model has not converged in {_MAX_STEPS} steps.")


def _log_partial_likelihood(
    subjects: DataFrame, beta: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partial likelihood at ``beta``, its gradient and its negative Hessian."""
    indices = range(len(beta))
    weighted = subjects.withColumn(
        "w", exp(sum(col("x")[i] * float(beta[i]) for i in indices))
    )
    aggs = [
        ["count_if(died)"],
        [f"sum(if(died, x[{i}], 0))" for i in indices],
        ["sum(w)"],
        [f"sum(w * x[{i}])" for i in indices],
        [f"sum(w * x[{i}] * x[{j}])" for i in indices for j in indices],
    ]
    daily_sums = (
        weighted.groupBy("duration")
        .agg(*(expr(f"array({', '.join(exprs)})") for exprs in aggs))
        .collect()
    )
    _, deaths, death_x_sums, *moments = map(
        np.array, zip(*sorted(daily_sums, reverse=True))
    )
    # Durations are sorted in descending order, so the cumulative sums cover each day's risk set.
    weight, first_moment, second_moment = (moment.cumsum(axis=0) for moment in moments)
    mean = first_moment / weight
    information = (deaths * second_moment / weight).sum(axis=0).reshape(
        len(beta), -1
    ) - (deaths * mean).T @ mean
    log_likelihood = death_x_sums.sum(axis=0) @ beta - (deaths * np.log(weight)).sum()
    return log_likelihood, (death_x_sums - deaths * mean).sum(axis=0), information
