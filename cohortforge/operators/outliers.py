"""Iterative outlier removal (sigma clipping)."""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, floor, log2, max_by, var_pop

from cohortforge.operators.joins import join_lookup
from cohortforge.session import scratch_table, materialize_with_metric

_CLIP_RESULT_SCHEMA = "seen bigint, kept_count bigint, low double, high double, mean double, settled boolean"


def clip_outliers(
    df: DataFrame, key: str, value_col: str, deviations: float, resolution: int = 4096
) -> DataFrame:
    """Per ``key``, drop values more than ``deviations`` sample standard deviations from the mean until convergence.

    Returns ``value_count``, ``kept_count``, and the ``low``, ``high`` and ``mean`` of the remaining values.

    The result is exact without collecting a key's values in one task. Spark aggregates them into a histogram with
    ``resolution`` buckets per power of two, and the iterations run on that. A key is rescanned, within the new
    bounds, only when a threshold falls inside a bucket. Values with few significant digits need a single pass.
    """
    pending = df.select(key, col(value_col).alias("value"))
    schema = f"{key} {df.schema[key].dataType.simpleString()}, {_CLIP_RESULT_SCHEMA}"
    source, pass_results = pending, []
    while True:
        histogram = pending.groupBy(
            key, _log_bucket(col("value"), resolution).alias("bucket")
        ).agg(
            F.count("*").alias("n"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        clip = partial(_clip_histogram, key=key, deviations=deviations)
        result = histogram.groupBy(key).applyInArrow(
            lambda buckets: clip(buckets), schema
        )
        result, n_unconverged = materialize_with_metric(
            result, count_if(~col("settled"))
        )
        pass_results.append(result)
        if not n_unconverged:
            break
        bounds = result.filter("NOT settled").select(key, "low", "high")
        pending = join_lookup(source, bounds, [key], "inner", match_nulls=True).filter(
            "value BETWEEN low AND high"
        )
        if len(pass_results) == 1:
            # Materialize the remaining values so later passes don't recompute the upstream lineage.
            source = pending = scratch_table(pending.select(key, "value"))
    final_aggs = [
        max_by(name, "settled").alias(name)
        for name in ("kept_count", "low", "high", "mean")
    ]
    return (
        reduce(DataFrame.union, pass_results)
        .groupBy(key)
        .agg(F.max("seen").alias("value_count"), *final_aggs)
    )


def _log_bucket(value: Column, resolution: int) -> Column:
    """Return a logarithmic bucket id. The range of doubles bounds the bucket count, and zero gets its own bucket."""
    return floor(log2(F.abs(value)) * resolution) * 2 + (value < 0).cast("int")


def _clip_histogram(buckets: pa.Table, key: str, deviations: float) -> pa.Table:
    """Sigma-clip one key's histogram until it converges or a threshold falls inside a bucket."""
    buckets = buckets.sort_by("low")
    n, means, variances, lows, highs = (
        buckets[c].to_numpy() for c in ("n", "mean", "variance", "low", "high")
    )
    is_inlier = np.ones(len(n), dtype=bool)
    while True:
        count = n[is_inlier].sum()
        low = lows[is_inlier].min()
        high = highs[is_inlier].max()
        mean = np.clip(np.average(means[is_inlier], weights=n[is_inlier]), low, high)
        sum_of_squares = n[is_inlier] @ (
            variances[is_inlier] + (means[is_inlier] - mean) ** 2
        )
        max_distance = deviations * np.sqrt(sum_of_squares / max(count - 1, 1))
        converged = low == high or not (
            low < mean - max_distance or high > mean + max_distance
        )
        if converged:
            break
        low = max(low, mean - max_distance)
        high = min(high, mean + max_distance)
        is_inlier = (highs >= low) & (lows <= high)
        if lows[is_inlier].min() < low or highs[is_inlier].max() > high:
            break
    stats = {
        "seen": n.sum(),
        "kept_count": count,
        "low": low,
        "high": high,
        "mean": mean,
        "settled": converged,
    }
    return pa.table(
        {key: buckets[key][:1], **{name: [value] for name, value in stats.items()}}
    )
