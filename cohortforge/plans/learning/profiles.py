"""Cluster patients by their blood test results."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit, log, stddev_pop, when

from cohortforge.plans.labs.statistics import filter_numeric_labs
from cohortforge.session import checkpoint, run_concurrently

PROFILE_TESTS = (
    "Hemoglobin",
    "Platelets",
    "Leukocytes",
    "Creatinine",
    "Albumin",
    "LDH",
)

_MIN_TASKS = 8
_PATIENTS_PER_TASK = 250_000
# K-means can converge to a poor local optimum, so keep the best of several initializations.
_KMEANS_NUM_STARTS = 3
_MAX_ITERATIONS = 5000
# Floating-point sums vary slightly with row order; rounding to this many decimals makes them reproducible.
_STABLE_DECIMALS = 10


def cluster_patients(
    labs: DataFrame, tests: Sequence[str], n_clusters: int, seed: int
) -> DataFrame:
    """Return the ``cluster_id`` and ``squared_distance`` to the centroid for each patient who has all ``tests``.

    The features are each patient's mean log value per test, standardized across these patients.
    Raises ``ArithmeticError`` if k-means does not converge.
    """
    profiles = checkpoint(_build_log_features(labs, tests))
    feature_names = profiles.columns[1:]
    count, means, stddevs = profiles.agg(
        F.count("*"),
        array(*map(avg, feature_names)),
        array(*map(stddev_pop, feature_names)),
    ).first()
    # MLlib requires arrays with non-nullable elements.
    z_scores = [
        coalesce((col(name) - mean) / stddev, lit(0.0))
        for name, mean, stddev in zip(feature_names, means, stddevs)
        if round(stddev or 0, _STABLE_DECIMALS)
    ]
    if not z_scores:
        return profiles.select(
            "patient_id", lit(0).alias("cluster_id"), lit(0.0).alias("squared_distance")
        )
    assigned = _fit_best_kmeans(
        profiles.select("patient_id", array(*z_scores).alias("features")),
        count,
        n_clusters,
        seed,
    )

    features = [col("features")[i] for i in range(len(z_scores))]
    centroids = dict(
        assigned.groupBy("cluster_id").agg(array(*map(avg, features))).collect()
    )
    centroid = coalesce(
        *(
            when(col("cluster_id") == cluster, lit(center))
            for cluster, center in centroids.items()
        )
    )
    distance = sum(
        (feature - col("mean")[i]) ** 2 for i, feature in enumerate(features)
    )
    return assigned.withColumn("mean", centroid).select(
        "patient_id", "cluster_id", distance.alias("squared_distance")
    )


def _build_log_features(labs: DataFrame, tests: Sequence[str]) -> DataFrame:
    values = filter_numeric_labs(
        labs.filter(col("test_name").isin(*tests)), "patient_id"
    ).filter("value > 0")
    means = [
        F.round(
            avg(when(col("test_name") == test, log("value"))), _STABLE_DECIMALS
        ).alias(f"test_{i}")
        for i, test in enumerate(tests)
    ]
    return values.groupBy("patient_id").agg(*means).dropna()


def _fit_best_kmeans(
    features: DataFrame, count: int, n_clusters: int, seed: int
) -> DataFrame:
    # Initial centroids are sampled by row position, so partition and sort deterministically for reproducible runs.
    n_partitions = max(_MIN_TASKS, count // _PATIENTS_PER_TASK)
    partitioned = checkpoint(
        features.repartition(n_partitions, "patient_id").sortWithinPartitions(
            "patient_id"
        )
    )
    estimators = [
        KMeans(
            k=n_clusters,
            seed=seed + i,
            maxIter=_MAX_ITERATIONS,
            predictionCol="cluster_id",
        )
        for i in range(_KMEANS_NUM_STARTS)
    ]
    models = run_concurrently(
        features.sparkSession,
        *(partial(estimator.fit, partitioned) for estimator in estimators),
    )
    if any(model.summary.numIter >= _MAX_ITERATIONS for model in models):
        raise ArithmeticError(f"K-means has not converged in {_MAX_ITERATIONS} passes.")
    best_model = min(
        models,
        key=lambda model: round(model.summary.trainingCost / count, _STABLE_DECIMALS),
    )
    return best_model.transform(partitioned)
