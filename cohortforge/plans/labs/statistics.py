"""Statistics on landed lab results. Test names are matched exactly, and only plain numbers are parsed as values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    percentile_approx,
    regr_slope,
    struct,
    to_date,
    trunc,
    unix_date,
    when,
)

from cohortforge.functions.casts import strict_number
from cohortforge.functions.times import (
    DAYS_PER_YEAR,
    SECONDS_PER_DAY,
    wall_clock,
    whole_seconds_between,
)
from cohortforge.operators.outliers import clip_outliers
from cohortforge.operators.quantiles import exact_percentiles
from cohortforge.operators.rows import compute_once, filter_not_null
from cohortforge.operators.skew import build_hot_key_predicate
from cohortforge.session import checkpoint

PANEL_TESTS = ("PSA", "Hemoglobin", "Platelets", "Creatinine", "Albumin", "LDH")

# The relative rank error of approximate percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 500
# Slopes don't depend on the origin, but a recent one preserves more precision.
_TIME_ORIGIN = datetime(2025, 1, 1)
_SERIES_KEYS = ("patient_id", "test_name")
# AQE sizes tasks by compressed bytes, which greatly underestimates the memory these rows need in a hash table.
_TREND_ROWS_PER_TASK = 500_000


def filter_numeric_labs(labs: DataFrame, *required_columns: str) -> DataFrame:
    """Return rows with a numeric result, parsed into ``value``, and no nulls in ``required_columns``."""
    non_null = filter_not_null(labs, "test_value", *required_columns)
    return filter_not_null(
        compute_once(non_null, "value", strict_number(col("test_value"))), "value"
    )


def compute_arrival_lag(labs: DataFrame) -> DataFrame:
    """Compute undated, early and late row counts and the exact median and 95th percentile lag per load month."""
    lag = col("lag")
    grouped = labs.groupBy(
        trunc(to_date("_loaded_at"), "month").alias("load_month"),
        whole_seconds_between(col("collected_at"), col("_loaded_at")).alias("lag"),
    )
    histogram = checkpoint(grouped.count())

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    counts = histogram.groupBy("load_month").agg(
        F.sum("count").alias("landed_rows"),
        count_rows_where(lag.isNull()).alias("undated_rows"),
        count_rows_where(lag < 0).alias("early_rows"),
        count_rows_where(lag > SECONDS_PER_DAY).alias("late_rows"),
    )
    percentiles = exact_percentiles(
        histogram.filter(lag >= 0),
        ["load_month"],
        "lag",
        {"median_lag": 50, "p95_lag": 95},
    )
    return counts.join(percentiles, "load_month", "left")


def compute_quarterly_percentiles(labs: DataFrame) -> DataFrame:
    """Compute the value count and approximate 5th, 50th and 95th percentiles per test and collection quarter."""
    grouped = filter_numeric_labs(labs, "test_name", "collected_at").groupBy(
        "test_name", trunc(to_date("collected_at"), "quarter").alias("quarter_start")
    )
    percentiles = percentile_approx("value", [0.05, 0.5, 0.95], _PERCENTILE_ACCURACY)
    return grouped.agg(
        count("*").alias("value_count"),
        *(percentiles[i].alias(name) for i, name in enumerate(("p05", "p50", "p95"))),
    )


def estimate_reference_ranges(labs: DataFrame, deviations: float) -> DataFrame:
    """Estimate each test's range and mean after iterative outlier removal."""
    clipped = clip_outliers(
        filter_numeric_labs(labs, "test_name"), "test_name", "value", deviations
    )
    return clipped.withColumnsRenamed(
        {name: f"{name}_value" for name in ("low", "high", "mean")}
    )


def compute_trends(
    labs: DataFrame, rows_per_task: int = _TREND_ROWS_PER_TASK
) -> DataFrame:
    """Fit a least-squares slope to each deduplicated (patient, test) series with at least three distinct days.

    Inputs above ``rows_per_task`` rows are repartitioned by series key, with the partition count scaled to the
    row count. Series with hot keys are instead deduplicated before the shuffle and use partial aggregation.
    """
    values = filter_numeric_labs(labs, *_SERIES_KEYS, "collected_at").select(
        *_SERIES_KEYS, "collected_at", "value"
    )
    n_rows = labs.count()
    if n_rows <= rows_per_task:
        return _fit_linear_trends(values)
    n_partitions = max(
        labs.sparkSession.sparkContext.defaultParallelism, n_rows // rows_per_task + 1
    )
    is_hot = build_hot_key_predicate(labs, _SERIES_KEYS, partitions=n_partitions)
    if is_hot is None:
        return _fit_linear_trends(values.repartition(n_partitions, *_SERIES_KEYS))
    return _fit_linear_trends(
        values.filter(~is_hot).repartition(n_partitions, *_SERIES_KEYS)
    ).union(_fit_linear_trends(values.filter(is_hot)))


def _fit_linear_trends(values: DataFrame) -> DataFrame:
    measurements = values.distinct()
    elapsed = (
        (col("collected_at") - wall_clock(_TIME_ORIGIN))
        .cast("decimal(18, 6)")
        .cast("double")
    )
    return (
        measurements.withColumns(
            {"day": unix_date(to_date("collected_at")), "elapsed": elapsed}
        )
        .groupBy(*_SERIES_KEYS)
        .agg(
            _has_three_distinct_values(col("day")).alias("enough_days"),
            count("*").alias("measurements"),
            F.min("collected_at").alias("first_at"),
            F.max("collected_at").alias("last_at"),
            avg("value").alias("mean_value"),
            (regr_slope("value", "elapsed") * (SECONDS_PER_DAY * DAYS_PER_YEAR)).alias(
                "slope_per_year"
            ),
        )
        .filter("enough_days")
        .drop("enough_days")
    )


def _has_three_distinct_values(column: Column) -> Column:
    """Check whether a group has at least three distinct integers, avoiding the extra shuffle of ``count_distinct``.

    This holds if a value lies strictly between the min and max, i.e. the sum of (x - low)(high - x) is positive.
    """
    x = column.cast("decimal(10, 0)")
    low, high = F.min(x), F.max(x)
    return (low + high) * F.sum(x) - F.sum(x * x) - count(x) * low * high > 0


def get_latest_panel(labs: DataFrame, tests: Sequence[str]) -> DataFrame:
    """Pivot each patient's latest results into one column per test. Load time breaks ties in favor of corrections."""
    panel_labs = filter_numeric_labs(
        labs.filter(col("test_name").isin(*tests)), "patient_id", "collected_at"
    )
    result = struct("collected_at", "_loaded_at", "value")
    return panel_labs.groupBy("patient_id").agg(
        *(
            F.max(when(col("test_name") == test, result))["value"].alias(test.lower())
            for test in tests
        ),
        F.max("collected_at").alias("last_collected_at"),
    )
