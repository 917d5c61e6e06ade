"""Audit sources for freshness and for consistency with each other and with the crosswalk."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lag,
    lit,
    lower,
    max_by,
    to_date,
)

from cohortforge.operators.rows import literal_rows, filter_not_null
from cohortforge.operators.similarity import find_closest_match


def compute_source_coverage(
    sources: Mapping[str, DataFrame], weighed: str, weight: str
) -> DataFrame:
    """Count patients by the combination of ``sources`` they appear in, with one boolean column per source name.

    The output column named by ``weight`` holds those patients' total row count in the source named by ``weighed``.
    """
    source = col("source")
    tagged = [
        df.select("patient_id", lit(name).alias("source"))
        for name, df in sources.items()
    ]
    patients = (
        filter_not_null(reduce(DataFrame.union, tagged), "patient_id")
        .groupBy("patient_id")
        .agg(
            *(bool_or(source == name).alias(name) for name in sources),
            count_if(source == weighed).alias(weight),
        )
    )
    return patients.groupBy(*sources).agg(
        count("*").alias("patients"), F.sum(weight).alias(weight)
    )


def compute_freshness(arrivals: Mapping[str, DataFrame], as_of: date) -> DataFrame:
    """Compute each feed's volume, last arrival and longest gap between arrivals.

    ``arrivals`` maps each feed name to a single-column DataFrame of row arrival times. The gap from the last
    arrival through the day before ``as_of`` counts like any other. Empty feeds are included, with a null
    ``days_since_last_arrival``. Rows are aggregated by day first to bound the size of the window partitions.
    """
    tagged = [
        df.toDF("arrival").withColumn("feed", lit(name))
        for name, df in arrivals.items()
    ]
    daily_counts = (
        reduce(DataFrame.union, tagged)
        .groupBy("feed", to_date("arrival").alias("day"))
        .agg(count("*").alias("rows"), F.max("arrival").alias("last_arrival"))
    )
    gap_days = (
        datediff("day", lag("day").over(Window.partitionBy("feed").orderBy("day"))) - 1
    )
    days_since_last = datediff(lit(as_of), F.max("day"))
    metrics = (
        daily_counts.withColumn("silence", gap_days)
        .groupBy("feed")
        .agg(
            F.sum("rows").alias("total_rows"),
            count("*").alias("active_days"),
            greatest(F.max("silence"), days_since_last - 1, lit(0)).alias(
                "longest_silence_days"
            ),
            F.max("last_arrival").alias("last_arrival"),
            max_by("rows", "day").alias("rows_on_last_day"),
            days_since_last.alias("days_since_last_arrival"),
        )
    )
    feeds = literal_rows(metrics.sparkSession, [{"feed": name} for name in arrivals])
    return feeds.join(metrics, "feed", "left").fillna(0, metrics.columns[:-1])


def find_unmapped_sites(
    extractions: DataFrame, site_codes: DataFrame, max_edits: int
) -> DataFrame:
    """Find sites missing from the crosswalk, with usage counts and the closest label as a suggested correction."""
    labels = site_codes.select(lower("site_label").alias("suggested_label"))
    unmapped = (
        filter_not_null(extractions, "primary_site")
        .groupBy(lower("primary_site").alias("site_text"))
        .agg(
            count("*").alias("extractions"),
            count_distinct("patient_id").alias("patients"),
        )
        .join(labels, col("site_text") == col("suggested_label"), "left_anti")
    )
    suggestions = find_closest_match(
        unmapped, "site_text", labels, "suggested_label", max_edits
    )
    return unmapped.join(suggestions, "site_text", "left")
