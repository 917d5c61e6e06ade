"""Temporal joins and daily timelines over each patient's notes, labs and pathology reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    contains,
    count_distinct,
    datediff,
    flatten,
    isnotnull,
    lit,
    lower,
    size,
    to_date,
    when,
)

from cohortforge.functions.text import folded
from cohortforge.operators.rows import filter_not_null
from cohortforge.operators.sequences import number_episodes
from cohortforge.operators.skew import count_and_find_hot_keys
from cohortforge.operators.temporal import (
    join_as_of,
    join_nearest,
    summarize_within_days,
)
from cohortforge.session import get_shuffle_partitions

# Minimum number of events that justifies an additional task once every core has one.
_EVENTS_PER_TASK = 100_000


def join_stage_as_of_collection(labs: DataFrame, daily_stages: DataFrame) -> DataFrame:
    """Join every lab row to its patient's latest stage dated on or before the collection date."""
    lab_results = labs.select("result_id", "patient_id", "test_name", "collected_at")
    stages = daily_stages.withColumnRenamed("note_date", "stage_date")
    return join_as_of(
        lab_results, to_date("collected_at"), stages, "stage_date", ["patient_id"]
    )


def count_labs_before_visits(
    notes: DataFrame, labs: DataFrame, lookback_days: int
) -> DataFrame:
    """Count distinct labs and tests per patient and note date, over that day and the previous ``lookback_days``.

    Tests are collected in panels, so they are grouped by timestamp and then by day, and shuffled as one row with an
    array of test names. Names are deduplicated, so the array stays bounded however many rows the patient has.
    """
    visit_keys = ["patient_id", "note_date"]
    lab_keys = ["patient_id", "test_name", "collected_at"]
    visits = filter_not_null(notes, *visit_keys).select(*visit_keys).distinct()
    panels = (
        filter_not_null(labs, *lab_keys)
        .groupBy("patient_id", "collected_at")
        .agg(collect_set("test_name").alias("test_names"))
    )
    distinct_test_names = array_distinct(flatten(collect_set("test_names")))
    daily_labs = panels.groupBy(
        "patient_id", to_date("collected_at").alias("lab_date")
    ).agg(
        F.sum(size("test_names")).alias("labs"),
        distinct_test_names.alias("test_names"),
        F.max("collected_at").alias("collected_at"),
    )
    aggregations = [
        coalesce(F.sum("labs"), lit(0)).alias("labs"),
        size(distinct_test_names).cast("bigint").alias("tests"),
        F.max("collected_at").alias("last_collected_at"),
    ]
    return summarize_within_days(
        visits,
        "note_date",
        daily_labs,
        "lab_date",
        ["patient_id"],
        aggregations,
        before=lookback_days,
        after=0,
    )


def compute_site_concordance(
    reports: DataFrame, dated_extractions: DataFrame, max_days: int
) -> DataFrame:
    """Join every report to the site in its patient's nearest note, and flag whether the specimen mentions that site."""
    sites = (
        filter_not_null(
            dated_extractions.withColumn("note_site", folded("primary_site")),
            "note_site",
        )
        .groupBy("patient_id", "note_date")
        .agg(F.min("note_site").alias("note_site"))
    )
    return join_nearest(
        reports, col("collected_at"), sites, "note_date", ["patient_id"], max_days
    ).select(
        *reports.columns,
        "note_site",
        datediff("note_date", "collected_at").alias("days_apart"),
        contains(lower("specimen"), "note_site").alias("concordant"),
    )


def build_daily_timeline(
    notes: DataFrame, labs: DataFrame, reports: DataFrame, max_gap_days: int
) -> DataFrame:
    """Count distinct notes, labs and reports per patient and event date, and assign each date to an episode of care."""
    sources = {
        "notes": notes.select("patient_id", "note_date", "note_id"),
        "labs": labs.select("patient_id", to_date("collected_at"), "result_id"),
        "reports": reports.select("patient_id", "collected_at", "report_id"),
    }
    event_dfs = [
        df.toDF("patient_id", "event_date", "event_id").withColumn("kind", lit(kind))
        for kind, df in sources.items()
    ]
    events = filter_not_null(
        reduce(DataFrame.union, event_dfs), "patient_id", "event_date"
    )
    return number_episodes(
        _count_per_day(events, list(sources)),
        ["patient_id"],
        "event_date",
        max_gap_days,
    )


def _count_per_day(events: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Count the distinct event ids of each kind per patient and day.

    Repartitioning by patient and day lets each task deduplicate and count without another shuffle. Hot keys too
    large for one task are pre-aggregated across many tasks, so only their counts are repartitioned. Reports are
    always pre-aggregated, because detecting their hot keys would require parsing them twice.
    """
    keys = ["patient_id", "event_date"]
    # Each task holds partial and final aggregates for both its rows and its days, so give it a third of the usual data.
    max_partitions = 3 * get_shuffle_partitions(events.sparkSession)
    is_report = col("kind") == "reports"
    n_events, is_hot = count_and_find_hot_keys(
        events.filter(~is_report), keys, partitions=max_partitions
    )
    n_partitions = min(
        max_partitions,
        n_events // _EVENTS_PER_TASK
        + events.sparkSession.sparkContext.defaultParallelism,
    )
    should_preaggregate = is_report if is_hot is None else is_report | is_hot
    preaggregated = (
        events.filter(should_preaggregate)
        .groupBy(*keys, "kind")
        .agg(count_distinct("event_id").alias("ids"))
    )
    unaggregated = events.filter(~should_preaggregate).withColumn(
        "ids", isnotnull("event_id").cast("bigint")
    )
    return (
        unaggregated.unionByName(preaggregated, allowMissingColumns=True)
        .repartition(n_partitions, *keys)
        .distinct()
        .groupBy(*keys)
        .agg(
            *(
                F.sum(when(col("kind") == kind, col("ids")).otherwise(0)).alias(kind)
                for kind in kinds
            )
        )
    )
