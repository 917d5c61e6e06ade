"""Disease course: each patient's stage and treatment history by note date.

Rows are aggregated to a daily grain per patient before any window function, so window partition size is bounded
by the number of days, even for a patient with very many notes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    dense_rank,
    explode,
    lag,
    lead,
    row_number,
    sort_array,
    struct,
    when,
)

from cohortforge.functions.stages import STAGES, stage_of_rank, stage_rank
from cohortforge.functions.text import to_folded_set
from cohortforge.operators.joins import join_lookup
from cohortforge.operators.rows import filter_not_null
from cohortforge.operators.scd2 import to_versions
from cohortforge.operators.sequences import number_episodes


def get_note_dates(notes: DataFrame) -> DataFrame:
    """Return the earliest ``note_date`` for each note, excluding undated notes."""
    return (
        filter_not_null(notes, "note_date")
        .groupBy("note_id")
        .agg(F.min("note_date").alias("note_date"))
    )


def get_dated_extractions(extractions: DataFrame, notes: DataFrame) -> DataFrame:
    """Join each extraction to its note's earliest ``note_date``, dropping rows with no patient id or date."""
    return join_lookup(
        filter_not_null(extractions, "patient_id"),
        get_note_dates(notes),
        ["note_id"],
        "inner",
    )


def get_highest_stage_per_date(dated_extractions: DataFrame) -> DataFrame:
    """Return the highest valid ``ajcc_stage`` per patient and ``note_date``, ignoring values not in ``STAGES``."""
    highest_stage = stage_of_rank(F.max(stage_rank(col("ajcc_stage"))))
    return (
        _filter_valid_stages(dated_extractions)
        .groupBy("patient_id", "note_date")
        .agg(highest_stage.alias("ajcc_stage"))
    )


def _filter_valid_stages(dated_extractions: DataFrame) -> DataFrame:
    return dated_extractions.filter(col("ajcc_stage").isin(*STAGES))


def compute_stage_periods(daily_stages: DataFrame) -> DataFrame:
    """Collapse a patient's consecutive rows with the same stage into periods, each valid until the next begins."""
    patient_window = Window.partitionBy("patient_id")
    ordered_window = patient_window.orderBy("valid_from")
    numbered_days = daily_stages.withColumnRenamed(
        "note_date", "valid_from"
    ).withColumns(
        {
            "day_no": row_number().over(ordered_window),
            "days": count("*").over(patient_window),
        }
    )
    next_start = coalesce(lead("day_no").over(ordered_window), col("days") + 1)
    return to_versions(numbered_days, ["patient_id"], ["ajcc_stage"]).select(
        "patient_id",
        row_number().over(ordered_window).alias("period_no"),
        "ajcc_stage",
        "valid_from",
        "valid_to",
        (next_start - col("day_no")).alias("note_days"),
    )


def compute_stage_transitions(daily_stages: DataFrame) -> DataFrame:
    """Aggregate transitions between consecutive staging dates by stage pair, including self-transitions."""
    ordered_window = Window.partitionBy("patient_id").orderBy("note_date")
    transitions = daily_stages.select(
        "patient_id",
        lag("ajcc_stage").over(ordered_window).alias("from_stage"),
        col("ajcc_stage").alias("to_stage"),
        datediff("note_date", lag("note_date").over(ordered_window)).alias("days"),
    )
    transition_stats = (
        filter_not_null(transitions, "from_stage")
        .groupBy("from_stage", "to_stage")
        .agg(
            count("*").alias("transitions"),
            count_distinct("patient_id").alias("patients"),
            avg("days").alias("mean_days"),
        )
    )
    return transition_stats.withColumn(
        "share",
        col("transitions")
        / F.sum("transitions").over(Window.partitionBy("from_stage")),
    )


def compute_progression(dated_extractions: DataFrame) -> DataFrame:
    """Return each patient's initial stage, first progression to a higher stage (if any), and prior treatments."""
    observation = struct("note_date", "ajcc_stage")
    daily_stages = get_highest_stage_per_date(dated_extractions).withColumn(
        "first", F.min(observation).over(Window.partitionBy("patient_id"))
    )
    is_progression = stage_rank(col("ajcc_stage")) > stage_rank(col("first.ajcc_stage"))
    outcomes = daily_stages.groupBy("patient_id").agg(
        F.min(observation).alias("first"),
        F.min(when(is_progression, observation)).alias("move"),
        F.max("note_date").alias("last_date"),
    )
    treatments = (
        _explode_treatments(_filter_valid_stages(dated_extractions))
        .groupBy("patient_id", "treatment")
        .agg(F.min("note_date").alias("since"))
        .groupBy("patient_id")
        .agg(sort_array(collect_list(struct("treatment", "since"))).alias("started"))
    )
    progression_date = col("move.note_date")
    prior_treatments = F.filter(
        "started",
        lambda treatment: progression_date.isNull()
        | (treatment["since"] < progression_date),
    )
    return outcomes.join(treatments, "patient_id", "left").select(
        "patient_id",
        col("first.note_date").alias("first_date"),
        col("first.ajcc_stage").alias("first_stage"),
        progression_date.alias("progressed_on"),
        col("move.ajcc_stage").alias("new_stage"),
        datediff(coalesce(progression_date, "last_date"), "first.note_date").alias(
            "days_followed"
        ),
        coalesce(prior_treatments["treatment"], array()).alias("prior_treatments"),
    )


def treatment_courses(dated_extractions: DataFrame, max_gap_days: int) -> DataFrame:
    """Sessionize treatment mentions into one row per course. Courses with the same start date share a ``line_no``."""
    keys = ["patient_id", "treatment"]
    courses = (
        number_episodes(
            _explode_treatments(dated_extractions).distinct(),
            keys,
            "note_date",
            max_gap_days,
        )
        .groupBy(*keys, "episode_no")
        .agg(
            F.min("note_date").alias("start_date"),
            F.max("note_date").alias("end_date"),
            count("*").alias("note_days"),
        )
    )
    line_no = dense_rank().over(Window.partitionBy("patient_id").orderBy("start_date"))
    return courses.drop("episode_no").withColumn("line_no", line_no)


def _explode_treatments(dated_extractions: DataFrame) -> DataFrame:
    return dated_extractions.select(
        "patient_id",
        "note_date",
        explode(to_folded_set("treatments")).alias("treatment"),
    )
