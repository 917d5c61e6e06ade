"""The SCD Type 2 patient dimension.

A patient's state is the site and stage from their latest note. Extractions have no clinical date, so "latest"
means the lexicographically greatest note id, and version timestamps come from the extraction runs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    stack,
    struct,
    when,
)

from cohortforge.functions.times import EPOCH, wall_clock
from cohortforge.operators.latest import max_row_per_key
from cohortforge.operators.rows import filter_not_null
from cohortforge.operators.scd2 import Scd2Dimension, to_versions
from cohortforge.operators.sequences import number_rows
from cohortforge.plans.extraction.replies import DISEASE_FIELDS
from cohortforge.sources.warehouse import Warehouse

DIMENSION_TABLE = "marts.dim_patient"

# A patient's current extraction is the maximum by these columns, with nulls sorting lowest.
PRECEDENCE_COLUMNS = ("note_id", "extracted_at", *DISEASE_FIELDS)


def get_current_patients(extractions: DataFrame) -> DataFrame:
    """Return the highest-precedence extraction for each patient."""
    candidates = filter_not_null(extractions, "patient_id").select(
        "patient_id", *PRECEDENCE_COLUMNS
    )
    return max_row_per_key(candidates, ["patient_id"], PRECEDENCE_COLUMNS)


def compute_states_by_run(extractions: DataFrame) -> DataFrame:
    """Compute each patient's state as of every run (``valid_from``) that extracted one of their notes.

    Each distinct ``extracted_at`` is a run, and its state reflects all rows up to and including that time.
    """
    cumulative_window = Window.partitionBy("patient_id").orderBy("valid_from")
    return (
        filter_not_null(extractions, "patient_id")
        .groupBy("patient_id", col("extracted_at").alias("valid_from"))
        .agg(F.max(struct(*PRECEDENCE_COLUMNS)).alias("best"))
        .withColumn("best", F.max("best").over(cumulative_window))
        .select(
            "patient_id", *(f"best.{field}" for field in DISEASE_FIELDS), "valid_from"
        )
    )


def get_patient_dimension(warehouse: Warehouse) -> Scd2Dimension:
    """Return the stored dimension. A change to a patient's site, stage or TNM opens a new version."""
    return Scd2Dimension(warehouse, DIMENSION_TABLE, ["patient_id"], DISEASE_FIELDS)


def latest_run(extractions: DataFrame) -> datetime | None:
    """Return the timestamp of the latest extraction run, or None if there are no extractions."""
    return extractions.agg(F.max("extracted_at")).first()[0]


def snapshot(
    extractions: DataFrame, warehouse: Warehouse, through: datetime | None = None
) -> Scd2Dimension:
    """Merge unapplied changes from runs up to ``through`` (default: all runs) into the stored dimension.

    A backlog of runs is merged in one pass, with the same result as merging them one at a time.
    """
    dimension = get_patient_dimension(warehouse)
    states = compute_states_by_run(extractions)
    versions = states.select(
        "patient_id",
        *DISEASE_FIELDS,
        col("valid_from").alias("loaded_at"),
        "valid_from",
    )
    dimension.merge(versions, through or latest_run(extractions) or EPOCH)
    return dimension


def snapshot_as_one_run(
    extractions: DataFrame, warehouse: Warehouse, run_time: datetime
) -> Scd2Dimension:
    """Merge all ``extractions`` as a single run at ``run_time``, regardless of when they were extracted."""
    dimension = get_patient_dimension(warehouse)
    run_timestamp = wall_clock(run_time)
    states = get_current_patients(extractions).select("patient_id", *DISEASE_FIELDS)
    dimension.merge(
        states.withColumns({"loaded_at": run_timestamp, "valid_from": run_timestamp}),
        run_time,
    )
    return dimension


def compute_cohort_by_run(extractions: DataFrame) -> DataFrame:
    """Count total, new and restaged patients per stage after each run.

    To avoid a row per patient per run, each stage interval contributes +1 at its start and -1 at its end.
    Running sums over these deltas give the counts.
    """
    stage_intervals = to_versions(
        compute_states_by_run(extractions), ["patient_id"], ["ajcc_stage"]
    )
    is_new = (
        row_number().over(Window.partitionBy("patient_id").orderBy("valid_from")) == 1
    )
    transitions = stage_intervals.withColumn(
        "kind", when(is_new, "new").otherwise("restaged")
    ).select(
        "ajcc_stage",
        stack(lit(2), "valid_from", "kind", "valid_to", lit("left")).alias(
            "run_at", "kind"
        ),
    )
    deltas = (
        filter_not_null(transitions, "run_at")
        .groupBy("ajcc_stage", "run_at")
        .agg(
            *(
                count_if(col("kind") == kind).alias(kind)
                for kind in ("new", "restaged", "left")
            )
        )
    )
    run_times = extractions.select(col("extracted_at").alias("run_at")).distinct()
    runs, run_count = number_rows(run_times, ["run_at"], "run_no")
    stage_window = Window.partitionBy("ajcc_stage").orderBy("run_no")
    running_totals = deltas.join(runs, "run_at").select(
        "ajcc_stage",
        "new",
        "restaged",
        F.sum(col("new") + col("restaged") - col("left"))
        .over(stage_window)
        .alias("patients"),
        sequence(
            "run_no", lead("run_no", default=run_count + 1).over(stage_window) - 1
        ).alias("holds_for"),
    )
    exploded = running_totals.filter("patients > 0").select(
        "*", posexplode("holds_for").alias("runs_since", "run_no")
    )
    changed_in_run = col("runs_since") == 0
    return exploded.join(runs, "run_no").select(
        "run_at",
        "ajcc_stage",
        "patients",
        *(
            when(changed_in_run, col(kind)).otherwise(0).alias(f"{kind}_patients")
            for kind in ("new", "restaged")
        ),
    )
