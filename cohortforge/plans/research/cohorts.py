"""Study cohort selection and case-control matching."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    flatten,
    inline,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from cohortforge.functions.stages import ADVANCED_STAGES
from cohortforge.functions.text import to_folded_set
from cohortforge.functions.times import wall_clock
from cohortforge.operators.latest import top_n_per_key
from cohortforge.operators.rows import filter_not_null
from cohortforge.operators.temporal import with_nearby_events
from cohortforge.plans.labs.statistics import filter_numeric_labs

CRITERIA = ("stage", "register", "age", "treatment", "lab")


@dataclass(frozen=True)
class StudyCriteria:
    """Study eligibility criteria. ``lab_limit`` applies to the patient's latest numeric result in ``lab_year``."""

    stages: Sequence[str] = ADVANCED_STAGES
    born_from: date = date(1946, 1, 1)
    born_through: date = date(2007, 12, 31)
    excluded_treatment: str = "radiotherapy"
    lab_test: str = "Creatinine"
    lab_year: int = 2025
    lab_limit: float = 1.5


def screen_patients(
    extractions: DataFrame,
    labs: DataFrame,
    demographics: DataFrame,
    criteria: StudyCriteria,
) -> DataFrame:
    """Return every mart patient with an ``included`` flag and their first failed criterion in ``excluded_by``."""
    has_excluded_treatment = array_contains(
        to_folded_set("treatments"), criteria.excluded_treatment.lower()
    )
    patients = (
        filter_not_null(extractions, "patient_id")
        .groupBy("patient_id")
        .agg(
            count_if(col("ajcc_stage").isin(list(criteria.stages))).alias(
                "staged_notes"
            ),
            count_if(has_excluded_treatment).alias("treated_notes"),
        )
    )
    start, end = (
        wall_clock(datetime(criteria.lab_year + offset, 1, 1)) for offset in (0, 1)
    )
    collected_at = col("collected_at")
    lab_results = labs.filter(
        (col("test_name") == criteria.lab_test)
        & (collected_at >= start)
        & (collected_at < end)
    )
    latest_labs = (
        filter_numeric_labs(lab_results)
        .groupBy("patient_id")
        .agg(F.max(struct(collected_at, "value")).alias("lab"))
    )
    registry = demographics.withColumn("alive", isnull("death_date"))
    conditions = {
        "stage": col("staged_notes") > 0,
        "register": col("alive"),
        "age": col("birth_date").between(criteria.born_from, criteria.born_through),
        "treatment": col("treated_notes") == 0,
        "lab": col("lab.value") <= criteria.lab_limit,
    }
    # A condition that evaluates to null counts as a failure.
    excluded_by = coalesce(
        *(when(~conditions[name].eqNullSafe(True), name) for name in CRITERIA)
    )
    screening_data = patients.join(registry, "patient_id", "left").join(
        latest_labs, "patient_id", "left"
    )
    return screening_data.select(
        "patient_id",
        excluded_by.isNull().alias("included"),
        excluded_by.alias("excluded_by"),
    )


def compute_attrition(screened: DataFrame) -> DataFrame:
    """Count the patients ``excluded`` by each criterion, in order, and those ``remaining`` after it."""
    excluded_by = col("excluded_by")
    steps = [
        struct(
            lit(step).alias("step"),
            lit(name).alias("criterion"),
            count_if(excluded_by == name).alias("excluded"),
            (count("*") - count_if(excluded_by.isin(*CRITERIA[:step]))).alias(
                "remaining"
            ),
        )
        for step, name in enumerate(CRITERIA, start=1)
    ]
    return screened.agg(array(*steps).alias("steps")).select(inline("steps"))


def match_controls(
    extractions: DataFrame,
    demographics: DataFrame,
    case_stage: str,
    per_case: int,
    max_days_apart: int,
) -> DataFrame:
    """Match each patient ever at ``case_stage`` to the controls nearest in age with the same sex and clinic.

    The best ``per_case`` controls must be among the ``per_case`` lowest ids on each of the ``per_case`` nearest birth
    dates on either side. Comparing only those candidates avoids an all-pairs join within a large clinic.
    """
    stratum_keys = ["sex", "clinic_id"]
    match_keys = [*stratum_keys, "birth_date"]
    case_flags = extractions.groupBy("patient_id").agg(
        (count_if(col("ajcc_stage") == case_stage) > 0).alias("is_case")
    )
    eligible = case_flags.join(
        filter_not_null(demographics, *match_keys).select("patient_id", *match_keys),
        "patient_id",
    )
    controls = (
        top_n_per_key(
            eligible.filter("NOT is_case"),
            match_keys,
            ["patient_id"],
            per_case,
            "place",
        )
        .groupBy(*match_keys)
        .agg(collect_list("patient_id").alias("control_ids"))
    )
    birth_date = col("birth_date")
    cases = with_nearby_events(
        eligible.filter("is_case"),
        birth_date,
        controls,
        "birth_date",
        stratum_keys,
        per_case,
        per_case,
    )

    def build_candidates(control_group: Column) -> Column:
        days_apart = F.abs(datediff(control_group["birth_date"], birth_date)).alias(
            "days_apart"
        )
        return transform(
            control_group["control_ids"],
            lambda control_id: struct(days_apart, control_id.alias("control_id")),
        )

    best_matches = F.slice(
        sort_array(flatten(transform("nearby", build_candidates))), 1, per_case
    )
    return (
        cases.select(
            col("patient_id").alias("case_id"),
            posexplode(best_matches).alias("place", "match"),
        )
        .select(
            "case_id",
            (col("place") + 1).alias("match_no"),
            "match.control_id",
            "match.days_apart",
        )
        .filter(col("days_apart") <= max_days_apart)
    )
