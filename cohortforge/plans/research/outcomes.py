"""Registry case counts and survival analysis."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    least,
    lit,
    substring,
    upper,
    when,
    year,
)

from cohortforge.functions.stages import ADVANCED_STAGES
from cohortforge.functions.times import DAYS_PER_YEAR
from cohortforge.operators.joins import join_lookup
from cohortforge.operators.latest import min_row_per_key
from cohortforge.operators.rows import literal_rows, filter_not_null
from cohortforge.operators.survival import fit_cox, kaplan_meier
from cohortforge.plans.governance.identity import PLACEHOLDER_BIRTH_DATE
from cohortforge.plans.marts.facts import with_site_code

MAX_PLAUSIBLE_AGE = 110


def count_incident_cases(
    dated_extractions: DataFrame, site_codes: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Count new cases by year, organ, sex and age band. A patient counts once per organ, on its earliest note date."""
    cases = (
        filter_not_null(
            with_site_code(dated_extractions, site_codes), "primary_site_code"
        )
        .groupBy("patient_id", substring("primary_site_code", 1, 3).alias("organ_code"))
        .agg(year(F.min("note_date")).alias("diagnosis_year"))
    )
    sex = upper("sex")
    age = col("diagnosis_year") - year("birth_date")
    return (
        join_lookup(cases, demographics, ["patient_id"])
        .groupBy(
            "diagnosis_year",
            "organ_code",
            when(sex.isin("F", "M"), sex).otherwise("U").alias("sex"),
            when(age.between(0, MAX_PLAUSIBLE_AGE), age - age % 10).alias("age_band"),
        )
        .agg(count("*").alias("cases"))
    )


def compute_follow_up(
    daily_stages: DataFrame, demographics: DataFrame, censor_date: date
) -> DataFrame:
    """Compute each registered patient's follow-up from first staging to the earlier of death and ``censor_date``."""
    baseline = min_row_per_key(
        daily_stages, ["patient_id"], ["note_date"]
    ).withColumnsRenamed({"note_date": "first_date", "ajcc_stage": "first_stage"})
    follow_up = baseline.join(demographics, "patient_id").select(
        *baseline.columns,
        "birth_date",
        "sex",
        datediff(least("death_date", lit(censor_date)), "first_date").alias("duration"),
        coalesce(col("death_date") <= censor_date, lit(False)).alias("died"),
    )
    return follow_up.filter("duration >= 0")


def compute_survival_curves(follow_up: DataFrame) -> DataFrame:
    """Compute a Kaplan-Meier curve per initial stage, with one row for each day with a death or censoring."""
    return kaplan_meier(follow_up, "first_stage").withColumnRenamed(
        "duration", "day_no"
    )


def estimate_hazard_ratios(follow_up: DataFrame) -> DataFrame:
    """Estimate hazard ratios for advanced stage, age and male sex. They are null if not identifiable from the data."""
    covariates = {
        "advanced": col("first_stage").isin(*ADVANCED_STAGES).cast("double"),
        "age_decades": datediff("first_date", "birth_date") / (10 * DAYS_PER_YEAR),
        "male": when(col("sex").isin("M", "m"), 1.0).otherwise(0.0),
    }
    fit = fit_cox(
        follow_up.filter(col("birth_date") > PLACEHOLDER_BIRTH_DATE).withColumns(
            covariates
        ),
        list(covariates),
    )
    rows = [
        {
            "term": term,
            "hazard_ratio": (
                math.exp(fit.coefficients[term]) if fit.coefficients else None
            ),
        }
        for term in covariates
    ]
    return literal_rows(follow_up.sparkSession, rows).select(
        "term",
        col("hazard_ratio").cast("double"),
        lit(fit.subjects).cast("bigint").alias("patients"),
        lit(fit.deaths).cast("bigint").alias("deaths"),
    )
