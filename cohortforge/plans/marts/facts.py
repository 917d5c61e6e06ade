"""DataFrame transformations for the fact tables and the cohort mart.

``traced`` lists lineage columns to propagate from the extractions to the mart. When it is non-empty, the
mart also includes ``diagnosis_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lower

from cohortforge.operators.joins import join_lookup
from cohortforge.operators.rows import filter_not_null
from cohortforge.plans.extraction.replies import DISEASE_FIELDS, LIST_KEYS

CLINICAL_COLUMNS = (
    "primary_site",
    "primary_site_code",
    "ajcc_stage",
    "tnm_stage",
    *LIST_KEYS,
)


def select_staging_columns(
    extractions: DataFrame, traced: Sequence[str] = ()
) -> DataFrame:
    """Select the typed extraction fields used by the marts, excluding the raw model response."""
    return extractions.select(
        "note_id", "patient_id", *DISEASE_FIELDS, *LIST_KEYS, *traced
    )


def with_site_code(df: DataFrame, site_codes: DataFrame) -> DataFrame:
    """Add ``primary_site_code`` by case-insensitive exact match on the label. Multiple matches duplicate the row."""
    codes = site_codes.select(
        lower("site_label").alias("_label"),
        col("icdo3_code").alias("primary_site_code"),
    )
    return join_lookup(
        df.withColumn("_label", lower("primary_site")), codes, ["_label"]
    ).drop("_label")


def compute_diagnosis_fact(
    extractions: DataFrame, site_codes: DataFrame, traced: Sequence[str] = ()
) -> DataFrame:
    """Compute the diagnosis fact: every abstracted note with its ICD-O-3 topography code."""
    coded = with_site_code(extractions, site_codes)
    return coded.select(
        col("note_id").alias("diagnosis_id"), "patient_id", *CLINICAL_COLUMNS, *traced
    )


def compute_encounter_fact(
    extractions: DataFrame, open_versions: DataFrame
) -> DataFrame:
    """Compute the encounter fact: every abstracted note with the start time of its patient's open version."""
    notes = extractions.select(
        col("note_id").alias("encounter_id"), "patient_id", *DISEASE_FIELDS
    )
    return join_lookup(notes, _select_version_starts(open_versions), ["patient_id"])


def compute_cohort_mart(
    open_versions: DataFrame, diagnosis_fact: DataFrame, traced: Sequence[str] = ()
) -> DataFrame:
    """Return one row per current patient and diagnosis, or one row with nulls for a patient with no diagnosis.

    A patient has one row per note, not per historical version, so use a distinct count to count patients.
    """
    diagnoses = filter_not_null(diagnosis_fact, "patient_id")
    patients = _select_version_starts(open_versions)
    # Use an inner join plus an anti join: a left join from patients could not split keys with very many diagnoses.
    matched = join_lookup(diagnoses, patients, ["patient_id"], "inner")
    unmatched = patients.join(
        diagnoses.select("patient_id").distinct(), "patient_id", "left_anti"
    )
    mart = matched.unionByName(unmatched, allowMissingColumns=True)
    lineage_columns = ["diagnosis_id", *traced] if traced else []
    return mart.select(
        "patient_id", *lineage_columns, *CLINICAL_COLUMNS, "patient_version_from"
    )


def with_lab_counts(mart: DataFrame, labs: DataFrame) -> DataFrame:
    """Add each patient's ``lab_count``. Labs are aggregated before the join to avoid fan-out."""
    counts = labs.groupBy("patient_id").agg(count("*").alias("lab_count"))
    return join_lookup(mart, counts, ["patient_id"]).fillna(0, ["lab_count"])


def _select_version_starts(open_versions: DataFrame) -> DataFrame:
    return open_versions.select(
        "patient_id", col("valid_from").alias("patient_version_from")
    )
