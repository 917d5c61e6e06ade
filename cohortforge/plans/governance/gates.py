"""Data quality gates.

Every input row is written to ``staging.<subject>_passed`` or, with its rejection ``reasons``, to
``quarantine.<subject>``. ``audit.<subject>_gate`` reports how many rows failed each check.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, count_if, isnull, lit, size

from cohortforge.functions.stages import STAGES
from cohortforge.operators.checks import failed_checks, flag_duplicates
from cohortforge.operators.joins import broadcast_if_small, join_lookup
from cohortforge.operators.rows import filter_not_null
from cohortforge.sources.warehouse import Warehouse


class ValidationResult(NamedTuple):
    """The stored tables of passed and quarantined rows."""

    passed: DataFrame
    quarantined: DataFrame


def validate_extractions(
    extractions: DataFrame, warehouse: Warehouse
) -> ValidationResult:
    """Apply the marts' data tests as row-level checks before the marts are built."""
    checks = {
        "null_note_id": isnull("note_id"),
        "repeated_note_id": col("_repeated"),
        "null_patient_id": isnull("patient_id"),
        "bad_stage": ~col("ajcc_stage").isin(*STAGES),
    }
    flagged = flag_duplicates(extractions, "note_id", "_repeated")
    checked = flagged.select(
        *extractions.columns, failed_checks(checks).alias("reasons")
    )
    return _write_validation_results(checked, checks, warehouse, "note_extractions")


def validate_labs(
    labs: DataFrame, demographics: DataFrame, warehouse: Warehouse
) -> ValidationResult:
    """Quarantine lab rows lacking a valid result id, patient, test or collection time. Outliers and duplicates pass."""
    return _write_validation_results(
        with_lab_rejection_reasons(labs, demographics),
        _build_lab_checks(),
        warehouse,
        "lab_results",
    )


def with_lab_rejection_reasons(labs: DataFrame, demographics: DataFrame) -> DataFrame:
    """Add the ``reasons`` for which :func:`validate_labs` would quarantine each row.

    Only the distinct patient ids are joined to ``demographics``. The unknown ids are usually few enough to
    broadcast, which avoids shuffling or sorting the lab rows regardless of the size of ``demographics``.
    """
    patient_ids = filter_not_null(labs.select("patient_id"), "patient_id").distinct()
    unknown_ids = join_lookup(
        patient_ids, demographics.select("patient_id"), ["patient_id"], "left_anti"
    )
    flagged = join_lookup(
        labs,
        broadcast_if_small(unknown_ids.withColumn("_unknown", lit(True))),
        ["patient_id"],
    )
    return flagged.select(
        *labs.columns, failed_checks(_build_lab_checks()).alias("reasons")
    )


def _build_lab_checks() -> dict[str, Column]:
    return {
        "null_result_id": isnull("result_id"),
        "null_patient_id": isnull("patient_id"),
        "unknown_patient": col("_unknown"),
        "null_test_name": isnull("test_name"),
        "null_collected_at": isnull("collected_at"),
        "collected_after_load": col("collected_at") > col("_loaded_at"),
    }


def _write_validation_results(
    checked: DataFrame, reasons: Iterable[str], warehouse: Warehouse, subject: str
) -> ValidationResult:
    passed, quarantined = warehouse.replace_split(
        checked,
        size("reasons") == 0,
        f"staging.{subject}_passed",
        f"quarantine.{subject}",
    )
    counts = quarantined.agg(
        *(
            count_if(array_contains("reasons", reason)).alias(reason)
            for reason in reasons
        )
    )
    warehouse.report(f"audit.{subject}_gate", counts.first().asDict())
    return ValidationResult(passed, quarantined)
