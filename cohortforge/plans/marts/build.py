"""Build the marts in dependency order and run their data tests."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from cohortforge.functions.stages import STAGES
from cohortforge.operators.checks import (
    accepted_values,
    build_check_report,
    not_null,
    unique,
)
from cohortforge.plans.marts import facts, patients
from cohortforge.schemas import WAREHOUSE_TABLE_NAMES
from cohortforge.session import run_concurrently
from cohortforge.sources.warehouse import Warehouse

CROSSWALK_TABLE = WAREHOUSE_TABLE_NAMES["site_codes"]
STAGING_VIEW = "stg_note_extractions"
DIAGNOSES_TABLE = "marts.fct_diagnoses"
ENCOUNTERS_TABLE = "marts.fct_encounter"
COHORT_MART_TABLE = "marts.cohort_data_mart"
COHORT_MART_WITH_LABS_TABLE = "marts.cohort_data_mart_with_labs"
TEST_RESULTS_TABLE = "audit.data_tests"

log = logging.getLogger(__name__)


class DataTestError(RuntimeError):
    """Raised when data tests fail. The tables and the test report have already been written."""


@dataclass(frozen=True)
class DataTestOutcome:
    """Data test results: the full ``report``, and one message per failed test in ``failures``."""

    report: DataFrame
    failures: list[str]

    def raise_on_failure(self) -> None:
        if self.failures:
            raise DataTestError("; ".join(self.failures))


def run_data_tests(
    diagnosis_fact: DataFrame, mart: DataFrame, warehouse: Warehouse
) -> DataTestOutcome:
    """Run every test on the diagnosis fact and the cohort mart, store the report and log the failures."""
    tests = {
        "fct_diagnoses": (
            diagnosis_fact,
            [not_null("diagnosis_id"), unique("diagnosis_id"), not_null("patient_id")],
        ),
        "cohort_data_mart": (
            mart,
            [not_null("patient_id"), accepted_values("ajcc_stage", STAGES)],
        ),
    }
    report = warehouse.replace(TEST_RESULTS_TABLE, build_check_report(tests))
    failures = [
        f"{row.test_name} on {row.table_name}.{row.column_name} fails for {row.failing_rows} rows"
        for row in report.filter("NOT passed").collect()
    ]
    for failure in failures:
        log.warning("Data test %s", failure)
    return DataTestOutcome(report, failures)


def build_diagnoses(
    extractions: DataFrame,
    site_codes: DataFrame,
    warehouse: Warehouse,
    traced: Sequence[str] = (),
) -> DataFrame:
    """Store the ``site_codes`` crosswalk, register the extractions as a temp view, and replace the diagnosis fact."""
    crosswalk = warehouse.replace(CROSSWALK_TABLE, site_codes)
    staged = facts.select_staging_columns(extractions, traced)
    staged.createOrReplaceTempView(STAGING_VIEW)
    return warehouse.replace(
        DIAGNOSES_TABLE, facts.compute_diagnosis_fact(staged, crosswalk, traced)
    )


def build_encounters(extractions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update the patient dimension and replace the encounter fact."""
    dimension = patients.snapshot(extractions, warehouse)
    return warehouse.replace(
        ENCOUNTERS_TABLE,
        facts.compute_encounter_fact(extractions, dimension.open_versions()),
    )


def build_mart(
    extractions: DataFrame, site_codes: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Build the diagnosis fact and the patient dimension, then rebuild the cohort mart from them."""
    diagnosis_fact, open_versions = _build_mart_inputs(
        extractions, site_codes, warehouse
    )
    return warehouse.replace(
        COHORT_MART_TABLE, facts.compute_cohort_mart(open_versions, diagnosis_fact)
    )


def rebuild_all(
    extractions: DataFrame,
    site_codes: DataFrame,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    traced: Sequence[str] = (),
) -> DataTestOutcome:
    """Merge ``extractions`` into the dimension, replace both facts and the mart, and run the data tests.

    If ``run_time`` is given, all extractions form one run at that time; otherwise each ``extracted_at`` is a run.
    Every step overwrites a table or applies only changes, so an interrupted build is safe to rerun.
    """
    diagnosis_fact, open_versions = _build_mart_inputs(
        extractions, site_codes, warehouse, run_time, traced
    )
    mart, _ = warehouse.replace_all(
        {
            COHORT_MART_TABLE: facts.compute_cohort_mart(
                open_versions, diagnosis_fact, traced
            ),
            ENCOUNTERS_TABLE: facts.compute_encounter_fact(extractions, open_versions),
        }
    )
    return run_data_tests(diagnosis_fact, mart, warehouse)


def _build_mart_inputs(
    extractions: DataFrame,
    site_codes: DataFrame,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    traced: Sequence[str] = (),
) -> list[DataFrame]:
    """Build the diagnosis fact and update the patient dimension, returning the fact and the open versions."""
    snapshot = (
        partial(patients.snapshot_as_one_run, run_time=run_time)
        if run_time
        else patients.snapshot
    )
    return run_concurrently(
        warehouse.spark,
        lambda: build_diagnoses(extractions, site_codes, warehouse, traced),
        lambda: snapshot(extractions, warehouse).open_versions(),
    )
