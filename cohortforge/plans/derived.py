"""Readers for derived tables used by downstream jobs.

If the data directory is a warehouse where the table is already materialized, it is read directly. Otherwise it
is computed from the source tables on demand, so no upstream job has to run first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from cohortforge.operators.rows import filter_not_null
from cohortforge.plans.labs import staging
from cohortforge.plans.marts import build, facts
from cohortforge.sources.inputs import read_table, read_tables
from cohortforge.sources.warehouse import Warehouse


def read_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the diagnosis fact table."""

    def derive() -> DataFrame:
        return facts.compute_diagnosis_fact(
            *read_tables(spark, data_dir, "note_extractions", "site_codes")
        )

    return _read_or_derive(spark, data_dir, build.DIAGNOSES_TABLE, derive)


def read_mart(spark: SparkSession, data_dir: str, coded: bool = True) -> DataFrame:
    """Read the patient and clinical columns of the cohort mart.

    Site coding only adds a column and duplicates rows, so callers that count distinct values can pass ``coded=False``.
    """

    def derive() -> DataFrame:
        df = (
            read_diagnoses(spark, data_dir)
            if coded
            else read_table(spark, data_dir, "note_extractions")
        )
        return filter_not_null(df, "patient_id")

    return _read_or_derive(spark, data_dir, build.COHORT_MART_TABLE, derive)


def read_staged_labs(
    spark: SparkSession, data_dir: str, only: Column | None = None
) -> DataFrame:
    """Read the lab results staged by the five-minute merges. ``only`` may filter on ID, test or collection time."""

    def derive() -> DataFrame:
        return staging.compute_staged_labs(
            read_table(spark, data_dir, "raw_lab_results"), only=only
        )

    staged = _read_or_derive(spark, data_dir, staging.STAGING_TABLE, derive)
    return staged if only is None else staged.filter(only)


def _read_or_derive(
    spark: SparkSession, data_dir: str, table_name: str, derive: Callable[[], DataFrame]
) -> DataFrame:
    table = Warehouse(spark, data_dir).table(table_name)
    return table.read() if table.exists() else derive()
