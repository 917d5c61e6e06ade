"""Entry points for the scheduled loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cohortforge.plans import DEFAULT_RUN_TIME
from cohortforge.plans.ingest import arrivals, labs, notes, pathology
from cohortforge.schemas import LAB_CSV_TEXT_SCHEMA, NOTE_CSV_SCHEMA
from cohortforge.sources.database import Database
from cohortforge.sources.inputs import (
    has_external_parquet,
    list_files,
    read_csv_records,
    read_files,
    read_texts,
)
from cohortforge.sources.warehouse import Warehouse


def load_note_files(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    run_id: str = "run-1",
) -> DataFrame:
    """Load new note exports, skipping bad records, and return the raw notes table.

    A malformed line must not block the nightly load, so records with a wrong field count or an invalid date
    go to ``quarantine.note_records`` and the rest to ``raw.clinical_notes``. No file is loaded twice.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    records = read_csv_records(spark, data_dir, "note_files", NOTE_CSV_SCHEMA)
    notes.load_notes(
        list_files(spark, data_dir, "note_files"), records, warehouse, run_time, run_id
    )
    return warehouse.read(notes.NOTES_TABLE)


def note_load_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    run_id: str = "run-1",
) -> DataFrame:
    """Load new note exports and return per-file counts of records read, loaded and rejected.

    Bad records don't fail the load, so a change in the export format shows up here as a ``partial`` or
    ``failed`` status. The report is stored in ``audit.note_load_report``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    load_note_files(spark, data_dir, warehouse, run_time, run_id)
    return warehouse.read(notes.REPORT_TABLE)


def land_pathology_files(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Land new pathology files as raw JSON, one row per report with its source file.

    No schema is applied yet, so unmodelled keys are preserved in ``raw.pathology_json``. Only paths
    that contain ``pathology`` and end in ``.json`` are loaded; malformed files are recorded in
    ``quarantine.pathology_files``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    pathology.land_reports(
        read_files(spark, data_dir, "pathology_files"), warehouse, run_time
    )
    return pathology.list_landed_reports(warehouse.read(pathology.LANDING_TABLE))


def pathology_files_to_staging(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Append new pathology files to the landing table and rebuild the typed staging table.

    ``staging.pathology`` has one row per landed JSON element. It is fully refreshed so that schema changes
    also apply to historical reports. Reports with an invalid date go to ``quarantine.pathology_reports``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if has_external_parquet(spark, data_dir, "raw_pathology_json"):
        pathology.bootstrap_landing_table(
            read_texts(spark, data_dir, "raw_pathology_json"), warehouse
        )
    pathology.land_reports(
        read_files(spark, data_dir, "pathology_files"), warehouse, run_time
    )
    return pathology.stage_reports(warehouse)


def pathology_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types of landed pathology reports to detect upstream schema drift.

    Returns one row per top-level key and JSON type, with its share of reports and when it was first and last seen.
    """
    return pathology.profile_schema_drift(
        read_texts(spark, data_dir, "raw_pathology_json")
    )


def curate_batch_lab_files(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    enforce_names: bool = False,
) -> DataFrame:
    """Land batch lab files as text, then parse their collection timestamps and rebuild the curated table.

    Landing as text allows invalid timestamps to be repaired later. Returns every landed record, with ``curated``
    indicating whether it was written to ``staging.lab_results_curated``. With ``enforce_names``, only files that
    pass :func:`gate_lab_files_by_name` are loaded.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    files = list_files(spark, data_dir, "lab_files")
    if enforce_names:
        gate_lab_files_by_name(spark, data_dir, warehouse)
        files = warehouse.read(arrivals.ACCEPTED_FILES_TABLE)
    records = read_csv_records(spark, data_dir, "lab_files", LAB_CSV_TEXT_SCHEMA)
    labs.land_as_text(
        labs.filter_by_folders(files, labs.BATCH_FOLDER),
        labs.filter_by_folders(records, labs.BATCH_FOLDER),
        warehouse,
    )
    return labs.curate_labs(warehouse)


def gate_lab_files_by_name(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate file names in the lab landing folders, accepting valid ones and alerting on the rest.

    A file not named ``lab_results_YYYYMMDD_<id>.csv`` was probably uploaded by mistake. Each file is recorded
    once, in ``raw.accepted_lab_files`` or ``audit.file_name_alerts``, and returned with its validation result.
    """
    landing_files = labs.filter_by_folders(
        list_files(spark, data_dir, "lab_files"), labs.STREAM_FOLDER, labs.BATCH_FOLDER
    )
    return arrivals.validate_file_names(
        landing_files, warehouse or Warehouse.scratch(spark)
    )


def reconcile_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile arrival notifications with stored lab files to find files that would never be ingested.

    Returns one row per path with its status (``matched``, ``unannounced`` or ``missing``), notification count
    and the delay until its first notification.
    """
    return arrivals.reconcile_notifications(
        read_texts(spark, data_dir, "arrival_events"),
        list_files(spark, data_dir, "lab_files"),
    )
