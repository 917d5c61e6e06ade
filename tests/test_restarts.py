"""Incremental jobs write the same tables for a single full load as for batched input with crashes and restarts."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from cohortforge import Warehouse
from cohortforge.jobs import JOBS
from cohortforge.plans.ingest import notes
from cohortforge.schemas import SOURCE_SCHEMAS
from cohortforge.session import changed_settings
from cohortforge.sources.files import BATCH_BYTES_SETTING
from tests.support import (
    add_files,
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    run_with_crashes,
    read_table_rows,
)

ARRIVAL_COLUMNS = ("_loaded_at", "arrived_at", "received_at", "extracted_at")

# Job name -> (input tables delivered in batches, side output tables that must not depend on the batching).
INCREMENTAL_JOBS = {
    "load_note_files": (
        ["note_files"],
        ["quarantine.note_records", "audit.note_load_report"],
    ),
    "pathology_files_to_staging": (
        ["pathology_files"],
        ["quarantine.pathology_files", "quarantine.pathology_reports"],
    ),
    "curate_batch_lab_files": (
        ["lab_files"],
        ["staging.lab_results_curated", "quarantine.lab_text_records"],
    ),
    "gate_lab_files_by_name": (
        ["lab_files"],
        ["raw.accepted_lab_files", "audit.file_name_alerts"],
    ),
    "snapshot_dim_patient": (["note_extractions"], []),
    "merge_lab_results_once": (["raw_lab_results"], ["quarantine.lab_results_unique"]),
    "upsert_lab_corrections": (
        ["raw_lab_results"],
        ["quarantine.lab_results_corrected"],
    ),
    "run_gated_lab_feed": (
        ["lab_files"],
        ["staging.lab_results", "quarantine.gated_lab_results", "raw.lab_results"],
    ),
    "land_labs_by_both_paths": (
        ["lab_files"],
        ["raw.lab_results", "quarantine.lab_records"],
    ),
    "stream_land_lab_files": (["lab_files"], ["quarantine.lab_records"]),
    "stream_merge_lab_results": (["raw_lab_results"], []),
    "stream_lab_files_to_staging": (
        ["lab_files"],
        ["audit.arriving_file_alerts", "staging.lab_results"],
    ),
    "stream_file_name_alerts": (["arrival_events"], ["audit.notice_alerts"]),
    "stream_daily_lab_stats": (["raw_lab_results"], []),
    "stream_lab_delta_alerts": (["raw_lab_results"], []),
    "stream_note_files_to_extractions": (
        ["note_files"],
        ["quarantine.streamed_note_records"],
    ),
    "stream_current_stage_counts": (["note_extractions"], []),
    "stream_pathology_followup": (["raw_pathology_json", "raw_clinical_notes"], []),
}


def split_into_batches(rows, num_batches=3):
    """Split ``rows`` into batches by arrival time, keeping rows with the same timestamp in the same batch."""
    arrival_col = next(name for name in ARRIVAL_COLUMNS if name in rows[0])
    timestamps = sorted({row[arrival_col] for row in rows})
    batch_by_timestamp = {
        ts: index * num_batches // len(timestamps)
        for index, ts in enumerate(timestamps)
    }
    return [
        [row for row in rows if batch_by_timestamp[row[arrival_col]] == index]
        for index in range(num_batches)
    ]


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_incremental_load_with_crashes_matches_full_load(
    spark, odd_dir, data_dir, warehouse, name
):
    incremental_tables, side_outputs = INCREMENTAL_JOBS[name]
    for table in SOURCE_SCHEMAS.keys() - incremental_tables:
        add_rows(data_dir, table, read_table_rows(odd_dir, table))

    def add_batch(batch_index):
        for table in incremental_tables:
            add_rows(
                data_dir,
                table,
                split_into_batches(read_table_rows(odd_dir, table))[batch_index],
            )

    def run_job():
        return JOBS[name](spark, data_dir, Warehouse(spark, warehouse.root))

    add_batch(0)
    run_job()
    add_batch(1)
    run_with_crashes(run_job, restarts=0)
    # More input arrives while the job is down.
    add_batch(2)
    run_with_crashes(run_job)
    assert_matches_sql(run_job(), odd_dir, name)

    if side_outputs:
        full_load_warehouse = Warehouse.scratch(spark)
        JOBS[name](spark, odd_dir, full_load_warehouse)
        for table in side_outputs:
            assert not warehouse.read(table).isEmpty()
            assert_same_rows(warehouse.read(table), full_load_warehouse.read(table))


@pytest.mark.parametrize(
    "name", ["run_notes_to_cohort_mart", "stream_note_files_to_cohort_mart"]
)
def test_pipeline_can_restart_after_any_step(spark, odd_dir, warehouse, name):
    job = JOBS[name]
    mart_df = run_with_crashes(
        lambda: job(spark, odd_dir, Warehouse(spark, warehouse.root))
    )
    assert_matches_sql(mart_df, odd_dir, name)
    baseline_warehouse = Warehouse.scratch(spark)
    job(spark, odd_dir, baseline_warehouse)
    for table in (
        "dim_patient",
        "dim_patient_history",
        "fct_diagnoses",
        "fct_encounter",
    ):
        assert_same_rows(
            warehouse.read(f"marts.{table}"), baseline_warehouse.read(f"marts.{table}")
        )


def test_changing_cutover_does_not_repeat_upserts(spark, odd_dir, warehouse):
    for cutover in (datetime(2024, 5, 1), datetime(2025, 9, 1)):
        result_df = JOBS["upsert_lab_corrections"](spark, odd_dir, warehouse, cutover)
        assert_matches_sql(result_df, odd_dir, "upsert_lab_corrections")


def test_merge_interval_can_span_micro_batches(spark, odd_dir, data_dir, warehouse):
    for row in read_table_rows(odd_dir, "raw_lab_results"):
        if row["result_id"] == "RX":
            add_rows(data_dir, "raw_lab_results", [row])
            result_df = JOBS["stream_merge_lab_results"](spark, data_dir, warehouse)
    assert result_df.count() == 2
    assert_matches_sql(result_df, data_dir, "stream_merge_lab_results")


@pytest.mark.parametrize(
    ("name", "table", "written"),
    [
        ("stream_merge_lab_results", "raw_lab_results", "staging.lab_results"),
        ("stream_lab_delta_alerts", "raw_lab_results", "audit.lab_delta_alerts"),
        ("stream_lab_files_to_staging", "lab_files", "raw.lab_results"),
    ],
)
def test_files_written_newest_first_are_processed_in_load_order(
    spark, odd_dir, data_dir, warehouse, name, table, written
):
    if table != "raw_lab_results":
        add_rows(
            data_dir, "raw_lab_results", read_table_rows(odd_dir, "raw_lab_results")
        )
    for batch in reversed(split_into_batches(read_table_rows(odd_dir, table))):
        add_rows(data_dir, table, batch)
    with changed_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        result_df = JOBS[name](spark, data_dir, warehouse)
    assert_matches_sql(result_df, odd_dir, name)
    assert len(warehouse.table(written).parts()) > 1


def test_backlog_split_into_ranges_resumes_with_same_ranges(spark, odd_dir, warehouse):
    job = JOBS["stream_merge_lab_results"]
    with changed_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        run_with_crashes(lambda: job(spark, odd_dir, warehouse), restarts=1)
    assert len(warehouse.table("staging.lab_results").parts()) == 1
    assert_matches_sql(
        job(spark, odd_dir, warehouse), odd_dir, "stream_merge_lab_results"
    )


def test_rows_with_same_load_time_can_span_batches(spark, data_dir, warehouse):
    first_day = datetime(2026, 1, 5)
    second_day = datetime(2026, 1, 6)
    for value, loaded_at in (
        ("10", first_day),
        ("1", first_day),
        ("6", first_day),
        ("4", second_day),
    ):
        add_rows(
            data_dir,
            "raw_lab_results",
            [(None, "K1", "PSA", value, first_day, None, loaded_at)],
        )
        alerts_df = JOBS["stream_lab_delta_alerts"](spark, data_dir, warehouse)
        assert_matches_sql(alerts_df, data_dir, "stream_lab_delta_alerts")
    assert_same_rows(
        alerts_df.select("previous_value", "current_value"), [(1.0, 6.0), (10.0, 4.0)]
    )


def test_stream_without_new_input_writes_nothing(spark, odd_dir, warehouse):
    for _ in range(2):
        JOBS["stream_merge_lab_results"](spark, odd_dir, warehouse)
    assert len(warehouse.table("staging.lab_results").parts()) == 1


def test_backlog_can_be_processed_in_bounded_batches(spark, odd_dir, warehouse):
    with changed_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        result_df = JOBS["stream_daily_lab_stats"](spark, odd_dir, warehouse)
    assert len(warehouse.table("marts.daily_lab_stats").parts()) == 2
    assert_matches_sql(result_df, odd_dir, "stream_daily_lab_stats")


@pytest.mark.parametrize(
    ("name", "files"),
    [("load_note_files", "note_files"), ("stream_land_lab_files", "lab_files")],
)
def test_ingests_files_added_to_empty_directory(
    spark, odd_dir, data_dir, warehouse, name, files
):
    Path(data_dir, files).mkdir(parents=True)
    assert JOBS[name](spark, data_dir, warehouse).isEmpty()
    # Add the newest files first to simulate older files being restored later.
    for batch in reversed(split_into_batches(read_table_rows(odd_dir, files), 2)):
        add_files(data_dir, files, batch)
        result_df = JOBS[name](spark, data_dir, warehouse)
    assert_matches_sql(result_df, odd_dir, name)


def test_rerun_without_new_files_loads_nothing(spark, odd_dir, warehouse):
    for run_id in ("first", "second"):
        loaded_df = JOBS["load_note_files"](spark, odd_dir, warehouse, run_id=run_id)
    assert loaded_df.filter(col("_run_id") != "first").isEmpty()
    assert len(warehouse.table(notes.LEDGER_TABLE).parts()) == 1
