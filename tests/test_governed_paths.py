"""Tests for jobs that chain masking, quality gates, marts and releases. Patients, notes and LLM responses are synthetic."""

import hashlib
import json
from collections import Counter
from datetime import date, datetime

from cohortforge.jobs import JOBS
from cohortforge.plain_sql import load_statement
from cohortforge.plans import DEFAULT_RUN_TIME
from cohortforge.plans.extraction.models import ABSTRACTION_PROMPT, LanguageModel
from cohortforge.plans.labs import gated_feed
from cohortforge.plans.research import release
from cohortforge.sources.warehouse import HISTORY_FOLDER
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    read_table_rows,
)

JANUARY = datetime(2026, 1, 31)
MARCH = datetime(2026, 3, 31)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_prompts_are_masked_and_marts_exclude_quarantined_rows(
    spark, data_dir, warehouse, tmp_path
):
    def fake_client(prompt):
        (tmp_path / f"prompt-{hashlib.sha256(prompt.encode()).hexdigest()}").write_text(
            prompt
        )
        return json.dumps({"ajcc_stage": prompt.split()[-1]})

    add_rows(data_dir, "demographics", [("K1", 1, "Annika", "Åsen")])
    add_rows(
        data_dir,
        "raw_clinical_notes",
        [("N1", "K1", None, "Annika Åsen has II"), ("N2", "K2", None, "stage 9")],
    )
    add_rows(data_dir, "site_codes", [])
    model = LanguageModel("m", lambda: fake_client)
    mart_df = JOBS["run_governed_cohort_mart"](
        spark, data_dir, warehouse, strict=True, model=model
    )

    expected_prompts = [
        f"{ABSTRACTION_PROMPT}\n\n{text}"
        for text in ("[NAME] [NAME] has II", "stage 9")
    ]
    assert (
        sorted(path.read_text() for path in tmp_path.glob("prompt-*"))
        == expected_prompts
    )
    actual_df = mart_df.select(
        "patient_token", "diagnosis_id", "ajcc_stage", "prompt_sha256"
    )
    assert_same_rows(
        actual_df, [(sha256("study-1:K1"), "N1", "II", sha256(expected_prompts[0]))]
    )
    for table in ("fct_diagnoses", "fct_encounter", "dim_patient"):
        assert_same_rows(
            warehouse.read(f"governed.marts.{table}").select("patient_id"),
            [(sha256("study-1:K1"),)],
        )
    quarantined_df = warehouse.read("governed.quarantine.note_extractions")
    assert_same_rows(
        quarantined_df.select("note_id", "reasons"), [("N2", ["bad_stage"])]
    )


def test_governed_mart_matches_steps_run_individually(spark, odd_dir, data_dir):
    refreshed_rows = run_sql(
        odd_dir,
        f"SELECT * EXCLUDE (raw_json, is_parsed) FROM ({load_statement('refresh_note_extractions')})",
    )
    add_rows(data_dir, "note_extractions", refreshed_rows)
    add_rows(data_dir, "site_codes", read_table_rows(odd_dir, "site_codes"))
    passed_note_ids = {
        row[0]
        for row in run_sql(data_dir, load_statement("gate_extraction_quality"))
        if row[-1]
    }
    masked_notes = {
        row.note_id: row for row in JOBS["deidentify_notes"](spark, odd_dir).collect()
    }
    expected = []
    for note_id, _, *clinical_fields in run_sql(
        data_dir, load_statement("build_fct_diagnoses")
    ):
        if note_id in passed_note_ids:
            text = masked_notes[note_id].masked_text
            digest = None if text is None else sha256(f"{ABSTRACTION_PROMPT}\n\n{text}")
            expected.append(
                (
                    masked_notes[note_id].patient_token,
                    note_id,
                    *clinical_fields,
                    digest,
                    DEFAULT_RUN_TIME,
                )
            )
    assert_same_rows(JOBS["run_governed_cohort_mart"](spark, odd_dir), expected)


def test_published_sql_schema_reflects_latest_build(spark, data_dir, warehouse):
    model = LanguageModel(
        "m", lambda: lambda prompt: json.dumps({"ajcc_stage": prompt.split()[-1]})
    )
    add_rows(data_dir, "site_codes", [])
    for note_id, stage, run_time in (("N1", "II", JANUARY), ("N2", "IV", MARCH)):
        add_rows(data_dir, "raw_clinical_notes", [(note_id, "K1", None, stage)])
        JOBS["run_model_to_cohort_mart"](
            spark, data_dir, warehouse, run_time, model=model, sql_schema="ward"
        )
        assert_same_rows(
            spark.sql("SELECT ajcc_stage, valid_from FROM ward.dim_patient"),
            [(stage, run_time)],
        )
    new_session = spark.newSession()
    assert_same_rows(
        new_session.sql("SELECT ajcc_stage, valid_to FROM ward.dim_patient_snapshot"),
        [("II", MARCH), ("IV", None)],
    )
    assert_same_rows(
        new_session.sql("SELECT ajcc_stage FROM ward.cohort_data_mart"),
        [("II",), ("IV",)],
    )


def test_gated_feed_report_reconciles_with_table_row_counts(spark, odd_dir, warehouse):
    report_df = JOBS["run_gated_lab_feed"](spark, odd_dir, warehouse)
    assert_matches_sql(report_df, odd_dir, "run_gated_lab_feed")
    files = report_df.collect()
    staging_table = warehouse.table("staging.lab_results")

    def get_reported_counts(column):
        return Counter({file.file_path: file[column] for file in files})

    def count_rows_by(table, column):
        return Counter(row[column] for row in warehouse.read(table).collect())

    assert count_rows_by("raw.lab_results", "_file") == get_reported_counts(
        "rows_parsed"
    ) - get_reported_counts("rows_malformed")
    assert count_rows_by("quarantine.lab_records", "file_path") == get_reported_counts(
        "rows_malformed"
    )
    assert count_rows_by(gated_feed.FAILED, "_file") == get_reported_counts(
        "rows_quarantined"
    )
    assert count_rows_by(gated_feed.ALERTS_TABLE, "file_path") == Counter(
        file.file_path for file in files if not file.accepted
    )
    inserted_df = staging_table.read(
        [part for part in staging_table.parts() if part.label != HISTORY_FOLDER]
    )
    assert inserted_df.count() == get_reported_counts("rows_inserted").total() > 0


def test_study_release_uses_day_offsets_and_tokens_and_quarantines_notes_with_names(
    spark, data_dir, warehouse
):
    add_rows(
        data_dir,
        "demographics",
        [("K1", 1, "Annika", None, date(1970, 1, 1)), ("K2", 2, "Bodo")],
    )
    add_rows(
        data_dir,
        "note_extractions",
        [
            ("N1", "K1", "lung", "IV"),
            (None, "K1", None, "I"),
            ("N3", "K2", "skin", "IV"),
        ],
    )
    notes = [
        ("N1", "K1", date(2025, 3, 1), "Annika is ill"),
        ("N2", "K1", date(2025, 3, 2), "Came with Bodo"),
    ]
    add_rows(
        data_dir,
        "raw_clinical_notes",
        [*notes, ("N2", "K1", date(2025, 3, 5), None), ("N3", "K2", None, "text")],
    )
    collected_at = datetime(2025, 2, 27, 23)
    deliveries = [(" 1.0", JANUARY), ("1.1", MARCH)]
    labs = [
        ("L1", "K1", "Creatinine", value, collected_at, None, loaded_at)
        for value, loaded_at in deliveries
    ]
    add_rows(data_dir, "raw_lab_results", labs)

    expected_records = [
        ("note", 0, None, "[NAME] is ill"),
        ("note", 4, None, None),
        ("lab", -2, "Creatinine", " 1.0"),
    ]
    expected_records += [("diagnosis", 0, "lung", "IV"), ("diagnosis", None, None, "I")]
    released_df = JOBS["export_study_dataset"](
        spark, data_dir, warehouse, salt="pepper"
    )
    assert_same_rows(
        released_df, [(sha256("pepperK1"), *record) for record in expected_records]
    )
    assert_same_rows(
        warehouse.read(release.QUARANTINE_TABLE).select("masked_text"),
        [("Came with Bodo",)],
    )
    expected_metrics = {
        "members": 1,
        "note_records": 2,
        "diagnosis_records": 2,
        "lab_records": 1,
        "notes_held_back": 1,
    }
    assert dict(warehouse.read(release.REPORT_TABLE).collect()) == expected_metrics
