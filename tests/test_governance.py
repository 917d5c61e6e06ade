"""Tests for de-identification, the quality gates and the crosswalk audit."""

import hashlib
import re
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from cohortforge.jobs import JOBS
from cohortforge.plans.governance import audits, privacy, queries
from cohortforge.plans.ingest.arrivals import FILE_NAME_PATTERN
from cohortforge.sources.inputs import read_table
from tests import brute_force
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    read_table_rows,
)

PII_PATTERNS = {
    "[EMAIL]": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "[PHONE]": r"\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}",
    "[DATE]": r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}",
    "[ID]": r"P[0-9]{9}",
}


def mask_pii(text, names):
    for placeholder, pattern in PII_PATTERNS.items():
        text = re.sub(pattern, placeholder, text)
    for name in filter(None, (name and name.strip(" ") for name in names)):
        text = re.sub(
            rf"(?<![^\W_]){re.escape(name)}(?![^\W_])",
            "[NAME]",
            text,
            flags=re.IGNORECASE,
        )
    return text


def test_note_masking_matches_reference_regexes(spark, odd_dir, warehouse):
    names_by_patient = {
        row["patient_id"]: (row["given_name"], row["family_name"])
        for row in read_table_rows(odd_dir, "demographics")
    }
    expected = [
        (
            note_id,
            patient_id and hashlib.sha256(f"pepper{patient_id}".encode()).hexdigest(),
            note_date and note_date.year,
            text and mask_pii(text, names_by_patient.get(patient_id, ())),
        )
        for note_id, patient_id, note_date, text, *_ in map(
            dict.values, read_table_rows(odd_dir, "raw_clinical_notes")
        )
    ]
    queries.deidentify_notes(spark, odd_dir, warehouse, salt="pepper")
    assert_same_rows(warehouse.read(privacy.NOTES_TABLE), expected)


def test_audit_detects_unmasked_names(spark, data_dir):
    # These patients and notes are synthetic.
    add_rows(
        data_dir,
        "demographics",
        [("K1", 1, "Ann", "Van Åsen "), ("K2", 2, "Bo", None), ("K3", 3, "", "Li")],
    )
    add_rows(data_dir, "demographics", [("K4", 4, "Name", "Date")])
    notes = [
        ("own name", "K1", None, "Ann van Åsen has a liver lesion."),
        ("relative", "K1", None, "Ann came with BO Li; Bo took notes."),
        ("misfiled", None, None, "Re: VAN ÅSEN"),
        ("no text", "K2", None, None),
        ("only placeholders", "K1", None, "Ann was seen on 2026-01-05."),
        (None, None, None, "Bo called."),
        (None, None, None, "Li called."),
    ]
    add_rows(data_dir, "raw_clinical_notes", notes * 2)
    expected = [("relative", 2), ("misfiled", 1), (None, 1), (None, 1)]
    assert_same_rows(queries.audit_masked_notes(spark, data_dir), expected)


def test_freshness_reports_stale_and_empty_feeds(spark):
    arrivals_df = spark.createDataFrame(
        [(datetime(2026, 1, day, 23),) for day in (1, 2, 2)], "arrival timestamp_ntz"
    )
    report_df = audits.compute_freshness(
        {"stopped": arrivals_df, "never": arrivals_df.limit(0)}, as_of=date(2026, 2, 1)
    )
    assert_same_rows(
        report_df,
        [
            ("stopped", 3, 2, 29, datetime(2026, 1, 2, 23), 2, 30),
            ("never", 0, 0, 0, None, 0, None),
        ],
    )


@pytest.mark.parametrize(
    ("job", "source", "subject"),
    [
        (queries.gate_lab_quality, "raw_lab_results", "lab_results"),
        (queries.gate_extraction_quality, "note_extractions", "note_extractions"),
    ],
)
def test_quality_gate_preserves_all_rows_and_counts_failure_reasons(
    spark, odd_dir, warehouse, job, source, subject
):
    job(spark, odd_dir, warehouse)
    passed_df = warehouse.read(f"staging.{subject}_passed")
    quarantined_df = warehouse.read(f"quarantine.{subject}")
    assert_same_rows(
        passed_df.union(quarantined_df).drop("reasons"),
        read_table(spark, odd_dir, source),
    )
    reason_counts = Counter(
        reason for row in quarantined_df.collect() for reason in row.reasons
    )
    assert dict(warehouse.read(f"audit.{subject}_gate").collect()) == reason_counts


@pytest.mark.parametrize(
    ("name", "landing"),
    [
        ("curate_batch_lab_files", "raw.lab_results_text"),
        ("stream_lab_files_to_staging", "raw.lab_results"),
    ],
)
def test_enforce_names_skips_invalid_file_names(
    spark, odd_dir, warehouse, name, landing
):
    JOBS[name](spark, odd_dir, warehouse, enforce_names=True)
    loaded_paths = {row._file for row in warehouse.read(landing).collect()}
    assert loaded_paths
    assert all(
        re.fullmatch(FILE_NAME_PATTERN, path.rpartition("/")[2])
        for path in loaded_paths
    )


def test_unmapped_sites(spark, odd_dir, empty_dir):
    labels = {
        row["site_label"].lower()
        for row in read_table_rows(odd_dir, "site_codes")
        if row["site_label"] is not None
    }
    patients_by_site = defaultdict(list)
    for row in read_table_rows(odd_dir, "note_extractions"):
        if (
            row["primary_site"] is not None
            and row["primary_site"].lower() not in labels
        ):
            patients_by_site[row["primary_site"].lower()].append(row["patient_id"])
    expected = []
    for site, patient_ids in patients_by_site.items():
        distance, label = min(
            (brute_force.edit_distance(site, label), label) for label in labels
        )
        expected.append(
            (
                site,
                len(patient_ids),
                len(set(patient_ids) - {None}),
                *((label, distance) if distance <= 2 else (None, None)),
            )
        )
    assert_same_rows(queries.unmapped_site_labels(spark, odd_dir), expected)
    assert queries.unmapped_site_labels(spark, empty_dir).isEmpty()


def test_study_cohort_writes_members_and_attrition_tables(spark, odd_dir, warehouse):
    screened_df = JOBS["select_study_cohort"](spark, odd_dir, warehouse)
    assert_same_rows(
        warehouse.read("study.members"),
        screened_df.filter("excluded_by IS NULL").select("patient_id"),
    )
    assert_matches_sql(warehouse.read("study.attrition"), odd_dir, "study_attrition")
