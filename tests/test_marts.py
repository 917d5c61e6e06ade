"""End-to-end tests from source files to the explorer, using a small warehouse with hand-computed results.

All patients, notes and model replies are synthetic.
"""

import json
from datetime import date, datetime

import pytest

from cohortforge import Warehouse
from cohortforge.plans.explorer import queries as explorer
from cohortforge.plans.extraction import queries as extraction
from cohortforge.plans.ingest import queries as ingest
from cohortforge.plans.labs import queries as labs
from cohortforge.plans.marts import build, patients
from cohortforge.plans.marts import queries as marts
from cohortforge.sources.inputs import read_table
from cohortforge.streaming import queries as streaming
from tests.support import (
    add_files,
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    read_table_rows,
)

JANUARY = datetime(2026, 1, 31)
MARCH = datetime(2026, 3, 31)

# note_id, patient_id, primary_site, ajcc_stage, tnm_stage, treatments. The last note restages its patient.
NOTES = [
    ("A1", "K1", "right kidney", "IIIA", "T3N1M0", ["alphamab", "betanib"]),
    ("A2", "K2", "ovary", "IIB", "T2N0M0", ["betanib"]),
    ("A3", "K3", "Bladder", "II", None, []),
    ("A4", "K4", "liver", "IV", "T4N1M1", ["gammaplatin"]),
    ("A5", "K1", "right kidney", "IV", None, ["betanib"]),
]
SEED_CSV = "site_label,icdo3_code\nRight Kidney,Q27.2\novary,Q39.0\nbladder,Q31.0\nliver,Q47.0\n"
LAB_FILE = "header\nL1,K1,PSA,0.7,2026-01-03T08:00:00\nL2,K2,Free PSA,2+,2026-01-04T08:00:00\nL3,K9,PSA,1,\n"
PATHOLOGY_FILE = '[{"report_id": "B1", "patient_id": "K2", "specimen": "ovary", "collected_at": "2026-01-02"}]'


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Return a warehouse populated by a January run and a March run. Its root is also the data directory."""
    root_dir = tmp_path_factory.mktemp("home")
    warehouse = Warehouse(spark, str(root_dir))
    seed_path = root_dir / "seed.csv"
    seed_path.write_text(SEED_CSV)
    for run_time, notes in ((JANUARY, NOTES[:4]), (MARCH, NOTES[4:])):
        for note_id, patient_id, *fields in notes:
            add_source_file(
                warehouse,
                "note_files",
                f"{note_id}.csv",
                f"header\n{note_id},{patient_id},{run_time.date()},text",
            )
            reply = dict(
                zip(("primary_site", "ajcc_stage", "tnm_stage", "treatments"), fields)
            )
            add_rows(
                root_dir, "model_replies", [(note_id, run_time, json.dumps(reply))]
            )
        ingest.load_note_files(spark, warehouse.root, warehouse, run_time)
        marts.run_notes_to_cohort_mart(
            spark, warehouse.root, warehouse, run_time, str(seed_path), strict=True
        )
    return warehouse


def add_source_file(warehouse, collection, path, text):
    add_files(
        warehouse.root,
        collection,
        [{"file_path": path, "arrived_at": JANUARY, "file_text": text}],
    )


def test_restaged_patient_gets_new_scd2_version(home):
    versions_df = (
        patients.get_patient_dimension(home)
        .versions()
        .select("patient_id", "ajcc_stage", "valid_from", "valid_to")
    )
    unchanged = [
        ("K2", "IIB", JANUARY, None),
        ("K3", "II", JANUARY, None),
        ("K4", "IV", JANUARY, None),
    ]
    assert_same_rows(
        versions_df,
        [("K1", "IIIA", JANUARY, MARCH), ("K1", "IV", MARCH, None), *unchanged],
    )


def test_mart_has_one_row_per_diagnosis_with_current_patient_version(home):
    mart_df = home.read(build.COHORT_MART_TABLE).select(
        "patient_id", "primary_site_code", "ajcc_stage", "patient_version_from"
    )
    unchanged = [
        ("K2", "Q39.0", "IIB", JANUARY),
        ("K3", "Q31.0", "II", JANUARY),
        ("K4", "Q47.0", "IV", JANUARY),
    ]
    assert_same_rows(
        mart_df,
        [("K1", "Q27.2", "IIIA", MARCH), ("K1", "Q27.2", "IV", MARCH), *unchanged],
    )
    assert (
        home.read(build.DIAGNOSES_TABLE).count()
        == home.read(build.ENCOUNTERS_TABLE).count()
        == len(NOTES)
    )
    assert [row.passed for row in home.read(build.TEST_RESULTS_TABLE).collect()] == [
        True
    ] * 5


def test_explorer_reads_materialized_mart(spark, home):
    all_patients = {"all": None}
    assert_same_rows(
        explorer.explorer_headline(spark, home.root, all_patients), [("all", 4, 4, 4)]
    )
    by_stage_df = explorer.explorer_patients_by_stage(
        spark, home.root, all_patients
    ).drop("selection")
    assert_same_rows(by_stage_df, [("II", 1), ("IIB", 1), ("IIIA", 1), ("IV", 2)])
    assert all("cohort_data_mart" in path for path in by_stage_df.inputFiles())
    top_treatments_df = explorer.explorer_top_treatments(
        spark, home.root, all_patients, top=2
    ).drop("selection")
    assert_same_rows(top_treatments_df, [(1, "betanib", 3), (2, "alphamab", 1)])
    assert_same_rows(
        explorer.explorer_fill_rates(spark, home.root), [(5, 100.0, 100.0)]
    )


def test_extractions_matching_gold_labels_get_perfect_scores(spark, home):
    add_rows(home.root, "gold_labels", [(note[0], *note[2:5]) for note in NOTES])
    micro_avg_df = extraction.score_extractions_against_gold(spark, home.root).filter(
        "field_name = 'micro'"
    )
    assert_same_rows(micro_avg_df, [("micro", 13, 0, 0, 1.0, 1.0, 1.0)])


def test_lab_files_are_staged_and_included_in_lab_counts(spark, home):
    add_source_file(
        home, "lab_files", "lab_results/lab_results_20260105_k1.csv", LAB_FILE
    )
    staged_df = streaming.stream_lab_files_to_staging(spark, home.root, home)
    assert_same_rows(
        staged_df.select("result_id", "test_value_num"),
        [("L1", 0.7), ("L2", None), ("L3", 1.0)],
    )
    assert_same_rows(
        labs.lab_counts_by_substring(spark, home.root), [("K1", 1), ("K2", 1)]
    )
    assert_same_rows(
        labs.lab_counts_on_clustered_table(spark, home.root, home), [("K1", 1)]
    )


def test_pathology_staging_is_idempotent(spark, home):
    add_source_file(home, "pathology_files", "pathology_1.json", PATHOLOGY_FILE)
    for _ in range(2):
        staged_df = ingest.pathology_files_to_staging(spark, home.root, home)
        assert_same_rows(
            staged_df,
            [("B1", "K2", "ovary", None, None, date(2026, 1, 2), "pathology_1.json")],
        )


def test_incremental_snapshots_match_full_dimension_rebuild(spark, odd_dir, warehouse):
    extractions_df = read_table(spark, odd_dir, "note_extractions")
    closed_versions = set()
    for run_time in sorted(
        {row["extracted_at"] for row in read_table_rows(odd_dir, "note_extractions")}
    ):
        versions_df = patients.snapshot(
            extractions_df, warehouse, through=run_time
        ).versions()
        previously_closed = closed_versions
        closed_versions = set(versions_df.filter("valid_to IS NOT NULL").collect())
        assert closed_versions >= previously_closed
    assert_matches_sql(versions_df, odd_dir, "snapshot_dim_patient")


def test_late_file_from_same_run_updates_dimension_and_mart(spark, data_dir, warehouse):
    def append_and_build_mart(*notes):
        columns = ("note_id", "patient_id", "ajcc_stage", "extracted_at")
        add_rows(
            data_dir, "note_extractions", [dict(zip(columns, note)) for note in notes]
        )
        return marts.build_cohort_mart(spark, data_dir, warehouse)

    add_rows(data_dir, "site_codes", [])
    append_and_build_mart(
        ("A1", "K1", "I", JANUARY),
        ("A2", "K1", "II", MARCH),
        ("A3", "K2", "I", JANUARY),
    )
    # Add a new patient, a correction to the version created by this run, and a change missing from the first file.
    mart_df = append_and_build_mart(
        ("A4", "K3", "I", MARCH), ("A5", "K1", "IV", MARCH), ("A6", "K2", "III", MARCH)
    )
    assert_matches_sql(mart_df, data_dir, "build_cohort_mart")
    parts_before = warehouse.table(patients.DIMENSION_TABLE).parts()
    assert_matches_sql(
        marts.build_fct_encounter(spark, data_dir, warehouse),
        data_dir,
        "build_fct_encounter",
    )
    assert_matches_sql(
        marts.snapshot_dim_patient(spark, data_dir, warehouse),
        data_dir,
        "snapshot_dim_patient",
    )
    assert warehouse.table(patients.DIMENSION_TABLE).parts() == parts_before


def test_includes_patient_added_between_runs_with_same_timestamp(
    spark, data_dir, warehouse
):
    add_rows(data_dir, "site_codes", [])
    add_rows(
        data_dir,
        "note_extractions",
        [{"patient_id": "K1", "ajcc_stage": "I", "extracted_at": JANUARY}],
    )
    for patient in ("K1", "K2"):
        add_rows(data_dir, "raw_clinical_notes", [(patient, patient)])
        add_rows(data_dir, "model_replies", [(patient, MARCH, '{"ajcc_stage": "II"}')])
        mart_df = marts.run_notes_to_cohort_mart(
            spark, data_dir, warehouse, strict=True
        )
    next_day = datetime(2026, 2, 1)
    assert_same_rows(
        mart_df.select("patient_id", "patient_version_from"),
        [("K1", next_day), ("K2", next_day)],
    )
    versions_df = (
        patients.get_patient_dimension(warehouse)
        .versions()
        .select("patient_id", "ajcc_stage", "valid_to")
    )
    assert_same_rows(
        versions_df, [("K1", "I", next_day), ("K1", "II", None), ("K2", "II", None)]
    )


def test_strict_mode_runs_all_data_tests_before_raising(spark, odd_dir, warehouse):
    with pytest.raises(
        build.DataTestError, match="unique on fct_diagnoses.diagnosis_id"
    ):
        marts.check_cohort_marts(spark, odd_dir, warehouse, strict=True)
    assert_matches_sql(
        warehouse.read(build.TEST_RESULTS_TABLE), odd_dir, "check_cohort_marts"
    )


def test_extractions_are_registered_as_staging_view(spark, odd_dir, warehouse):
    marts.build_fct_diagnoses(spark, odd_dir, warehouse)
    extractions_df = read_table(spark, odd_dir, "note_extractions")
    assert_same_rows(
        spark.table(build.STAGING_VIEW), extractions_df.drop("extracted_at")
    )


def test_builds_mart_from_rule_based_extractions_only(spark, warehouse, tmp_path):
    seed_path = tmp_path / "seed.csv"
    seed_path.write_text(SEED_CSV)
    add_rows(
        warehouse.root,
        "raw_clinical_notes",
        [("A1", "K1", None, "Ovary, stage IIB, T2 N0 M0.")],
    )
    extraction.extract_fields_by_rules(
        spark, warehouse.root, warehouse, MARCH, str(seed_path)
    )
    mart_df = marts.build_cohort_mart(spark, warehouse.root, warehouse, str(seed_path))
    assert_same_rows(
        mart_df, [("K1", "ovary", "Q39.0", "IIB", "T2N0M0", [], [], MARCH)]
    )


def test_fill_rates_round_half_up(spark, data_dir):
    add_rows(data_dir, "site_codes", [])
    rows = [
        {"patient_id": "K", "primary_site": "" if i < 23 else None} for i in range(80)
    ]
    add_rows(data_dir, "note_extractions", rows)
    assert_same_rows(explorer.explorer_fill_rates(spark, data_dir), [(80, 28.8, 0.0)])
