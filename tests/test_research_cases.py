"""Boundary tests for the research tables, using a few synthetic patients and hand-computed results."""

import json
from datetime import date, datetime, time, timedelta

import pytest

from cohortforge.jobs import JOBS
from tests.support import add_rows, assert_same_rows


def date_from_offset(offset_days):
    return date(2025, 1, 1) + timedelta(days=offset_days)


def noon_from_offset(offset_days):
    return datetime.combine(date_from_offset(offset_days), time(12))


BIRTH_DATE = date(1965, 1, 1)
# Patient ID, day offset, stage, treatments, biomarkers. Patient A's notes are 120 and then 121 days apart.
NOTES = [
    ("A", 0, "II", ["X ", "y"], ["m+"]),
    ("A", 120, "II", ["x"], []),
    ("A", 241, "IV", ["x"], ["M+"]),
    ("B", 0, "II", ["y", "x"], []),
    ("C", 64, "II", [], []),
]
# Day offsets of patient A's labs: 31 and 30 days before the first visit, 60 after it, and 61 after the last visit.
LAB_DAYS = (-31, -30, 60, 302)
# Day offsets of patient C's specimens: 90 and 91 days after that patient's only note.
SPECIMEN_DAYS = (154, 155)

# Job name -> (filter condition, space-separated columns, expected rows).
EXPECTED = {
    "patient_stage_history": (
        "patient_id = 'A'",
        "*",
        [
            ("A", 1, "II", date_from_offset(0), date_from_offset(241), 2),
            ("A", 2, "IV", date_from_offset(241), None, 1),
        ],
    ),
    "stage_transitions": (
        "true",
        "*",
        [("II", "II", 1, 1, 120.0, 0.5), ("II", "IV", 1, 1, 121.0, 0.5)],
    ),
    "time_to_progression": (
        "patient_id != 'B'",
        "*",
        [
            (
                "A",
                date_from_offset(0),
                "II",
                date_from_offset(241),
                "IV",
                241,
                ["x", "y"],
            ),
            ("C", date_from_offset(64), "II", None, None, 0, []),
        ],
    ),
    "treatment_courses": (
        "patient_id = 'A'",
        "treatment start_date end_date note_days line_no",
        [
            ("x", date_from_offset(0), date_from_offset(120), 2, 1),
            ("y", date_from_offset(0), date_from_offset(0), 1, 1),
            ("x", date_from_offset(241), date_from_offset(241), 1, 2),
        ],
    ),
    "labs_with_stage_at_collection": (
        "true",
        "collected_at stage_date ajcc_stage",
        [
            (noon_from_offset(-31), None, None),
            (noon_from_offset(-30), None, None),
            (noon_from_offset(60), date_from_offset(0), "II"),
            (noon_from_offset(302), date_from_offset(241), "IV"),
        ],
    ),
    "labs_before_each_visit": (
        "patient_id = 'A'",
        "note_date labs last_collected_at",
        [
            (date_from_offset(0), 1, noon_from_offset(-30)),
            (date_from_offset(120), 0, None),
            (date_from_offset(241), 0, None),
        ],
    ),
    "pathology_site_concordance": (
        "true",
        "collected_at note_site days_apart concordant",
        [
            (date_from_offset(154), "skin", -90, True),
            (date_from_offset(155), None, None, None),
        ],
    ),
    "patient_timeline": (
        "patient_id = 'A'",
        "days_since_previous episode_no",
        [(None, 1), (1, 1), (30, 1), (60, 1), (60, 1), (121, 2), (61, 3)],
    ),
    "registry_case_counts": (
        "true",
        "*",
        [
            (2025, "Q11", "F", 60, 1),
            (2025, "Q11", "F", 50, 1),
            (2025, "Q22", "F", 50, 1),
        ],
    ),
    "survival_by_stage": (
        "true",
        "*",
        [
            ("II", 100, 3, 1, 0, 2 / 3),
            ("II", 300, 2, 0, 1, 2 / 3),
            ("II", 364, 1, 0, 1, 2 / 3),
        ],
    ),
    "fit_survival_hazards": ("term = 'male'", "*", [("male", None, 3, 1)]),
    "select_study_cohort": (
        "true",
        "*",
        [("A", True, None), ("B", False, "stage"), ("C", False, "stage")],
    ),
    "study_attrition": ("step IN (1, 5)", "*", [(1, "stage", 2, 1), (5, "lab", 0, 1)]),
    "match_control_patients": ("true", "*", [("A", 1, "B", 1826)]),
    "biomarker_rates_by_site": ("true", "*", [("Q11.0", "m+", 1, 2, 0.5, 1.5)]),
    "frequent_regimens": (
        "true",
        "*",
        [(["x"], 1, 2, 1.0), (["y"], 1, 2, 1.0), (["x", "y"], 2, 2, 1.0)],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("patients")
    for i, (patient, note_offset, stage, treatments, biomarkers) in enumerate(NOTES):
        site = "skin" if patient == "C" else "lung"
        add_rows(
            input_dir,
            "raw_clinical_notes",
            [(f"N{i}", patient, date_from_offset(note_offset))],
        )
        add_rows(
            input_dir,
            "note_extractions",
            [(f"N{i}", patient, site, stage, None, treatments, biomarkers)],
        )
    add_rows(
        input_dir,
        "raw_lab_results",
        [
            (f"L{offset}", "A", "Creatinine", "1.5", noon_from_offset(offset))
            for offset in LAB_DAYS
        ],
    )
    reports = [
        {
            "patient_id": "C",
            "specimen": "Skin punch",
            "collected_at": str(date_from_offset(offset)),
        }
        for offset in SPECIMEN_DAYS
    ]
    add_rows(
        input_dir, "raw_pathology_json", [(json.dumps(report),) for report in reports]
    )
    add_rows(input_dir, "site_codes", [("Lung", "Q11.0"), ("skin", "Q22.0")])
    for patient, birth_offset, death_date in (
        ("A", 0, None),
        ("B", 1826, date_from_offset(100)),
        ("C", 1827, date_from_offset(365)),
    ):
        dates = {
            "birth_date": BIRTH_DATE + timedelta(days=birth_offset),
            "death_date": death_date,
        }
        add_rows(
            input_dir,
            "demographics",
            [{"patient_id": patient, "sex": "F", "clinic_id": "1", **dates}],
        )
    return str(input_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(spark, folder, name):
    condition, columns, expected_rows = EXPECTED[name]
    assert_same_rows(
        JOBS[name](spark, folder).filter(condition).select(*columns.split()),
        expected_rows,
    )
