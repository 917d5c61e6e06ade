"""Tests for shuffle volume and edge cases when combining notes, labs and reports by date. All data is synthetic."""

import json
from datetime import date, datetime, timedelta

import pytest

from cohortforge.jobs import JOBS
from cohortforge.operators.skew import MIN_HOT_ROWS
from cohortforge.session import changed_settings
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    get_shuffle_row_counts,
)

VISIT = date(2025, 3, 31)
NOON = datetime(2025, 3, 31, 12)
N_PATIENTS = 20


def report(report_id, patient_id, collected_at):
    return (
        json.dumps(
            {
                "report_id": report_id,
                "patient_id": patient_id,
                "collected_at": collected_at,
            },
            default=str,
        ),
    )


def add_lab_panels(data_dir):
    """Add one note per patient and a ten-test lab panel on each of ten days. Return the number of lab rows."""
    patient_ids = [f"K{i}" for i in range(N_PATIENTS)]
    labs = [
        (
            f"{patient_id}-{days}-{test_index}",
            patient_id,
            f"test {test_index}",
            "1",
            NOON - timedelta(days=days),
        )
        for patient_id in patient_ids
        for days in range(0, 50, 5)
        for test_index in range(10)
    ]
    add_rows(data_dir, "raw_lab_results", labs)
    add_rows(
        data_dir,
        "raw_clinical_notes",
        [(f"N-{patient_id}", patient_id, VISIT) for patient_id in patient_ids],
    )
    return len(labs)


def test_labs_are_aggregated_into_panels_before_visit_join(spark, data_dir):
    n_labs = add_lab_panels(data_dir)
    result_df = JOBS["labs_before_each_visit"](spark, data_dir)
    assert 0 < sum(get_shuffle_row_counts(result_df)) < n_labs / 2
    assert_matches_sql(result_df, data_dir, "labs_before_each_visit")


def test_visit_counts_exclude_duplicate_and_incomplete_labs(spark, data_dir):
    just_after_noon = NOON + timedelta(microseconds=1)
    labs = [
        *(("A", name, NOON) for name in ("PSA", "PSA", "psa", "", None)),
        *(("A", name, just_after_noon) for name in ("PSA", "CEA")),
        *(("A", "LDH", NOON - timedelta(days=days)) for days in (-1, 1, 30, 31)),
        ("A", None, NOON + timedelta(hours=1)),
        ("A", "Albumin", None),
        ("B", None, NOON),
        (None, "PSA", NOON),
    ]
    visits = [("A", VISIT), ("A", None), ("B", VISIT), (None, VISIT)]
    for _ in range(2):
        add_rows(
            data_dir,
            "raw_lab_results",
            [(None, patient_id, name, None, ts) for patient_id, name, ts in labs],
        )
        add_rows(data_dir, "raw_clinical_notes", [(None, *visit) for visit in visits])
    expected = [("A", VISIT, 7, 5, just_after_noon), ("B", VISIT, 0, 0, None)]
    assert_same_rows(JOBS["labs_before_each_visit"](spark, data_dir), expected)


def test_timeline_shuffles_each_event_and_day_at_most_once(spark, data_dir):
    n_labs = add_lab_panels(data_dir)
    add_rows(data_dir, "raw_pathology_json", [])
    # Disable partition coalescing so that multiple tasks read each shuffle, as they would on large tables.
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = JOBS["patient_timeline"](spark, data_dir)
        assert (
            0
            < sum(get_shuffle_row_counts(result_df))
            <= n_labs + N_PATIENTS + result_df.count()
        )
    assert_matches_sql(result_df, data_dir, "patient_timeline")


@pytest.mark.parametrize(
    "n_ids", [1, 2 * MIN_HOT_ROWS], ids=["one result", "many results"]
)
def test_skewed_day_is_preaggregated_before_shuffle_by_day(spark, data_dir, n_ids):
    n_labs = add_lab_panels(data_dir)
    result_ids = [None, *(f"L{i % n_ids}" for i in range(2 * MIN_HOT_ROWS))]
    add_rows(
        data_dir,
        "raw_lab_results",
        [(result_id, "K1", "PSA", "1", NOON) for result_id in result_ids],
    )
    add_rows(data_dir, "raw_pathology_json", [report("L0", "K1", VISIT)])
    result_df = JOBS["patient_timeline"](spark, data_dir)
    _, day_shuffle_rows, *_ = get_shuffle_row_counts(result_df)
    assert n_labs / 2 < day_shuffle_rows <= n_labs + N_PATIENTS
    assert_matches_sql(result_df, data_dir, "patient_timeline")


def test_timeline_counts_distinct_ids_per_source_and_day(spark, data_dir):
    next_day = VISIT + timedelta(days=1)
    events = [
        *((event_id, "A", VISIT) for event_id in ("X", "", None)),
        ("X", "A", next_day),
        (None, "B", VISIT),
        ("Y", "A", None),
        ("Y", None, VISIT),
    ]
    for time in (NOON.time(), datetime.max.time()):
        labs = [
            (event_id, patient_id, None, None, day and datetime.combine(day, time))
            for event_id, patient_id, day in events
        ]
        add_rows(data_dir, "raw_lab_results", labs)
        add_rows(data_dir, "raw_clinical_notes", events)
        add_rows(
            data_dir,
            "raw_pathology_json",
            [report(*event) for event in [*events, (None, "C", VISIT)]],
        )
    expected = [
        ("A", VISIT, 2, 2, 2, None, 1),
        ("A", next_day, 1, 1, 1, 1, 1),
        ("B", VISIT, 0, 0, 0, None, 1),
        ("C", VISIT, 0, 0, 0, None, 1),
    ]
    assert_same_rows(JOBS["patient_timeline"](spark, data_dir), expected)
