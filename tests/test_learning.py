"""Tests for the ML jobs: held-out accuracy, absence of label leakage, and determinism."""

from collections import defaultdict

import numpy as np
import pytest

from cohortforge.plans.extraction.queries import extract_fields_by_rules
from cohortforge.plans.learning import abstraction, errors, profiles, queries
from cohortforge.plans.learning.profiles import PROFILE_TESTS
from cohortforge.session import changed_settings
from tests.support import (
    add_rows,
    assert_same_rows,
    number,
    get_sample_dir,
    read_table_rows,
)

ALTERNATE_PARTITIONING_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize(
    ("job", "field"),
    [
        (queries.learn_primary_site, "primary_site"),
        (queries.learn_ajcc_stage, "ajcc_stage"),
    ],
)
def test_held_out_accuracy(spark, warehouse, job, field):
    rows = job(spark, get_sample_dir("sf0.01"), warehouse).collect()
    note_ids = {
        note["note_id"]
        for note in read_table_rows(get_sample_dir("sf0.01"), "raw_clinical_notes")
    } - {None}
    assert sorted(row.note_id for row in rows) == sorted(note_ids)
    assert {row[3] for row in rows} <= {row[2] for row in rows if not row.held_out} - {
        None
    }
    accuracy = np.mean(
        [
            gold == predicted
            for _, held_out, gold, predicted, *_ in rows
            if held_out and gold
        ]
    )
    assert accuracy >= 0.85
    assert dict(warehouse.read(f"audit.{field}_model").collect())[
        "held_out_accuracy"
    ] == pytest.approx(accuracy)


def test_learns_rare_label_despite_class_imbalance(spark, warehouse):
    site_expr = "if(id < 10, 'tongue', if(id % 2 = 0, 'lung', 'skin'))"
    notes_df = spark.range(60_010).selectExpr(
        "id || '1' AS note_id",
        f"'mass of ' || {site_expr} AS note_text",
        f"{site_expr} AS gold",
    )
    abstraction.train_field_model(
        notes_df.drop("gold"), notes_df.drop("note_text"), warehouse, "primary_site"
    )
    rare_rules_df = warehouse.read("models.primary_site_rules").filter(
        "label = 'tongue'"
    )
    assert_same_rows(
        rare_rules_df.select("phrase"),
        [("tongue",), ("of tongue",), ("mass of tongue",)],
    )
    label_counts_df = (
        warehouse.read("staging.learned_primary_site").groupBy("label").count()
    )
    assert dict(label_counts_df.collect()) == {
        "tongue": 10,
        "lung": 30_000,
        "skin": 30_000,
    }


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(profiles, "_MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="not converged"):
        queries.cluster_lab_profiles(spark, get_sample_dir("sf0.01"))


def test_error_model_ranks_incorrect_stages_highest(spark, warehouse):
    rows = queries.learn_extraction_errors(
        spark, get_sample_dir("sf0.01"), warehouse
    ).collect()
    assert all(0 <= row.risk <= 1 for row in rows)
    pos_scores, neg_scores = (
        [row.risk for row in rows if row.held_out and row.is_wrong is label]
        for label in (True, False)
    )
    auc = np.mean(
        [(pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores]
    )
    assert auc >= 0.9
    assert dict(warehouse.read(errors.REPORT_TABLE).collect())[
        "held_out_auc"
    ] == pytest.approx(auc)


@pytest.mark.parametrize(
    ("job", "truth"),
    [
        (queries.learn_ajcc_stage, "gold_stage"),
        (queries.learn_extraction_errors, "is_wrong"),
    ],
)
def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, odd_dir, data_dir, job, truth
):
    for table_name in ("raw_clinical_notes", "note_extractions"):
        add_rows(data_dir, table_name, reversed(read_table_rows(odd_dir, table_name)))
    labels = read_table_rows(odd_dir, "gold_labels")
    for label in labels:
        if (label["note_id"] or "").endswith(("0", "5")):
            label["ajcc_stage"] = "IIB"
    add_rows(data_dir, "gold_labels", labels)
    expected = job(spark, odd_dir).drop(truth).collect()
    with changed_settings(spark, ALTERNATE_PARTITIONING_CONF):
        assert_same_rows(job(spark, data_dir).drop(truth), expected)


def test_empty_training_set_yields_default_predictions(spark, data_dir):
    add_rows(
        data_dir,
        "raw_clinical_notes",
        [{"note_id": "N1", "note_text": "stage I"}, {"note_id": "N5"}],
    )
    add_rows(data_dir, "note_extractions", [{"note_id": "N5"}])
    add_rows(data_dir, "gold_labels", [{"note_id": "N5", "ajcc_stage": "I"}])
    null_predictions = [("N1", False, None, None, None), ("N5", True, "I", None, None)]
    assert_same_rows(queries.learn_ajcc_stage(spark, data_dir), null_predictions)
    assert_same_rows(
        queries.learn_extraction_errors(spark, data_dir),
        [("N5", None, True, True, 0.5)],
    )


def test_saved_models_extract_fields_from_unseen_notes(spark, data_dir, warehouse):
    examples = [
        ("renal mass, stg 2", "kidney", "II"),
        ("renal mass, stg 4", "kidney", "IV"),
    ]
    examples += [
        ("hepatic mass, stg 2", "liver", "II"),
        ("hepatic mass, stg 4", "liver", "IV"),
    ]
    add_rows(
        data_dir,
        "raw_clinical_notes",
        [(text, None, None, text) for text, _, _ in examples],
    )
    add_rows(data_dir, "gold_labels", examples)
    queries.learn_primary_site(spark, data_dir, warehouse)
    queries.learn_ajcc_stage(spark, data_dir, warehouse)
    add_rows(
        warehouse.root,
        "raw_clinical_notes",
        [("N1", "K1", None, "Stg 4, T1N0M1, hepatic."), ("N2", "K1")],
    )
    result = extract_fields_by_rules(
        spark, warehouse.root, extractor=abstraction.load_model_extractor(warehouse)
    )
    assert_same_rows(
        result, [("N1", "K1", "liver", "IV", "T1N0M1"), ("N2", "K1", None, None, None)]
    )


def test_clusters_are_compact_and_deterministic(spark):
    sample_dir = get_sample_dir("sf0.01")
    log_values = defaultdict(lambda: defaultdict(list))
    for lab in read_table_rows(sample_dir, "raw_lab_results"):
        if lab["patient_id"] is not None and (number(lab["test_value"]) or 0) > 0:
            log_values[lab["patient_id"]][lab["test_name"]].append(
                np.log(number(lab["test_value"]))
            )
    patients = sorted(
        patient
        for patient, tests in log_values.items()
        if tests.keys() >= set(PROFILE_TESTS)
    )
    features = np.array(
        [
            [np.mean(log_values[patient][test]) for test in PROFILE_TESTS]
            for patient in patients
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    rows = sorted(queries.cluster_lab_profiles(spark, sample_dir).collect())

    assert [row.patient_id for row in rows] == patients
    cluster_ids = np.array([row.cluster_id for row in rows])
    assert set(cluster_ids) == {0, 1, 2, 3}
    distances = np.array(
        [
            ((features - features[cluster_ids == c].mean(axis=0)) ** 2).sum(axis=1)
            for c in range(4)
        ]
    )
    assigned_distances = distances[cluster_ids, np.arange(len(features))]
    assert [row.squared_distance for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=0) == cluster_ids) >= 0.99
    assert assigned_distances.mean() <= 3
    with changed_settings(spark, ALTERNATE_PARTITIONING_CONF):
        assert_same_rows(queries.cluster_lab_profiles(spark, sample_dir), rows)


def test_fewer_distinct_profiles_than_clusters(spark, data_dir):
    labs = [
        {"patient_id": patient, "test_name": test, "test_value": "0.3"}
        for patient in "ab"
        for test in PROFILE_TESTS
    ]
    add_rows(data_dir, "raw_lab_results", labs)
    assert_same_rows(
        queries.cluster_lab_profiles(spark, data_dir), [("a", 0, 0.0), ("b", 0, 0.0)]
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.learn_primary_site,
        queries.learn_extraction_errors,
        queries.cluster_lab_profiles,
    ],
)
def test_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
