"""Test the rule ensemble on data generated from a known rule, and the classifier on held-out labels."""

import zlib

import numpy as np
import pytest

from cohortforge.llm import quality_classifier
from cohortforge.llm.corpus import read_corpus_table
from cohortforge.llm.logistic import fit_logistic, sigmoid
from cohortforge.llm.quality_classifier import (
    extract_document_features,
    score_documents,
    train_classifier,
)
from cohortforge.llm.queries import classify_quality
from cohortforge.llm.rule_ensemble import fit_rule_ensemble
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_documents_df, write_table
from tests.support import assert_same_rows, get_sample_dir, read_table_rows


def test_lasso_fit_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 2, (500, 12))
    labels = rng.random(500) < sigmoid(3 * features[:, 0] - 2 * features[:, 1])
    intercept, weights = fit_logistic(features, labels, np.ones(500), lasso=0.03)
    gradient = features.T @ (sigmoid(intercept + features @ weights) - labels) / 500
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert gradient[:2] == pytest.approx([-0.03, 0.03], abs=1e-4)
    assert np.abs(gradient[2:]).max() <= 0.03


def test_ensemble_learns_conjunction_in_few_rules_and_compiles_to_spark(spark):
    features = np.random.default_rng(2).random((4000, 4))
    labels = (features[:, 0] > 0.6) & (features[:, 2] <= 0.5)
    model = fit_rule_ensemble(
        list("abcd"), features[:3000], labels[:3000].astype(float)
    )
    assert len(model.weights) <= 10
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert {(condition.feature, condition.above) for condition in top_rule} == {
        ("a", True),
        ("c", False),
    }
    scores = (
        spark.createDataFrame(features[3000:].tolist(), list("abcd"))
        .select(model.probability())
        .collect()
    )
    assert np.mean((np.ravel(scores) > 0.5) == labels[3000:]) >= 0.99


def test_predicts_held_out_labels_without_leakage(spark, data_dir):
    sample_dir = get_sample_dir("sf0.01")
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    predictions = classify_quality(spark, sample_dir).collect()
    assert {
        row.doc_id for row in predictions if row.held_out
    } & labels.keys() == held_out_ids
    assert all(row.reasons for row in predictions if not row.predicted)
    for label in (0, 1):
        class_rows = [
            row
            for row in predictions
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) >= 0.9

    write_table(
        data_dir,
        "documents",
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_dir, "documents")
        ],
    )
    write_table(
        data_dir,
        "labels",
        [
            (doc_id, label ^ (doc_id in held_out_ids))
            for doc_id, label in labels.items()
        ],
    )
    assert_same_rows(classify_quality(spark, data_dir), predictions)


def test_training_respects_max_rows(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier,
        "fit_rule_ensemble",
        lambda names, values, labels: len(values),
    )
    docs_df, labels_df = (
        read_corpus_table(spark, get_sample_dir("sf0.001"), name)
        for name in ("documents", "labels")
    )
    assert (
        train_classifier(extract_document_features(docs_df), labels_df, max_rows=20)
        == 20
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 1 / 2),
        ([(9001, 1), (9002, None), (None, 0), (1, 0)], 2 / 3),
        ([(9005, 0), (9005, 1), (9003, 0)], 2 / 5),
    ],
)
def test_edge_cases_with_too_few_labels_fall_back_to_smoothed_base_rate(
    spark, labels, score
):
    features_df = extract_document_features(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    )
    model = train_classifier(
        features_df, spark.createDataFrame(labels, "doc_id bigint, quality int")
    )
    assert_same_rows(
        score_documents(features_df, model),
        [(doc_id, score, []) for doc_id, _ in EDGE_CASE_DOCUMENTS],
    )
