"""An interpretable quality classifier built from a few weighted rules over text statistics.

Spark computes the statistics once per text. A rule ensemble is fitted to a bounded sample of the labelled rows and
compiled into a column expression, so scoring requires neither a Python UDF nor a shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from cohortforge.llm.corpus import scratch_space, text_or_empty
from cohortforge.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from cohortforge.llm.text_statistics import compute_text_statistics
from cohortforge.operators.joins import join_lookup
from cohortforge.operators.rows import filter_not_null

# Each feature is a ratio of text statistics, given as (numerator, denominator).
FEATURES = {
    "words": ("n_words", "1"),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "sentence_marks_per_word": ("n_sentence_marks", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}
MAX_TRAINING_ROWS = 50_000

_SAMPLING_BUCKETS = 2**40


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``FEATURES`` of each row's full text. All features are 0 for null or empty text."""
    ratios = [
        f"{numerator} / greatest({denominator}, 1) AS {name}"
        for name, (numerator, denominator) in FEATURES.items()
    ]
    return docs.select("doc_id", compute_text_statistics(text_or_empty())).selectExpr(
        "doc_id", *ratios
    )


def train_classifier(
    features: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> RuleEnsemble:
    """Train a model to predict ``labels.quality`` (0 or 1) on a hash-based sample of at most ``max_rows`` documents.

    Labels with a null id or value are ignored, multiple labels for a document are averaged, and duplicate rows
    count once. If there are no labels, the model always scores 0.5.
    """
    mean_labels = (
        filter_not_null(labels, "doc_id", "quality")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    bucket = pmod(xxhash64("doc_id", *FEATURES), lit(_SAMPLING_BUCKETS)).alias("draw")
    labelled = (
        join_lookup(features, mean_labels, ["doc_id"], "inner")
        .select(bucket, "label", *FEATURES)
        .distinct()
    )
    with scratch_space(features.sparkSession) as store:
        labelled = store(labelled)
        # Downsample first, so each partition does not contribute ``max_rows`` rows to the global limit.
        candidates = labelled.filter(
            col("draw")
            < _SAMPLING_BUCKETS * (2 * max_rows + 100) / max(labelled.count(), 1)
        )
        sample = candidates.orderBy(*labelled.columns).limit(max_rows).toArrow()
    feature_matrix = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return fit_rule_ensemble(list(FEATURES), feature_matrix, sample["label"].to_numpy())


def score_documents(features: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each row's ``doc_id``, its ``score`` from 0 to 1, and the ``reasons`` that lowered the score.

    Identical texts get the same score. Null and empty texts are scored as having no words, and long texts are scored
    on ratios over the full text. Null ids are preserved, other columns are ignored, and empty input produces empty
    output.
    """
    return features.select(
        "doc_id", model.probability().alias("score"), model.reasons().alias("reasons")
    )
