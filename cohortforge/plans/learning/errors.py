"""Estimate the error risk of extracted stages, so abstractors can prioritize their review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    replace,
    try_element_at,
    upper,
    when,
)

from cohortforge.functions.stages import STAGES
from cohortforge.operators.joins import join_lookup
from cohortforge.operators.latest import max_row_per_key
from cohortforge.operators.rows import filter_not_null
from cohortforge.plans.extraction.rules import extract_stage_mentions, extract_tnm
from cohortforge.plans.learning.labels import get_consensus_labels, is_held_out
from cohortforge.session import checkpoint
from cohortforge.sources.warehouse import Warehouse

REPORT_TABLE = "audit.extraction_error_model"

ROMAN_NUMERALS = {"1": "I", "2": "II", "3": "III", "4": "IV"}

# Pseudocount used to smooth each pattern's error rate toward the overall rate.
_SMOOTHING = 2


def rank_errors(
    extractions: DataFrame, notes: DataFrame, gold: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Score each note's extracted stage with the error rate of training rows that share its evidence pattern.

    There are fewer than a hundred evidence patterns, so a few hundred labels are enough for training.
    ROC AUC is reported on the holdout set; it is null unless both classes are present.
    """
    labelled = join_lookup(
        _with_evidence(extractions, notes),
        get_consensus_labels(gold, col("ajcc_stage")),
        ["note_id"],
    )
    is_wrong = when(isnotnull("gold"), ~col("ajcc_stage").eqNullSafe(col("gold")))
    examples = checkpoint(
        labelled.select(
            "note_id",
            "ajcc_stage",
            is_held_out().alias("held_out"),
            is_wrong.alias("is_wrong"),
            "pattern",
        )
    )
    grouped = filter_not_null(examples, "is_wrong").groupBy("held_out", "pattern")
    counts = grouped.agg(
        count("*").alias("rows"), count_if("is_wrong").alias("wrong")
    ).collect()

    training_counts = [row for row in counts if not row.held_out]
    base_rate = (sum(row.wrong for row in training_counts) + 1) / (
        sum(row.rows for row in training_counts) + 2
    )
    rates = {
        row.pattern: (row.wrong + _SMOOTHING * base_rate) / (row.rows + _SMOOTHING)
        for row in training_counts
    }
    auc = compute_roc_auc(
        [
            (rates.get(r.pattern, base_rate), r.wrong, r.rows - r.wrong)
            for r in counts
            if r.held_out
        ]
    )
    warehouse.report(
        REPORT_TABLE,
        {
            "training_rows": sum(row.rows for row in training_counts),
            "held_out_auc": auc,
        },
    )

    risk = coalesce(
        *(when(col("pattern") == pattern, rate) for pattern, rate in rates.items()),
        lit(base_rate),
    )
    return examples.withColumn("risk", risk).drop("pattern")


def compute_roc_auc(score_counts: list[tuple[float, int, int]]) -> float | None:
    """Compute ROC AUC from (score, positives, negatives) tuples, counting tied pairs as half."""
    n_pairs = sum(positives for _, positives, _ in score_counts) * sum(
        negatives for _, _, negatives in score_counts
    )
    u_statistic = sum(
        positives
        * negatives
        * ((positive_score > negative_score) + (positive_score == negative_score) / 2)
        for positive_score, positives, _ in score_counts
        for negative_score, _, negatives in score_counts
    )
    return u_statistic / n_pairs if n_pairs else None


def _with_evidence(extractions: DataFrame, notes: DataFrame) -> DataFrame:
    """Return each note's distinct stages with an evidence ``pattern`` computed without gold labels.

    The pattern encodes whether the stage is an accepted value, whether it matches the note's last stage mention,
    and whether it matches the most frequently extracted stage for the note's TNM.
    """
    stage = col("ajcc_stage")
    mention = upper(try_element_at(extract_stage_mentions(col("note_text")), lit(-1)))
    for digit, numeral in ROMAN_NUMERALS.items():
        mention = replace(mention, lit(digit), lit(numeral))
    note_features = notes.groupBy("note_id").agg(
        F.max(mention).alias("mention"),
        F.max(extract_tnm(lower("note_text"))).alias("tnm_stage"),
    )
    stage_counts = (
        extractions.filter(stage.isin(*STAGES))
        .groupBy("tnm_stage", stage.alias("usual_stage"))
        .count()
    )
    most_common_stages = max_row_per_key(stage_counts, ["tnm_stage"], ["count"])

    def compare_stage(column: str) -> Column:
        return (
            when(isnull(column), "none")
            .when(stage == col(column), "same")
            .otherwise("other")
        )

    validity = (
        when(stage.isNull(), "missing")
        .when(stage.isin(*STAGES), "accepted")
        .otherwise("odd")
    )
    has_note = isnotnull("has_note").cast("string")
    evidence = join_lookup(note_features, most_common_stages, ["tnm_stage"]).withColumn(
        "has_note", lit(True)
    )
    stages = filter_not_null(extractions, "note_id").select("note_id", stage).distinct()
    pattern = concat_ws(
        "/", validity, has_note, compare_stage("mention"), compare_stage("usual_stage")
    )
    return join_lookup(stages, evidence, ["note_id"]).select(
        "note_id", stage, pattern.alias("pattern")
    )
