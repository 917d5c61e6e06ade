"""Entry points for the machine learning jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cohortforge.functions.stages import STAGES
from cohortforge.functions.text import folded
from cohortforge.plans.learning import abstraction, errors, labels, profiles
from cohortforge.sources.inputs import read_table, read_tables, read_texts
from cohortforge.sources.warehouse import Warehouse


def learn_primary_site(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    min_examples: int = abstraction.MIN_EXAMPLES,
) -> DataFrame:
    """Train a primary site classifier on labelled notes and score every note.

    It makes no language model calls and learns phrasings the extraction rules miss. Notes whose id ends in 0 or 5
    are held out, and ``audit.primary_site_model`` reports the holdout accuracy.
    """
    notes, gold = read_tables(spark, data_dir, "raw_clinical_notes", "gold_labels")
    sites = labels.get_consensus_labels(gold, folded("primary_site"))
    predictions = abstraction.train_field_model(
        notes,
        sites,
        warehouse or Warehouse.scratch(spark),
        "primary_site",
        min_examples,
    )
    return predictions.withColumnsRenamed(
        {"gold": "gold_site", "label": "predicted_site"}
    ).drop("confidence")


def learn_ajcc_stage(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    min_examples: int = abstraction.MIN_EXAMPLES,
) -> DataFrame:
    """Train a stage classifier on labelled notes and score every note, including those that only state TNM.

    Notes whose id ends in 0 or 5 are held out, and ``audit.ajcc_stage_model`` reports the holdout accuracy.
    """
    notes, gold = read_tables(spark, data_dir, "raw_clinical_notes", "gold_labels")
    stages = labels.get_consensus_labels(
        gold, when(col("ajcc_stage").isin(*STAGES), col("ajcc_stage"))
    )
    predictions = abstraction.train_field_model(
        notes, stages, warehouse or Warehouse.scratch(spark), "ajcc_stage", min_examples
    )
    return predictions.withColumnsRenamed(
        {"gold": "gold_stage", "label": "predicted_stage"}
    )


def learn_extraction_errors(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score the error risk of every extracted stage, so the most likely errors are reviewed first.

    The model is trained on labelled notes. ``audit.extraction_error_model`` reports its ROC AUC on the holdout
    set.
    """
    extractions, gold = read_tables(spark, data_dir, "note_extractions", "gold_labels")
    notes = read_texts(spark, data_dir, "raw_clinical_notes")
    return errors.rank_errors(
        extractions, notes, gold, warehouse or Warehouse.scratch(spark)
    )


def cluster_lab_profiles(
    spark: SparkSession,
    data_dir: str,
    tests: Sequence[str] = profiles.PROFILE_TESTS,
    clusters: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Cluster patients by their blood test results.

    Runs k-means on the patients who have results for all ``tests``. The clusters are deterministic for a given
    ``seed``.
    """
    return profiles.cluster_patients(
        read_table(spark, data_dir, "raw_lab_results"), tests, clusters, seed
    )


def sample_notes_for_review(
    spark: SparkSession, data_dir: str, per_stratum: int = 25, seed: str = "review-1:"
) -> DataFrame:
    """Draw a reproducible sample of unlabelled notes for manual labelling, stratified by extracted stage.

    Rare stages get the same quota as common ones; use ``weight`` to extrapolate the findings to all notes.
    """
    return labels.draw_review_sample(
        *read_tables(spark, data_dir, "note_extractions", "gold_labels"),
        per_stratum,
        seed,
    )
