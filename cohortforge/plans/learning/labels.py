"""Manual labels: annotator consensus, the holdout split, and sampling for review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    least,
    lit,
    sha2,
    substring,
)

from cohortforge.functions.stages import stage_of_rank, stage_rank
from cohortforge.operators.joins import join_lookup
from cohortforge.operators.latest import top_n_per_key
from cohortforge.operators.rows import filter_not_null

# Notes with these id suffixes are excluded from training and reserved for evaluation.
HOLDOUT_ID_SUFFIXES = ("0", "5")


def is_held_out() -> Column:
    """Check whether ``note_id`` belongs to the holdout set."""
    return substring("note_id", -1, 1).isin(*HOLDOUT_ID_SUFFIXES)


def get_consensus_labels(gold: DataFrame, value: Column) -> DataFrame:
    """Return ``note_id`` and ``gold`` for notes whose annotators gave exactly one distinct non-null ``value``."""
    annotations = filter_not_null(gold, "note_id").groupBy("note_id")
    return (
        annotations.agg(F.min(value).alias("gold"), F.max(value).alias("other"))
        .filter("gold = other")
        .drop("other")
    )


def draw_review_sample(
    extractions: DataFrame, gold: DataFrame, per_stratum: int, seed: str
) -> DataFrame:
    """Sample up to ``per_stratum`` unlabelled notes per extracted stage, each with its sampling ``weight``.

    Notes are ordered by a seeded hash of their id, so the sample is deterministic for a given seed.
    """
    highest_stage = stage_of_rank(F.max(stage_rank(col("ajcc_stage"))))
    candidates = (
        filter_not_null(extractions, "note_id")
        .groupBy("note_id")
        .agg(coalesce(highest_stage, lit("other")).alias("stratum"))
        .join(gold.select("note_id").distinct(), "note_id", "left_anti")
    )
    seeded_hash = sha2(concat(lit(seed), "note_id"), 256)
    sample = top_n_per_key(
        candidates, ["stratum"], [seeded_hash], per_stratum, "draw_no"
    )
    stratum_sizes = candidates.groupBy("stratum").agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return join_lookup(sample, stratum_sizes, ["stratum"]).withColumn("weight", weight)
