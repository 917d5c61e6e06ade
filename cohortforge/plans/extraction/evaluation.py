"""Evaluate extractions against gold labels and compare extraction runs, ignoring case and duplicate rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    trim,
    try_divide,
    upper,
    when,
)

from cohortforge.functions.stages import STAGES
from cohortforge.functions.text import folded
from cohortforge.operators.joins import join_lookup
from cohortforge.operators.rows import literal_rows, filter_not_null
from cohortforge.plans.extraction.replies import DISEASE_FIELDS, reply_fields_by_note
from cohortforge.plans.extraction.rules import Extractor


def score_extractions(extractions: DataFrame, gold: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 over the labelled notes, per field and ``micro``-averaged.

    Each distinct (note, field, value) counts once. A note with conflicting rows contributes several values,
    and nulls are ignored.
    """
    gold = filter_not_null(gold, "note_id")
    predicted = _filter_labelled(extractions, gold)
    values = _union_with_source_flag(gold, predicted, "is_gold").unpivot(
        ["note_id", "is_gold"], None, "field", "value"
    )
    counts = (
        filter_not_null(values, "value")
        .groupBy("note_id", "field", "value")
        .agg(
            bool_or("is_gold").alias("labelled"),
            (~bool_and("is_gold")).alias("predicted"),
        )
        .withColumn("field_name", explode(array("field", lit("micro"))))
        .groupBy("field_name")
        .agg(
            count_if(col("labelled") & col("predicted")).alias("tp"),
            count_if(~col("labelled")).alias("fp"),
            count_if(~col("predicted")).alias("fn"),
        )
    )
    all_fields = literal_rows(
        gold.sparkSession, [{"field_name": name} for name in (*DISEASE_FIELDS, "micro")]
    )
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    scores = {
        "precision_score": try_divide(tp, tp + fp),
        "recall_score": try_divide(tp, tp + fn),
        "f1_score": try_divide(2 * tp, 2 * tp + fp + fn),
    }
    return all_fields.join(counts, "field_name", "left").fillna(0).withColumns(scores)


def compare_methods(
    extractions: DataFrame,
    notes: DataFrame,
    replies: DataFrame,
    rule_extractor: Extractor,
    gold: DataFrame,
) -> DataFrame:
    """Run :func:`score_extractions` for each ``method``: stored extractions, recorded replies and rules.

    Only labelled notes are parsed and searched, since no other note affects a score.
    """
    labelled = _filter_labelled(notes, gold)
    methods = {
        "stored": extractions,
        "replies": reply_fields_by_note(labelled, replies),
        "rules": rule_extractor(labelled),
    }
    scores = [
        score_extractions(df, gold).select(lit(method).alias("method"), "*")
        for method, df in methods.items()
    ]
    return reduce(DataFrame.union, scores)


def stage_confusion(extractions: DataFrame, gold: DataFrame) -> DataFrame:
    """Build the confusion matrix of gold versus extracted stages, with each cell's share of its gold stage."""

    def classify_stages(df: DataFrame, output_col: str) -> DataFrame:
        stage = upper(trim("ajcc_stage"))
        stage_class = (
            when(stage.isin(*STAGES), stage)
            .when(stage != "", "other")
            .otherwise("missing")
        )
        return (
            filter_not_null(df, "note_id")
            .select("note_id", stage_class.alias(output_col))
            .distinct()
        )

    pairs = classify_stages(gold, "gold_stage").join(
        classify_stages(extractions, "extracted_stage"), "note_id", "left"
    )
    cells = (
        pairs.fillna("not_extracted")
        .groupBy("gold_stage", "extracted_stage")
        .agg(count("*").alias("notes"))
    )
    return cells.withColumn(
        "share", col("notes") / F.sum("notes").over(Window.partitionBy("gold_stage"))
    )


def diff_refresh(
    extractions: DataFrame, notes: DataFrame, replies: DataFrame
) -> DataFrame:
    """Return the fields of already extracted notes that a refresh from ``replies`` would add, remove or change."""
    refreshed = reply_fields_by_note(notes, replies)
    is_old = col("is_old")

    def collect_old_and_new(field: str) -> Column:
        old, new = (
            sort_array(collect_set(when(side, col(field))))
            for side in (is_old, ~is_old)
        )
        return struct(
            lit(field).alias("field_name"),
            old.alias("old_values"),
            new.alias("new_values"),
        )

    kind = (
        when(size("old_values") == 0, "gained")
        .when(size("new_values") == 0, "lost")
        .otherwise("changed")
    )
    return (
        _union_with_source_flag(
            filter_not_null(extractions, "note_id"), refreshed, "is_old"
        )
        .groupBy("note_id")
        .agg(
            (F.min(is_old) != F.max(is_old)).alias("on_both_sides"),
            array(*map(collect_old_and_new, DISEASE_FIELDS)).alias("fields"),
        )
        .filter("on_both_sides")
        .select("note_id", inline("fields"))
        .filter("old_values != new_values")
        .withColumn("change_kind", kind)
    )


def _filter_labelled(df: DataFrame, gold: DataFrame) -> DataFrame:
    return join_lookup(df, gold.select("note_id").distinct(), ["note_id"], "left_semi")


def _union_with_source_flag(
    first: DataFrame, second: DataFrame, flag_col: str
) -> DataFrame:
    """Union the normalized disease fields of both DataFrames, with ``flag_col`` true for rows from ``first``."""
    fields = ["note_id", *(folded(field).alias(field) for field in DISEASE_FIELDS)]
    return first.select(*fields, lit(True).alias(flag_col)).union(
        second.select(*fields, lit(False))
    )
