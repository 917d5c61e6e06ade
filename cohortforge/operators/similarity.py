"""Fuzzy matching of misspelled strings to reference values without a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    substr,
    when,
)

from cohortforge.operators.joins import join_lookup
from cohortforge.operators.latest import min_row_per_key


def find_closest_match(
    df: DataFrame, text_col: str, lookup_df: DataFrame, label_col: str, max_edits: int
) -> DataFrame:
    """Return each text's closest label within ``max_edits`` and its ``edit_distance``. Ties go to the smallest label.

    Each label is split into ``max_edits + 1`` segments. Up to ``max_edits`` edits leave at least one segment
    intact and shift it by at most ``max_edits`` positions, so an equi-join on segments finds every candidate
    (Li et al., "Pass-Join", 2011).
    """
    segment_no = explode(lit(list(range(max_edits + 1))))
    offsets = explode(lit(list(range(-max_edits, max_edits + 1))))

    def extract_segment(column: str, shift: Column) -> Column:
        start, end = (
            floor(col("_length") * (col("_no") + step) / (max_edits + 1))
            for step in (0, 1)
        )
        return when(start + shift >= 0, substr(column, start + shift + 1, end - start))

    label_segments = lookup_df.select(
        label_col, length(label_col).alias("_length"), segment_no.alias("_no")
    ).withColumn("_segment", extract_segment(label_col, lit(0)))
    text_segments = (
        df.select(text_col, offsets.alias("_growth"))
        .withColumns({"_length": length(text_col) + col("_growth"), "_no": segment_no})
        .withColumn("_shift", offsets)
        .withColumn("_segment", extract_segment(text_col, col("_shift")))
    )
    candidates = join_lookup(
        text_segments, label_segments, ["_length", "_no", "_segment"], "inner"
    ).select(
        text_col,
        label_col,
        levenshtein(text_col, label_col, max_edits).alias("edit_distance"),
    )
    return min_row_per_key(
        candidates.filter("edit_distance >= 0"),
        [text_col],
        ["edit_distance", label_col],
    )
