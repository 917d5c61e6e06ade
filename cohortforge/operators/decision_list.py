"""Decision list classifier (Yarowsky, 1994) that labels each text by its highest-confidence phrase.

Training is an aggregation and prediction is a join, so neither the vocabulary nor the label set has to
fit on one machine, and results don't depend on partitioning. The model is a human-readable table of
``phrase``, ``label`` and ``confidence``; the rule with the higher ``rule_no`` takes precedence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sqrt,
    struct,
    transform,
)

from cohortforge.operators.joins import broadcast_if_small, join_lookup
from cohortforge.operators.rows import compute_once
from cohortforge.operators.sequences import number_rows

MAX_PHRASE_WORDS = 3

# Match letters with their trailing digits, so a code such as T2N0M0 splits into its components.
_WORD_PATTERN = r"\p{L}++\p{Nd}*+|\p{Nd}++"
# Prepended to every text. Its rule predicts the most common label and is the fallback when no better rule matches.
_START_TOKEN = "<start>"


def train(
    examples: DataFrame, text_col: str, label_col: str, min_examples: int = 2
) -> DataFrame:
    """Learn one rule per phrase found in at least ``min_examples`` examples, predicting its most common label.

    Confidence is the lower bound of the Wilson score interval (z = 1) for that label's proportion, so a phrase
    needs both high precision and high support to outrank others.
    """
    phrases_by_pos = transform("_words", lambda _, pos: _phrases_starting_at(pos))
    counts = (
        _with_words(examples, text_col)
        .select(
            explode(array_distinct(flatten(phrases_by_pos))).alias("phrase"),
            col(label_col).alias("label"),
        )
        .groupBy("phrase", "label")
        .count()
    )
    rules = counts.groupBy("phrase").agg(
        F.sum("count").alias("n"), F.max(struct("count", "label")).alias("top")
    )
    n, top_count = col("n"), col("top.count")
    confidence = (top_count + 0.5 - sqrt(top_count * (1 - top_count / n) + 0.25)) / (
        n + 1
    )
    frequent_rules = rules.filter((n >= min_examples) | (col("phrase") == _START_TOKEN))
    scored_rules = frequent_rules.select(
        "phrase", "top.label", confidence.alias("confidence")
    )
    return number_rows(scored_rules, ["confidence", "phrase"], "rule_no").rows


def predict(df: DataFrame, text_col: str, rules: DataFrame) -> DataFrame:
    """Replace ``text_col`` with the ``phrase``, ``label`` and ``confidence`` of the best matching rule.

    These are null if there are no rules. The remaining columns must uniquely identify each row.
    """
    rules = broadcast_if_small(rules)
    key_cols = [column for column in df.columns if column != text_col]
    phrases = (
        _with_words(df, text_col)
        .withColumn("_place", explode(sequence(lit(0), size("_words") - 1)))
        .select(*key_cols, explode(_phrases_starting_at(col("_place"))).alias("phrase"))
    )
    matches = join_lookup(phrases, rules.select("phrase", "rule_no"), ["phrase"])
    best_matches = matches.groupBy(*key_cols).agg(F.max("rule_no").alias("rule_no"))
    return join_lookup(best_matches, rules, ["rule_no"]).drop("rule_no")


def _with_words(df: DataFrame, text_col: str) -> DataFrame:
    words = regexp_extract_all(
        lower(coalesce(text_col, lit(""))), lit(_WORD_PATTERN), 0
    )
    return compute_once(df, "_words", concat(array(lit(_START_TOKEN)), words))


def _phrases_starting_at(pos: Column) -> Column:
    """Return phrases of up to ``MAX_PHRASE_WORDS`` words from ``pos`` in ``_words``, truncated at the end of text."""
    words = [get("_words", pos + offset) for offset in range(MAX_PHRASE_WORDS)]
    return array(
        *(concat_ws(" ", *words[:length]) for length in range(1, MAX_PHRASE_WORDS + 1))
    )
