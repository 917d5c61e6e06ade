"""Rule-based quality filtering, with failures recorded as bitmasks in a ledger table.

Texts are scanned once to compute statistics and set one bit per failed rule. A *policy* defines which failures reject
a document. Applying any policy version or running rule ablations requires only the ledger, not the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from cohortforge.llm.corpus import text_or_empty
from cohortforge.llm.text_statistics import compute_text_statistics

# Failure condition for each rule. A rule's position is its bit index in stored ledgers, so new rules must be appended.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "few_real_words": "100 * n_letterless_words > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "digit_heavy": "100 * n_digits > 20 * word_chars",
    "no_sentences": "200 * n_sentence_marks < n_words",
    "too_many_words": "n_words > 100000",
}


def mask_of(rules: Sequence[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """A policy that rejects documents failing any ``fatal`` rule or more than ``tolerated`` of the ``minor`` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        minor_failures = bit_count(failure_bits.bitwiseAND(mask_of(self.minor)))
        return (failure_bits.bitwiseAND(mask_of(self.fatal)) == 0) & (
            minor_failures <= self.tolerated
        )


BASE_POLICY = QualityPolicy(version=1, fatal=("too_few_words", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    version=2,
    fatal=(*BASE_POLICY.fatal, "symbol_heavy", "shouting", "few_real_words"),
    minor=(
        "repeated_lines",
        "odd_word_length",
        "digit_heavy",
        "no_sentences",
        "too_many_words",
    ),
    tolerated=1,
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, text statistics and ``failure_bits`` for each input row, including duplicates.

    For null or empty text, all statistics are zero and only ``too_few_words`` fails. A value exactly at a rule's
    threshold passes. Texts are never truncated. Null ids are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    return _with_failure_bits(
        docs.select("doc_id", compute_text_statistics(text_or_empty()))
    )


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept`` flag, the ``policy_version`` applied, and the names of all ``failed_rules``."""
    bits = col("failure_bits")
    failed_rules = array_compact(
        array(*(when(bits.bitwiseAND(mask_of([rule])) != 0, rule) for rule in RULES))
    )
    return ledger.withColumns(
        {
            "kept": policy.keeps(bits),
            "policy_version": lit(policy.version),
            "failed_rules": failed_rules,
        }
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``policy``. Ledger entries are computed inline to avoid a shuffle.

    Null and empty texts fail ``too_few_words``, and duplicate rows get the same result. All columns are preserved
    regardless of name, and empty input produces empty output.
    """
    entries = _with_failure_bits(
        docs.select(struct("*").alias("row"), compute_text_statistics(text_or_empty()))
    )
    return entries.filter(policy.keeps(col("failure_bits"))).select("row.*")


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Measure the effect of removing each rule from each policy. An empty ledger produces empty output.

    For each ``policy_version`` and ``rule``, returns the number of failing documents, the additional documents and
    words kept without the rule, and the failure bits set in all (``always_with``) or any (``ever_with``) of the
    failing documents.
    """
    bits = col("failure_bits")
    rule_bit = col("bit")
    totals = ledger.groupBy(bits).agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rules = [
        struct(lit(rule).alias("rule"), lit(mask_of([rule])).alias("bit"))
        for rule in RULES
    ]
    bits_without_rule = bits.bitwiseAND(bitwise_not(rule_bit))
    outcomes = [
        struct(
            lit(policy.version).alias("policy_version"),
            (policy.keeps(bits_without_rule) & ~policy.keeps(bits)).alias("regained"),
        )
        for policy in policies
    ]
    ablations = totals.select("*", inline(array(*rules))).select(
        "*", inline(array(*outcomes))
    )
    fails_rule = bits.bitwiseAND(rule_bit) != 0
    return ablations.groupBy("policy_version", "rule").agg(
        F.sum(when(fails_rule, col("n_docs")).otherwise(0)).alias("docs_failing"),
        F.sum(when(col("regained"), col("n_docs")).otherwise(0)).alias("docs_regained"),
        F.sum(when(col("regained"), col("n_words")).otherwise(0)).alias(
            "words_regained"
        ),
        bit_and(when(fails_rule, bits)).alias("always_with"),
        bit_or(when(fails_rule, bits)).alias("ever_with"),
    )


def _with_failure_bits(text_stats: DataFrame) -> DataFrame:
    bitmask_sql = " | ".join(
        f"shiftleft(bigint({condition}), {bit})"
        for bit, condition in enumerate(RULES.values())
    )
    return text_stats.withColumn("failure_bits", expr(bitmask_sql))
