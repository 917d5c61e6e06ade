"""Rule-based URL filtering, falling back to character-level language models when no rule matches.

URLs allowed or blocked by the rules are the training data for two variable-order Markov models with Witten-Bell
smoothing. Each URL is scored by its mean per-character log-likelihood ratio of blocked to allowed. Platt scaling,
fitted on held-out examples, converts that score to a probability.
The models are count tables over all training examples and are applied with joins, so they can be of any size.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from cohortforge.llm.corpus import content_hash, materialize, scratch_space
from cohortforge.llm.logistic import fit_logistic
from cohortforge.operators.joins import join_lookup

VERDICTS = ALLOW, BLOCK = "allow", "block"

_START, _END = "\x02", "\x03"
_UNSEEN_CHARACTER_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5
_SCORE_LIMIT = 20.0


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def covers(self, host: Column) -> Column:
        """Check whether ``host`` is the rule's host or one of its subdomains."""
        return concat(lit("."), host).endswith(f".{self.host}")


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    examples: DataFrame | None = None,
    order: int = 4,
    min_context_count: int = 3,
    block_above: float = 0.5,
    suspect_words: Sequence[str] = (),
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability``.

    The longest matching rule applies, with ties broken by rule order. If none matches, a URL is blocked when its
    probability exceeds ``block_above``. The models use contexts of up to ``order`` characters that they have seen at
    least ``min_context_count`` times. Without enough examples of both verdicts, the probability is null and the URL
    is allowed. A URL that is null or lacks ``://`` has an empty host and path and matches no rule. Duplicate URLs
    count as one example and get the same verdict. URLs are never truncated, and other columns are ignored. Null ids
    are preserved, and empty input produces empty output.

    Some unmatched URLs are labeled heuristically for training, though the models still decide their final verdict.
    A URL is labeled blocked if its host contains one of the lowercase ``suspect_words`` as a whole word. Otherwise it
    is labeled allowed if a rule blocks only other paths on its host, so the models don't learn to block the hostname
    itself. Additional ``examples`` can be supplied with ``url`` and ``verdict`` columns. A URL with conflicting labels
    counts as a blocked example.
    """
    urls = materialize(_apply_rules(pages, rules))
    lines = urls.select(
        "line",
        coalesce("verdict", _heuristic_verdict(rules, suspect_words)).alias("verdict"),
    )
    if examples is not None:
        lines = lines.union(
            examples.filter(col("verdict").isin(*VERDICTS)).select(
                _url_parts()[-1], "verdict"
            )
        )
    lines = lines.groupBy("line").agg(
        F.max("verdict").alias("verdict"), content_hash(col("line")).alias("line_key")
    )
    is_held_out = pmod(xxhash64("line_key"), lit(_CALIBRATION_FOLDS)) == 0
    with scratch_space(pages.sparkSession) as store:
        ngrams = store(lines).select(
            "line_key",
            "verdict",
            explode(_char_ngrams(col("line"), order)).alias("gram"),
        )
        counts = store(
            count_transitions(ngrams.filter(isnotnull("verdict") & ~is_held_out), order)
        )
        log_ratios = store(
            compute_log_ratios(
                ngrams.select("gram").distinct(), counts, order, min_context_count
            )
        )
        scores = ngrams.join(log_ratios, "gram", "left").groupBy("line_key", "verdict")
        # Decimal sums are exact, so the score does not depend on aggregation order.
        mean = avg(coalesce("log_ratio", lit(0)).cast("decimal(11, 8)")).cast("double")
        scores = materialize(scores.agg(mean.alias("log_ratio")))
    probability = _fit_platt_scaling(scores.filter(isnotnull("verdict") & is_held_out))
    verdict = coalesce(
        "verdict", when(probability > block_above, BLOCK).otherwise(ALLOW)
    )
    return urls.join(scores.drop("verdict"), "line_key").select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "log_ratio",
        probability.alias("block_probability"),
    )


def count_transitions(ngrams: DataFrame, order: int) -> DataFrame:
    """Count, per verdict, how often each ``context`` of up to ``order`` characters precedes each ``symbol``."""
    counts = ngrams.groupBy("gram").agg(
        *(count_if(col("verdict") == label).alias(label) for label in VERDICTS)
    )
    transitions = counts.select(*VERDICTS, _transitions(order))
    return transitions.groupBy("context", "symbol").agg(
        *(F.sum(label).alias(label) for label in VERDICTS)
    )


def compute_log_ratios(
    ngrams: DataFrame, counts: DataFrame, order: int, min_context_count: int
) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio of the last character of each distinct ``gram``."""
    contexts = counts.groupBy("context").agg(
        *(F.sum(label).alias(f"{label}_total") for label in VERDICTS),
        *(count_if(col(label) > 0).alias(f"{label}_variety") for label in VERDICTS),
    )
    # Hint a sort-merge join: the planner estimates these rows from the source URLs and might broadcast them.
    transitions = ngrams.select("gram", _transitions(order)).hint("merge")
    seen = join_lookup(transitions, contexts, ["context"], "inner")
    level = struct(F.length("context"), *VERDICTS, *contexts.drop("context").columns)
    levels = (
        seen.join(counts, ["context", "symbol"], "left")
        .groupBy("gram")
        .agg(collect_list(level).alias("levels"))
    )

    def compute_likelihood(label: str) -> Column:
        def interpolate(lower_order_prob: Column, stats: Column) -> Column:
            total = stats[f"{label}_total"]
            n_distinct = stats[f"{label}_variety"]
            smoothed = (
                coalesce(stats[label], lit(0)) + n_distinct * lower_order_prob
            ) / (total + n_distinct)
            return when(total >= max(min_context_count, 1), smoothed).otherwise(
                lower_order_prob
            )

        return aggregate(
            sort_array("levels"), lit(_UNSEEN_CHARACTER_PROBABILITY), interpolate
        )

    return levels.select(
        "gram",
        log(compute_likelihood(BLOCK) / compute_likelihood(ALLOW)).alias("log_ratio"),
    )


def _url_parts() -> list[Column]:
    """Parse the ``url`` column into ``host``, ``path`` and the model input ``line`` (everything after the scheme)."""
    url = coalesce("url", lit(""))
    host, path, rest = (
        regexp_extract(url, r"(?s)://([^/?#]*)([^?#]*)(.*)", group)
        for group in (1, 2, 3)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    line = when(url.contains("://"), concat(host, path, rest)).otherwise(url)
    return [host.alias("host"), path.alias("path"), line.alias("line")]


def _apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    urls = pages.select("page_id", *_url_parts())
    matches = [
        when(
            rule.covers(col("host")) & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best = coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
    return urls.withColumns(
        {
            "line_key": content_hash(col("line")),
            "rule": best["rule"],
            "verdict": best["verdict"],
        }
    )


def _heuristic_verdict(
    rules: Sequence[UrlRule], suspect_words: Sequence[str]
) -> Column:
    """Infer a training label from the ``host`` column for an unmatched URL, or null if no heuristic applies."""
    is_suspect = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(suspect_words)).cast("array<string>")
    )
    path_block_rules = [
        rule for rule in rules if rule.verdict == BLOCK and rule.path not in ("", "/")
    ]
    is_partly_blocked = reduce(
        or_, (rule.covers(col("host")) for rule in path_block_rules), lit(False)
    )
    return when(is_suspect, BLOCK).when(is_partly_blocked, ALLOW)


def _char_ngrams(line: Column, order: int) -> Column:
    """Extract character n-grams of length ``order + 1`` from ``line``, padded with start and end markers."""
    padded = concat(lit(_START * (order + 1)), line, lit(_END))
    return regexp_extract_all(padded, lit(f"(?s).(?=(.{{{order + 1}}}))"), 1)


def _transitions(order: int) -> Column:
    """Explode ``gram`` into one row per ``context`` of length 0 to ``order``, each with the final ``symbol``."""
    symbol = substring("gram", order + 1, 1).alias("symbol")
    contexts = [
        substring("gram", order + 1 - length, length).alias("context")
        for length in range(order + 1)
    ]
    return inline(array(*(struct(context, symbol) for context in contexts)))


def _fit_platt_scaling(examples: DataFrame) -> Column:
    """Fit Platt scaling on a 4,001-bin histogram of all examples and return ``log_ratio`` mapped to a probability."""
    score = F.round(
        greatest(least("log_ratio", lit(_SCORE_LIMIT)), lit(-_SCORE_LIMIT)), 2
    )
    bins = (
        examples.groupBy(score)
        .agg(*(count_if(col("verdict") == label) for label in VERDICTS))
        .collect()
    )
    scores, allowed, blocked = np.array(sorted(bins), float).reshape(-1, 3).T
    if not (allowed.any() and blocked.any()):
        return lit(None).cast("double")
    # Smooth the targets away from 0 and 1 so the slope stays finite when the classes are perfectly separable.
    positive = blocked * (blocked.sum() + 1) / (blocked.sum() + 2) + allowed / (
        allowed.sum() + 2
    )
    intercept, (slope,) = fit_logistic(
        scores[:, None], positive / (allowed + blocked), allowed + blocked
    )
    return 1 / (1 + exp(-(intercept + float(slope) * col("log_ratio"))))
