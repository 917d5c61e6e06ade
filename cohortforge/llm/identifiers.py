"""Extract potential personal identifiers (PII) from text, with their offsets and context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    desc,
    flatten,
    forall,
    inline,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from cohortforge.functions.binding import let
from cohortforge.llm.corpus import content_hash, text_or_empty

# Identifiers that can be detected by format alone. The possessive quantifiers and lookbehinds do not affect what
# matches; they keep matching linear and avoid recursion on very long character runs.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CANDIDATE = "candidate"

# Alphanumeric strings with at least one digit or at sign, optionally joined by single separators, e.g. 555-0100.
_CANDIDATE_PATTERN = r"(?<!\w)(?<!\w[./+@-])(?=(?:[A-Za-z_]++(?:[./+-](?=\w))?)*+[0-9@])\w++(?:[./+@-]\w++)*+"
_CONTEXT_CHARACTERS = 48


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return the identifier mentions in each distinct text.

    Output columns are ``text_key``, ``kind``, ``value``, ``start``, ``end``, and the ``before`` and ``after`` context.
    Each of the ``FORMATS`` is matched independently, left to right and without overlaps; matches that fail validation
    are dropped. A ``CANDIDATE`` is any other potential identifier that does not overlap a valid format match.
    Offsets are in code points, and ``end`` is exclusive.
    """
    text = col("text")
    patterns = {**FORMATS, CANDIDATE: _CANDIDATE_PATTERN}
    texts = docs.select(content_hash(text_or_empty()).alias("text_key"), "text").filter(
        text.rlike("[0-9@]")
    )
    all_matches = flatten(
        array_compact(
            array(
                *(_find_matches(text, kind, regex) for kind, regex in patterns.items())
            )
        )
    )
    # Deduplicate first, so each window partition contains the matches of only one copy of a text.
    matches = (
        texts.select("text_key", inline(all_matches)).distinct().repartition("text_key")
    )
    end = F.sum(col("gap") + length("value")).over(
        Window.partitionBy("text_key", "kind").orderBy("number")
    )
    mentions = (
        matches.withColumn("end", end)
        .withColumn("start", col("end") - length("value"))
        .filter(_is_valid())
    )

    is_format_match = col("kind") != CANDIDATE
    text_window = Window.partitionBy("text_key")
    last_end = F.max(when(is_format_match, col("end"))).over(
        text_window.orderBy("start")
    )
    next_start = F.min(when(is_format_match, col("start"))).over(
        text_window.orderBy(desc("start"))
    )
    overlaps = coalesce(
        (last_end > col("start")) | (next_start < col("end")), lit(False)
    )
    filtered_mentions = mentions.withColumn("touches", overlaps).filter(
        is_format_match | ~col("touches")
    )
    return filtered_mentions.select(
        "text_key", "kind", "value", "start", "end", "before", "after"
    )


def looks_random(value: Column) -> Column:
    """Check whether a string resembles a generated key: long, with many distinct, interleaved letters and digits."""
    n_distinct_chars = size(array_distinct(split(value, "")))
    n_transitions = regexp_count(value, lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"))
    return (
        value.rlike(r"\A[A-Za-z0-9]{16,256}\z")
        & (n_distinct_chars >= 10)
        & (n_transitions >= 3)
    )


def _find_matches(text: Column, kind: str, pattern: str) -> Column:
    """Return the matches of ``pattern``, or null if there are none. Offsets can be derived from the gap lengths."""

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, index: struct(
                lit(kind).alias("kind"),
                index.alias("number"),
                value.alias("value"),
                length(gaps[index]).alias("gap"),
                right(gaps[index], lit(_CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[index + 1], lit(_CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: when(
            size(values) > 0,
            let(split(text, pattern), lambda gaps: build_match_structs(values, gaps)),
        ),
    )


def _is_valid() -> Column:
    kind, value = col("kind"), col("value")
    digits = regexp_replace(value, "[^0-9]+", "")
    octets_in_range = forall(
        split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return (
        when(kind == "ip", octets_in_range)
        .when(
            kind == "card", when(length(digits).between(13, 19), _passes_luhn(digits))
        )
        .when(kind == "phone", length(digits).between(9, 15))
        .when(
            kind == CANDIDATE,
            (length(value) >= 6) & ((length(digits) >= 2) | value.contains("@")),
        )
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    weighted = transform(
        split(reverse(digits), ""),
        lambda digit, index: digit.cast("int") * (1 + index % 2),
    )
    return (
        aggregate(
            weighted,
            lit(0),
            lambda total, term: total + term - 9 * (term > 9).cast("int"),
        )
        % 10
        == 0
    )
