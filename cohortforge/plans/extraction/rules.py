"""Rule-based extraction from notes. The rules don't detect negation or family history."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    translate,
    try_element_at,
    upper,
    when,
)

from cohortforge.functions.stages import STAGES
from cohortforge.functions.text import (
    LETTER,
    WORD_END,
    folded,
    first_match,
    last_match,
    whole_phrase_pattern,
    word_prefix_pattern,
)
from cohortforge.operators.rows import compute_once, filter_not_null
from cohortforge.operators.terms import TermDictionary
from cohortforge.plans.extraction.replies import DISEASE_FIELDS

# An extractor adds the disease fields to a DataFrame with a ``note_text`` column.
Extractor = Callable[[DataFrame], DataFrame]

POSITIVE_WORDS = (
    "improved",
    "comfortable",
    "stable",
    "tolerating",
    "better",
    "resolved",
    "good",
)
NEGATIVE_WORDS = ("fatigue", "worse", "worsening", "pain", "nausea", "weak", "fever")

_STAGE_PREFIX_PATTERN = f"{word_prefix_pattern('st')}(?:age|g):? +"
_STAGE_VALUE_PATTERN = rf"(?:IV|I{{1,3}}|[1-4])[ABC]?{WORD_END}"


def extract_stage(lower_text: Column) -> Column:
    """Extract the last accepted stage that follows the word 'stage'; later mentions supersede earlier ones."""
    stages = "|".join(STAGES).lower()
    return upper(
        last_match(
            lower_text, f"{word_prefix_pattern('stage')}:? +({stages}){WORD_END}"
        )
    )


def extract_tnm(lower_text: Column) -> Column:
    """Extract the first TNM classification, normalized to the form ``T2aN0M0``."""
    return translate(
        first_match(lower_text, "t[0-4][a-c]? ?n[0-3] ?m[01]"), "tnm ", "TNM"
    )


def build_rule_extractor(site_codes: DataFrame) -> Extractor:
    """Build a rule-based extractor that uses the first crosswalk label in a note as its primary site."""
    sites = TermDictionary(site_codes.select(folded("site_label").alias("term")))

    def extract(notes: DataFrame) -> DataFrame:
        with_site = sites.with_first(
            compute_once(notes, "_lower", lower("note_text")), "_lower", "primary_site"
        )
        text = col("_lower")
        return with_site.withColumns(
            {"ajcc_stage": extract_stage(text), "tnm_stage": extract_tnm(text)}
        ).drop("_lower")

    return extract


def extract_fields(notes: DataFrame, extractor: Extractor) -> DataFrame:
    """Extract site, stage and TNM from every note. Rule-based and model extractors return the same columns."""
    return extractor(notes).select("note_id", "patient_id", *DISEASE_FIELDS)


def extract_stage_mentions(text: Column) -> Column:
    """Extract the verbatim stage values that follow 'stage' or 'stg', in Roman or Arabic numerals."""
    return regexp_extract_all(
        text, lit(f"(?i){_STAGE_PREFIX_PATTERN}({_STAGE_VALUE_PATTERN})"), 1
    )


def summarize_stage_mentions(notes: DataFrame) -> DataFrame:
    """Count the stage ``mentions`` in each note and return the last one's verbatim value and position."""
    text = col("note_text")
    text_before_last = regexp_extract(
        text, rf"(?is)\A(.*{_STAGE_PREFIX_PATTERN}){_STAGE_VALUE_PATTERN}", 1
    )
    n_mentions = coalesce(array_size("found"), lit(0))
    return compute_once(notes, "found", extract_stage_mentions(text)).select(
        "note_id",
        n_mentions.alias("mentions"),
        try_element_at("found", lit(-1)).alias("stage_answer"),
        when(n_mentions > 0, length(text_before_last) + 1).alias("answer_start"),
    )


def compute_sentiment_scores(
    notes: DataFrame, positive: Sequence[str], negative: Sequence[str]
) -> DataFrame:
    """Count the positive and negative words in each note and compute a sentiment score from -1 to 1.

    The word lists must be lowercase. The score is 0 if no word matches, and null if the text is null.
    """
    pattern = whole_phrase_pattern(
        (word for word in (*positive, *negative) if word.isalpha()), adjoining=LETTER
    )
    matches = compute_once(
        notes, "found", regexp_extract_all("note_text", lit(f"(?iu){pattern}"), 0)
    )

    def count(words: Sequence[str]) -> Column:
        return array_size(F.filter("found", lambda word: lower(word).isin(list(words))))

    n_positive = col("positive_words")
    n_negative = col("negative_words")
    return (
        matches.select(
            "note_id",
            count(positive).alias("positive_words"),
            count(negative).alias("negative_words"),
        )
        .withColumn(
            "note_sentiment",
            (n_positive - n_negative) / greatest(n_positive + n_negative, lit(1)),
        )
        .fillna(0, ["positive_words", "negative_words"])
    )


def treatment_mentions(notes: DataFrame, extractions: DataFrame) -> DataFrame:
    """Find the known treatments mentioned in each note and flag whether the note's extraction lists them."""
    extracted = extractions.select(
        "note_id", explode("treatments").alias("term")
    ).withColumn("term", folded("term"))
    texts = filter_not_null(notes, "note_id", "note_text").select(
        "note_id", lower("note_text").alias("text")
    )
    mentioned = TermDictionary(extracted).find_all(texts, "text")
    return (
        mentioned.withColumn("is_listed", lit(False))
        .union(filter_not_null(extracted, "note_id").withColumn("is_listed", lit(True)))
        .groupBy("note_id", col("term").alias("treatment"))
        .agg(
            bool_or("is_listed").alias("extracted"),
            bool_and("is_listed").alias("only_listed"),
        )
        .filter("NOT only_listed")
        .drop("only_listed")
    )
