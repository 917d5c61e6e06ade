"""De-identification. Notes and demographics hashed with the same salt share tokens and can still be joined."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    floor,
    isnull,
    lit,
    lower,
    regexp_replace,
    sha2,
    substring,
    trim,
    unhex,
    when,
    year,
)

from cohortforge.functions.text import folded, case_insensitive_phrase_pattern
from cohortforge.operators.joins import join_lookup
from cohortforge.operators.rows import compute_once
from cohortforge.operators.terms import TermDictionary

NOTES_TABLE = "release.clinical_notes"
DEMOGRAPHICS_TABLE = "release.demographics"

# Anyone who knows the salt can recompute the tokens, so production releases must pass a secret one.
DEFAULT_SALT = "study-1:"

# The oldest patients are few and easy to re-identify, so earlier birth decades are clamped to this one.
EARLIEST_DECADE = 1930

# Only attempt a match at the start of the local part; trying at every character would take quadratic time.
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}"
# Placeholders and the numeric patterns they replace, applied in order.
_NUMBER_MASKS = {
    "[PHONE]": r"\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}",
    "[DATE]": r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}",
    "[ID]": r"P[0-9]{9}",
}
_PLACEHOLDER_PATTERN = "|".join(map(re.escape, ["[EMAIL]", *_NUMBER_MASKS, "[NAME]"]))
_NAME_COLUMNS = ("given_name", "family_name")


def patient_token(salt: str) -> Column:
    """Return the salted hash that replaces ``patient_id`` in released tables."""
    return sha2(concat(lit(salt), "patient_id"), 256).alias("patient_token")


def mask_notes(
    notes: DataFrame, demographics: DataFrame, salt: str, *passthrough_columns: str
) -> DataFrame:
    """Mask contact details, dates, ids and the patient's own names in each note.

    The patient id is tokenized and the note date is reduced to its year. ``passthrough_columns`` are unchanged.
    """
    text = col("note_text")
    text = when(
        text.contains("@"), regexp_replace(text, _EMAIL_PATTERN, "[EMAIL]")
    ).otherwise(text)
    for placeholder, pattern in _NUMBER_MASKS.items():
        text = regexp_replace(text, pattern, placeholder)
    for name_column in _NAME_COLUMNS:
        text = regexp_replace(
            text, case_insensitive_phrase_pattern(trim(name_column)), lit("[NAME]")
        )
    return join_lookup(
        notes, demographics.select("patient_id", *_NAME_COLUMNS), ["patient_id"]
    ).select(
        "note_id",
        patient_token(salt),
        year("note_date").alias("note_year"),
        text.alias("masked_text"),
        *passthrough_columns,
    )


def find_unmasked_names(masked_notes: DataFrame, demographics: DataFrame) -> DataFrame:
    """Find masked notes that still contain any patient's given or family name, and count the distinct names.

    Masking only covers the names of the note's own patient, so it misses relatives and misfiled notes. The
    names themselves are not returned. Notes with a null id are grouped by a hash of their text.
    """
    notes = masked_notes.select(
        "note_id",
        when(isnull("note_id"), _hash_masked_text()).alias("digest"),
        "masked_text",
    )
    matches_by_note = _match_patient_names(notes, demographics).groupBy(
        "note_id", "digest"
    )
    return matches_by_note.agg(count_distinct("term").alias("names_left")).drop(
        "digest"
    )


def flag_leaks(masked_notes: DataFrame, demographics: DataFrame) -> DataFrame:
    """Add a ``leaks`` flag that is true if the text contains a name counted by :func:`find_unmasked_names`."""
    hashed_notes = masked_notes.withColumn("_digest", _hash_masked_text())
    leaking_digests = (
        _match_patient_names(
            hashed_notes.select("_digest", "masked_text"), demographics
        )
        .select("_digest")
        .distinct()
    )
    flagged_notes = join_lookup(
        hashed_notes, leaking_digests.withColumn("leaks", lit(True)), ["_digest"]
    )
    return flagged_notes.fillna(False, ["leaks"]).drop("_digest")


def _hash_masked_text() -> Column:
    return unhex(sha2("masked_text", 256))


def _match_patient_names(masked_notes: DataFrame, demographics: DataFrame) -> DataFrame:
    """Return one row per note and name (``term``) found in ``masked_text``, ignoring placeholders like ``[DATE]``."""
    names = demographics.select(
        explode(array(*map(folded, _NAME_COLUMNS))).alias("term")
    )
    normalized_notes = compute_once(
        masked_notes,
        "text",
        lower(regexp_replace("masked_text", _PLACEHOLDER_PATTERN, "[]")),
    )
    return TermDictionary(names).find_all(normalized_notes.drop("masked_text"), "text")


def generalize_demographics(
    demographics: DataFrame, salt: str, min_group_size: int
) -> DataFrame:
    """Drop direct identifiers, generalize quasi-identifiers and flag groups below ``min_group_size`` (k-anonymity)."""
    decade = (floor(year("birth_date") / 10) * 10).cast("int")
    generalized = demographics.select(
        patient_token(salt),
        when(decade < EARLIEST_DECADE, EARLIEST_DECADE)
        .otherwise(decade)
        .alias("birth_decade"),
        "sex",
        substring("postal_code", 1, 3).alias("postal_area"),
        year("death_date").alias("death_year"),
    )
    quasi_identifiers = ["birth_decade", "sex", "postal_area"]
    group_sizes = generalized.groupBy(*quasi_identifiers).agg(
        count("*").alias("group_size")
    )
    with_group_size = join_lookup(
        generalized, group_sizes, quasi_identifiers, match_nulls=True
    )
    return with_group_size.withColumn("small_group", col("group_size") < min_group_size)
