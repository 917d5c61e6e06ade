"""Dictionary-based term matching in text.

A term matches where it occurs literally, with no adjacent letter or digit. The dictionary is a
DataFrame of any size with a ``term`` column. Small dictionaries are compiled into a regex and matched
without a join. For larger ones, the text is split into n-grams of the same lengths as the terms,
which are joined to the dictionary. Both strategies give the same result.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    flatten,
    lit,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sha2,
    struct,
    unhex,
)

from cohortforge.functions.text import (
    WORD_CHARACTER,
    WORD_END,
    WORD_START,
    first_match,
    whole_phrase_pattern,
)
from cohortforge.operators.joins import broadcast_if_small, join_lookup

MAX_PATTERN_TERMS = 500

# Term length is measured in tokens. A token is a whole word or any other single character.
_TOKEN_PATTERN = rf"(?>{WORD_CHARACTER}++|(?s:.))"


class TermDictionary:
    """A searchable set of distinct, non-empty ``terms``. At most ``max_pattern_terms`` are kept on the driver."""

    def __init__(self, terms: DataFrame, max_pattern_terms: int = MAX_PATTERN_TERMS):
        distinct_terms = terms.select("term").filter(col("term") != "").distinct()
        self._terms = distinct_terms.withColumn(
            "tokens", regexp_count("term", lit(_TOKEN_PATTERN))
        )
        collected_terms = self._terms.limit(max_pattern_terms + 1).collect()
        self._listed = (
            collected_terms if len(collected_terms) <= max_pattern_terms else None
        )
        if self._listed is None:
            self._terms = broadcast_if_small(self._terms)
            self._lengths = [
                row.tokens for row in self._terms.select("tokens").distinct().collect()
            ]

    def find_all(self, df: DataFrame, text_col: str) -> DataFrame:
        """Explode each row into one row per distinct ``term`` found in ``text_col``, dropping that column."""
        other_cols = [column for column in df.columns if column != text_col]
        if self._listed is None:
            phrases = array_distinct(flatten(self._phrases_by_length(text_col)))
            candidates = df.select(*other_cols, explode(phrases).alias("term"))
            return join_lookup(
                candidates, self._terms.select("term"), ["term"], "left_semi"
            )
        # At most one term of a given length can start at any position, so one regex per length finds every match.
        terms_by_length = defaultdict(list)
        for term, token_count in self._listed:
            terms_by_length[token_count].append(term)
        patterns = [
            f"(?=({whole_phrase_pattern(terms)}))"
            for terms in terms_by_length.values() or [()]
        ]
        matches = concat(
            *(regexp_extract_all(text_col, lit(pattern), 1) for pattern in patterns)
        )
        return df.select(*other_cols, explode(array_distinct(matches)).alias("term"))

    def with_first(self, df: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the leftmost-longest matching term in ``text_col``, or null if none matches."""
        if self._listed is not None:
            pattern = whole_phrase_pattern(row.term for row in self._listed)
            return df.withColumn(output_col, first_match(text_col, pattern))
        hashed = df.withColumn("_digest", unhex(sha2(text_col, 256)))
        candidates = hashed.select(
            "_digest", explode(self._phrases_by_length(text_col)).alias("_phrases")
        ).select("_digest", posexplode("_phrases").alias("_place", "term"))
        first_matches = (
            join_lookup(
                candidates.filter(col("term") != ""), self._terms, ["term"], "inner"
            )
            .groupBy("_digest")
            .agg(min_by("term", struct("_place", -col("tokens"))).alias(output_col))
        )
        return join_lookup(hashed, first_matches, ["_digest"]).drop("_digest")

    def _phrases_by_length(self, text_col: str) -> Column:
        """For each term length, extract the n-gram at every possible start position (empty if none fits)."""
        # N-grams overlap, so each is captured in a lookahead while the match advances one word at a time.
        patterns = [
            f"{WORD_START}(?:(?=({_TOKEN_PATTERN}{{{length}}}){WORD_END})|){WORD_CHARACTER}*+"
            for length in self._lengths
        ]
        return array(
            *(regexp_extract_all(text_col, lit(pattern), 1) for pattern in patterns)
        )
