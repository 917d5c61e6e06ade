"""Normalization and regex matching for free text.

Unicode word boundary checks are the slow part of a search, so these patterns only run them at
positions where the leading characters already match.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    btrim,
    concat,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    substring_index,
    transform,
    trim,
    try_element_at,
    when,
)

LETTER = r"\p{L}"
WORD_CHARACTER = r"[\p{L}\p{Nd}]"
# A lookbehind of up to two UTF-16 code units also covers letters outside the Basic Multilingual Plane.
WORD_START = rf"(?<!{WORD_CHARACTER}{{1,2}})"
WORD_END = rf"(?!{WORD_CHARACTER})"
NO_MATCH = r"\A(?!)"

_MAX_WHITESPACE_CODE_POINT = 0x3000
_WHITESPACE = "".join(
    filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)))
)
_PREFILTER_CHARACTERS = 3


def folded(text: Column | str) -> Column:
    """Lowercase and trim ``text``, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def to_folded_set(texts: Column | str) -> Column:
    """Normalize each element with :func:`folded`, then drop nulls, deduplicate and sort. A null array stays null."""
    return sort_array(
        array_distinct(array_compact(transform(texts, lambda text: folded(text))))
    )


def word_prefix_pattern(prefix: str) -> str:
    """Build a regex that matches the literal ``prefix`` when not preceded by a letter or digit."""
    return rf"{re.escape(prefix)}(?<!{WORD_CHARACTER}{{1,2}}{re.escape(prefix)})"


def whole_phrase_pattern(
    phrases: Iterable[str], adjoining: str = WORD_CHARACTER
) -> str:
    """Build a regex for the literal ``phrases``, longest first, with no ``adjoining`` character on either side."""
    longest_first = sorted(set(phrases), key=lambda phrase: (-len(phrase), phrase))
    if not longest_first:
        return NO_MATCH
    chars_by_position = zip(
        *(phrase[:_PREFILTER_CHARACTERS] for phrase in longest_first)
    )
    prefilter = "".join(
        f"[{re.escape(''.join(sorted(set(chars))))}]" for chars in chars_by_position
    )
    alternation = "|".join(map(re.escape, longest_first))
    return f"(?={prefilter})(?<!{adjoining}{{1,2}})(?:{alternation})(?!{adjoining})"


def case_insensitive_phrase_pattern(phrase: Column) -> Column:
    """Build a per-row, whole-word regex for the literal ``phrase``. A null or empty phrase matches nothing."""
    escaped = regexp_replace(phrase, r"\p{Punct}", r"\\$0")
    pattern = concat(
        lit("(?iu)(?="), escaped, lit(f"){WORD_START}"), escaped, lit(WORD_END)
    )
    return when(phrase != "", pattern).otherwise(NO_MATCH)


def first_match(text: Column | str, pattern: str) -> Column:
    """Return the first match of ``pattern``, or null if missing or empty. ``regexp_substr`` would search twice."""
    return get(array_remove(array(regexp_extract(text, pattern, 0)), ""), 0)


def last_match(text: Column, pattern: str) -> Column:
    """Return the first capture group of the last match of ``pattern``, or null if there is no match."""
    return try_element_at(regexp_extract_all(text, lit(pattern), 1), lit(-1))


def strip_white_space(text: Column) -> Column:
    """Strip all leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return btrim(text, lit(_WHITESPACE))


def last_path_segment(path: Column | str) -> Column:
    """Return the segment after the last slash, or the whole path if it has no slash."""
    return substring_index(path, "/", -1)
