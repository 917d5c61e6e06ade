"""Counts that describe a text, as built-in expressions. A word is a run of anything but ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cohortforge.functions.binding import let

# The measures that count the matches of a pattern.
_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_sentence_marks": r"[.!?。！？]",
}
# Most of a text, and nothing that ``_COUNTED`` looks for. Dropping it once spares each count a pass over it.
_UNCOUNTED_PATTERN = r"[a-z ]++"
_POSITION_BITS = 31


def compute_text_statistics(text: Column) -> Column:
    """A generator of one row of bigint columns for a non-null ``text``, which is thereby measured only once.

    ``n_words``, ``n_distinct_words``, ``n_letterless_words``; ``word_chars``, the code points in words;
    ``n_lines`` that hold a word, and ``n_dup_lines`` of them that equal an earlier one; ``n_repeat_words``, the
    words in three-word phrases that the text has more than once; and the characters counted by ``_COUNTED``.
    """

    def measure(words: Column, lines: Column, remarkable: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_distinct_words": size(array_distinct(words)),
            "n_letterless_words": size(F.filter(words, _lacks_letters)),
            "n_repeat_words": _words_in_repeated_phrases(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            **{
                name: regexp_count(remarkable, lit(pattern))
                for name, pattern in _COUNT_PATTERNS.items()
            },
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    parts = struct(
        regexp_extract_all(text, lit(r"\S+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        regexp_replace(text, _UNCOUNTED_PATTERN, "").alias("remarkable"),
    )
    return inline(
        transform(
            array(parts), lambda of: measure(of["words"], of["lines"], of["remarkable"])
        )
    )


def _lacks_letters(word: Column) -> Column:
    """A word that sorts among the small ASCII letters begins with one, which settles most words without a search."""
    return ~word.between("a", "z") & ~word.rlike(r"\p{L}")


def _words_in_repeated_phrases(words: Column) -> Column:
    """Sorting the phrases that may repeat, each followed by its position, brings equal ones together."""

    def repeated(entries: Column, phrases: Column) -> Column:
        return F.filter(
            entries,
            lambda _, at: phrases[at].isin(get(phrases, at - 1), get(phrases, at + 1)),
        )

    def covered(entries: Column) -> Column:
        phrases = transform(entries, lambda entry: substring_index(entry, " ", 3))
        found = let(phrases, lambda bound: repeated(entries, bound))
        starts = transform(
            found, lambda entry: substring_index(entry, " ", -1).cast("int")
        )
        return size(
            array_distinct(
                flatten(transform(starts, lambda at: array(at, at + 1, at + 2)))
            )
        )

    entries = transform(
        _candidate_repeat_positions(words),
        lambda at: concat_ws(" ", words[at], words[at + 1], words[at + 2], at),
    )
    return let(sort_array(entries), covered)


def _candidate_repeat_positions(words: Column) -> Column:
    """The positions of the phrases whose hash another has too, which includes all that repeat.

    Each phrase is one number, its hash above its position. Those sort far faster than the phrases themselves.
    """

    def if_alike(entry: Column, following: Column) -> Column:
        return when(
            shiftright(entry.bitwiseXOR(following), _POSITION_BITS) == 0,
            array(entry, following),
        )

    def neighbors(ordered: Column) -> Column:
        return array_compact(
            zip_with(ordered, F.slice(ordered, 2, size(ordered)), if_alike)
        )

    def numbered(head: Column, at: Column) -> Column:
        return shiftleft(
            xxhash64(head, words[at + 1], words[at + 2]), _POSITION_BITS
        ).bitwiseOR(at)

    heads = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    alike = array_distinct(
        flatten(let(sort_array(transform(heads, numbered)), neighbors))
    )
    return transform(
        alike, lambda entry: entry.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
    )
