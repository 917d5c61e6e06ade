"""Test all text statistics against a pure Python reference implementation."""

import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from cohortforge.llm import text_statistics
from cohortforge.llm.corpus import text_or_empty
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_documents_df

TEXT_FRAGMENTS = [
    "a",
    "z",
    "zz",
    "{",
    "`",
    "B",
    "É",
    "é",
    "中",
    "7",
    "#",
    ".",
    "。",
    "😀",
    " ",
    " ",
    " ",
    " ",
    "\n",
    "\t",
]


def reference_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_distinct_words": len(set(words)),
        "n_letterless_words": sum(not any(map(str.isalpha, word)) for word in words),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_capitals": sum(
            unicodedata.category(character) == "Lu" for character in text
        ),
        "n_digits": sum(character in "0123456789" for character in text),
        "n_sentence_marks": sum(character in ".!?。！？" for character in text),
    }


@pytest.mark.parametrize(
    "n_hashes", [None, 3], ids=["whole hashes", "colliding hashes"]
)
def test_statistics_match_reference(spark, monkeypatch, n_hashes):
    if n_hashes:
        original_hash = xxhash64
        monkeypatch.setattr(
            F, "xxhash64", lambda *cols: original_hash(*cols) % n_hashes
        )
    rng = random.Random(1)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((size, "".join(rng.choices(TEXT_FRAGMENTS, k=size))) for size in range(200)),
    ]
    rows += [(size, " ".join(rng.choices("abc", k=size))) for size in range(40)]
    for row in (
        create_documents_df(spark, rows)
        .select("text", text_statistics.compute_text_statistics(text_or_empty()))
        .collect()
    ):
        assert row.asDict() == {
            "text": row.text,
            **reference_statistics(row.text or ""),
        }
