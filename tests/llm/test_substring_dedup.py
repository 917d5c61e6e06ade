"""Test the suffix array against a naive sort, and substring deduplication against brute-force window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from cohortforge.llm import substring_dedup
from cohortforge.llm.queries import report_repeated_passages
from cohortforge.llm.substring_dedup import remove_duplicate_substrings
from cohortforge.llm.suffix_array import suffix_array
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_prose,
    write_table,
)
from tests.support import assert_same_rows, get_sample_dir, read_table_rows


def reference_substring_dedup(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if window_counts[text[start : start + window_size]] > 1:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduped


@pytest.mark.parametrize("alphabet", [1, 2, 256, 2**40])
def test_suffixes_are_sorted(alphabet):
    rng = random.Random(alphabet)
    for size in [*range(40), 500, 501, 502]:
        symbols = (
            [rng.randrange(alphabet) for _ in range(rng.randint(1, size + 1))] * size
        )[:size]
        assert suffix_array(np.array(symbols)).tolist() == sorted(
            range(size), key=lambda start: symbols[start:]
        )


def test_report_matches_reference(spark, data_dir):
    rng = random.Random(2)
    passage = "".join(rng.choices("abcdefgh", k=600))
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(get_sample_dir("sf0.001"), "documents")
    ] + EDGE_CASE_DOCUMENTS
    rows += [
        (301, f"<{passage[:200]}>"),
        (302, f"[{passage[:200]}]"),
        (303, passage[201:400]),
        (304, passage[201:400]),
    ]
    rows += [
        (305, passage[400:500]),
        (306, passage[500:]),
        (307, passage[400:]),
        (308, LONG_TEXT[-300:]),
    ]
    rows += [(309, "y" * 200), (310, "z" * 201), (311, "é" * 50_000)]
    write_table(data_dir, "documents", rows)
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in reference_substring_dedup(rows, 200)
    ]
    assert [row[2] for row in expected[-11:-4]] == [200, 200, 0, 0, 0, 0, 0]
    assert_same_rows(report_repeated_passages(spark, data_dir), expected)


@pytest.mark.parametrize("min_bytes", [1, 24])
def test_hot_anchor_splitting_respects_size_limit_and_preserves_results(
    spark, monkeypatch, min_bytes
):
    rng, limit, max_sizes = random.Random(3), 1000, []
    shared_text = generate_prose(rng, 6)
    rows = [
        (i, f"{generate_prose(rng, 5)} {shared_text} {generate_prose(rng, 5)}")
        for i in range(150)
    ]
    rows += [
        (i, "".join(rng.choices("a\0", [9, 1], k=40))) for i in range(150, 200)
    ] + EDGE_CASE_DOCUMENTS[:-1]
    original_split = substring_dedup._split_hot_anchors

    def split_spy(*args):
        segments_df = original_split(*args)
        anchor_sizes = Counter()
        for anchor, content in (
            segments_df.select("anchor", "bytes").distinct().collect()
        ):
            anchor_sizes[anchor] += len(content)
        max_sizes.append(max(anchor_sizes.values()))
        return segments_df

    monkeypatch.setattr(substring_dedup, "_split_hot_anchors", split_spy)
    result = remove_duplicate_substrings(
        create_documents_df(spark, rows), min_bytes, max_anchor_bytes=limit
    ).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(deduped))
        for doc_id, size, spans, deduped in result
    ]
    assert_same_rows(actual, reference_substring_dedup(rows, min_bytes))
    assert max_sizes[0] <= limit
