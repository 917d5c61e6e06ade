"""Test benchmark decontamination against a reference edit distance. Edited passages are intentionally corrupted."""

import random

import numpy as np
import pytest

from cohortforge.llm.decontamination import (
    Matching,
    drop_contaminated,
    find_contamination,
)
from cohortforge.llm.edit_index import EditIndex, substring_distance
from cohortforge.llm.queries import report_benchmark_leaks
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_filtered_to,
    create_documents_df,
    generate_prose,
)
from tests.support import assert_same_rows, get_sample_dir, read_table_rows


def reference_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, item_byte in enumerate(item, start=1):
        prev_row, row = row, [i]
        for j, text_byte in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_byte != item_byte),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, item, n_edits):
    for pos in sorted(rng.sample(range(len(item)), n_edits), reverse=True):
        item = (
            item[:pos]
            + rng.choice([b"", b"x", b"x" + item[pos : pos + 1]])
            + item[pos + 1 :]
        )
    return item


def test_bit_vector_distance_matches_reference():
    rng = random.Random(1)
    for _ in range(500):
        item, text = (
            bytes(rng.choices(b"abc", k=rng.randint(min_length, 80)))
            for min_length in (1, 0)
        )
        assert substring_distance(item, text) == reference_edit_distance(item, text)


@pytest.mark.parametrize(
    ("share_used", "least_recall"), [(0, 1), (0.5, 0.99), (1, 0.95)]
)
def test_index_meets_recall_target_on_unseen_copies(share_used, least_recall):
    rng = random.Random(2)
    items = [generate_prose(rng, rng.randint(8, 70)).encode() for _ in range(300)]
    index = EditIndex(items, max_edit_share=0.1, recall=0.95)
    copies = [
        apply_random_edits(rng, item, int(share_used * (len(item) // 10)))
        for item in items
    ]
    texts = [
        generate_prose(rng, rng.randrange(9)).encode()
        + copy
        + generate_prose(rng, rng.randrange(9)).encode()
        for copy in copies
    ]
    results = index.search(texts)
    assert (
        np.mean([item_idx in matches for item_idx, matches in enumerate(results)])
        >= least_recall
    )
    for text, matches in zip(texts[:20], results):
        assert matches == {
            item_idx: reference_edit_distance(items[item_idx], text)
            for item_idx in matches
        }
    assert not any(
        index.search(
            [generate_prose(rng, 200).encode() for _ in range(50)]
            + [item[: len(item) // 2] for item in items]
        )
    )


def test_report_flags_exactly_the_contaminated_sample_documents(spark):
    docs, items = (
        read_table_rows(get_sample_dir("sf0.01"), name)
        for name in ("documents", "benchmark")
    )
    doc_matches = [
        (
            doc["doc_id"],
            [item["item_id"] for item in items if item["text"] in doc["text"]],
        )
        for doc in docs
    ]
    assert any(ids for _, ids in doc_matches)
    expected = [
        (doc_id, bool(ids), len(ids), ids, 0 if ids else None)
        for doc_id, ids in doc_matches
    ]
    assert_same_rows(report_benchmark_leaks(spark, get_sample_dir("sf0.01")), expected)


@pytest.mark.parametrize(
    "matching", [Matching(), Matching(block_bytes=600)], ids=["one index", "in blocks"]
)
def test_handles_edge_cases_in_documents_and_benchmark(spark, matching):
    question = generate_prose(random.Random(3), 30)
    items = [
        (1, question),
        (1, question),
        (2, question),
        (None, LONG_TEXT[-150:]),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    benchmark_df = create_documents_df(spark, items, key="item_id")
    contaminated_rows = [
        (1, f"So: {question.upper().replace(' ', ', ')}"),
        (None, f"{question[:40]}xx{question[40:]}"),
    ] * 2
    docs_df = create_documents_df(spark, contaminated_rows + EDGE_CASE_DOCUMENTS)
    report = find_contamination(docs_df, benchmark_df, matching).collect()
    actual = [(doc_id, list(map(tuple, matches))) for doc_id, matches in report]
    expected = [(1, [(1, 0), (2, 0)]), (None, [(1, 2), (2, 2)])] * 2
    assert_same_rows(
        actual,
        expected
        + [
            (key, [(None, 0)] * (text == LONG_TEXT))
            for key, text in EDGE_CASE_DOCUMENTS
        ],
    )
    assert_filtered_to(
        drop_contaminated(docs_df, benchmark_df, matching), EDGE_CASE_DOCUMENTS[:-1]
    )


def test_empty_benchmark_keeps_all_documents(spark):
    filtered_df = drop_contaminated(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS),
        create_documents_df(spark, [], key="item_id"),
    )
    assert_filtered_to(filtered_df, EDGE_CASE_DOCUMENTS)


def test_detects_passages_of_long_benchmark_item(spark):
    docs_df = create_documents_df(
        spark, [(1, LONG_TEXT), (2, LONG_TEXT[90_000:91_200]), (3, LONG_TEXT[:200])]
    )
    matches_df = find_contamination(
        docs_df, create_documents_df(spark, [(7, LONG_TEXT)], key="item_id")
    )
    assert_same_rows(
        matches_df.select("doc_id", "matches.item_id", "matches.distance"),
        [(1, [7], [0]), (2, [7], [0]), (3, [], [])],
    )
