"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from cohortforge.llm import token_groups
from cohortforge.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from cohortforge.llm.queries import group_near_duplicates
from cohortforge.llm.shingles import shingle_sets
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_filtered_to,
    assert_matches_sql,
    create_documents_df,
    generate_prose,
)
from tests.support import assert_same_rows, get_sample_dir


def reference_shingles(text, n_words):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, bool(words)))
    }


def reference_components(rows, n_words, percent):
    sets = [reference_shingles(text, n_words) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(sets[left] & sets[right])
        if overlap and 100 * overlap >= percent * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            for i in (merged := components[left] | components[right]):
                components[i] = merged
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(sets[i]), component_ids[i], len(components[i]))
        for i, row in enumerate(rows)
    ]


def mutate_words(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "x", "y z"])
    return " ".join(words)


def test_hash_counts_match_distinct_shingle_counts():
    rng = random.Random(1)
    fragments = ["a", "A", "é", "É", "\0", "abcdefgh", " ", " ", "\n", "\x1c"]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)),
    ]
    hashed = shingle_sets(pa.array(texts), 3)
    reference = [reference_shingles(text, 3) for text in texts]
    assert list(map(len, hashed)) == list(map(len, reference))
    assert len(set().union(*hashed)) == len(set().union(*reference))


def test_components_match_sql(spark):
    assert_matches_sql(
        group_near_duplicates(spark, get_sample_dir("sf0.001")),
        get_sample_dir("sf0.001"),
        "group_near_duplicates",
    )


@pytest.mark.parametrize(
    ("n_words", "percent", "group_size"), [(5, 80, 3), (2, 50, 16)]
)
def test_components_match_reference_near_similarity_threshold(
    spark, n_words, percent, group_size
):
    rng = random.Random(percent)
    boilerplate = generate_prose(rng, 40)
    chain_words = generate_prose(rng, 160).split()
    boundary_words = generate_prose(rng, 14).split()
    texts = [
        f"{generate_prose(rng, rng.randrange(30))} {boilerplate}" for _ in range(40)
    ]
    for size, max_edits in ((30, 12), (60, 4), (120, 5), (200, 40)):
        original = generate_prose(rng, size).split()
        texts += [
            mutate_words(rng, original, rng.randrange(max_edits)) for _ in range(50)
        ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 100, 5)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:12]),
        " ".join(boundary_words[3:]),
        "Two Words",
        "two\twords",
        LONG_TEXT[900:],
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (None, texts[0]), *EDGE_CASE_DOCUMENTS]
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), n_words, percent, group_size
    )
    assert_same_rows(result_df, reference_components(rows, n_words, percent))


def test_similar_pairs_of_distinct_sets_are_listed_once(spark):
    rng = random.Random(3)
    originals = [generate_prose(rng, size).split() for size in (70, 150)]
    rows = list(
        enumerate(
            [
                None,
                *(
                    mutate_words(rng, rng.choice(originals), rng.randrange(5))
                    for _ in range(120)
                ),
            ]
        )
    )
    sets = [frozenset(reference_shingles(text, 5)) for _, text in rows]
    representatives = [(doc_id, sets.index(sets[doc_id])) for doc_id, _ in rows]
    pairs = combinations(
        sorted({representative_id for _, representative_id in representatives}), 2
    )
    overlaps = [
        (left, right, len(sets[left] & sets[right]), len(sets[left] | sets[right]))
        for left, right in pairs
    ]
    result = find_similar_pairs(create_documents_df(spark, rows), group_size=8)
    assert_same_rows(
        result.links, [pair for pair in overlaps if 100 * pair[2] >= 80 * pair[3]]
    )
    assert_same_rows(result.copies, representatives)


def test_large_near_duplicate_cluster_needs_one_visit_per_group(spark, monkeypatch):
    base_text = generate_prose(random.Random(4), 100)
    visit_counts = []
    original_visits = token_groups._visits

    def visits_spy(*args):
        visit_counts.append(original_visits(*args).count())
        return original_visits(*args)

    monkeypatch.setattr(token_groups, "_visits", visits_spy)
    result_df = find_near_duplicates(
        create_documents_df(
            spark, [(doc_id, f"{base_text} {doc_id}") for doc_id in range(1000)]
        ),
        group_size=10,
    )
    assert_same_rows(
        result_df.select("component_id", "component_size").distinct(), [(0, 1000)]
    )
    assert sum(visit_counts) <= 100


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_prose(random.Random(5), 90)
    rows = [
        (None, text),
        (8, text),
        (3, f"{text} more"),
        (5, text.lower()),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert_filtered_to(
        drop_near_duplicates(create_documents_df(spark, rows)),
        {rows[2], *EDGE_CASE_DOCUMENTS},
    )
