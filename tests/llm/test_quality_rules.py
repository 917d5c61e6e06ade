"""Test the quality ledger against SQL, and its policies and ablations against a set-based reference."""

import random
from dataclasses import replace

from cohortforge.llm import quality_rules
from cohortforge.llm.quality_rules import BASE_POLICY, CURRENT_POLICY, RULES
from cohortforge.llm.queries import judge_by_quality_rules
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_filtered_to,
    assert_matches_sql,
    create_documents_df,
    generate_prose,
    write_table,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    get_sample_dir,
    read_table_rows,
)

WORDS = generate_prose(random.Random(1), 100).split()
# Intentionally degraded texts, mapped to the rules they fail.
CASES = {
    " ".join(WORDS[:50]): [],
    " ".join(WORDS[:49]): ["too_few_words"],
    " ".join(WORDS[:75] + WORDS[:25]): [],
    " ".join(WORDS[:74] + WORDS[:26]): ["repeated_phrases"],
    " | ".join(WORDS): ["symbol_heavy", "few_real_words"],
    " ".join(WORDS).upper(): ["shouting"],
    " ".join(WORDS) + "\nMenu" * 2: ["repeated_lines"],
    " ".join(WORDS).replace(".", "") + "\nMenu" * 2: ["repeated_lines", "no_sentences"],
}


def test_metrics_and_verdicts_match_sql(spark, data_dir, warehouse):
    rng = random.Random(2)
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(get_sample_dir("sf0.001"), "documents")
    ] + EDGE_CASE_DOCUMENTS
    rows += [
        (500 + length, "".join(rng.choices("ab1!é  \n\r", k=length)))
        for length in range(300)
    ]
    write_table(data_dir, "documents", [*rows, *enumerate(CASES), (1, "la " * 100_001)])
    assert_matches_sql(
        judge_by_quality_rules(spark, data_dir, warehouse),
        data_dir,
        "judge_by_quality_rules",
    )
    assert warehouse.read("corpus.quality_ablations").count() == 2 * len(RULES)


def test_policies_use_only_stored_failure_bits(spark, warehouse):
    ledger_df = warehouse.replace(
        "corpus.ledger",
        quality_rules.build_ledger(create_documents_df(spark, enumerate(CASES))),
    )

    def collect_verdicts(policy):
        return (
            quality_rules.apply_policy(
                ledger_df.select("doc_id", "failure_bits"), policy
            )
            .orderBy("doc_id")
            .collect()
        )

    assert [row.failed_rules for row in collect_verdicts(CURRENT_POLICY)] == list(
        CASES.values()
    )
    assert [row.doc_id for row in collect_verdicts(BASE_POLICY) if row.kept] == [
        0,
        2,
        4,
        5,
        6,
        7,
    ]
    assert [row.doc_id for row in collect_verdicts(CURRENT_POLICY) if row.kept] == [
        0,
        2,
        6,
    ]
    assert [
        row.doc_id
        for row in collect_verdicts(replace(CURRENT_POLICY, version=3, tolerated=0))
        if row.kept
    ] == [0, 2]


def test_ablations_match_applying_policy_without_each_rule(spark):
    rng = random.Random(3)
    entries = [
        (set(rng.sample(list(RULES), rng.randrange(4))), rng.randrange(99))
        for _ in range(300)
    ]
    rows = [(quality_rules.mask_of(failed), n_words) for failed, n_words in entries]
    ledger_df = spark.createDataFrame(rows, "failure_bits bigint, n_words bigint")

    def passes_policy(policy, failed):
        return (
            not failed & set(policy.fatal)
            and len(failed & set(policy.minor)) <= policy.tolerated
        )

    expected = []
    for policy in quality_rules.POLICIES:
        for rule in RULES:
            failure_sets = [failed for failed, _ in entries if rule in failed]
            recovered_word_counts = [
                n_words
                for failed, n_words in entries
                if passes_policy(policy, failed - {rule})
                > passes_policy(policy, failed)
            ]
            masks = map(
                quality_rules.mask_of,
                (set.intersection(*failure_sets), set.union(*failure_sets)),
            )
            expected.append(
                (
                    policy.version,
                    rule,
                    len(failure_sets),
                    len(recovered_word_counts),
                    sum(recovered_word_counts),
                    *masks,
                )
            )
    assert_same_rows(quality_rules.compute_rule_ablations(ledger_df), expected)


def test_filter_returns_passing_rows_unchanged(spark):
    passing_rows = [
        row for row in EDGE_CASE_DOCUMENTS if len((row[1] or "").split()) >= 50
    ]
    assert_filtered_to(
        quality_rules.filter_by_policy(create_documents_df(spark, EDGE_CASE_DOCUMENTS)),
        passing_rows,
    )


def test_filter_computes_metrics_once_without_shuffle(spark):
    plan = get_executed_plan(
        quality_rules.filter_by_policy(
            spark.read.parquet(f"{get_sample_dir('sf0.001')}/documents.parquet")
        )
    )
    assert (plan.count("xxhash64"), plan.count("sort_array")) == (1, 2)
    assert "Exchange" not in plan
