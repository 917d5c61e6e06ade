"""Test the pipeline end to end on synthetic cases, and every job on empty tables."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cohortforge.command_line import main
from cohortforge.llm import queries
from cohortforge.llm.corpus import TABLES, read_documents
from cohortforge.llm.tokens import Vocabulary
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, generate_prose, write_table
from tests.support import assert_same_rows, assert_scalable, recorded_plans

JVM_ONLY_QUERIES = (
    queries.report_personal_data,
    queries.judge_by_quality_rules,
    queries.shard_documents,
)


def test_pipeline_applies_every_stage(spark, data_dir):
    rng = random.Random(1)
    clean_text, duplicate_text, question, pii_text = (
        generate_prose(rng, 80) for _ in range(4)
    )
    rows = [
        (1, clean_text),
        (2, clean_text.upper()),
        (3, duplicate_text),
        (4, f"{duplicate_text} Thanks."),
        (5, f"{generate_prose(rng, 60)} {question}"),
    ]
    write_table(
        data_dir,
        "documents",
        [*rows, (6, f"{pii_text} nobody@mail.example"), *EDGE_CASE_DOCUMENTS[:-1]],
    )
    write_table(data_dir, "benchmark", [(1, question)])
    expected_docs = {
        (1, clean_text),
        (3, duplicate_text),
        (6, f"{pii_text} [EMAIL]"),
        *EDGE_CASE_DOCUMENTS[4:8],
    }
    tokenizer = Tokenizer.from_str(Vocabulary.from_file().definition)
    expected = [
        (doc_id, zlib.crc32(np.array([*tokenizer.encode(text).ids, 2], "<u4")))
        for doc_id, text in expected_docs
    ]
    with recorded_plans(spark) as plans:
        assert_same_rows(
            corpus_pipeline.run(spark, data_dir).select("doc_id", "ids_crc32"), expected
        )
    assert_scalable(plans)


def test_redaction_recomputes_character_count(spark, data_dir):
    write_table(
        data_dir,
        "documents",
        [(1, "é nobody@mail.example", "en", None, 21), (2, None, None, "web", None)],
    )
    redacted_df = corpus_pipeline.redact(
        spark, read_documents(spark, data_dir), data_dir
    )
    assert_same_rows(
        redacted_df, [(1, "é [EMAIL]", "en", None, 9), (2, None, None, "web", None)]
    )


def test_job_runs_from_command_line(spark, data_dir, tmp_path):
    write_table(data_dir, "documents", EDGE_CASE_DOCUMENTS)
    output_dir = str(tmp_path / "result")
    assert (
        main(
            [
                "shard_documents",
                "--data-dir",
                data_dir,
                "--n-shards",
                "2",
                "--output",
                output_dir,
            ],
            queries.JOBS,
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_dir).select("shard").distinct(), [(0,), (1,)]
    )


@pytest.mark.parametrize(
    "job", [*queries.JOBS.values(), corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_produces_empty_output_and_scalable_plans(spark, data_dir, job):
    for name in TABLES:
        write_table(data_dir, name, [])
    with recorded_plans(spark) as plans:
        assert job(spark, data_dir).collect() == []
    assert_scalable(plans)
    if job in JVM_ONLY_QUERIES:
        assert not any(
            operator in plan
            for plan in plans
            for operator in ("EvalPython", "InPandas", "InArrow", "ExistingRDD")
        )
