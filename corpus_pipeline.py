"""Pipeline that turns raw documents into packed training sequences. Part of ``cohortforge.llm``.

Each stage consumes the output of the previous one. Outputs are written to the shared directory as Parquet and read
back, so losing an executor requires recomputing at most one stage. Every stage except the last preserves its
input columns, regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortforge.llm.corpus import (
    materialize,
    read_corpus_table,
    read_documents,
    scratch_space,
)
from cohortforge.llm.decontamination import drop_contaminated
from cohortforge.llm.jaccard_join import drop_near_duplicates
from cohortforge.llm.packing import pack_documents
from cohortforge.llm.personal_data import redact_personal_data
from cohortforge.llm.quality_rules import filter_by_policy
from cohortforge.llm.tokens import Vocabulary


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the current quality policy, including null and empty texts. Duplicates are treated alike."""
    return filter_by_policy(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest ID, per group of exact or near duplicates. Texts without words are not grouped."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for redacted rows. All rows and nulls are preserved."""
    return redact_personal_data(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's chunks into 1,024-token sequences. A null text counts as a single end-of-text token."""
    return pack_documents(docs, Vocabulary.from_file())


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with scratch_space(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
