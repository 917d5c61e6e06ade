"""Corpus processing jobs. Each applies one operator to a full table in a data directory and reports on every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from cohortforge.llm import quality_classifier, quality_rules
from cohortforge.llm.corpus import materialize, read_corpus_table, read_documents
from cohortforge.llm.decontamination import Matching, find_contamination
from cohortforge.llm.identifiers import FORMATS
from cohortforge.llm.jaccard_join import find_near_duplicates
from cohortforge.llm.packing import pack_documents
from cohortforge.llm.personal_data import find_personal_data
from cohortforge.llm.sharding import assign_shards
from cohortforge.llm.substring_dedup import remove_duplicate_substrings
from cohortforge.llm.token_shards import read_sequences, write_token_shards
from cohortforge.llm.tokens import Vocabulary
from cohortforge.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from cohortforge.sources.warehouse import Warehouse

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Hostname keywords associated with advertising, gambling, drug, adult and piracy sites.
SUSPECT_WORDS = tuple(
    "ads adserver bets betting casino jackpot pills poker porn viagra warez xxx".split()
)


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of the spans detected by format."""
    spans = col("spans")
    format_matches = F.filter(spans, lambda span: span["by_format"])

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(format_matches, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_matches, FORMATS),
        sha2(_format_spans(format_matches), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    )


def report_repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Remove duplicate substrings and report each document's removal counts and a digest of its remaining text."""
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def judge_by_quality_rules(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the quality ledger and rule ablations, and return each document's statistics and filter decision."""
    warehouse = warehouse or Warehouse.scratch(spark)
    ledger = warehouse.replace(
        "corpus.quality_ledger",
        quality_rules.build_ledger(read_documents(spark, data_dir)),
    )
    warehouse.replace(
        "corpus.quality_ablations", quality_rules.compute_rule_ablations(ledger)
    )
    base_failed = ~quality_rules.BASE_POLICY.keeps(col("failure_bits"))
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_rules.apply_policy(ledger).select(
        "doc_id",
        *stat_columns,
        base_failed.alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, n_words: int = 5, percent: int = 80
) -> DataFrame:
    """Label each document with the minimum id in its cluster of exact and near duplicates."""
    return find_near_duplicates(read_documents(spark, data_dir), n_words, percent)


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    n_shards: int = 24,
) -> DataFrame:
    """Assign each document a shard and position, balancing shards by size in bytes, and persist the slot map."""
    slot_maps = (warehouse or Warehouse.scratch(spark)).table("corpus.slot_maps")
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), slot_maps, n_shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def report_benchmark_leaks(
    spark: SparkSession,
    data_dir: str,
    max_edit_share: float = Matching.max_edit_share,
    recall: float = Matching.recall,
) -> DataFrame:
    """Report the benchmark items that each document contains as exact or fuzzy matches."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        read_documents(spark, data_dir), benchmark, Matching(max_edit_share, recall)
    ).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("bigint").alias("n_items"),
        col("matches.item_id").alias("item_ids"),
        array_min("matches.distance").alias("min_distance"),
    )


def export_token_shards(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer: str | None = None,
    capacity: int = 1024,
) -> DataFrame:
    """Write all documents to a new ``folder`` as packed token id matrices, and return the sequences read back."""
    folder = folder or Warehouse.scratch(spark).path("corpus.token_shards")
    write_token_shards(
        read_documents(spark, data_dir),
        folder,
        Vocabulary.from_file(tokenizer),
        capacity,
    )
    return read_sequences(spark, folder)


def classify_quality(
    spark: SparkSession,
    data_dir: str,
    min_score: float = 0.3,
    max_training_rows: int = quality_classifier.MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train a quality classifier on 80% of the labels and score every document; the other 20% are ``held_out``."""
    held_out = coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )
    features = materialize(
        quality_classifier.extract_document_features(read_documents(spark, data_dir))
    )
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = quality_classifier.train_classifier(features, labels, max_training_rows)
    predicted = (col("score") >= min_score).cast("int")
    return quality_classifier.score_documents(features, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "reasons",
    )


def judge_page_urls(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[UrlRule] = URL_RULES,
    suspect_words: Sequence[str] = SUSPECT_WORDS,
) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to similarity to blocked and suspicious URLs."""
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages"), rules, suspect_words=suspect_words
    )


def pack_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    capacity: int = 1024,
) -> DataFrame:
    """Pack documents into training sequences using best-fit decreasing, splitting only those over ``capacity``."""
    return pack_documents(
        read_documents(spark, data_dir), Vocabulary.from_file(tokenizer), capacity
    )


JOBS = {
    job.__name__: job
    for job in (
        report_personal_data,
        report_repeated_passages,
        judge_by_quality_rules,
        group_near_duplicates,
        shard_documents,
        report_benchmark_leaks,
        export_token_shards,
        classify_quality,
        judge_page_urls,
        pack_sequences,
    )
}


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end``, with kinds in ``FORMATS`` order, then the rest by name."""

    def build_sort_key(span: Column) -> Column:
        rank = array_position(
            array_append(lit(list(FORMATS)), span["kind"]), span["kind"]
        )
        text = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(rank, span["kind"], span["start"], text.alias("text"))

    return array_join(sort_array(transform(spans, build_sort_key))["text"], ",")
