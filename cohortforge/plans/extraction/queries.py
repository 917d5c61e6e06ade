"""Entry points for the note extraction jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, length, lit

from cohortforge.plans import DEFAULT_RUN_TIME
from cohortforge.plans.extraction import evaluation, models, replies, rules
from cohortforge.sources.inputs import (
    has_external_parquet,
    read_crosswalk,
    read_table,
    read_tables,
    read_texts,
)
from cohortforge.sources.warehouse import Warehouse

NOTE_ANSWERS = "staging.note_answers"


def build_extraction_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the abstraction prompt for every note, with its length, for batch inference.

    The full note text is included unchanged. The prompt is null for a note without text.
    """
    notes = read_table(spark, data_dir, "raw_clinical_notes")
    prompts = notes.select("note_id", "patient_id", models.prompt_for().alias("prompt"))
    return prompts.withColumn("prompt_chars", length("prompt"))


def extract_notes_with_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    model: models.LanguageModel | None = None,
) -> DataFrame:
    """Extract fields from every note with a language model and overwrite the extraction table.

    ``model`` defaults to the one named in the Spark config.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    model = model or models.LanguageModel.from_settings(spark)
    notes = read_texts(spark, data_dir, "raw_clinical_notes")
    notes_with_replies = models.with_replies(
        notes, {"reply_text": models.ABSTRACTION_PROMPT}, model, warehouse
    )
    stored = warehouse.replace(
        replies.EXTRACTIONS, replies.to_extractions(notes_with_replies, run_time)
    )
    return stored.drop("parsed", "extracted_at", "extractor").withColumn(
        "model_name", lit(model.name)
    )


def ask_notes_with_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    question: str = "What is the cancer stage?",
    model: models.LanguageModel | None = None,
) -> DataFrame:
    """Use a language model to answer a question about every note and score its sentiment, and store the results."""
    warehouse = warehouse or Warehouse.scratch(spark)
    model = model or models.LanguageModel.from_settings(spark)
    answers = models.answer_question(
        read_table(spark, data_dir, "raw_clinical_notes"), question, model, warehouse
    )
    return warehouse.replace(NOTE_ANSWERS, answers)


def refresh_note_extractions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild the extraction table from each note's latest recorded reply, with code fences stripped.

    Every note keeps its row in ``staging.note_extractions``, with the raw reply alongside the fields. If the
    reply is missing or isn't a single JSON object, ``is_parsed`` is false and the fields are empty.
    """
    notes = read_texts(spark, data_dir, "raw_clinical_notes")
    recorded = read_table(spark, data_dir, "model_replies")
    stored = replies.refresh_extractions(
        notes, recorded, warehouse or Warehouse.scratch(spark), run_time
    )
    return stored.drop("parsed", "extracted_at", "extractor")


def parse_model_replies(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse every recorded reply as is into typed columns; replies with code fences or prose stay unparsed.

    This shows how well the model follows the output format. ``staging.parsed_replies`` has one row per reply.
    """
    parsed = replies.with_reply_fields(
        read_texts(spark, data_dir, "model_replies"), "reply_text"
    )
    return (
        (warehouse or Warehouse.scratch(spark))
        .replace(replies.PARSED_REPLIES, parsed)
        .drop("reply_text", "parsed")
    )


def extract_new_notes_only(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Incrementally load new notes into the extraction table and return the appended rows.

    Existing extractions are left unchanged, so no note incurs model costs twice. Notes without a reply are
    deferred to a later run and counted in ``audit.new_notes``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if has_external_parquet(spark, data_dir, "note_extractions"):
        replies.adopt_extractions(
            read_table(spark, data_dir, "note_extractions"), warehouse
        )
    notes, recorded = read_tables(
        spark, data_dir, "raw_clinical_notes", "model_replies"
    )
    appended = replies.extract_new_notes(notes, recorded, warehouse, run_time)
    return appended.select(
        "note_id", "patient_id", "is_parsed", *replies.DISEASE_FIELDS
    )


def extract_fields_by_rules(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    seed_file: str | None = None,
    extractor: rules.Extractor | None = None,
) -> DataFrame:
    """Extract site, stage and TNM from every note using rules, or a custom ``extractor`` such as a model.

    If ``warehouse`` is given, the result overwrites its extraction table, so marts can be built without a model.
    """
    extractor_name = replies.BY_OTHER if extractor else replies.BY_RULES
    extractor = extractor or rules.build_rule_extractor(
        read_crosswalk(spark, data_dir, seed_file)
    )
    fields = rules.extract_fields(
        read_texts(spark, data_dir, "raw_clinical_notes"), extractor
    )
    return (
        replies.replace_with_fields(fields, warehouse, run_time, extractor_name)
        if warehouse
        else fields
    )


def answer_stage_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last stage mentioned in each note, with its position in the text.

    Notes mention stages in chronological order. The value is returned verbatim so that it can be checked
    against the note.
    """
    return rules.summarize_stage_mentions(
        read_texts(spark, data_dir, "raw_clinical_notes")
    )


def preview_stage_answers(
    spark: SparkSession, data_dir: str, rows: int = 5
) -> DataFrame:
    """Preview the first few stage answers, ordered by note id."""
    answers = answer_stage_question(spark, data_dir)
    return answers.orderBy(*map(asc_nulls_last, answers.columns)).limit(rows)


def score_note_sentiment(
    spark: SparkSession,
    data_dir: str,
    positive: Sequence[str] = rules.POSITIVE_WORDS,
    negative: Sequence[str] = rules.NEGATIVE_WORDS,
) -> DataFrame:
    """Score the sentiment of every note from -1 to 1 using positive and negative word lists.

    The score is (positive - negative) / (positive + negative) over the word counts. Negation isn't detected.
    """
    return rules.compute_sentiment_scores(
        read_texts(spark, data_dir, "raw_clinical_notes"), positive, negative
    )


def find_treatment_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the notes for every treatment extracted so far, to show what individual extractions missed.

    Returns one row per note and mentioned treatment; ``extracted`` is true if the note's extraction lists it.
    """
    notes = read_texts(spark, data_dir, "raw_clinical_notes")
    return rules.treatment_mentions(
        notes, read_table(spark, data_dir, "note_extractions")
    )


def score_extractions_against_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure precision, recall and F1 of the stored extractions on the hand-labelled notes.

    Returns one row per field, plus the ``micro`` average of all three. A labelled note that was never extracted
    lowers recall.
    """
    return evaluation.score_extractions(
        *read_tables(spark, data_dir, "note_extractions", "gold_labels")
    )


def compare_extraction_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored extractions, recorded replies and rules by scoring them against the same gold labels."""
    stored, recorded, gold = read_tables(
        spark, data_dir, "note_extractions", "model_replies", "gold_labels"
    )
    notes = read_texts(spark, data_dir, "raw_clinical_notes")
    rule_extractor = rules.build_rule_extractor(
        read_table(spark, data_dir, "site_codes")
    )
    return evaluation.compare_methods(stored, notes, recorded, rule_extractor, gold)


def gold_stage_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of gold versus extracted stages.

    The classes are the accepted stages plus ``missing``, ``other`` and ``not_extracted``.
    """
    return evaluation.stage_confusion(
        *read_tables(spark, data_dir, "note_extractions", "gold_labels")
    )


def compare_extraction_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what a full refresh would change in the stored sites and stages.

    Returns one row per note and field whose values would be ``gained``, ``lost`` or ``changed``, ignoring case.
    """
    tables = read_tables(
        spark, data_dir, "note_extractions", "raw_clinical_notes", "model_replies"
    )
    return evaluation.diff_refresh(*tables)
