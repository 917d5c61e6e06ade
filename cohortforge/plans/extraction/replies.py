"""Parse language model replies into the extraction table. A malformed reply never fails a job."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    replace,
    when,
)

from cohortforge.functions.documents import (
    is_json_object,
    parse_json_document,
    extract_text_fields,
)
from cohortforge.functions.text import strip_white_space
from cohortforge.functions.times import wall_clock
from cohortforge.operators.joins import join_lookup
from cohortforge.operators.latest import max_row_per_key
from cohortforge.operators.rows import compute_once, filter_not_null
from cohortforge.schemas import WAREHOUSE_TABLE_NAMES
from cohortforge.session import cached
from cohortforge.sources.warehouse import HISTORY_FOLDER, Warehouse

EXTRACTIONS = WAREHOUSE_TABLE_NAMES["note_extractions"]
PARSED_REPLIES = "staging.parsed_replies"
NEW_NOTES_REPORT = "audit.new_notes"

# Values of the extraction table's ``extractor`` column.
BY_MODEL = "model"
BY_RULES = "rules"
BY_OTHER = "other"

# JSON keys requested by the abstraction prompt.
SCALAR_KEYS = ("primary_site", "histology", "ajcc_stage", "tnm_stage")
LIST_KEYS = ("treatments", "biomarkers")
# Fields that describe a patient's disease. Histology is kept only in the parsed document.
DISEASE_FIELDS = ("primary_site", "ajcc_stage", "tnm_stage")


def get_latest_replies(replies: DataFrame) -> DataFrame:
    """Return the latest reply for each note, breaking ties by the greatest ``reply_text``."""
    return max_row_per_key(
        filter_not_null(replies, "note_id"), ["note_id"], ["replied_at", "reply_text"]
    )


def strip_code_fences(reply: Column) -> Column:
    """Strip Markdown code fences, which models add around JSON even when told not to."""
    return strip_white_space(replace(replace(reply, lit("```json")), lit("```")))


def with_reply_fields(df: DataFrame, text_col: str) -> DataFrame:
    """Parse ``text_col`` as is, adding the ``parsed`` document, ``is_parsed`` and one column per key.

    Fields are populated only if the text is exactly one JSON object. A type mismatch in one key doesn't affect
    the others.
    """
    parsed = compute_once(df, "parsed", parse_json_document(col(text_col)))
    parsed = parsed.withColumn("is_parsed", is_json_object(col("parsed")))
    fields = when(
        col("is_parsed"), extract_text_fields(col(text_col), SCALAR_KEYS, LIST_KEYS)
    )
    return compute_once(parsed, "_fields", fields).select(*parsed.columns, "_fields.*")


def reply_fields_by_note(notes: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the fields that a refresh from the recorded ``replies`` would produce for each distinct note id."""
    note_ids = filter_not_null(notes, "note_id").select("note_id").distinct()
    joined = note_ids.join(get_latest_replies(replies), "note_id", "left")
    return with_reply_fields(
        joined.withColumn("raw_json", strip_code_fences(col("reply_text"))), "raw_json"
    )


def to_extractions(
    notes_with_replies: DataFrame, run_time: datetime, lineage_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert notes and their ``reply_text`` to extraction table rows. Null arrays become empty arrays.

    ``lineage_cols`` identify the source of each row and are passed through.
    """
    raw_json = strip_code_fences(col("reply_text")).alias("raw_json")
    cleaned = notes_with_replies.select(
        "note_id", "patient_id", raw_json, *lineage_cols
    )
    return with_reply_fields(cleaned, "raw_json").select(
        *cleaned.columns,
        "parsed",
        "is_parsed",
        *DISEASE_FIELDS,
        *(coalesce(key, array()).alias(key) for key in LIST_KEYS),
        wall_clock(run_time).alias("extracted_at"),
        lit(BY_MODEL).alias("extractor"),
    )


def with_recorded_replies(notes: DataFrame, replies: DataFrame) -> DataFrame:
    """Add the latest ``reply_text``, if any, to every note row."""
    return join_lookup(notes, get_latest_replies(replies), ["note_id"])


def refresh_extractions(
    notes: DataFrame, replies: DataFrame, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Overwrite the extraction table with one row per note row, whether or not it has a usable reply."""
    return warehouse.replace(
        EXTRACTIONS, to_extractions(with_recorded_replies(notes, replies), run_time)
    )


def to_extractions_without_replies(
    extractions: DataFrame, extractor_name: str
) -> DataFrame:
    """Conform extractions with no stored reply, such as historical or rule-based ones, to the table schema."""
    reply_columns = {"raw_json": "string", "parsed": "variant", "is_parsed": "boolean"}
    null_columns = {
        name: lit(None).cast(data_type) for name, data_type in reply_columns.items()
    }
    return extractions.withColumns({**null_columns, "extractor": lit(extractor_name)})


def adopt_extractions(extractions: DataFrame, warehouse: Warehouse) -> None:
    """Bootstrap the extraction table from an earlier model's extractions if the table doesn't exist."""
    table = warehouse.table(EXTRACTIONS)
    if not table.exists():
        table.append(
            to_extractions_without_replies(extractions, BY_MODEL), HISTORY_FOLDER
        )


def replace_with_fields(
    fields: DataFrame, warehouse: Warehouse, run_time: datetime, extractor_name: str
) -> DataFrame:
    """Overwrite the extraction table with the extracted disease ``fields``."""
    return warehouse.replace(
        EXTRACTIONS, _build_extraction_rows(fields, run_time, extractor_name)
    ).select(*fields.columns)


def upsert_fields(
    fields: DataFrame, warehouse: Warehouse, run_time: datetime, extractor_name: str
) -> DataFrame:
    """Upsert the disease ``fields``, replacing all rows with the same note id, and return the extraction table."""
    table = warehouse.table(EXTRACTIONS)
    rows = _build_extraction_rows(fields, run_time, extractor_name)
    if table.exists():
        unchanged = join_lookup(
            table.read(), fields.select("note_id"), ["note_id"], "left_anti"
        )
        rows = unchanged.unionByName(rows, allowMissingColumns=True)
    return table.replace(rows)


def _build_extraction_rows(
    fields: DataFrame, run_time: datetime, extractor_name: str
) -> DataFrame:
    """Build extraction table rows with empty treatment and biomarker arrays."""
    empty_arrays = dict.fromkeys(LIST_KEYS, array().cast("array<string>"))
    return to_extractions_without_replies(
        fields.withColumns({**empty_arrays, "extracted_at": wall_clock(run_time)}),
        extractor_name,
    )


def extract_new_notes(
    notes: DataFrame, replies: DataFrame, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Append and return extractions for notes not yet in the table, and report how many still await a reply.

    The table itself tracks which notes have been processed, so reruns and restarts never reprocess a note.
    """
    table = warehouse.table(EXTRACTIONS)
    new_notes = filter_not_null(notes, "note_id").select("note_id", "patient_id")
    if table.exists():
        new_notes = join_lookup(
            new_notes,
            table.read().select("note_id").distinct(),
            ["note_id"],
            "left_anti",
        )
    has_reply = col("replied_at").isNotNull()
    with cached(
        join_lookup(new_notes.distinct(), get_latest_replies(replies), ["note_id"])
    ) as candidates:
        table.append(to_extractions(candidates.filter(has_reply), run_time))
        n_pending = count_distinct(when(~has_reply, col("note_id")))
        counts = candidates.agg(
            count_if(has_reply).alias("appended_rows"), n_pending.alias("pending_notes")
        )
        warehouse.report(NEW_NOTES_REPORT, counts.first().asDict())
    return table.read_last_write()
