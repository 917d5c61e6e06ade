"""Streams that extract fields from incoming notes and track patient stages from new extractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cohortforge.operators.latest import max_row_per_key
from cohortforge.operators.upsert import KeyedTable
from cohortforge.plans.extraction.rules import Extractor
from cohortforge.plans.marts.patients import PRECEDENCE_COLUMNS, get_current_patients
from cohortforge.schemas import NOTE_CSV_SCHEMA
from cohortforge.session import cached, run_concurrently
from cohortforge.sources.csv_records import bad_records, filter_valid_records
from cohortforge.sources.warehouse import Warehouse
from cohortforge.streaming.feeds import FileFeed
from cohortforge.streaming.runner import Stream

EXTRACTIONS_TABLE = "staging.streamed_extractions"
QUARANTINE_TABLE = "quarantine.streamed_note_records"
CURRENT_PATIENTS_TABLE = "staging.current_patients"
STAGE_COUNTS_TABLE = "marts.current_stage_counts"

# Deduplication order: when a note is delivered more than once, keep the greatest row by these columns.
_DELIVERY_ORDER = ("arrived_at", "_file", "note_date", "patient_id")


def get_extractions_table(warehouse: Warehouse) -> KeyedTable:
    """Return the extractions table, which has one row per note."""
    return KeyedTable(warehouse.table(EXTRACTIONS_TABLE), ["note_id"])


def build_extraction_stream(
    feed: FileFeed, extractor: Extractor, warehouse: Warehouse
) -> Stream:
    """Build a stream that extracts fields from incoming notes and upserts them, keeping each note's latest delivery."""

    def process_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            notes = filter_valid_records(batch).withColumnRenamed("file_path", "_file")
            # A file never spans batches, so note_text is only needed as a tiebreaker here and is not stored.
            latest_notes = _get_latest_notes(
                notes.select("note_id", *_DELIVERY_ORDER, "note_text")
            )
            with cached(extractor(latest_notes).drop("note_text")) as extractions:
                run_concurrently(
                    warehouse.spark,
                    lambda: get_extractions_table(warehouse).merge(
                        extractions, _get_latest_notes, label
                    ),
                    lambda: warehouse.table(QUARANTINE_TABLE).append_compacting(
                        bad_records(batch), label
                    ),
                )

    return Stream(
        "note_extraction",
        feed.csv_records(NOTE_CSV_SCHEMA, required=["note_id"]),
        process_batch,
        warehouse,
        feed=feed,
    )


def _get_latest_notes(notes: DataFrame) -> DataFrame:
    return max_row_per_key(notes, ["note_id"], _DELIVERY_ORDER)


def build_stage_count_stream(extractions: DataFrame, warehouse: Warehouse) -> Stream:
    """Build a stream that maintains patient counts by current stage.

    Counts are updated incrementally: each patient in a batch decrements the count of their previous stage
    and increments the count of their new stage.
    """
    patients_table = KeyedTable(warehouse.table(CURRENT_PATIENTS_TABLE), ["patient_id"])
    counts_table = warehouse.table(STAGE_COUNTS_TABLE)

    def to_count_deltas(df: DataFrame, delta: int) -> DataFrame:
        return df.select("ajcc_stage", lit(delta).alias("patients"))

    def apply_stage_changes(
        previous: DataFrame, updated: DataFrame, label: str
    ) -> None:
        deltas = to_count_deltas(updated, 1).union(to_count_deltas(previous, -1))
        if counts_table.exists():
            deltas = deltas.union(counts_table.read())
        totals = deltas.groupBy("ajcc_stage").agg(F.sum("patients").alias("patients"))
        # Write the counts before upserting the patients, because the counts depend on their previous stages.
        counts_table.replace(totals.filter("patients > 0"), label)
        patients_table.upsert(updated, label)

    def process_batch(batch: DataFrame, label: str) -> None:
        if patients_table.table.has(label):
            return
        with cached(get_current_patients(batch)) as incoming:
            if not patients_table.table.exists():
                apply_stage_changes(incoming.limit(0), incoming, label)
                return
            with cached(patients_table.rows_for(incoming)) as previous:
                apply_stage_changes(
                    previous,
                    get_current_patients(incoming.unionByName(previous)),
                    label,
                )

    return Stream(
        "stage_counts",
        extractions.select("patient_id", *PRECEDENCE_COLUMNS),
        process_batch,
        warehouse,
    )
