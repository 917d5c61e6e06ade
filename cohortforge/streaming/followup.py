"""Detect pathology specimens that have no follow-up clinical note.

Either side can arrive first, and the other can be arbitrarily late. A stream-stream join would need
unbounded state for both streams, so their keys are stored in tables instead, and each batch updates only
the affected patients and dates.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    isnull,
    lag,
    least,
    lit,
    struct,
    when,
)

from cohortforge.operators.joins import covering_ranges, filter_by_batch_keys
from cohortforge.operators.layout import cluster_by
from cohortforge.operators.rows import filter_not_null
from cohortforge.operators.temporal import summarize_within_days
from cohortforge.operators.upsert import KeyedTable
from cohortforge.plans.ingest.pathology import get_dated_reports
from cohortforge.sources.warehouse import Warehouse
from cohortforge.streaming.runner import Stream

EVENTS_TABLE = "staging.followup_events"
FOLLOWUPS_TABLE = "marts.pathology_followup"

_SPECIMEN_KEYS = ("patient_id", "collected_at")


def get_followups_table(warehouse: Warehouse) -> KeyedTable:
    """Return the follow-ups table, which has one row per specimen."""
    return KeyedTable(warehouse.table(FOLLOWUPS_TABLE), _SPECIMEN_KEYS)


def build_followup_stream(
    landed_reports: DataFrame, notes: DataFrame, warehouse: Warehouse, days: int
) -> Stream:
    """Build a stream that tracks the note count and earliest note within ``days`` after each specimen."""
    events_table = warehouse.table(EVENTS_TABLE)

    def process_batch(batch: DataFrame, label: str) -> None:
        if get_followups_table(warehouse).table.has(label):
            return
        events_table.append(batch, label)
        events = events_table.read()
        if len(events_table.parts()) > 1:
            events = _get_affected_events(events_table.read_last_write(), events, days)
        get_followups_table(warehouse).upsert(_summarize_followups(events, days), label)
        events_table.compact(lambda df: cluster_by(df, ["event_date"]))

    # Specimen events are identified by a null note_id.
    specimens = get_dated_reports(landed_reports).select(
        "patient_id", col("collected_at").alias("event_date")
    )
    dated_notes = notes.select(
        "patient_id", col("note_date").alias("event_date"), "note_id"
    ).dropna()
    incoming_events = specimens.unionByName(dated_notes, allowMissingColumns=True)
    return Stream("pathology_followup", incoming_events, process_batch, warehouse)


def _get_affected_events(batch: DataFrame, events: DataFrame, days: int) -> DataFrame:
    """Return the specimens that ``batch`` may affect and all of their candidate follow-up notes."""
    batch_dates = [
        row.event_date for row in batch.select("event_date").distinct().collect()
    ]
    lookahead_days = when(isnull("note_id"), 0).otherwise(days)
    event_date = col("event_date")
    predicates = [lit(False)]
    for start, end in covering_ranges(
        batch_dates, lambda earlier, later: later - earlier
    ):
        # Only the predicate with literal bounds is pushed down to the scan.
        pushdown_filter = event_date.between(
            date_sub(lit(start), days), date_add(lit(end), days)
        )
        predicates.append(
            pushdown_filter & (event_date <= date_add(lit(end), lookahead_days))
        )
    return filter_by_batch_keys(
        events.filter(reduce(or_, predicates)), batch, ["patient_id"]
    )


def _summarize_followups(events: DataFrame, days: int) -> DataFrame:
    events = events.distinct()
    specimens = events.filter(isnull("note_id")).select(
        "patient_id", col("event_date").alias("collected_at")
    )
    # A note with multiple dates counts once, on its earliest date on or after the specimen. Each date's lookback
    # therefore stops short of the previous date, which lets notes be aggregated by day before the specimen join.
    note_window = Window.partitionBy("patient_id", "note_id").orderBy("event_date")
    gap_days = datediff("event_date", lag("event_date").over(note_window))
    daily_notes = (
        filter_not_null(events, "note_id")
        .withColumn("reach", least(gap_days - 1, lit(days)))
        .groupBy("patient_id", "event_date", "reach")
        .agg(count("*").alias("notes"), F.min("note_id").alias("first_note_id"))
    )
    days_to_note = datediff("event_date", "collected_at")
    candidate_note = when(
        days_to_note.isNotNull(),
        struct(days_to_note.alias("days_to_note"), "first_note_id"),
    )
    aggregations = [
        F.sum(when(days_to_note <= col("reach"), col("notes")).otherwise(0)).alias(
            "followup_notes"
        ),
        F.min(candidate_note).alias("first"),
    ]
    summaries = summarize_within_days(
        specimens,
        "collected_at",
        daily_notes,
        "event_date",
        ["patient_id"],
        aggregations,
        before=0,
        after=days,
    )
    return summaries.select(
        *_SPECIMEN_KEYS, "followup_notes", "first.first_note_id", "first.days_to_note"
    )
