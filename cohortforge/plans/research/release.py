"""Export a study's records as one linked, de-identified dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, to_date

from cohortforge.operators.joins import broadcast_if_small, join_lookup
from cohortforge.plans.governance import privacy
from cohortforge.plans.labs.staging import compute_staged_labs
from cohortforge.plans.research.course import get_note_dates
from cohortforge.session import cached, run_concurrently
from cohortforge.sources.warehouse import Warehouse

RECORDS_TABLE = "release.study_records"
QUARANTINE_TABLE = "quarantine.study_notes"
REPORT_TABLE = "audit.study_release"
RECORD_KINDS = ("note", "diagnosis", "lab")


def release_study(
    members: DataFrame,
    notes: DataFrame,
    extractions: DataFrame,
    raw_labs: DataFrame,
    demographics: DataFrame,
    salt: str,
    warehouse: Warehouse,
) -> DataFrame:
    """Overwrite the release table with the notes, diagnoses and staged labs of ``members``, and return it."""
    members, labs = run_concurrently(
        warehouse.spark,
        lambda: broadcast_if_small(members),
        lambda: compute_staged_labs(raw_labs, "test_value"),
    )

    def filter_to_members(df: DataFrame) -> DataFrame:
        return join_lookup(df, members, ["patient_id"], "left_semi")

    diagnoses = join_lookup(
        filter_to_members(extractions), get_note_dates(notes), ["note_id"]
    )
    masked_notes = privacy.mask_notes(
        filter_to_members(notes), demographics, salt, "patient_id", "note_date"
    )
    with cached(diagnoses), cached(
        privacy.flag_leaks(masked_notes, demographics)
    ) as audited_notes:
        records = (
            _to_release_records(
                audited_notes.filter("NOT leaks"),
                "note",
                col("note_date"),
                lit(None),
                "masked_text",
            )
            .union(
                _to_release_records(
                    diagnoses,
                    "diagnosis",
                    col("note_date"),
                    col("primary_site"),
                    "ajcc_stage",
                )
            )
            .union(
                _to_release_records(
                    filter_to_members(labs),
                    "lab",
                    to_date("collected_at"),
                    col("test_name"),
                    "test_value",
                )
            )
        )
        index_dates = diagnoses.groupBy("patient_id").agg(
            F.min("note_date").alias("day_zero")
        )
        with_study_day = join_lookup(records, index_dates, ["patient_id"]).withColumn(
            "study_day", datediff("day", "day_zero")
        )
        released = with_study_day.select(
            privacy.patient_token(salt), "record_kind", "study_day", "item", "content"
        )
        quarantined = audited_notes.filter("leaks").select(
            "note_id", "patient_token", "masked_text"
        )
        released, quarantined = warehouse.replace_all(
            {RECORDS_TABLE: released, QUARANTINE_TABLE: quarantined}
        )
    counts = released.agg(
        *(
            count_if(col("record_kind") == kind).alias(f"{kind}_records")
            for kind in RECORD_KINDS
        )
    )
    metrics = {
        "members": members.count(),
        **counts.first().asDict(),
        "notes_held_back": quarantined.count(),
    }
    warehouse.report(REPORT_TABLE, metrics)
    return released


def _to_release_records(
    df: DataFrame, kind: str, event_date: Column, item: Column, content_col: str
) -> DataFrame:
    records = df.select("patient_id", lit(kind), event_date, item, content_col)
    return records.toDF("patient_id", "record_kind", "day", "item", "content")
