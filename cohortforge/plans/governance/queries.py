"""Entry points for the governance jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from cohortforge.plans import DEFAULT_RUN_TIME
from cohortforge.plans.governance import audits, gates, identity, privacy
from cohortforge.plans.ingest.pathology import get_reports_with_patient_id
from cohortforge.sources.inputs import list_files, read_table, read_tables, read_texts
from cohortforge.sources.warehouse import Warehouse

# Arrival timestamp column for each regularly loaded table.
FEED_TIMESTAMP_COLUMNS = {
    "raw_lab_results": "_loaded_at",
    "raw_clinical_notes": "_loaded_at",
    "raw_pathology_json": "_loaded_at",
    "arrival_events": "received_at",
    "model_replies": "replied_at",
    "note_extractions": "extracted_at",
}
FILE_FEEDS = ("lab_files", "note_files", "pathology_files")


def gate_extraction_quality(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split extractions into passed and quarantined rows, and return each row's validation result.

    A row fails for a missing or duplicate note id, a missing patient, or an invalid cancer stage. Unlike the
    data tests, this quality gate does not block the valid rows.
    """
    extractions = read_table(spark, data_dir, "note_extractions")
    result = gates.validate_extractions(
        extractions, warehouse or Warehouse.scratch(spark)
    )
    checked_rows = result.quarantined.unionByName(result.passed)
    is_valid = size("reasons") == 0
    return checked_rows.select(
        "note_id",
        "patient_id",
        "ajcc_stage",
        "extracted_at",
        "reasons",
        is_valid.alias("passed"),
    )


def gate_lab_quality(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate landed lab rows and return the quarantined ones with their rejection reasons.

    A row fails if its result id, patient, test or timestamp is missing, its patient isn't in demographics, or its
    collection time is later than its load time.
    """
    labs, demographics = read_tables(spark, data_dir, "raw_lab_results", "demographics")
    return gates.validate_labs(
        labs, demographics, warehouse or Warehouse.scratch(spark)
    ).quarantined.drop("_file")


def deidentify_notes(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    salt: str = privacy.DEFAULT_SALT,
) -> DataFrame:
    """Publish the notes with identifiers masked and a salted token in place of the patient id.

    Email addresses, phone numbers, dates, record numbers and the patient's own names are masked, and the note
    date is reduced to its year. ``release.clinical_notes`` contains neither the raw text nor the salt.
    """
    notes = read_texts(spark, data_dir, "raw_clinical_notes")
    masked_notes = privacy.mask_notes(
        notes, read_table(spark, data_dir, "demographics"), salt
    )
    return (warehouse or Warehouse.scratch(spark)).replace(
        privacy.NOTES_TABLE, masked_notes
    )


def audit_masked_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List notes that still contain a patient name after masking, so they can be excluded from a release."""
    notes = read_texts(spark, data_dir, "raw_clinical_notes")
    demographics = read_table(spark, data_dir, "demographics")
    return privacy.find_unmasked_names(
        privacy.mask_notes(notes, demographics, privacy.DEFAULT_SALT), demographics
    )


def deidentify_demographics(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    salt: str = privacy.DEFAULT_SALT,
    min_group_size: int = 5,
) -> DataFrame:
    """Publish demographics generalized to birth decade, sex, postal area and death year, flagging small groups.

    Patients in groups smaller than ``min_group_size`` can be re-identified even without a name. The tokens in
    ``release.demographics`` match those in the released notes.
    """
    generalized = privacy.generalize_demographics(
        read_table(spark, data_dir, "demographics"), salt, min_group_size
    )
    return (warehouse or Warehouse.scratch(spark)).replace(
        privacy.DEMOGRAPHICS_TABLE, generalized
    )


def resolve_merged_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each patient record's merge chain to its surviving id, flagging broken chains and cycles.

    Count by ``survivor_id`` to avoid double-counting merged patients.
    """
    return identity.resolve_survivor_ids(read_table(spark, data_dir, "demographics"))


def link_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records of the same person using recorded merges and matches on birth date plus phone or names.

    This also finds unmerged duplicates. Placeholder phone numbers and birth dates are excluded from matching.
    """
    return identity.resolve_person_ids(read_table(spark, data_dir, "demographics"))


def patient_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by the sources they appear in, to expose orphan ids and patients missing from the mart.

    Returns one row per observed combination of sources, with its patient and lab row counts.
    """
    sources = {
        "in_register": read_table(spark, data_dir, "demographics"),
        "in_notes": read_table(spark, data_dir, "raw_clinical_notes"),
        "in_mart": read_table(spark, data_dir, "note_extractions"),
        "in_labs": read_table(spark, data_dir, "raw_lab_results"),
        "in_pathology": get_reports_with_patient_id(
            read_texts(spark, data_dir, "raw_pathology_json")
        ),
    }
    return audits.compute_source_coverage(sources, weighed="in_labs", weight="lab_rows")


def feed_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report each feed's volume, time since its last delivery and longest gap, to detect stalled feeds.

    Volume is the row count for tables and the file count for file feeds. Days are counted up to ``as_of``.
    """
    tables = {
        name: read_table(spark, data_dir, name).select(column)
        for name, column in FEED_TIMESTAMP_COLUMNS.items()
    }
    files = {
        name: list_files(spark, data_dir, name).select("arrived_at")
        for name in FILE_FEEDS
    }
    return audits.compute_freshness(tables | files, as_of.date())


def unmapped_site_labels(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """List extracted sites that are missing from the crosswalk, for its maintainer to review.

    Each row includes usage counts and the closest label within ``max_edits`` edits, to help spot misspellings.
    """
    return audits.find_unmapped_sites(
        *read_tables(spark, data_dir, "note_extractions", "site_codes"), max_edits
    )
