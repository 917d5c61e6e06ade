"""Bulk load of clinical note exports."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from cohortforge.functions.times import wall_clock
from cohortforge.schemas import NOTE_CSV_SCHEMA, WAREHOUSE_TABLE_NAMES
from cohortforge.sources.csv_records import (
    bad_records,
    filter_valid_records,
    build_load_report,
)
from cohortforge.sources.files import load_new_files
from cohortforge.sources.warehouse import Warehouse

NOTES_TABLE = WAREHOUSE_TABLE_NAMES["raw_clinical_notes"]
QUARANTINE_TABLE = "quarantine.note_records"
REPORT_TABLE = "audit.note_load_report"
LEDGER_TABLE = "audit.note_files_loaded"

log = logging.getLogger(__name__)


def load_notes(
    files: DataFrame,
    records: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    run_id: str | None = None,
) -> None:
    """Append valid records from new files to the notes table, quarantine the rest and write a per-file report."""
    audit_columns = [
        wall_clock(run_time).alias("_loaded_at"),
        lit(run_id).cast("string").alias("_run_id"),
    ]
    outputs = {
        NOTES_TABLE: lambda df: filter_valid_records(df).select(
            *NOTE_CSV_SCHEMA, *audit_columns
        ),
        QUARANTINE_TABLE: bad_records,
        REPORT_TABLE: lambda df: build_load_report(
            warehouse.table(LEDGER_TABLE).read_last_write(), df
        ),
    }
    load_new_files(files, records, outputs, warehouse, LEDGER_TABLE)
    if log.isEnabledFor(logging.INFO):
        totals = warehouse.read(REPORT_TABLE).agg(
            count("*"), F.sum("rows_loaded"), F.sum("errors_seen")
        )
        log.info(
            "%s note files so far: %s rows loaded, %s errors seen", *totals.first()
        )
