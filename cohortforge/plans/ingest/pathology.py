"""Pathology report ingestion. Reports land as raw JSON before a schema is applied, so new keys are preserved."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    map_keys,
    posexplode_outer,
    when,
)

from cohortforge.functions.casts import strict_date
from cohortforge.functions.documents import (
    is_json_object,
    json_type,
    json_object_entries,
    parse_json_document,
    get_json_string,
    extract_text_fields,
)
from cohortforge.functions.times import wall_clock
from cohortforge.operators.rows import compute_once, filter_not_null
from cohortforge.schemas import WAREHOUSE_TABLE_NAMES
from cohortforge.session import cached, materialize_with_metric
from cohortforge.sources.files import append_outputs, process_new_files
from cohortforge.sources.json_files import split_json
from cohortforge.sources.warehouse import HISTORY_FOLDER, Warehouse

LANDING_TABLE = WAREHOUSE_TABLE_NAMES["raw_pathology_json"]
MALFORMED_FILES_TABLE = "quarantine.pathology_files"
LEDGER_TABLE = "audit.pathology_files_loaded"
STAGING_TABLE = "staging.pathology"
INVALID_DATES_TABLE = "quarantine.pathology_reports"

FILE_PATTERN = r"(?s)pathology.*\.json\z"
MODELLED_KEYS = (
    "report_id",
    "patient_id",
    "specimen",
    "diagnosis",
    "grade",
    "collected_at",
)


def land_reports(
    files: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    pattern: str = FILE_PATTERN,
) -> None:
    """Append the JSON elements of new files whose path matches ``pattern``, and quarantine malformed files."""
    landing_columns = [
        col("element_json").alias("report_json"),
        col("file_path").alias("_file"),
        wall_clock(run_time).alias("_loaded_at"),
        "element_no",
    ]
    outputs = {
        LANDING_TABLE: lambda df: filter_not_null(df, "element_no").select(
            *landing_columns
        ),
        MALFORMED_FILES_TABLE: lambda df: df.filter("NOT is_valid").select(
            "file_path", "arrived_at"
        ),
    }

    def load_batch(new_files: DataFrame, batch_label: str) -> None:
        append_outputs(outputs, warehouse, split_json(new_files), batch_label)

    matching_files = files.filter(col("file_path").rlike(pattern))
    process_new_files(
        matching_files, matching_files, warehouse.table(LEDGER_TABLE), load_batch
    )


def bootstrap_landing_table(raw_reports: DataFrame, warehouse: Warehouse) -> None:
    """Seed the landing table with externally loaded reports. Subsequent calls are no-ops."""
    warehouse.table(LANDING_TABLE).append(
        raw_reports.withColumn("element_no", lit(None).cast("int")), HISTORY_FOLDER
    )


def with_document(raw_reports: DataFrame) -> DataFrame:
    """Add a ``document`` column containing ``report_json`` parsed as a VARIANT."""
    return compute_once(
        raw_reports, "document", parse_json_document(col("report_json"))
    )


def list_landed_reports(raw_reports: DataFrame) -> DataFrame:
    """Return the landed JSON elements with their key count and report id."""
    document = col("document")
    return with_document(raw_reports).select(
        "_file",
        "element_no",
        "report_json",
        array_size(map_keys(json_object_entries(document))).alias("key_count"),
        get_json_string(document, "$.report_id").alias("report_id"),
        "_loaded_at",
    )


def stage_reports(warehouse: Warehouse) -> DataFrame:
    """Rebuild the typed staging table from all landed reports, quarantining those with an invalid date."""
    fields = when(
        is_json_object(col("document")),
        extract_text_fields(col("report_json"), MODELLED_KEYS),
    )
    parsed_reports = compute_once(
        with_document(warehouse.read(LANDING_TABLE)), "fields", fields
    )
    parsed_date = strict_date(col("collected_at"))
    has_invalid_date = col("collected_at").isNotNull() & parsed_date.isNull()
    with cached(parsed_reports.select("fields.*", "_file", "report_json")) as reports:
        valid_reports = (
            reports.filter(~has_invalid_date)
            .withColumn("collected_at", parsed_date)
            .drop("report_json")
        )
        invalid_reports = reports.filter(has_invalid_date).select(
            "_file", "collected_at", "report_json"
        )
        return warehouse.replace_all(
            {STAGING_TABLE: valid_reports, INVALID_DATES_TABLE: invalid_reports}
        )[0]


def get_reports_with_patient_id(raw_reports: DataFrame) -> DataFrame:
    """Return ``report_id``, ``patient_id``, ``collected_at`` and ``specimen`` for reports with a patient id."""
    document = col("document")
    reports = with_document(raw_reports).select(
        get_json_string(document, "$.report_id").alias("report_id"),
        get_json_string(document, "$.patient_id").alias("patient_id"),
        strict_date(get_json_string(document, "$.collected_at")).alias("collected_at"),
        get_json_string(document, "$.specimen").alias("specimen"),
    )
    return filter_not_null(reports, "patient_id")


def get_dated_reports(raw_reports: DataFrame) -> DataFrame:
    """Return the reports from :func:`get_reports_with_patient_id` that have a valid collection date."""
    return filter_not_null(get_reports_with_patient_id(raw_reports), "collected_at")


def profile_schema_drift(raw_reports: DataFrame) -> DataFrame:
    """Profile each top-level key and JSON type: frequency, first and last seen, and whether the key is modelled."""
    json_objects = filter_not_null(
        compute_once(
            raw_reports,
            "members",
            json_object_entries(parse_json_document(col("report_json"))),
        ),
        "members",
    )
    key_stats = (
        json_objects.select(
            "_loaded_at",
            posexplode_outer("members").alias("place", "json_key", "value"),
        )
        .groupBy("json_key", json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("reports"),
            # Count each object only at its first key to get the total without a second scan.
            count_if(coalesce("place", lit(0)) == 0).alias("objects"),
            F.min("_loaded_at").alias("first_seen"),
            F.max("_loaded_at").alias("last_seen"),
        )
    )
    key_stats, total_objects = materialize_with_metric(key_stats, F.sum("objects"))
    return filter_not_null(key_stats, "json_key").select(
        "json_key",
        "json_type",
        "reports",
        (col("reports") / lit(total_objects)).alias("share"),
        "first_seen",
        "last_seen",
        col("json_key").isin(*MODELLED_KEYS).alias("modelled"),
    )
