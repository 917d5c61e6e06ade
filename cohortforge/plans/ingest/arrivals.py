"""File name validation and arrival notification reconciliation for incoming lab files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    format_string,
    isnull,
    when,
)

from cohortforge.functions.documents import (
    json_array_elements,
    parse_json_document,
    get_json_string,
)
from cohortforge.functions.text import last_path_segment
from cohortforge.functions.times import whole_seconds_between
from cohortforge.operators.rows import filter_not_null
from cohortforge.sources.files import load_new_files
from cohortforge.sources.warehouse import Warehouse

ACCEPTED_FILES_TABLE = "raw.accepted_lab_files"
ALERTS_TABLE = "audit.file_name_alerts"
LEDGER_TABLE = "audit.lab_files_checked"

# The naming convention for lab files, and the alert message for files that violate it.
FILE_NAME_PATTERN = r"lab_results_[0-9]{8}_[a-z0-9]+\.csv"
ALERT_TEMPLATE = (
    "Rejected file with bad name: %s. Expected lab_results_YYYYMMDD_<id>.csv"
)


def has_valid_file_name(path_column: str) -> Column:
    """Check whether the file name in ``path_column`` follows the naming convention."""
    return last_path_segment(path_column).rlike(rf"\A{FILE_NAME_PATTERN}\z")


def with_name_check(df: DataFrame, path_column: str) -> DataFrame:
    """Add ``file_name`` from ``path_column``, an ``accepted`` flag, and an ``alert`` for invalid names."""
    return df.withColumns(
        {
            "file_name": last_path_segment(path_column),
            "accepted": has_valid_file_name(path_column),
            "alert": when(
                ~has_valid_file_name(path_column),
                format_string(ALERT_TEMPLATE, path_column),
            ),
        }
    )


def name_alerts(files: DataFrame) -> DataFrame:
    """Return one alert for each file with an invalid name."""
    return (
        with_name_check(files, "file_path")
        .filter("NOT accepted")
        .select("file_path", "arrived_at", "alert")
    )


def validate_file_names(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Record each file once, as accepted for loading or as an invalid-name alert. File contents are not read."""
    outputs = {
        ACCEPTED_FILES_TABLE: lambda df: df.filter(has_valid_file_name("file_path")),
        ALERTS_TABLE: name_alerts,
    }
    load_new_files(
        files, files.select("file_path", "arrived_at"), outputs, warehouse, LEDGER_TABLE
    )
    return with_name_check(files, "file_path").select(
        "file_path", "file_name", "size_bytes", "accepted", "alert"
    )


def parse_notifications(events: DataFrame) -> DataFrame:
    """Return one row per ``object_key`` in each S3 event notification, skipping payloads with any other schema."""
    records = json_array_elements(parse_json_document(col("payload")), "$.Records")
    notifications = events.select(
        "message_id", "received_at", explode(records).alias("record")
    ).select(
        "message_id",
        "received_at",
        get_json_string(col("record"), "$.s3.object.key").alias("object_key"),
    )
    return filter_not_null(notifications, "object_key")


def reconcile_notifications(events: DataFrame, files: DataFrame) -> DataFrame:
    """Classify each path as ``matched``, ``unannounced`` (would never be ingested) or ``missing`` from storage."""
    notification_stats = (
        parse_notifications(events)
        .groupBy(col("object_key").alias("file_path"))
        .agg(
            count("*").alias("notices"),
            count_distinct("message_id").alias("messages"),
            F.min("received_at").alias("first_notice"),
        )
    )
    status = (
        when(isnull("notices"), "unannounced")
        .when(isnull("arrived_at"), "missing")
        .otherwise("matched")
    )
    delay = whole_seconds_between(col("arrived_at"), col("first_notice"))
    return (
        notification_stats.join(
            files.select("file_path", "arrived_at"), "file_path", "full"
        )
        .select(
            "file_path",
            status.alias("status"),
            "notices",
            "messages",
            delay.alias("delay_seconds"),
        )
        .fillna(0, ["notices", "messages"])
    )
