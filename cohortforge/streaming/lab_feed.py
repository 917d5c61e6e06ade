"""Lab feed streams: ingest incoming files, validate their names and merge landed rows into staging."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from cohortforge.plans.ingest import arrivals, labs
from cohortforge.plans.labs.staging import merge_intervals
from cohortforge.schemas import LAB_CSV_SCHEMA, SOURCE_SCHEMAS
from cohortforge.session import cached, run_concurrently
from cohortforge.sources.files import append_outputs, create_file_reader
from cohortforge.sources.warehouse import Warehouse
from cohortforge.streaming.feeds import FileFeed
from cohortforge.streaming.runner import Stream

FILE_ALERTS_TABLE = "audit.arriving_file_alerts"
NOTIFICATION_CHECKS_TABLE = "audit.notice_checks"
NOTIFICATION_ALERTS_TABLE = "audit.notice_alerts"


def build_landing_stream(
    feed: FileFeed, warehouse: Warehouse, enforce_names: bool = False
) -> Stream:
    """Build a stream that appends valid records to the landing table and quarantines invalid ones.

    Files with invalid names are still loaded unless ``enforce_names`` is set.
    """
    records = labs.filter_by_folders(
        feed.csv_records(LAB_CSV_SCHEMA, in_order=True), labs.STREAM_FOLDER
    )
    accepted_records = (
        records.filter(arrivals.has_valid_file_name("file_path"))
        if enforce_names
        else records
    )
    write_batch = partial(
        append_outputs, labs.build_landing_outputs("stream"), warehouse
    )
    return Stream(
        "lab_landing",
        accepted_records,
        write_batch,
        warehouse,
        ordered_by="arrived_at",
        feed=feed,
    )


def read_landing_stream(warehouse: Warehouse) -> DataFrame:
    """Read the landing table as a stream, including rows from all ingest paths."""
    reader = create_file_reader(warehouse.spark, stream=True, in_order=True).schema(
        SOURCE_SCHEMAS["raw_lab_results"]
    )
    return reader.parquet(warehouse.table(labs.LANDING_TABLE).part_pattern)


def merging(landed: DataFrame, warehouse: Warehouse) -> Stream:
    """Build a stream that merges landed rows into staging, inserting only new result IDs. Idle triggers are no-ops."""

    def merge_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            merge_intervals(batch, warehouse, label)

    return Stream(
        "lab_merge",
        landed.drop("_file"),
        merge_batch,
        warehouse,
        ordered_by="_loaded_at",
    )


def build_file_name_check_stream(feed: FileFeed, warehouse: Warehouse) -> Stream:
    """Build a stream that alerts on each incoming file with an invalid name, even if it has no records."""
    alerts = arrivals.name_alerts(
        labs.filter_by_folders(feed.files(), labs.STREAM_FOLDER)
    )
    return Stream(
        "file_name_checks",
        alerts,
        warehouse.table(FILE_ALERTS_TABLE).append_compacting,
        warehouse,
        feed=feed,
    )


def build_notification_check_stream(events: DataFrame, warehouse: Warehouse) -> Stream:
    """Build a stream that validates file names in arrival notifications, logs each result and alerts on rejections."""

    def write_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            run_concurrently(
                warehouse.spark,
                partial(
                    warehouse.table(NOTIFICATION_CHECKS_TABLE).append_compacting,
                    batch,
                    label,
                ),
                partial(
                    warehouse.table(NOTIFICATION_ALERTS_TABLE).append_compacting,
                    batch.filter("NOT accepted"),
                    label,
                ),
            )

    return Stream(
        "notice_checks",
        arrivals.with_name_check(arrivals.parse_notifications(events), "object_key"),
        write_batch,
        warehouse,
    )
