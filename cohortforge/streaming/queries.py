"""Entry points for the streaming jobs.

Each job processes all available input and returns its output table. If ``every`` is set to a trigger interval
such as ``"5 minutes"``, the job instead keeps running and polls for new input at that interval.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortforge.plans import DEFAULT_RUN_TIME
from cohortforge.plans.extraction import replies
from cohortforge.plans.extraction.rules import Extractor, build_rule_extractor
from cohortforge.plans.ingest import labs
from cohortforge.plans.labs import staging
from cohortforge.plans.marts import build, patients
from cohortforge.schemas import LAB_CSV_SCHEMA
from cohortforge.session import run_concurrently
from cohortforge.sources.inputs import (
    has_external_parquet,
    list_files,
    read_crosswalk,
    read_csv_records,
    read_table,
    read_texts,
)
from cohortforge.sources.warehouse import HISTORY_FOLDER, Warehouse
from cohortforge.streaming import followup, lab_feed, lab_monitors, notes
from cohortforge.streaming.feeds import FileFeed
from cohortforge.streaming.runner import run_streams_concurrently


def stream_land_lab_files(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each incoming lab file exactly once, regardless of its name, and return the landing table.

    Valid records are written to ``raw.lab_results`` with their source file and its arrival time for
    lineage. Invalid records are written to ``quarantine.lab_records``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    lab_feed.build_landing_stream(
        FileFeed(data_dir, "lab_files", warehouse), warehouse
    ).run(every)
    return warehouse.read(labs.LANDING_TABLE).drop("_ingest_path")


def stream_merge_lab_results(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge landed lab rows into staging in five-minute intervals, skipping existing result IDs.

    Labs resend results, and ``staging.lab_results`` must keep the first delivery. The merge is insert-only;
    duplicates within an interval and rows without an ID are all inserted.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    lab_feed.merging(
        read_table(spark, data_dir, "raw_lab_results", stream=True, in_order=True),
        warehouse,
    ).run(every)
    return warehouse.read(staging.STAGING_TABLE)


def stream_lab_files_to_staging(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
    enforce_names: bool = False,
) -> DataFrame:
    """Run the lab feed from incoming files to staging, and return the staged rows that came from those files.

    Historical results in ``raw_lab_results.parquet`` are backfilled into staging first. A file with an
    invalid name triggers an alert, and is also skipped if ``enforce_names`` is set.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    feed = FileFeed(data_dir, "lab_files", warehouse)
    ingest_streams = [
        lab_feed.build_landing_stream(feed, warehouse, enforce_names),
        lab_feed.build_file_name_check_stream(feed, warehouse),
    ]
    merge_stream = lab_feed.merging(lab_feed.read_landing_stream(warehouse), warehouse)

    def backfill_history() -> None:
        if has_external_parquet(spark, data_dir, "raw_lab_results"):
            staging.merge_intervals(
                read_table(spark, data_dir, "raw_lab_results"),
                warehouse,
                HISTORY_FOLDER,
            )

    run_concurrently(
        spark, backfill_history, lambda: run_streams_concurrently(*ingest_streams)
    )
    if every:
        run_streams_concurrently(*ingest_streams, merge_stream, every=every)
    else:
        merge_stream.run()
    staging_table = warehouse.table(staging.STAGING_TABLE)
    return staging_table.read(
        [part for part in staging_table.parts() if part.label != HISTORY_FOLDER]
    )


def land_labs_by_both_paths(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load one landing table from both the stream and the scheduled batch job, and summarize each ingest path.

    Returns one row per ingest path and arrival date. ``shared_ids`` reports results delivered through both paths.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    files = labs.filter_by_folders(
        list_files(spark, data_dir, "lab_files"), labs.BATCH_FOLDER
    )
    records = labs.filter_by_folders(
        read_csv_records(spark, data_dir, "lab_files", LAB_CSV_SCHEMA),
        labs.BATCH_FOLDER,
    )
    stream = lab_feed.build_landing_stream(
        FileFeed(data_dir, "lab_files", warehouse), warehouse
    )
    run_concurrently(
        spark, stream.run, lambda: labs.land_batch(files, records, warehouse)
    )
    return labs.summarize_ingest_paths(warehouse.read(labs.LANDING_TABLE))


def stream_file_name_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate the file name in each arrival notification, alert on invalid names, and return all check results.

    Only object store notifications are read, so the sender can be notified before the file is opened. Rejections
    are appended to ``audit.notice_alerts``; unparseable payloads are skipped.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    lab_feed.build_notification_check_stream(
        read_table(spark, data_dir, "arrival_events", stream=True), warehouse
    ).run(every)
    return warehouse.read(lab_feed.NOTIFICATION_CHECKS_TABLE)


def stream_daily_lab_stats(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
    state_partitions: int = 16,
) -> DataFrame:
    """Maintain statistics per test and collection date, including arbitrarily late rows.

    Dashboards can read counts and value ranges from ``marts.daily_lab_stats`` without scanning the landing table.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    landed = read_table(spark, data_dir, "raw_lab_results", stream=True)
    lab_monitors.build_daily_stats_stream(landed, warehouse, state_partitions).run(
        every
    )
    return lab_monitors.get_daily_stats_table(warehouse).read()


def stream_lab_delta_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
    factor: float = 2.0,
) -> DataFrame:
    """Alert when a patient's result changes by at least ``factor`` from the last received (default: doubles or halves).

    Such a change indicates a specimen mix-up or a patient who needs attention. Alerts are appended to
    ``audit.lab_delta_alerts`` with both values. Alerts for the latest load time are also returned, but remain
    provisional in ``staging.lab_open_results`` until a later load confirms that all rows for that time have arrived.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    landed = read_table(spark, data_dir, "raw_lab_results", stream=True, in_order=True)
    lab_monitors.delta_alert_updates(landed, warehouse, factor).run(every)
    return lab_monitors.read_delta_alerts(warehouse)


def stream_note_files_to_extractions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
    extractor: Extractor | None = None,
) -> DataFrame:
    """Run ``extractor`` (rule-based by default) on incoming note files and return one row per note.

    Extraction is incremental, so existing notes are not reprocessed. A redelivered note replaces its row
    in ``staging.streamed_extractions``; malformed records and records without an ID are quarantined.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    extractor = extractor or build_rule_extractor(
        read_table(spark, data_dir, "site_codes")
    )
    notes.build_extraction_stream(
        FileFeed(data_dir, "note_files", warehouse), extractor, warehouse
    ).run(every)
    extractions = notes.get_extractions_table(warehouse).read()
    return extractions.select(
        "note_id", "patient_id", "note_date", *replies.DISEASE_FIELDS, "_file"
    )


def stream_note_files_to_cohort_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
    seed_file: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Extract fields from all available note files, then rebuild and test the cohort mart.

    Once the stream has caught up, its results are upserted by note ID into ``staging.note_extractions``, which is
    shared by all extractors. The dimension is then updated in one run over the full table, so it is independent of
    micro-batch boundaries. ``run_time`` defaults to one day after the latest file arrival or prior extraction.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    crosswalk = read_crosswalk(spark, data_dir, seed_file)
    feed = FileFeed(data_dir, "note_files", warehouse)
    tasks = [
        notes.build_extraction_stream(
            feed, build_rule_extractor(crosswalk), warehouse
        ).run
    ]
    timestamps = list_files(spark, data_dir, "note_files").select(
        col("arrived_at").alias("extracted_at")
    )
    if has_external_parquet(spark, data_dir, "note_extractions"):
        prior_extractions = read_table(spark, data_dir, "note_extractions")
        tasks += [
            partial(fn, prior_extractions, warehouse)
            for fn in (replies.adopt_extractions, patients.snapshot)
        ]
        timestamps = timestamps.union(prior_extractions.select("extracted_at"))
    if warehouse.table(replies.EXTRACTIONS).exists():
        non_rule_extractions = warehouse.read(replies.EXTRACTIONS).filter(
            col("extractor") != replies.BY_RULES
        )
        timestamps = timestamps.union(non_rule_extractions.select("extracted_at"))
    latest_timestamp, *_ = run_concurrently(
        spark, partial(patients.latest_run, timestamps), *tasks
    )
    run_time = run_time or (
        latest_timestamp + timedelta(days=1) if latest_timestamp else DEFAULT_RUN_TIME
    )

    fields = (
        notes.get_extractions_table(warehouse)
        .read()
        .select("note_id", "patient_id", *replies.DISEASE_FIELDS)
    )
    extractions = replies.upsert_fields(fields, warehouse, run_time, replies.BY_RULES)
    build_result = build.rebuild_all(
        extractions, crosswalk, warehouse, run_time, traced=["extractor"]
    )
    if strict:
        build_result.raise_on_failure()
    return warehouse.read(build.COHORT_MART_TABLE)


def stream_current_stage_counts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain patient counts by current stage as extractions arrive.

    A restaged patient moves from one count in ``marts.current_stage_counts`` to another, so the counts always
    add up to the number of patients.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    notes.build_stage_count_stream(
        read_table(spark, data_dir, "note_extractions", stream=True), warehouse
    ).run(every)
    return warehouse.read(notes.STAGE_COUNTS_TABLE)


def stream_pathology_followup(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
    days: int = 30,
) -> DataFrame:
    """Track which pathology specimens have a follow-up clinical note within ``days``.

    Returns one row per patient and collection date. A specimen with no ``followup_notes`` may indicate a
    finding that was not acted on.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    reports = read_texts(spark, data_dir, "raw_pathology_json", stream=True)
    clinical_notes = read_table(spark, data_dir, "raw_clinical_notes", stream=True)
    followup.build_followup_stream(reports, clinical_notes, warehouse, days).run(every)
    return followup.get_followups_table(warehouse).read()
