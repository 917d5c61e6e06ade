"""Entry points for the lab result batch jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from cohortforge.functions.times import wall_clock
from cohortforge.operators.layout import cluster_by
from cohortforge.plans.derived import read_staged_labs
from cohortforge.plans.ingest.labs import BATCH_FOLDER, STREAM_FOLDER, filter_by_folders
from cohortforge.plans.labs import gated_feed, staging, statistics, tuning
from cohortforge.schemas import LAB_CSV_SCHEMA
from cohortforge.sources.inputs import (
    has_external_parquet,
    list_files,
    read_csv_records,
    read_table,
    read_tables,
)
from cohortforge.sources.warehouse import HISTORY_FOLDER, Warehouse

DEFAULT_CUTOVER = datetime(2025, 7, 1)


def merge_lab_results_once(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutover: datetime = DEFAULT_CUTOVER,
) -> DataFrame:
    """Deduplicate lab results into staging, keeping the first delivery of each.

    Rows landed before ``cutover`` are merged first; ``inserted_now`` flags results first loaded at or after it.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    raw_labs = read_table(spark, data_dir, "raw_lab_results")
    table = staging.merge_new_rows(
        raw_labs, cutover, staging.merge_unique, warehouse, staging.UNIQUE_TABLE_NAME
    )
    return (
        table.read()
        .withColumn("inserted_now", col("_loaded_at") >= wall_clock(cutover))
        .drop("_loaded_at")
    )


def upsert_lab_corrections(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutover: datetime = DEFAULT_CUTOVER,
) -> DataFrame:
    """Upsert the latest delivery of each lab result and flag corrections, in two batches split at ``cutover``.

    An insert-only merge would keep the original, incorrect value. ``staging.lab_results_corrected`` has one row
    per result, with its delivery count and whether its value ever changed.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    raw_labs = read_table(spark, data_dir, "raw_lab_results")
    table = staging.merge_new_rows(
        raw_labs,
        cutover,
        staging.merge_corrections,
        warehouse,
        staging.CORRECTED_TABLE_NAME,
    )
    return staging.key_by_result_id(table).read()


def run_gated_lab_feed(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage new lab files after file name and data quality checks, and return per-file reconciliation counts.

    This is the strict alternative to the streaming and batch loads, and covers the files of both. A file with an
    invalid name raises an alert and isn't loaded. Each record in the other files is counted as malformed,
    quarantined, already staged or inserted. Only inserted records count as staged, so an invalid delivery never
    blocks a later valid one. Results in ``raw_lab_results.parquet`` are staged first.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if has_external_parquet(spark, data_dir, "raw_lab_results"):
        staging.merge_intervals(
            read_table(spark, data_dir, "raw_lab_results"), warehouse, HISTORY_FOLDER
        )
    files, records = (
        filter_by_folders(df, STREAM_FOLDER, BATCH_FOLDER)
        for df in (
            list_files(spark, data_dir, "lab_files"),
            read_csv_records(spark, data_dir, "lab_files", LAB_CSV_SCHEMA),
        )
    )
    gated_feed.validate_and_load_labs(
        files, records, read_table(spark, data_dir, "demographics"), warehouse
    )
    return warehouse.read(gated_feed.RECONCILIATION_TABLE)


def lab_counts_by_substring(
    spark: SparkSession, data_dir: str, fragment: str = "psa"
) -> DataFrame:
    """Count each known patient's staged labs whose test name contains ``fragment``. Requires a full table scan.

    Matching is case-insensitive, so ``psa`` also matches ``Free PSA``. Results are sorted by descending lab count.
    """
    matching_labs = read_staged_labs(
        spark, data_dir, only=lower("test_name").contains(fragment.lower())
    )
    return tuning.count_labs_per_patient(
        matching_labs, read_table(spark, data_dir, "note_extractions")
    )


def lab_counts_on_clustered_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    test_name: str = "PSA",
    reuse: bool = False,
) -> DataFrame:
    """Write the staged labs clustered by test, and count exact matches on ``test_name`` per known patient.

    With ``reuse``, query the clustered table from a previous run instead of rewriting it.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if not reuse:
        warehouse.replace(
            tuning.CLUSTERED_TABLE,
            cluster_by(read_staged_labs(spark, data_dir), ["test_name"]),
        )
    matching_labs = warehouse.read(tuning.CLUSTERED_TABLE).filter(
        col("test_name") == test_name
    )
    return tuning.count_labs_per_patient(
        matching_labs, read_table(spark, data_dir, "note_extractions")
    )


def profile_clustering_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality and skew of candidate clustering keys for the lab table.

    Rewriting the table is expensive. Low cardinality limits data skipping; high cardinality fragments every load.
    """
    return tuning.profile_candidate_keys(
        *read_tables(spark, data_dir, "raw_lab_results", "demographics")
    )


def lab_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in seconds between collection and landing of lab results, per month.

    The median and 95th percentile are exact. Rows with a missing timestamp or negative lag are counted separately.
    """
    return statistics.compute_arrival_lag(
        read_table(spark, data_dir, "raw_lab_results")
    )


def approx_lab_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each test's distribution per quarter to detect analyzer drift or incorrect units.

    The 5th, 50th and 95th percentiles come from sketches, with a rank error of a small fraction of a percent.
    """
    return statistics.compute_quarterly_percentiles(
        read_table(spark, data_dir, "raw_lab_results")
    )


def derive_lab_normal_ranges(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Estimate each test's reference range by iteratively removing outliers until none remain (sigma clipping).

    The feed does not include reference ranges. A value is an outlier if it is more than ``deviations`` standard
    deviations from the mean of the remaining values.
    """
    return statistics.estimate_reference_ranges(
        read_table(spark, data_dir, "raw_lab_results"), deviations
    )


def lab_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual rate of change per patient and test, for example to detect a rising tumor marker.

    Returns one row per patient and test measured on at least three days. Duplicate deliveries are counted once.
    """
    return statistics.compute_trends(read_table(spark, data_dir, "raw_lab_results"))


def latest_lab_panel(
    spark: SparkSession, data_dir: str, tests: Sequence[str] = statistics.PANEL_TESTS
) -> DataFrame:
    """Return one wide row per patient with the latest numeric value of each test in ``tests``.

    A newer non-numeric result such as ``<0.05`` never replaces an older numeric one, and a correction supersedes
    the original value.
    """
    return statistics.get_latest_panel(
        read_table(spark, data_dir, "raw_lab_results"), tests
    )
