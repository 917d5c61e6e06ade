"""Merge landed lab rows into staging. The feed contains duplicates, which each merge strategy handles differently."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, struct

from cohortforge.functions.casts import strict_number
from cohortforge.functions.times import clock_interval_end, wall_clock
from cohortforge.operators.joins import (
    broadcast_if_small,
    join_lookup,
    filter_by_batch_keys,
)
from cohortforge.operators.latest import min_row_per_key
from cohortforge.operators.layout import cluster_by
from cohortforge.operators.rows import filter_not_null
from cohortforge.operators.upsert import KeyedTable
from cohortforge.session import cached, run_concurrently
from cohortforge.sources import hadoop
from cohortforge.sources.warehouse import HISTORY_FOLDER, Table, Warehouse

STAGING_TABLE = "staging.lab_results"
UNIQUE_TABLE_NAME = "lab_results_unique"
CORRECTED_TABLE_NAME = "lab_results_corrected"

MERGE_INTERVAL_MINUTES = 5

# Sort order for deliveries with the same result id.
_DELIVERY_ORDER = (
    "_loaded_at",
    "collected_at",
    "patient_id",
    "test_name",
    "test_value",
)


def compute_staged_labs(
    landed: DataFrame, *extra_columns: str, only: Column | None = None
) -> DataFrame:
    """Compute the result of insert-only merges of ``landed``, one per five-minute interval of ``_loaded_at``.

    Each merge skips result ids inserted by an earlier one, so all rows from an id's first interval are kept,
    including duplicates, as are all rows with a null id. Any number of intervals can be processed at once.
    ``extra_columns`` are passed through from ``landed`` after the staging columns. ``only`` filters the result
    by a predicate on the landed columns; ids with no matching row are excluded from the aggregation.
    """
    rows = landed.withColumn(
        "merged_at", clock_interval_end(col("_loaded_at"), MERGE_INTERVAL_MINUTES)
    )
    deliveries = rows.select("result_id", "merged_at")
    if only is not None:
        rows = rows.filter(only)
        matching_ids = broadcast_if_small(rows.select("result_id").distinct())
        deliveries = join_lookup(deliveries, matching_ids, ["result_id"], "left_semi")
    # Few ids are redelivered in a later interval, so the lookup is much smaller than the table.
    redelivered = (
        deliveries.groupBy("result_id")
        .agg(
            F.min("merged_at").alias("first_merge"),
            F.max("merged_at").alias("last_merge"),
        )
        .filter("first_merge < last_merge")
        .drop("last_merge")
    )
    return _filter_to_first_merge(rows, broadcast_if_small(redelivered)).select(
        "result_id",
        "patient_id",
        "test_name",
        strict_number(col("test_value")).alias("test_value_num"),
        "collected_at",
        "merged_at",
        *extra_columns,
    )


def merge_intervals(landed: DataFrame, warehouse: Warehouse, label: str) -> None:
    """Insert the rows from :func:`get_unstaged_rows` into the staging table. Idempotent per ``label``."""
    if not warehouse.table(STAGING_TABLE).has(label):
        insert_results(
            get_unstaged_rows(landed, warehouse), warehouse.table(STAGING_TABLE), label
        )


def get_unstaged_rows(
    landed: DataFrame, warehouse: Warehouse, *extra_columns: str
) -> DataFrame:
    """Return the newly ``landed`` rows to insert into staging, following :func:`compute_staged_labs`.

    An interval may span two merges, in which case its later rows are still added to those already staged.
    Intervals in ``HISTORY_FOLDER`` are closed.
    """
    staging = warehouse.table(STAGING_TABLE)
    rows = compute_staged_labs(landed, *extra_columns)
    parts = staging.parts()
    if history_parts := [part for part in parts if part.label == HISTORY_FOLDER]:
        existing = filter_by_batch_keys(
            staging.read(history_parts), landed, ["result_id"]
        )
        rows = join_lookup(
            rows, existing.select("result_id").distinct(), ["result_id"], "left_anti"
        )
    if incremental_parts := [part for part in parts if part.label != HISTORY_FOLDER]:
        existing = filter_by_batch_keys(
            staging.read(incremental_parts), landed, ["result_id"]
        )
        rows = _filter_to_first_merge(
            rows,
            existing.groupBy("result_id").agg(F.min("merged_at").alias("first_merge")),
        )
    return rows


def insert_results(rows: DataFrame, table: Table, label: str) -> None:
    """Append ``rows`` and compact older data into a few parts clustered by id, so lookups scan less data."""
    table.append(rows, label)
    table.compact(lambda df: cluster_by(df, ["result_id"]))


def _filter_to_first_merge(rows: DataFrame, first_merges: DataFrame) -> DataFrame:
    joined = join_lookup(rows, first_merges, ["result_id"])
    return joined.filter("first_merge IS NULL OR first_merge = merged_at").drop(
        "first_merge"
    )


def merge_new_rows(
    landed: DataFrame,
    cutover: datetime,
    merge_fn: Callable[[DataFrame, Table, str], None],
    warehouse: Warehouse,
    name: str,
) -> Table:
    """Incrementally merge the unprocessed Parquet files of ``landed`` into ``staging.<name>``.

    No other files are read. Rows are merged in two batches: those loaded before ``cutover``, then the
    rest. Rows with a null result id are written to ``quarantine.<name>``.
    """
    spark = warehouse.spark
    table = warehouse.table(f"staging.{name}")
    file_log = warehouse.table(f"audit.{name}_files")
    is_before_cutover = col("_loaded_at") < wall_clock(cutover)

    def merge_batches(rows: DataFrame, label: str) -> None:
        merge_fn(rows.filter(is_before_cutover), table, f"{label}-early")
        merge_fn(rows.filter(~is_before_cutover), table, f"{label}-late")

    def merge_last_load() -> None:
        label = file_log.parts()[-1].label
        paths = [
            hadoop.to_glob_escaped_path(file.file_path)
            for file in file_log.read_last_write().collect()
        ]
        rows = spark.read.schema(landed.schema).parquet(*paths)
        run_concurrently(
            spark,
            lambda: merge_batches(filter_not_null(rows, "result_id"), label),
            lambda: warehouse.table(f"quarantine.{name}").append(
                rows.filter(isnull("result_id")), label
            ),
        )

    # Log files before merging them, so an interrupted load resumes with exactly the same files.
    files = spark.createDataFrame(
        pa.table({"file_path": pa.array(landed.inputFiles(), pa.string())})
    )
    if file_log.exists():
        merge_last_load()
        files = files.join(file_log.read(), "file_path", "left_anti")
        if files.isEmpty():
            return table
    file_log.append(files, f"load-{len(file_log.parts()) + 1}")
    merge_last_load()
    return table


def merge_unique(batch: DataFrame, table: Table, label: str) -> None:
    """Insert the first delivery of each result id not already in the table, keeping ids unique."""
    if table.has(label):
        return
    deduplicated = min_row_per_key(
        batch.select("result_id", *_DELIVERY_ORDER), ["result_id"], _DELIVERY_ORDER
    ).select(
        "result_id",
        "patient_id",
        "test_name",
        strict_number(col("test_value")).alias("test_value_num"),
        "collected_at",
        "_loaded_at",
    )
    if not table.exists():
        table.append(deduplicated, label)
        return
    with cached(deduplicated):
        existing = filter_by_batch_keys(table.read(), deduplicated, ["result_id"])
        insert_results(
            deduplicated.join(existing, "result_id", "left_anti"), table, label
        )


def key_by_result_id(table: Table) -> KeyedTable:
    """Wrap ``table`` as a keyed table with one row per result id."""
    return KeyedTable(table, ["result_id"])


def merge_corrections(batch: DataFrame, table: Table, label: str) -> None:
    """Upsert each result's latest delivery, tracking its delivery count and whether its value ever changed."""
    deliveries = batch.select(
        "result_id",
        "patient_id",
        "test_name",
        "test_value",
        "collected_at",
        lit(1).cast("bigint").alias("deliveries"),
        lit(False).alias("corrected"),
        col("_loaded_at").alias("first_loaded_at"),
        col("_loaded_at").alias("last_loaded_at"),
    )
    key_by_result_id(table).merge(deliveries, _aggregate_deliveries, label)


def _aggregate_deliveries(rows: DataFrame) -> DataFrame:
    """Aggregate deliveries and earlier summaries into one row per result, independent of batch boundaries."""
    value = struct("test_value")
    summaries = rows.groupBy("result_id").agg(
        F.max(struct("last_loaded_at", *_DELIVERY_ORDER[1:])).alias("latest"),
        F.sum("deliveries").alias("deliveries"),
        (bool_or("corrected") | (F.min(value) != F.max(value))).alias("corrected"),
        F.min("first_loaded_at").alias("first_loaded_at"),
    )
    return summaries.select("*", "latest.*").select(*rows.columns)
