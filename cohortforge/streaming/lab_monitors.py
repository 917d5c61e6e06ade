"""Streaming monitors for lab results: daily statistics and delta checks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, to_date

from cohortforge.functions.casts import strict_number
from cohortforge.functions.times import EPOCH, wall_clock
from cohortforge.operators.latest import max_row_per_key
from cohortforge.operators.layout import cluster_by
from cohortforge.operators.rows import filter_not_null
from cohortforge.operators.sequences import with_previous
from cohortforge.operators.upsert import KeyedTable
from cohortforge.plans.labs.statistics import filter_numeric_labs
from cohortforge.session import cached, get_shuffle_partitions
from cohortforge.sources.warehouse import Warehouse
from cohortforge.streaming.runner import Stream

DAILY_STATS_TABLE = "marts.daily_lab_stats"
DELTA_ALERTS_TABLE = "audit.lab_delta_alerts"
LAST_VALUES_TABLE = "staging.lab_last_values"
OPEN_RESULTS_TABLE = "staging.lab_open_results"

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)

_SERIES_KEYS = ("patient_id", "test_name")
_RECEIPT_ORDER = ("_loaded_at", "collected_at", "value")


def get_daily_stats_table(warehouse: Warehouse) -> KeyedTable:
    """Return the daily statistics table, which has one row per collection date and test."""
    return KeyedTable(
        warehouse.table(DAILY_STATS_TABLE), ["collection_date", "test_name"]
    )


def build_daily_stats_stream(
    landed: DataFrame, warehouse: Warehouse, state_partitions: int
) -> Stream:
    """Build a stream that maintains counts and value ranges per collection date and test.

    There is no watermark because results that arrive weeks late must still be counted. State stays small, at
    one row per date and test. Keep the ``state_partitions`` cap low, since each partition writes files every batch.
    """
    daily_stats = (
        filter_not_null(landed, "collected_at")
        .withColumn("value", strict_number(col("test_value")))
        .groupBy(to_date("collected_at").alias("collection_date"), "test_name")
        .agg(
            count("*").alias("landed_rows"),
            count_if(
                col("_loaded_at") - col("collected_at") > lit(LATE_ARRIVAL_THRESHOLD)
            ).alias("late_rows"),
            count("value").alias("numeric_rows"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
        )
    )

    def upsert_batch(updates: DataFrame, label: str) -> None:
        stats_table = get_daily_stats_table(warehouse)
        if stats_table.table.has(label):
            # Spark only commits state when a batch is evaluated, so replayed batches must still run.
            updates.write.format("noop").mode("append").save()
        else:
            stats_table.upsert(updates, label)

    settings = {
        "spark.sql.shuffle.partitions": str(
            min(get_shuffle_partitions(warehouse.spark), state_partitions)
        )
    }
    return Stream(
        "daily_lab_stats",
        daily_stats,
        upsert_batch,
        warehouse,
        output_mode="update",
        settings=settings,
    )


def read_delta_alerts(warehouse: Warehouse) -> DataFrame:
    """Return finalized alerts plus provisional ones for the latest load time, which may change as more rows arrive."""
    return warehouse.read(DELTA_ALERTS_TABLE).union(
        _select_alerts(warehouse.read(OPEN_RESULTS_TABLE))
    )


def delta_alert_updates(
    landed: DataFrame, warehouse: Warehouse, factor: float
) -> Stream:
    """Build a stream that alerts when a patient's positive value differs from the last received by ``factor`` or more.

    The last value per patient and test is stored in a table because per-key streaming state would send all
    rows of a hot key, such as that of the control specimens, through one task. More rows with the latest load
    time may still arrive and sort between existing ones, so rows with that load time remain open (provisional)
    and are re-evaluated in every batch until a later load time appears.
    """
    last_values = KeyedTable(warehouse.table(LAST_VALUES_TABLE), _SERIES_KEYS)
    open_results = warehouse.table(OPEN_RESULTS_TABLE)
    alerts = warehouse.table(DELTA_ALERTS_TABLE)
    value = col("value")
    previous = col("previous")

    def run_delta_checks(df: DataFrame, label: str) -> None:
        is_open = col("_loaded_at") == wall_clock(
            df.agg(F.max("_loaded_at")).first()[0] or EPOCH
        )
        series = df.withColumn("is_new", lit(True))
        if last_values.table.exists():
            series = series.unionByName(
                last_values.rows_for(df).withColumn("is_new", lit(False))
            )
        comparisons = with_previous(
            series, _SERIES_KEYS, ["is_new", *_RECEIPT_ORDER], "value"
        ).filter("is_new")
        comparisons = comparisons.withColumn(
            "is_alert", (value >= previous * factor) | (value * factor <= previous)
        )
        with cached(
            comparisons.filter(col("is_alert") | is_open).drop("is_new", "is_last")
        ) as alert_or_open_rows:
            # Write the alerts before updating the last values, because the alerts depend on the old values.
            alerts.append(_select_alerts(alert_or_open_rows.filter(~is_open)), label)
            last_values.upsert(
                max_row_per_key(df.filter(~is_open), _SERIES_KEYS, _RECEIPT_ORDER),
                label,
            )
            open_results.replace(alert_or_open_rows.filter(is_open), label)
        alerts.compact(lambda alerts_df: cluster_by(alerts_df, ["_loaded_at"]))

    def process_batch(batch: DataFrame, label: str) -> None:
        if not open_results.has(label):
            pending = (
                batch.union(open_results.read().select(*batch.columns))
                if open_results.exists()
                else batch
            )
            with cached(pending):
                run_delta_checks(pending, label)

    results = (
        filter_numeric_labs(landed, *_SERIES_KEYS, "collected_at")
        .filter(value > 0)
        .select(*_SERIES_KEYS, *_RECEIPT_ORDER)
    )
    return Stream(
        "lab_delta_alerts", results, process_batch, warehouse, ordered_by="_loaded_at"
    )


def _select_alerts(comparisons: DataFrame) -> DataFrame:
    value_columns = [
        col("value").alias("current_value"),
        col("previous").alias("previous_value"),
    ]
    return comparisons.filter("is_alert").select(
        *_SERIES_KEYS, "collected_at", "_loaded_at", *value_columns
    )
