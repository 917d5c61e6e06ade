"""Tests for physical plan properties that affect performance on a large cluster."""

import re
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortforge.jobs import JOBS
from cohortforge.operators.joins import (
    broadcast_if_small,
    join_lookup,
    filter_by_batch_keys,
)
from cohortforge.operators.layout import cluster_by, get_file_stats
from cohortforge.plans.governance import gates
from cohortforge.session import changed_settings, get_shuffle_partitions
from cohortforge.sources.inputs import read_table
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    recorded_plans,
    recorded_stage_memory,
    get_sample_dir,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Lower the AQE size thresholds so a few thousand rows count as a skewed partition.
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_skew_join_optimization_applies_between_aggregations(spark, skewed, how):
    no_forced_skew_conf = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    with changed_settings(
        spark, NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF | no_forced_skew_conf
    ):
        joined_df = join_lookup(skewed, skewed.groupBy("key").count(), ["key"], how)
        assert "skew=true" in get_executed_plan(joined_df.groupBy("key").max())


@pytest.mark.parametrize(("limit", "broadcast"), [(10_000, True), (10, False)])
def test_lookups_are_broadcast_only_below_threshold(spark, limit, broadcast):
    with changed_settings(spark, NO_BROADCAST_CONF):
        large_df = spark.range(100)
        small_df = spark.range(90, 120, 5)
        for result in (
            filter_by_batch_keys(large_df, small_df, ["id"], limit),
            large_df.join(broadcast_if_small(small_df, limit), "id"),
        ):
            assert ("BroadcastExchange" in get_executed_plan(result)) == broadcast
            assert_same_rows(result, [(90,), (95,)])


@pytest.mark.parametrize(
    "name",
    ["build_cohort_mart", "labs_with_stage_at_collection", "link_duplicate_patients"],
)
def test_results_are_unchanged_with_auto_broadcast_disabled(spark, odd_dir, name):
    with changed_settings(spark, NO_BROADCAST_CONF):
        assert_matches_sql(JOBS[name](spark, odd_dir), odd_dir, name)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("lab_counts_on_clustered_table", "EqualTo(test_name,PSA)"),
        ("study_attrition", "EqualTo(test_name,Creatinine)"),
        ("latest_lab_panel", "In(test_name"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, odd_dir, name, pushed):
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert pushed in get_executed_plan(JOBS[name](spark, odd_dir))


@pytest.mark.parametrize(
    "name", ["patient_stage_history", "patient_timeline", "reconcile_file_arrivals"]
)
def test_unused_text_columns_are_pruned(spark, odd_dir, name):
    assert not re.search(
        "note_text|file_text", get_executed_plan(JOBS[name](spark, odd_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_daily_lab_stats",
        "stream_lab_delta_alerts",
        "stream_current_stage_counts",
    ],
)
def test_small_batch_writes_few_files_despite_many_shuffle_partitions(
    spark, odd_dir, warehouse, name
):
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        JOBS[name](spark, odd_dir, warehouse)
        assert get_shuffle_partitions(spark) == 1000
    assert len(list(Path(warehouse.root).rglob("*.parquet"))) <= 16


def test_split_write_does_not_buffer_rows_with_default_writer_conf(spark, warehouse):
    df = spark.range(200_000, numPartitions=1)
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    with changed_settings(spark, {max_writers_key: "0"}), recorded_stage_memory(
        spark
    ) as memory_peaks:
        tables = warehouse.replace_split(
            df, col("id") % 4 > 0, "staging.t", "quarantine.t"
        )
        assert spark.conf.get(max_writers_key) == "0"
    assert [table.count() for table in tables] == [150_000, 50_000]
    assert max(memory_peaks) == 0


def test_lab_quality_gate_shuffles_only_patient_ids_with_auto_broadcast_disabled(
    spark, odd_dir
):
    with changed_settings(spark, NO_BROADCAST_CONF), recorded_plans(spark) as plans:
        quarantined_df = JOBS["gate_lab_quality"](spark, odd_dir)
    (gate_plan,) = [plan for plan in plans if "test_value" in plan]
    assert "Exchange hashpartitioning" not in gate_plan
    assert_matches_sql(quarantined_df, odd_dir, "gate_lab_quality")


def test_lab_quality_gate_handles_unknown_patients_above_broadcast_threshold(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(
        gates, "broadcast_if_small", partial(broadcast_if_small, max_bytes=0)
    )
    with changed_settings(spark, NO_BROADCAST_CONF), recorded_plans(spark) as plans:
        assert_matches_sql(
            JOBS["gate_lab_quality"](spark, odd_dir), odd_dir, "gate_lab_quality"
        )
    assert not any("BroadcastExchange" in plan for plan in plans)


def test_clustering_distributes_hot_key_across_files(skewed, warehouse):
    file_stats_df = get_file_stats(
        warehouse.replace("staging.t", cluster_by(skewed, ["key"], files=12)), "key"
    )
    max_file_rows, total_rows = file_stats_df.agg(F.max("rows"), F.sum("rows")).first()
    assert total_rows == skewed.count()
    assert max_file_rows < total_rows / 6


def test_clustering_enables_data_skipping_for_point_lookups(spark, warehouse):
    sample_dir = get_sample_dir("sf0.01")
    clustered_df = warehouse.replace(
        "staging.t",
        cluster_by(read_table(spark, sample_dir, "raw_lab_results"), ["test_name"], 16),
    )
    files_read = (
        get_file_stats(clustered_df, "test_name")
        .filter("'PSA' BETWEEN low AND high")
        .count()
    )
    assert 1 <= files_read <= 3


def test_lab_counts_are_sorted_descending(spark, odd_dir):
    counts = [
        row.lab_count
        for row in JOBS["lab_counts_by_substring"](spark, odd_dir).collect()
    ]
    assert counts == sorted(counts, reverse=True)


def test_lab_counts_semi_join_matching_ids_and_consider_all_their_versions(
    spark, data_dir
):
    versions = [
        ("L1", "CEA", 1),
        ("L1", "PSA", 2),
        ("L2", "psa", 1),
        ("L2", "PSA", 2),
        (None, "Free PSA", 2),
    ]
    raw_rows = [
        (result_id, "K1", test, "1", None, None, datetime(2026, 1, day))
        for result_id, test, day in versions
    ]
    add_rows(data_dir, "raw_lab_results", raw_rows)
    add_rows(data_dir, "note_extractions", [{"patient_id": "K1"}])
    with recorded_plans(spark) as plans:
        assert_same_rows(JOBS["lab_counts_by_substring"](spark, data_dir), [("K1", 2)])
    (first_merge_plan,) = [plan for plan in plans if "partial_min(merged_at" in plan]
    assert "LeftSemi" in first_merge_plan
