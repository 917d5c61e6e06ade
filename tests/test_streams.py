"""Tests for long-running streams and their handling of late and duplicate rows."""

import json
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from cohortforge.plans.labs import staging
from cohortforge.session import changed_settings
from cohortforge.sources.files import BATCH_BYTES_SETTING
from cohortforge.sources.inputs import read_table
from cohortforge.sources.warehouse import COMPACTION_FAN_IN
from cohortforge.streaming import lab_feed, lab_monitors, queries
from cohortforge.streaming.feeds import FileFeed
from cohortforge.streaming.runner import Stream, run_streams_concurrently
from tests.support import add_files, add_rows, assert_same_rows

NOON = datetime(2026, 1, 5, 12)
EVENING = datetime(2026, 1, 5, 18)


def make_lab_file_record(name, arrived_at, *result_ids):
    lines = ["header", *(f"{result_id},K1,PSA,1," for result_id in result_ids)]
    return {
        "file_path": f"lab_results/{name}",
        "arrived_at": arrived_at,
        "file_text": "\n".join(lines),
    }


def test_running_feed_ingests_files_as_they_arrive(spark, data_dir, warehouse):
    add_rows(data_dir, "lab_files", [])
    feed = FileFeed(data_dir, "lab_files", warehouse)
    streams = [
        lab_feed.build_landing_stream(feed, warehouse),
        lab_feed.merging(lab_feed.read_landing_stream(warehouse), warehouse),
    ]
    active_queries = [stream.start(every="200 milliseconds") for stream in streams]
    try:
        for file in (
            make_lab_file_record("a.csv", NOON, "L1"),
            make_lab_file_record("b.csv", EVENING, "L1", "L2"),
        ):
            add_rows(data_dir, "lab_files", [file])
            for query in active_queries:
                # Wait twice: an in-flight trigger may have listed the source before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()
    staged_df = warehouse.read(staging.STAGING_TABLE).select("result_id", "merged_at")
    assert_same_rows(
        staged_df, [("L1", NOON.replace(minute=5)), ("L2", EVENING.replace(minute=5))]
    )


@pytest.mark.parametrize(
    "stream", [lab_feed.merging, partial(lab_monitors.delta_alert_updates, factor=2)]
)
def test_each_batch_is_read_once(spark, data_dir, warehouse, stream):
    for loaded_at in (NOON, EVENING):
        rows = [
            (f"L{i}", "K1", "PSA", str(i), NOON, None, loaded_at) for i in range(100)
        ]
        add_rows(data_dir, "raw_lab_results", rows)
        query = stream(
            read_table(spark, data_dir, "raw_lab_results", stream=True), warehouse
        ).start()
        query.awaitTermination()
        assert query.lastProgress.numInputRows == len(rows)


def test_stream_failure_stops_other_streams(spark, odd_dir, warehouse):
    def fail_batch(batch_df, label):
        raise ValueError(label)

    df = read_table(spark, odd_dir, "arrival_events", stream=True)
    streams = [
        Stream("steady", df, warehouse.table("raw.t").append, warehouse),
        Stream("bad", df, fail_batch, warehouse),
    ]
    with pytest.raises(StreamingQueryException, match="bad-0"):
        run_streams_concurrently(*streams, every="1 second")
    assert not spark.streams.active


def test_feed_does_not_reinsert_previously_staged_results(spark, data_dir, warehouse):
    add_rows(data_dir, "raw_lab_results", [{"result_id": "L1", "_loaded_at": NOON}])
    add_files(
        data_dir,
        "lab_files",
        [
            make_lab_file_record("a.csv", NOON, "L1", "L2"),
            make_lab_file_record("no records.csv", NOON),
        ],
    )
    assert_same_rows(
        queries.stream_lab_files_to_staging(spark, data_dir, warehouse).select(
            "result_id"
        ),
        [("L2",)],
    )
    assert warehouse.read(lab_feed.FILE_ALERTS_TABLE).count() == 2


def test_stage_counts_update_on_restaging_and_ignore_late_older_notes(
    spark, data_dir, warehouse
):
    for note_id, stage, expected_stage in (
        ("N2", "II", "II"),
        ("N3", None, None),
        ("N1", "IV", None),
    ):
        row = {
            "note_id": note_id,
            "patient_id": "K1",
            "ajcc_stage": stage,
            "extracted_at": NOON,
        }
        add_rows(data_dir, "note_extractions", [row])
        assert_same_rows(
            queries.stream_current_stage_counts(spark, data_dir, warehouse),
            [(expected_stage, 1)],
        )


def test_followup_join_matches_regardless_of_arrival_order(spark, data_dir, warehouse):
    def run_batch(reports=(), notes=()):
        add_rows(data_dir, "raw_pathology_json", reports)
        add_rows(data_dir, "raw_clinical_notes", notes)
        return queries.stream_pathology_followup(spark, data_dir, warehouse).drop(
            "patient_id", "collected_at"
        )

    assert_same_rows(
        run_batch(
            notes=[("N2", "K1", date(2025, 1, 31)), ("N3", "K1", date(2025, 2, 1))]
        ),
        [],
    )
    assert_same_rows(
        run_batch(reports=[('{"patient_id": "K1", "collected_at": "2025-01-01"}',)]),
        [(1, "N2", 30)],
    )
    assert_same_rows(
        run_batch(
            notes=[("N9", "K1", date(2025, 1, 1)), ("N2", "K1", date(2025, 1, 9))]
        ),
        [(2, "N9", 0)],
    )


def test_alert_tables_are_compacted_after_many_batches(spark, data_dir, warehouse):
    object_keys = [
        f"lab_results/misnamed-{i}.csv" for i in range(COMPACTION_FAN_IN + 1)
    ]
    for key in object_keys:
        payload = json.dumps({"Records": [{"s3": {"object": {"key": key}}}]})
        add_rows(data_dir, "arrival_events", [(key, NOON, payload)])
    with changed_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        queries.stream_file_name_alerts(spark, data_dir, warehouse)
    for table in map(
        warehouse.table,
        (lab_feed.NOTIFICATION_CHECKS_TABLE, lab_feed.NOTIFICATION_ALERTS_TABLE),
    ):
        assert len(table.parts()) == 2
        assert_same_rows(table.read().select("object_key"), zip(object_keys))
