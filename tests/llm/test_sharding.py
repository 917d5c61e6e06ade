"""Test that shards are balanced and complete, and that rebalancing limits data movement."""

import random
import zlib
from collections import Counter

from pyspark.sql.functions import spark_partition_id

from cohortforge.llm.queries import shard_documents
from cohortforge.llm.sharding import (
    SlotMap,
    assign_shards,
    read_slot_map,
    rebalance,
    write_shards,
)
from cohortforge.session import changed_settings
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_filtered_to,
    create_documents_df,
)
from tests.support import assert_same_rows, get_sample_dir, read_table_rows


def compute_shard_sizes(shards, sizes):
    totals = Counter()
    for shard, size in zip(shards, sizes):
        totals[shard] += size
    return totals


def assert_contiguous_positions(assignments):
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, position)
        for shard in sorted(counts)
        for position in range(counts[shard])
    ]


def test_each_document_is_assigned_once_and_shards_are_balanced(spark):
    assignments = shard_documents(spark, get_sample_dir("sf0.01")).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(get_sample_dir("sf0.01"), "documents")
    }
    assert_same_rows(
        [row[:3] for row in assignments],
        [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()],
    )
    assert_contiguous_positions([(row.shard, row.slot) for row in assignments])
    shard_sizes = compute_shard_sizes(
        *zip(*((row.shard, row.size) for row in assignments))
    )
    assert sorted(shard_sizes) == list(range(24))
    assert max(shard_sizes.values()) <= 1.01 * min(shard_sizes.values())


def test_changing_shard_count_limits_data_movement():
    rng = random.Random(1)
    slot_sizes = [int(rng.lognormvariate(8, 1)) for _ in range(4096)]
    initial_map = rebalance(
        SlotMap(0, 0, (-1,) * len(slot_sizes)), slot_sizes, 24, 0.01
    )
    assert rebalance(initial_map, slot_sizes, 24, 0.01) is initial_map
    for n_shards in (23, 25):
        resized_map = rebalance(initial_map, slot_sizes, n_shards, 0.01)
        shard_sizes = compute_shard_sizes(resized_map.shards, slot_sizes)
        moved_bytes = sum(
            size
            for size, old, new in zip(
                slot_sizes, initial_map.shards, resized_map.shards
            )
            if old != new
        )
        assert (resized_map.version, sorted(shard_sizes)) == (2, list(range(n_shards)))
        assert (
            max(shard_sizes.values()) - min(shard_sizes.values())
            <= 0.01 * sum(slot_sizes) / n_shards
        )
        assert moved_bytes <= 1.2 * sum(slot_sizes) / 24


def test_slot_maps_are_versioned_and_duplicate_texts_are_evenly_distributed(
    spark, warehouse
):
    maps_table = warehouse.table("corpus.maps")
    docs_df = create_documents_df(
        spark, [(doc_id, "the same") for doc_id in range(900)]
    )
    results = [
        assign_shards(docs_df, maps_table, n_shards, n_slots=512).collect()
        for n_shards in (3, 3, 4)
    ]
    assert [rows[0].map_version for rows in results] == [1, 1, 2]
    assert Counter(row.shard for row in results[0]) == {0: 300, 1: 300, 2: 300}
    for version, rows in ((1, results[1]), (None, results[2])):
        shards = read_slot_map(maps_table, version).shards
        assert all(shards[row.virtual_slot] == row.shard for row in rows)


def test_edge_case_rows_are_assigned_and_written_unchanged(spark, warehouse, tmp_path):
    maps_table = warehouse.table("corpus.maps")
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    assignments_df = assign_shards(docs_df, maps_table, 3)
    assert_contiguous_positions(
        [(row.shard, row.position) for row in assignments_df.collect()]
    )
    assert_same_rows(
        assignments_df.filter("doc_id IN (9001, 9002)").select("size", "text_crc32"),
        [(8, 0), (8, 0)],
    )
    write_shards(docs_df, read_slot_map(maps_table), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_filtered_to(written_df.select("record.*"), EDGE_CASE_DOCUMENTS)
    assert_same_rows(
        written_df.select("record.doc_id", "shard"),
        assignments_df.select("doc_id", "shard"),
    )


def test_row_numbering_distributes_skewed_rows_across_tasks(spark, warehouse):
    docs_df = create_documents_df(
        spark,
        [(doc_id, "a text") if doc_id % 3 else (None, None) for doc_id in range(6000)],
    )
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with changed_settings(spark, no_coalesce_conf):
        assignments_df = assign_shards(
            docs_df, warehouse.table("corpus.maps"), 2, n_slots=512
        )
        rows = assignments_df.withColumn("task", spark_partition_id()).collect()
    assert_contiguous_positions([(row.shard, row.position) for row in rows])
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 5
