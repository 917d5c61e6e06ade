"""Tests for warehouse tables: idempotent labelled writes, replacements, splits and upserts."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, format_string

from cohortforge import Warehouse
from cohortforge.operators.joins import filter_by_batch_keys
from cohortforge.operators.upsert import KeyedTable
from cohortforge.plans.labs.staging import insert_results
from cohortforge.session import changed_settings, checkpoint
from cohortforge.sources.warehouse import HISTORY_FOLDER
from tests.support import assert_same_rows


def ids(df):
    return sorted(row.id for row in df.collect())


def count_scanned_rows(df):
    """Return the number of rows scanned from Parquet files to compute ``df``."""
    with changed_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_append_is_idempotent_per_label_even_after_replace(spark, warehouse):
    table = warehouse.table("raw.t")
    table.append(spark.range(2), "load-1")
    table.append(spark.range(5), "load-1")
    table.append(spark.range(1), "1")
    assert ids(table.read()) == [0, 0, 1]
    table.replace(spark.range(7, 8))
    table.append(spark.range(5), "load-1")
    assert ids(Warehouse(spark, warehouse.root).read("raw.t")) == [7]
    assert [part.label for part in table.superseded()] == ["load-1", "1"]


def test_replacing_table_from_itself_keeps_earlier_reads_valid(spark, warehouse):
    before_df = warehouse.replace("raw.t", spark.range(3))
    after_df = warehouse.replace("raw.t", before_df.filter("id > 0"))
    assert (ids(before_df), ids(after_df)) == ([0, 1, 2], [1, 2])


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("raw.t")
    table.append(spark.range(1), "first")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append(spark.range(8).selectExpr("8 div (7 - id) AS id"), "second")
    assert ids(table.read()) == [0]
    assert not table.has("second")


def test_append_rejects_path_traversal_in_label(spark, warehouse):
    with pytest.raises(ValueError, match="label"):
        warehouse.table("raw.t").append(spark.range(1), "../other")


@pytest.mark.parametrize(
    ("condition", "chosen"),
    [("nullif(id, 0) < 3", [1, 2]), ("id < 9", [0, 1, 2, 3]), ("id < 0", [])],
)
def test_replace_split_writes_each_row_to_exactly_one_table(
    spark, warehouse, condition, chosen
):
    staged_df, quarantined_df = warehouse.replace_split(
        spark.range(4), expr(condition), "staging.t", "quarantine.t"
    )
    assert ids(staged_df) == chosen
    assert ids(staged_df.union(quarantined_df)) == [0, 1, 2, 3]


def test_upserts_keep_latest_value_per_key_across_compactions(spark, warehouse):
    rng, expected = random.Random(1), {}
    keyed_table = KeyedTable(warehouse.table("staging.t"), ["key"], fan_in=3)
    for step in range(7):
        updates = {
            key: rng.choice([None, 9 - step])
            for key in rng.sample(["a", "b", "c", "d", "", None], 3)
        }
        keyed_table.upsert(
            spark.createDataFrame(updates.items(), "key string, value int"),
            f"step-{step}",
        )
        expected |= updates
        assert_same_rows(keyed_table.read(), expected.items())
        assert len(keyed_table.table.parts()) <= 3
    lookup_keys_df = spark.createDataFrame(
        [("a",), ("a",), ("",), ("x",)], "key string"
    )
    assert_same_rows(
        keyed_table.rows_for(lookup_keys_df),
        [(key, expected[key]) for key in ("a", "")],
    )


def test_compaction_catches_up_after_interrupted_run(spark, warehouse):
    table = warehouse.table("staging.t")
    for i, label in enumerate([HISTORY_FOLDER, "a", "b", "c"]):
        table.append(spark.range(i, i + 1), label)
    table.compact(lambda df: df, fan_in=2)
    assert [ids(table.read([part])) for part in table.parts()] == [[0], [1, 2, 3]]


def test_lookup_scan_stays_bounded_after_many_batches_even_with_old_id(
    spark, warehouse
):
    def make_results(*range_args):
        return spark.range(*range_args, numPartitions=1).select(
            format_string("R%07d", "id").alias("result_id")
        )

    table = warehouse.table("staging.t")
    batch_size = 1000
    n_batches = 66
    with changed_settings(spark, {"parquet.block.size": "4096"}):
        for batch_id in range(n_batches):
            insert_results(
                make_results(batch_id * batch_size, (batch_id + 1) * batch_size),
                table,
                f"batch-{batch_id}",
            )
            assert len(list(Path(table.path).iterdir())) <= 32
    insert_results(make_results(5), table, "batch-0")
    assert len(table.parts()) == 3
    assert (
        table.read().count()
        == table.read().distinct().count()
        == n_batches * batch_size
    )

    max_id = n_batches * batch_size - 1
    matched_df = filter_by_batch_keys(
        table.read(),
        make_results(max_id, max_id + 100).union(make_results(7, 8)),
        ["result_id"],
    )
    assert_same_rows(matched_df, [("R0000007",), (f"R{max_id:07}",)])
    assert count_scanned_rows(matched_df) <= 2 * batch_size


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(Warehouse.scratch(spark).root).is_relative_to(checkpoint_dir)
    assert ids(checkpoint(spark.range(2))) == [0, 1]
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
