"""Helpers shared by the tests."""

from __future__ import annotations

import itertools
import math
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cohortforge.plain_sql import load_statement
from cohortforge.schemas import SOURCE_SCHEMAS
from cohortforge.sources import hadoop

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
)


def get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def read_table_rows(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def add_rows(
    data_dir: str | Path, name: str, rows: Iterable[Mapping | Sequence]
) -> None:
    """Append one Parquet file to a source table. Rows are tuples or dicts; missing dict keys become null."""
    columns = [column.split() for column in SOURCE_SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    temp_path = table_dir / "_draft"
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    temp_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def add_files(data_dir: str | Path, name: str, files: Iterable[Mapping]) -> None:
    """Write file archive rows to disk, setting each file's modification time to its arrival time."""
    for file in files:
        path = Path(data_dir, name, file["file_path"])
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_text"].encode())
        arrival_time = file["arrived_at"].replace(tzinfo=UTC).timestamp()
        os.utime(path, (arrival_time, arrival_time))


def number(text: str | None) -> float | None:
    """Parse a lab value as a float, or return None if it is not a finite number in decimal or scientific notation."""
    if text is None or not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def run_with_crashes(
    job: Callable[[], DataFrame], restarts: int | None = None
) -> DataFrame | None:
    """Crash ``job`` right after its first write to each table, and restart it until it succeeds.

    If ``restarts`` is given, give up after that many restarts and return None, leaving the job in its crashed state.
    """
    original_publish, written_tables, crashed = hadoop.publish, set(), False

    def publish_and_crash(
        spark: SparkSession, temp_path: str, destination: str
    ) -> None:
        nonlocal crashed
        if crashed:
            raise InterruptedError("stopped by the test")
        table_dir = Path(destination).parent
        crashed = table_dir not in written_tables
        written_tables.add(table_dir)
        original_publish(spark, temp_path, destination)
        if crashed:
            raise InterruptedError("stopped by the test")

    with patch.object(hadoop, "publish", publish_and_crash):
        for attempt in itertools.count() if restarts is None else range(restarts + 1):
            crashed = False
            try:
                result_df = job()
            except Exception:
                if not crashed:
                    raise
            else:
                assert attempt, "The job wrote nothing."
                return result_df
    return None


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle, last shuffle first."""

    def iter_row_counts(node) -> Iterator[int]:
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for index in range(node.children().size()):
            yield from iter_row_counts(node.children().apply(index))

    df.collect()
    return list(iter_row_counts(df._jdf.queryExecution().executedPlan().executedPlan()))


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Record the physical plan of every Parquet write, checkpoint and collect within the context, in any thread."""
    plans: list[str] = []

    def patch_action(
        target_class: type, name: str, get_df: Callable
    ) -> AbstractContextManager:
        action = getattr(target_class, name)

        def record_and_call(target, *args, **kwargs):
            plans.append(get_df(target)._jdf.queryExecution().executedPlan().toString())
            return action(target, *args, **kwargs)

        return patch.object(target_class, name, record_and_call)

    dataframe_class = type(spark.range(0))
    with (
        patch_action(DataFrameWriter, "parquet", lambda writer: writer._df),
        patch_action(dataframe_class, "checkpoint", lambda rows: rows),
        patch_action(dataframe_class, "collect", lambda rows: rows),
    ):
        yield plans


@contextmanager
def recorded_stage_memory(spark: SparkSession) -> Iterator[list[int]]:
    """Record the peak execution memory (sorts, joins, aggregations), in bytes, of each stage run within the context."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    peak_bytes = []
    sc.addJobTag(tag)
    try:
        yield peak_bytes
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag):
        stage_ids = sc.statusTracker().getJobInfo(job_id).stageIds
        peak_bytes += [
            jvm_sc.statusStore().lastStageAttempt(stage_id).peakExecutionMemory()
            for stage_id in stage_ids
        ]


def assert_scalable(plans: Sequence[str]) -> None:
    """Assert that no plan has a Cartesian or nested loop join, a single-partition window or a row-wise Python UDF."""
    assert plans
    for plan in plans:
        assert not UNSCALABLE_PLAN_PATTERN.search(plan), plan


def run_sql(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run DuckDB SQL against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.sql(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates and ignoring order. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (_sorted_rows(rows) for rows in (actual, expected))
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, name: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the reference SQL statement ``name``."""
    sql = load_statement(name)
    expected_schema = run_sql(data_dir, f"DESCRIBE FROM (\n{sql})")
    assert df.dtypes == [
        (column, SPARK_TYPES[data_type]) for column, data_type, *_ in expected_schema
    ]
    assert_same_rows(df, run_sql(data_dir, sql))


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
