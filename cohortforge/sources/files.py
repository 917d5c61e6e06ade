"""Source file scanning and incremental, exactly-once file ingestion."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    regexp_replace,
    replace,
    substr,
    timestamp_add,
    unix_micros,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from cohortforge.functions.times import EPOCH, wall_clock
from cohortforge.session import REQUIRED_SETTINGS, cached
from cohortforge.sources import hadoop
from cohortforge.sources.warehouse import Table, Warehouse

BATCH_BYTES_SETTING = "spark.cohortforge.stream.maxBytesPerTrigger"
LISTING_SCHEMA = "file_path string, arrived_at timestamp_ntz, size_bytes bigint"

# Maps each output table name to the transform that derives its rows from a load.
Outputs = Mapping[str, Callable[[DataFrame], DataFrame]]


def create_file_reader(
    spark: SparkSession, stream: bool, in_order: bool = False
) -> DataFrameReader | DataStreamReader:
    """Create a batch or stream reader. A stream reads its whole backlog at once unless the session sets a limit.

    Spark fills size-limited batches by file modification time, which is unrelated to event time. An ``in_order``
    stream therefore always reads the whole backlog, and its runner splits it by time.
    """
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    if not stream:
        return spark.read
    # By default, Spark silently skips files more than a week older than the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    max_bytes = spark.conf.get(BATCH_BYTES_SETTING, None)
    return (
        reader.option("maxBytesPerTrigger", max_bytes)
        if max_bytes and not in_order
        else reader
    )


def get_lineage_columns(spark: SparkSession, folder: str) -> list[Column]:
    """Return the ``file_path`` (relative to ``folder``) and ``arrived_at`` columns for each row's source file."""
    uri_path = regexp_replace("_metadata.file_path", r"\A[^/]*(?://[^/]*)?", "")
    path = url_decode(replace(uri_path, lit("+"), lit("%2B")))
    start = len(hadoop.get_absolute_path(spark, folder).rstrip("/")) + 2
    return [
        substr(path, lit(start)).alias("file_path"),
        get_file_modification_time().alias("arrived_at"),
    ]


def get_file_modification_time() -> Column:
    """Return the modification time of each row's source file, in UTC."""
    modified_micros = unix_micros("_metadata.file_modification_time")
    return timestamp_add("MICROSECOND", modified_micros, wall_clock(EPOCH))


def scan_files(spark: SparkSession, folder: str, *, stream: bool = False) -> DataFrame:
    """Scan ``folder`` recursively into one row per file: ``file_path``, ``arrived_at``, ``size_bytes``, ``file_text``.

    Files are opened only if ``file_text`` is used. Empty and hidden files are skipped; see
    :func:`list_empty_and_hidden_files`.
    """
    files_df = (
        create_file_reader(spark, stream)
        .format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .load(folder, recursiveFileLookup=True)
    )
    return files_df.select(
        *get_lineage_columns(spark, folder),
        col("length").alias("size_bytes"),
        col("content").cast("string").alias("file_text"),
    )


def list_empty_and_hidden_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_path``, ``arrived_at`` and ``size_bytes`` for empty and hidden files, which Spark readers skip."""
    paths_df = spark.createDataFrame(
        pa.table(
            {
                "file_path": pa.array(
                    hadoop.list_paths_recursively(spark, folder), pa.string()
                )
            }
        )
    )
    skipped_paths = paths_df.join(
        scan_files(spark, folder), "file_path", "left_anti"
    ).collect()
    file_statuses = [
        (path, *status)
        for (path,) in skipped_paths
        if (status := hadoop.get_file_status(spark, f"{folder}/{path}"))
    ]
    paths, mtimes, sizes = zip(*file_statuses) if file_statuses else ((), (), ())
    columns = [
        pa.array(paths, pa.string()),
        pa.array(mtimes, pa.timestamp("ms")),
        pa.array(sizes, pa.int64()),
    ]
    return spark.createDataFrame(
        pa.table(columns, ["file_path", "arrived_at", "size_bytes"]), LISTING_SCHEMA
    )


def with_file_text(files_df: DataFrame, folder: str) -> DataFrame:
    """Add ``file_text`` for files that Spark readers skip. Tasks read the files directly and fail if they cannot."""
    uri = hadoop.get_qualified_uri(files_df.sparkSession, folder)

    def read_file(path: str) -> bytes:
        fs, root = FileSystem.from_uri(uri)
        with fs.open_input_file(f"{root}/{path}") as file:
            return file.read()

    @arrow_udf("binary")
    def read_contents(paths: pa.Array) -> pa.Array:
        return pa.array(
            [read_file(path) if path else b"" for path in paths.to_pylist()],
            pa.binary(),
        )

    return files_df.withColumn(
        "file_text",
        read_contents(when(col("size_bytes") > 0, col("file_path"))).cast("string"),
    )


def load_new_files(
    files_df: DataFrame,
    rows: DataFrame,
    outputs: Outputs,
    warehouse: Warehouse,
    ledger_name: str,
) -> None:
    """Append the ``rows`` from files not yet recorded in the ledger to the ``outputs``."""
    process_new_files(
        files_df,
        rows,
        warehouse.table(ledger_name),
        partial(append_outputs, outputs, warehouse),
    )


def append_outputs(
    outputs: Outputs, warehouse: Warehouse, rows: DataFrame, label: str
) -> None:
    """Compute ``rows`` once and append to each of the ``outputs`` that has not yet committed ``label``."""
    with cached(rows):
        warehouse.append_all(
            {name: transform(rows) for name, transform in outputs.items()}, label
        )


def process_new_files(
    files_df: DataFrame,
    rows: DataFrame,
    ledger: Table,
    write: Callable[[DataFrame, str], None],
) -> None:
    """Call ``write(rows, label)`` for files not yet in ``ledger``. ``write`` must be idempotent per label.

    Both DataFrames have ``file_path`` and ``arrived_at``. A load's files are recorded in the ledger
    before anything else is written. A load interrupted after that point is first retried with exactly
    the same files, so files that have arrived since are neither lost nor loaded twice.
    """
    new_files_df = files_df.select("file_path", "arrived_at")
    if ledger.exists():
        write(*_get_last_load(rows, ledger))
        new_files_df = new_files_df.join(ledger.read(), "file_path", "left_anti")
        if new_files_df.isEmpty():
            return
    ledger.append(new_files_df, f"load-{len(ledger.parts()) + 1}")
    write(*_get_last_load(rows, ledger))


def _get_last_load(rows: DataFrame, ledger: Table) -> tuple[DataFrame, str]:
    *earlier_loads, last_load = ledger.parts()
    files_df = ledger.read([last_load])
    if earlier_loads:
        # This filter is pushed down to the scan, so files older than the load aren't reopened.
        min_arrived_at = files_df.agg(F.min("arrived_at")).first()[0]
        rows = rows.filter(col("arrived_at") >= wall_clock(min_arrived_at))
    return rows.join(files_df, "file_path", "left_semi"), last_load.label
