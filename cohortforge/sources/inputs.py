"""Readers for the job inputs in a data folder.

A table ``name`` is read from the Parquet file or folder ``<data_dir>/<name>.parquet``. If that is missing, the
data folder is treated as a warehouse and the table loaded there is read instead. Jobs can therefore be chained
by using the same folder as both data folder and warehouse.

A collection of source files is either a folder ``<data_dir>/<name>/`` or, to avoid storing millions of
small files, an archive table with one row per file. Batch reads include every file in a folder, even empty and
hidden ones; a stream needs a :class:`~cohortforge.streaming.feeds.FileFeed` for those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from cohortforge.schemas import SOURCE_SCHEMAS, WAREHOUSE_TABLE_NAMES
from cohortforge.sources import hadoop
from cohortforge.sources.csv_records import CsvSchema, scan_csv, split_csv
from cohortforge.sources.files import (
    create_file_reader,
    list_empty_and_hidden_files,
    scan_files,
    with_file_text,
)
from cohortforge.sources.seeds import read_seed
from cohortforge.sources.warehouse import Warehouse

_MIN_BYTES_PER_TASK = 128 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def has_external_parquet(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the data folder contains the table as externally produced Parquet."""
    return hadoop.exists(spark, f"{data_dir}/{name}.parquet")


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    stream: bool = False,
    in_order: bool = False,
) -> DataFrame:
    """Read a source table. With ``stream``, read its Parquet files incrementally as they arrive."""
    reader = create_file_reader(spark, stream, in_order).schema(SOURCE_SCHEMAS[name])
    if name not in WAREHOUSE_TABLE_NAMES or has_external_parquet(spark, data_dir, name):
        # Streams accept only folders and globs; the braces form a glob that also matches a single file.
        return reader.parquet(
            f"{data_dir}/{{{name}.parquet}}" if stream else f"{data_dir}/{name}.parquet"
        )
    table = Warehouse(spark, data_dir).table(WAREHOUSE_TABLE_NAMES[name])
    if not table.exists():
        raise FileNotFoundError(
            f"{data_dir} has neither {name}.parquet nor the table {WAREHOUSE_TABLE_NAMES[name]}."
        )
    return (
        reader.parquet(table.part_pattern)
        if stream
        else reader.parquet(*(part.path for part in table.parts()))
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_crosswalk(
    spark: SparkSession, data_dir: str, seed_file: str | None
) -> DataFrame:
    """Read the site label-to-code mapping from the CSV ``seed_file`` if given, otherwise from the data folder."""
    if seed_file:
        return read_seed(spark, seed_file, SOURCE_SCHEMAS["site_codes"])
    return read_table(spark, data_dir, "site_codes")


def read_texts(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    stream: bool = False,
    in_order: bool = False,
) -> DataFrame:
    """Read a source table for text parsing or searching, which costs far more than the scan.

    Parquet splits only at row group boundaries, so a table too small to have one row group per core is
    repartitioned first. Larger tables keep their existing partitioning.
    """
    df = read_table(spark, data_dir, name, stream=stream, in_order=in_order)
    if not has_external_parquet(spark, data_dir, name):
        return df
    table_bytes = hadoop.size_bytes(spark, f"{data_dir}/{name}.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, table_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > table_bytes // _ROW_GROUP_BYTES + 1
        else df
    )


def list_files(
    spark: SparkSession, data_dir: str, name: str, *, stream: bool = False
) -> DataFrame:
    """Return ``file_path``, ``arrived_at`` and ``size_bytes`` for each file in a collection."""
    if hadoop.exists(spark, folder := f"{data_dir}/{name}"):
        files_df = scan_files(spark, folder, stream=stream).drop("file_text")
        return (
            files_df
            if stream
            else files_df.union(list_empty_and_hidden_files(spark, folder))
        )
    archive_df = read_table(spark, data_dir, name, stream=stream)
    return archive_df.select(
        "file_path",
        "arrived_at",
        octet_length("file_text").cast("bigint").alias("size_bytes"),
    )


def read_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return ``file_path``, ``arrived_at`` and the full ``file_text`` for each file in a collection."""
    if hadoop.exists(spark, folder := f"{data_dir}/{name}"):
        empty_and_hidden_df = with_file_text(
            list_empty_and_hidden_files(spark, folder), folder
        )
        return scan_files(spark, folder).union(empty_and_hidden_df).drop("size_bytes")
    return read_texts(spark, data_dir, name)


def read_csv_records(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: CsvSchema,
    required: Sequence[str] = (),
    *,
    stream: bool = False,
    in_order: bool = False,
) -> DataFrame:
    """Read records from a collection of CSV files. A null in a ``required`` field also marks a record invalid."""
    if not hadoop.exists(spark, folder := f"{data_dir}/{name}"):
        return split_csv(
            read_texts(spark, data_dir, name, stream=stream, in_order=in_order),
            schema,
            required,
        )
    records = scan_csv(
        spark, folder, schema, required, stream=stream, in_order=in_order
    )
    if stream:
        return records
    return records.union(
        split_csv(
            with_file_text(list_empty_and_hidden_files(spark, folder), folder),
            schema,
            required,
        )
    )
