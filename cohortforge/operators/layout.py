"""Physical table layout helpers for data skipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64


def cluster_by(
    df: DataFrame, keys: Sequence[str], files: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df`` so each output file and row group covers a narrow range of ``keys``.

    Equality filters can then skip data using Parquet min/max statistics. A row hash is appended to the
    partitioning keys, so a value too frequent for one file is spread across several. If ``files`` is omitted,
    adaptive query execution chooses the file count from the data size.
    """
    partition_cols = [*keys, xxhash64(*df.columns)]
    partitioned = (
        df.repartitionByRange(files, *partition_cols)
        if files
        else df.repartitionByRange(*partition_cols)
    )
    return partitioned.sortWithinPartitions(*keys)


def get_file_stats(table: DataFrame, column: str) -> DataFrame:
    """Return per-file stats for a stored table: ``rows``, ``bytes``, and ``column`` min/max as ``low``/``high``."""
    return table.groupBy(
        "_metadata.file_path", col("_metadata.file_size").alias("bytes")
    ).agg(
        count("*").alias("rows"),
        F.min(column).alias("low"),
        F.max(column).alias("high"),
    )
