"""Row-level DataFrame helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct


def compute_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    With a plain ``withColumn``, the optimizer inlines the expression into every filter that references the column.
    Wrapping it in a generator prevents this, because those filters cannot be pushed below the generator.
    """
    return df.withColumn(output_col, explode(array(expr)))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def literal_rows(spark: SparkSession, rows: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Build a small DataFrame from literals (e.g. a report's required rows) without using a Python worker."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
