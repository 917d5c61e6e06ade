"""Manually maintained lookup tables stored as CSV seed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a seed file, preserving whitespace. An unquoted empty field is null and ``""`` is an empty string.

    Seeds are maintained manually and everything downstream depends on them, so a malformed line fails the read.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        multiLine=True,
        escape='"',
        nullValue="\0",
        mode="FAILFAST",
    )
