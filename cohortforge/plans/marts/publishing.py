"""Publish the marts as SQL views with stable names.

A table's directory also contains superseded versions, so SQL can't query it directly. Each mart is registered in
the session catalog as a view over the directories that contain the current rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from cohortforge.plans.marts import build, patients
from cohortforge.sources.warehouse import Warehouse


def publish_marts(warehouse: Warehouse, schema: str) -> list[str]:
    """Create or replace views over the current marts in the SQL ``schema`` and return the view names."""
    versions_sql = patients.get_patient_dimension(warehouse).versions_sql()
    tables = (build.DIAGNOSES_TABLE, build.ENCOUNTERS_TABLE, build.COHORT_MART_TABLE)
    views = {
        **{name.partition(".")[2]: warehouse.table(name).sql() for name in tables},
        "dim_patient_snapshot": versions_sql,
        "dim_patient": f"SELECT * FROM ({versions_sql}) WHERE valid_to IS NULL",
    }
    warehouse.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION {warehouse.path(f'_schemas.{schema}')!r}"
    )
    for name, query in views.items():
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.{name} AS {query}")
    return list(views)


def build_column_catalog(
    spark: SparkSession, schema: str, view_names: Sequence[str]
) -> DataFrame:
    """Return the row count, null count and exact distinct count for each column of the given views."""

    def profile_view(view_name: str) -> DataFrame:
        df = spark.sql(f"SELECT * FROM `{schema}`.{view_name}")
        column_stats = [
            struct(
                lit(view_name).alias("table_name"),
                lit(column).alias("column_name"),
                count("*").alias("total_rows"),
                count_if(isnull(column)).alias("null_rows"),
                count_distinct(column).alias("distinct_values"),
            )
            for column in df.columns
        ]
        return df.agg(array(*column_stats).alias("lines")).select(inline("lines"))

    return reduce(DataFrame.union, map(profile_view, view_names))
