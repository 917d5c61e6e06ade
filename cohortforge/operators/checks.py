"""Data quality checks for table-level reporting and row-level validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from cohortforge.operators.joins import join_lookup
from cohortforge.operators.rows import literal_rows


@dataclass(frozen=True)
class Check:
    """A check that fails rows matching ``suspect`` when at least ``copies`` of them share a value in ``column``."""

    column: str
    name: str
    suspect: Column
    copies: int = 1


def not_null(column: str) -> Check:
    """Build a check that fails rows where ``column`` is null."""
    return Check(column, "not_null", col(column).isNull())


def unique(column: str) -> Check:
    """Build a check that fails every row with a duplicated value in ``column``. Nulls pass."""
    return Check(column, "unique", col(column).isNotNull(), copies=2)


def accepted_values(column: str, values: Sequence[str]) -> Check:
    """Build a check that fails rows where ``column`` is not in ``values``. Nulls pass."""
    return Check(column, "accepted_values", ~col(column).isin(*values))


def build_check_report(
    tables: Mapping[str, tuple[DataFrame, Sequence[Check]]],
) -> DataFrame:
    """Return one row per check with counts of failing rows and distinct failing values. Each table is scanned once."""
    report_rows, suspect_dfs = [], []
    for table_name, (df, checks) in tables.items():
        check_exprs = []
        for check in checks:
            report_row = {
                "table_name": table_name,
                "column_name": check.column,
                "test_name": check.name,
            }
            check_expr = struct(
                lit(len(report_rows)).alias("check_no"),
                lit(check.copies).alias("copies"),
                col(check.column).cast("string").alias("value"),
                check.suspect.alias("suspect"),
            )
            check_exprs.append(check_expr)
            report_rows.append({"check_no": len(report_rows), **report_row})
        suspect_dfs.append(df.select(inline(array(*check_exprs))).filter("suspect"))
    failures = (
        reduce(DataFrame.union, suspect_dfs)
        .groupBy("check_no", "copies", "value")
        .count()
        .filter("count >= copies")
        .groupBy("check_no")
        .agg(
            F.sum("count").alias("failing_rows"), count("value").alias("failing_values")
        )
    )
    report = (
        literal_rows(failures.sparkSession, report_rows)
        .join(failures, "check_no", "left")
        .fillna(0)
    )
    return report.drop("check_no").withColumn("passed", col("failing_rows") == 0)


def flag_duplicates(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Add ``flag_col``, set to true for rows whose non-null ``key`` is duplicated and null otherwise."""
    duplicate_keys = (
        df.groupBy(key)
        .count()
        .filter("count > 1")
        .select(key, lit(True).alias(flag_col))
    )
    return join_lookup(df, duplicate_keys, [key])


def failed_checks(failures: Mapping[str, Column]) -> Column:
    """Return an array of the check names whose failure condition is true for the row, in mapping order."""
    return array_remove(
        array(*(when(failed, name).otherwise("") for name, failed in failures.items())),
        "",
    )
