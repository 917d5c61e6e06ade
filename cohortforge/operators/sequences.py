"""Operators on ordered rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    get,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from cohortforge.operators.skew import MIN_HOT_ROWS, build_hot_key_predicate
from cohortforge.session import checkpoint


def number_episodes(
    df: DataFrame, keys: Sequence[str], date_col: str, max_gap_days: int
) -> DataFrame:
    """Add ``days_since_previous`` and an ``episode_no`` that increments after each gap over ``max_gap_days``.

    ``df`` must have one row per key and date, so each window partition is bounded by the number of dates.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    gaps = df.withColumn(
        "days_since_previous", datediff(date_col, lag(date_col).over(window))
    )
    long_gap_count = count_if(col("days_since_previous") > max_gap_days).over(window)
    return gaps.withColumn("episode_no", (long_gap_count + 1).cast("int"))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Add ``previous``, the per-key lag of the non-null ``value_col``, and ``is_last`` to flag each key's last row.

    A plain window would sort all rows of a hot key in one task. Hot keys are range-partitioned instead, and
    a second pass over only the first and last row of each range carries values across partition boundaries.
    Rows get a unique ID first so that even exact duplicates can be split. Both paths give the same result.
    """
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    is_hot = build_hot_key_predicate(df, keys, min_hot_rows)
    if is_hot is None:
        return _with_neighbors(df, value_col, key_window)

    sort_cols = [*order_by, "_copy"]
    hot_df = checkpoint(
        df.filter(is_hot).withColumn("_copy", monotonically_increasing_id())
    )
    ranges = _range_partition(hot_df, [*keys, *sort_cols], checkpoint)
    lagged = _with_neighbors(
        ranges, value_col, Window.partitionBy(*keys, "_range").orderBy(*sort_cols)
    ).drop("_range")
    is_boundary = isnull("previous") | col("is_last")
    boundary_df = lagged.filter(is_boundary).withColumnRenamed("previous", "_inside")
    boundary_df = _with_neighbors(
        boundary_df, value_col, Window.partitionBy(*keys).orderBy(*sort_cols)
    )
    boundary_df = boundary_df.withColumn(
        "previous", coalesce("_inside", "previous")
    ).drop("_inside")
    non_hot_df = _with_neighbors(df.filter(~is_hot), value_col, key_window)
    return non_hot_df.unionByName(
        lagged.filter(~is_boundary).unionByName(boundary_df).drop("_copy")
    )


def _with_neighbors(df: DataFrame, column: str, window: WindowSpec) -> DataFrame:
    return df.withColumns(
        {
            "previous": lag(column).over(window),
            "is_last": lead(column).over(window).isNull(),
        }
    )


def _range_partition(
    df: DataFrame, order_by: Sequence[str], persist: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Range-partition and add the partition ID as ``_range``. Bounds are sampled, so the result is persisted."""
    return persist(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )


class NumberedRows(NamedTuple):
    """The numbered ``rows`` and the highest row number assigned."""

    rows: DataFrame
    total: int


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    persist: Callable[[DataFrame], DataFrame] = checkpoint,
) -> NumberedRows:
    """Assign global row numbers from 1 without a single-partition sort. ``order_by`` must have no ties.

    Rows are range-partitioned, materialized with ``persist``, numbered within each partition and offset by the
    row count of the preceding partitions.
    """
    row_count = count("*")
    ranges = _range_partition(df, order_by, persist)
    sizes = dict(ranges.groupBy("_range").agg(row_count).collect())
    offsets = list(
        accumulate(
            (sizes.get(range_id, 0) for range_id in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    local_row_number = row_count.over(Window.partitionBy("_range").orderBy(*order_by))
    numbered = ranges.withColumn(
        output_col, get(lit(offsets).cast("array<bigint>"), "_range") + local_row_number
    )
    return NumberedRows(numbered.drop("_range"), offsets[-1])
