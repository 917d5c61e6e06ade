"""Select the top rows per key. Rows are reduced before the shuffle, so a skewed key never overloads one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, with nulls sorting lowest. The other columns break ties."""
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_row")
    )
    return max_rows.select(*keys, "_row.*").select(*df.columns)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key by ``order_by``, with nulls sorting last. The other columns break ties."""
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    nulls_last = [
        expr for name in order_by for expr in (isnull(name).alias(f"_no_{name}"), name)
    ]
    min_rows = df.groupBy(*keys).agg(
        F.min(struct(*nulls_last, *other_cols)).alias("_row")
    )
    return min_rows.select(*keys, "_row.*").select(*df.columns)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit before the shuffle for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
