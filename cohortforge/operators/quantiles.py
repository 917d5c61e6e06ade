"""Exact percentiles for groups too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, shiftright, when

from cohortforge.operators.joins import join_lookup


def exact_percentiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    bucket_bits: int = 12,
) -> DataFrame:
    """Compute nearest-rank percentiles per group, with one output column for each entry in ``percents``.

    Each percentile is the value at rank ceil(percent * n / 100). ``counts_df`` must have one row per group and
    non-null integer ``value_col``, with its frequency in ``count``. A histogram with bucket width
    ``2 ** bucket_bits`` locates each rank, so only the buckets containing a target rank are sorted.
    """
    bucketed = counts_df.withColumn("_bucket", shiftright(value_col, bucket_bits))
    window = Window.partitionBy(*keys)
    histogram = bucketed.groupBy(*keys, "_bucket").agg(F.sum("count").alias("count"))
    histogram = histogram.withColumns(
        {
            "_total": F.sum("count").over(window),
            "_through": F.sum("count").over(window.orderBy("_bucket")),
        }
    )
    target_buckets = (
        histogram.withColumn("_percent", explode(lit(sorted(set(percents.values())))))
        .withColumn(
            "_offset",
            expr("greatest((_percent * _total + 99) div 100, 1) - (_through - count)"),
        )
        .filter("_offset BETWEEN 1 AND count")
        .select(*keys, "_bucket", "_percent", "_offset")
    )
    target_values = join_lookup(
        bucketed, target_buckets, [*keys, "_bucket"], "inner", match_nulls=True
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "_percent").orderBy(value_col)
    )
    candidates = target_values.withColumn("_through", cumulative_count).filter(
        "_through >= _offset"
    )
    return candidates.groupBy(*keys).agg(
        *(
            F.min(when(col("_percent") == pct, col(value_col))).alias(name)
            for name, pct in percents.items()
        )
    )
