"""Join helpers for large tables with skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_
from os.path import commonprefix
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, concat_ws, lit, octet_length

from cohortforge.operators.rows import filter_not_null
from cohortforge.session import materialize_with_metric

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_HASHED_ROW = 48
_MAX_RANGES = 32


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup`` with few rows per key.

    Spark broadcasts the lookup if its measured size is small enough. Otherwise adaptive query execution (AQE)
    splits a skewed key across tasks, but only if both sides come directly from a shuffle, which a lookup
    aggregated on the same keys does not. A null-safe condition requires a different partitioning, forcing
    the lookup shuffle that AQE's skew join optimization needs.
    """
    if not match_nulls:
        lookup = filter_not_null(lookup, *keys)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint a ``lookup`` of scalar columns and add a broadcast hint if its estimated size fits ``max_bytes``.

    AQE would also switch to a broadcast join, but only after shuffling the large side.
    """
    lookup, size_bytes = materialize_with_metric(
        lookup, estimate_hash_table_bytes(lookup.columns)
    )
    return broadcast(lookup) if size_bytes <= max_bytes else lookup


def filter_by_batch_keys(
    table: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows of a large stored ``table`` whose non-null keys appear in ``batch``.

    A few range predicates covering the batch's keys are pushed down to the Parquet scan, so one old key among
    new ones reads one extra row group rather than all those in between. If the keys fit ``max_broadcast_bytes``,
    they are broadcast to avoid shuffling the table; a larger batch uses a shuffle join.
    """
    key = col(keys[0])
    min_key, max_key, size_bytes = batch.agg(
        F.min(key), F.max(key), estimate_hash_table_bytes(keys)
    ).first()
    batch_keys, ranges = filter_not_null(batch.select(*keys), *keys).distinct(), [
        (min_key, max_key)
    ]
    if size_bytes <= max_broadcast_bytes:
        if isinstance(min_key, str):
            values = batch_keys.select(key).distinct().toArrow()[0].to_pylist()
            ranges = covering_ranges(
                values, lambda left, right: -len(commonprefix([left, right]))
            )
        batch_keys = broadcast(batch_keys)
    in_range = table.filter(
        reduce(or_, (key.between(lit(lower), lit(upper)) for lower, upper in ranges))
    )
    return join_lookup(in_range, batch_keys, keys, "left_semi")


def covering_ranges(
    values: Sequence[Any], distance: Callable[[Any, Any], Any]
) -> list[tuple[Any, Any]]:
    """Return at most ``_MAX_RANGES`` inclusive (lower, upper) ranges covering ``values``, split at the widest gaps."""
    values = sorted(values)
    splits = nlargest(
        _MAX_RANGES - 1,
        range(1, len(values)),
        key=lambda i: distance(values[i - 1], values[i]),
    )
    return [
        (values[start], values[end - 1])
        for start, end in pairwise([0, *sorted(splits), len(values)])
        if end
    ]


def estimate_hash_table_bytes(columns: Sequence[str]) -> Column:
    """Estimate the size in bytes of a join hash table holding ``columns`` for all rows."""
    return coalesce(
        F.sum(octet_length(concat_ws("", *columns)) + _BYTES_PER_HASHED_ROW), lit(0)
    )
