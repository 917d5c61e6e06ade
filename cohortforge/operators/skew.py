"""Hot key detection for operators whose skew adaptive query execution cannot handle, such as windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, greatest, lit, xxhash64

from cohortforge.session import get_shuffle_partitions

# A key with fewer rows than this fits easily in one task, regardless of its share of the data.
MIN_HOT_ROWS = 20_000

# The sketch detects every key that accounts for more than about 1 / _MAX_TRACKED_KEYS of the rows.
_MAX_TRACKED_KEYS = 10_000


def build_hot_key_predicate(
    df: DataFrame,
    keys: Sequence[str],
    min_rows: int = MIN_HOT_ROWS,
    partitions: int | None = None,
) -> Column | None:
    """Return a predicate matching keys that would fill over half a shuffle partition, or None if there are none.

    Uses one scan and a fixed-size frequent-items sketch. The counts are approximate, so the predicate
    may choose how a key is processed but must never affect the result. Pass ``partitions`` if the shuffle
    won't use the session's partition count.
    """
    _, is_hot = count_and_find_hot_keys(df, keys, min_rows, partitions)
    return is_hot


def count_and_find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    min_rows: int = MIN_HOT_ROWS,
    partitions: int | None = None,
) -> tuple[int, Column | None]:
    """Return the row count and the hot key predicate (see :func:`build_hot_key_predicate`) from a single scan."""
    partitions = partitions or get_shuffle_partitions(df.sparkSession)
    key_hash = xxhash64(*keys)
    top_keys = call_function(
        "approx_top_k", key_hash, lit(_MAX_TRACKED_KEYS), lit(_MAX_TRACKED_KEYS)
    )
    threshold = greatest(col("total") / (2 * partitions), lit(min_rows))
    sketch = df.agg(top_keys.alias("leaders"), count("*").alias("total"))
    total, hot_hashes = sketch.select(
        "total", F.filter("leaders", lambda x: x["count"] > threshold)["item"]
    ).first()
    return total, (key_hash.isin(hot_hashes) if hot_hashes else None)
