"""Temporal joins: as-of, nearest-date and date-range.

Matches are computed once per distinct key and date, so window size depends on a key's dates rather than its
row count. The result is then equi-joined back on key and date, which spreads hot keys across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    datediff,
    explode,
    floor,
    get,
    sequence,
    struct,
    transform,
    unix_date,
    when,
)

from cohortforge.operators.joins import join_lookup
from cohortforge.operators.rows import filter_not_null


def with_nearby_events(
    df: DataFrame,
    date: Column,
    events: DataFrame,
    event_date_col: str,
    keys: Sequence[str],
    before: int,
    after: int,
) -> DataFrame:
    """Add a ``nearby`` array of the key's last ``before`` events on or before ``date`` and next ``after`` events.

    ``events`` must be unique by key and ``event_date_col``. The array holds structs in ascending date order.
    """
    df = df.withColumn("_day", date)
    payload = struct(*(column for column in events.columns if column not in keys))
    timeline = events.select(
        *keys, col(event_date_col).alias("_day"), payload.alias("_event")
    ).unionByName(df.select(*keys, "_day").distinct(), allowMissingColumns=True)
    is_probe_row = col("_event").isNull()
    window = Window.partitionBy(*keys).orderBy("_day", is_probe_row)
    exprs = [f"lag(_event, {n})" for n in range(before, 0, -1)] + [
        f"lead(_event, {n + 1})" for n in range(after)
    ]
    nearby = array(*(F.expr(f"{expr} IGNORE NULLS").over(window) for expr in exprs))
    matches = (
        filter_not_null(timeline, *keys, "_day")
        .withColumn("nearby", nearby)
        .filter(is_probe_row)
        .select(*keys, "_day", array_compact("nearby").alias("nearby"))
    )
    return join_lookup(df, matches, [*keys, "_day"]).drop("_day")


def join_as_of(
    df: DataFrame,
    date: Column,
    events: DataFrame,
    event_date_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Left join each row to its key's latest event on or before ``date``. Unmatched rows get nulls."""
    joined = with_nearby_events(
        df, date, events, event_date_col, keys, before=1, after=0
    )
    return joined.withColumn("nearby", get("nearby", 0)).select(*df.columns, "nearby.*")


def join_nearest(
    df: DataFrame,
    date: Column,
    events: DataFrame,
    event_date_col: str,
    keys: Sequence[str],
    max_days: int,
) -> DataFrame:
    """Left join each row to its key's event nearest to ``date``, within ``max_days``. Ties go to the earlier event."""
    joined = with_nearby_events(
        df, date, events, event_date_col, keys, before=1, after=1
    )
    nearest = array_min(
        transform(
            "nearby",
            lambda event: struct(
                F.abs(datediff(event[event_date_col], date)).alias("gap"),
                event.alias("event"),
            ),
        )
    )
    match = when(nearest["gap"] <= max_days, nearest["event"])
    return joined.withColumn("nearby", match).select(*df.columns, "nearby.*")


def summarize_within_days(
    anchors: DataFrame,
    date_col: str,
    events: DataFrame,
    event_date_col: str,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    before: int,
    after: int,
) -> DataFrame:
    """Aggregate each anchor's same-key events from ``before`` days before its date to ``after`` days after it.

    Dates are binned by the length of that range, so an anchor joins to at most two bins instead of all events
    for its key. ``anchors`` must have one row per key and date, which bounds the join fan-out per event.
    A bin with no match produces a row of nulls, which ``agg_exprs`` must ignore.
    """
    bin_size = before + after + 1

    def to_bin(column: str, offset_days: int = 0) -> Column:
        return floor((unix_date(column) + offset_days) / bin_size)

    exploded = anchors.withColumn(
        "_block", explode(sequence(to_bin(date_col, -before), to_bin(date_col, after)))
    )
    event_key_names = {key: f"_event_{key}" for key in (*keys, "_block")}
    condition = [
        col(key) == col(event_key) for key, event_key in event_key_names.items()
    ]
    condition.append(datediff(event_date_col, date_col).between(-before, after))
    binned_events = events.withColumn(
        "_block", to_bin(event_date_col)
    ).withColumnsRenamed(event_key_names)
    return (
        exploded.join(binned_events, condition, "left")
        .groupBy(*keys, date_col)
        .agg(*agg_exprs)
    )
