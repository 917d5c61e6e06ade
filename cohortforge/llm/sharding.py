"""Size-balanced sharding using fixed virtual slots.

Each record has a stable hash to one of several thousand slots. A small, versioned map assigns slots to shards.
When the data or the shard count changes, a few map entries are updated, and only the records in those slots move.
Planning uses one aggregate per slot, regardless of the number of records.
"""

from __future__ import annotations

import bisect
import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from cohortforge.llm.corpus import materialize, text_or_empty
from cohortforge.operators.sequences import number_rows
from cohortforge.sources.warehouse import Table

RECORD_OVERHEAD_BYTES = 8


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slot to shard."""

    version: int
    n_shards: int
    shards: tuple[int, ...]


def assign_shards(
    docs: DataFrame,
    map_table: Table,
    n_shards: int,
    n_slots: int = 8192,
    tolerance: float = 0.01,
) -> DataFrame:
    """Assign each row to a shard and a position within it.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard``, ``position`` and ``map_version``.

    The latest map in ``map_table`` is reused if it has ``n_shards`` shards whose byte sizes differ by at most
    ``tolerance`` times the mean. Otherwise it is rebalanced and stored as the next version. ``n_slots`` applies only
    to the first version. ``position`` is zero-based and contiguous within each shard.

    The slot is a hash of both id and text, so duplicate texts and null ids do not cause skew. Duplicate rows share a
    slot and get consecutive positions, computed across as many tasks as needed. A null text has the size and checksum
    of an empty string. Slots are never split across shards, so a text that exceeds the target shard size produces an
    oversized shard. Other columns are ignored. Empty input returns no rows but still produces a map.
    """
    latest_map = (
        read_slot_map(map_table)
        if map_table.exists()
        else SlotMap(0, 0, (-1,) * n_slots)
    )
    n_slots = len(latest_map.shards)
    records = docs.select("doc_id", *_record_columns(n_slots))
    records = materialize(
        records.withColumn("tie_break", monotonically_increasing_id())
    )
    slot_rows = [0] * n_slots
    slot_bytes = [0] * n_slots
    for slot, n_rows, size in (
        records.groupBy("virtual_slot").agg(count("*"), F.sum("size")).collect()
    ):
        slot_rows[slot], slot_bytes[slot] = n_rows, size

    balanced_map = rebalance(latest_map, slot_bytes, n_shards, tolerance)
    if balanced_map != latest_map:
        _store_slot_map(map_table, balanced_map)

    shard_rows = [0] * n_shards
    for shard, n_rows in zip(balanced_map.shards, slot_rows):
        shard_rows[shard] += n_rows
    assigned = records.withColumn(
        "shard", _lookup_by_slot(balanced_map.shards).cast("int")
    )
    sort_keys = ["shard", "virtual_slot", "doc_id", "size", "text_crc32", "tie_break"]
    numbered = number_rows(assigned, sort_keys, "number", materialize)
    position = col("number") - get(
        _array_literal(list(accumulate(shard_rows, initial=1))), "shard"
    )
    positioned = numbered.rows.withColumns(
        {"position": position, "map_version": lit(balanced_map.version)}
    )
    return positioned.drop("tie_break", "number")


def write_shards(docs: DataFrame, slot_map: SlotMap, folder: str) -> None:
    """Write ``docs`` as Parquet partitioned by ``shard``, with all input columns nested in the ``record`` struct.

    Slot ranges are written in parallel, so a large shard is spread across many tasks.
    """
    records = docs.select(
        struct("*").alias("record"), *_record_columns(len(slot_map.shards))
    )
    assigned = records.select(
        "record", "virtual_slot", _lookup_by_slot(slot_map.shards).alias("shard")
    )
    sort_keys = ["shard", "virtual_slot"]
    assigned.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    ).write.partitionBy("shard").parquet(folder)


def rebalance(
    slot_map: SlotMap, slot_bytes: Sequence[int], n_shards: int, tolerance: float
) -> SlotMap:
    """Return the rebalanced map as a new version, or ``slot_map`` itself if nothing changes.

    Slots without a valid shard are assigned to the least loaded shard, largest first. Slots then move from overloaded
    shards to the least loaded one until all are within ``tolerance`` or no slot is small enough to reduce the skew.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    shards = list(slot_map.shards)
    loads = [0] * n_shards
    movable: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]

    def assign_slot(slot: int, shard: int) -> None:
        shards[slot] = shard
        loads[shard] += slot_bytes[slot]
        if slot_bytes[slot]:
            bisect.insort(movable[shard], (slot_bytes[slot], slot))

    unassigned_slots = []
    for slot, shard in enumerate(slot_map.shards):
        if 0 <= shard < n_shards:
            assign_slot(slot, shard)
        else:
            unassigned_slots.append(slot)
    for slot in sorted(unassigned_slots, key=lambda slot: -slot_bytes[slot]):
        assign_slot(
            slot, loads.index(min(loads)) if slot_bytes[slot] else slot % n_shards
        )

    mean_load = sum(loads) / n_shards
    while max(loads) - (min_load := min(loads)) > tolerance * mean_load:
        sources = [
            shard
            for shard, slots in enumerate(movable)
            if slots and slots[0][0] < loads[shard] - min_load
        ]
        if not sources:
            break
        source = max(sources, key=loads.__getitem__)
        target = loads.index(min_load)
        # Move the largest slot that takes neither shard past the mean, falling back to the smallest slot.
        n_eligible = bisect.bisect(
            movable[source],
            (min(loads[source] - mean_load, mean_load - min_load), len(shards)),
        )
        size, slot = movable[source].pop(max(n_eligible - 1, 0))
        loads[source] -= size
        assign_slot(slot, target)

    unchanged = (n_shards, tuple(shards)) == (slot_map.n_shards, slot_map.shards)
    return (
        slot_map
        if unchanged
        else SlotMap(slot_map.version + 1, n_shards, tuple(shards))
    )


def read_slot_map(map_table: Table, version: int | None = None) -> SlotMap:
    """Read the given version of the slot map, defaulting to the latest."""
    stored = (
        map_table.read_last_write()
        if version is None
        else map_table.read().filter(col("version") == version)
    )
    entries = sorted(stored.collect(), key=lambda entry: entry.virtual_slot)
    if not entries:
        raise LookupError(f"{map_table.path} has no version {version}.")
    return SlotMap(
        entries[0].version, entries[0].n_shards, tuple(entry.shard for entry in entries)
    )


def _store_slot_map(map_table: Table, slot_map: SlotMap) -> None:
    entries = map_table.spark.range(1, numPartitions=1).select(
        lit(slot_map.version).alias("version"),
        lit(slot_map.n_shards).alias("n_shards"),
        posexplode(_array_literal(slot_map.shards)).alias("virtual_slot", "shard"),
    )
    map_table.append(entries, f"version-{slot_map.version}")


def _record_columns(n_slots: int) -> list[Column]:
    checksum = crc32(text_or_empty().cast("binary"))
    return [
        (octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        checksum.alias("text_crc32"),
        pmod(xxhash64(col("doc_id").cast("bigint"), checksum), lit(n_slots))
        .cast("int")
        .alias("virtual_slot"),
    ]


def _lookup_by_slot(values: Sequence[int]) -> Column:
    return get(_array_literal(values), "virtual_slot")


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array from one constant-folded JSON literal; a literal per value would take seconds to build."""
    return from_json(lit(json.dumps(values)), "array<bigint>")
