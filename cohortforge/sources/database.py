"""Partitioned JDBC reads from tables with a skewed key distribution."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

SETTING_PREFIX = "spark.cohortforge.source."
_BUCKETS_PER_PROBE = 1024


class _KeyRange(NamedTuple):
    low: int
    high: int
    rows: int


@dataclass(frozen=True)
class Database:
    """A JDBC source. ``properties`` are passed to the connection and may contain credentials."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str | None = None) -> Database:
        """Create a source from ``url`` or ``spark.cohortforge.source.url``, with ``.user`` and ``.password`` if set."""
        url = url or spark.conf.get(f"{SETTING_PREFIX}url", None)
        if not url:
            raise RuntimeError(
                f"Set {SETTING_PREFIX}url to the JDBC address of the source database."
            )
        credentials = {
            name: spark.conf.get(SETTING_PREFIX + name, None)
            for name in ("user", "password")
        }
        return cls(
            spark,
            url,
            {name: value for name, value in credentials.items() if value is not None},
        )

    def read(self, table: str, key: str, connections: int = 8) -> DataFrame:
        """Read ``table`` in up to ``connections`` similarly sized range partitions on the integer ``key``.

        The outer ranges are unbounded and the first includes null keys, so every row is read exactly once.
        ``table`` and ``key`` are inserted into SQL as is and must be quoted for the source database.
        """
        boundaries = self.balanced_cuts(table, key, connections)
        if not boundaries:
            return self._select(table)
        inner_predicates = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(boundaries)
        ]
        return self._select(
            table,
            [
                f"{key} < {boundaries[0]} OR {key} IS NULL",
                *inner_predicates,
                f"{key} >= {boundaries[-1]}",
            ],
        )

    def balanced_cuts(self, table: str, key: str, num_partitions: int) -> list[int]:
        """Return the lower bound of each partition after the first, chosen to balance row counts.

        Equal-width ranges would put nearly all rows in one partition if the key has large gaps. Instead,
        the database counts rows per bucket, and oversized buckets are repeatedly subdivided.
        """
        initial_ranges = self._ranges(
            f"SELECT {key} AS k, 0 AS bucket FROM {table} WHERE {key} IS NOT NULL"
        )
        if not initial_ranges:
            return []
        rows_per_partition = initial_ranges[0].rows / num_partitions
        pending_ranges, final_ranges = initial_ranges, []
        while pending_ranges:
            low, high, row_count = key_range = pending_ranges.pop()
            if low == high or row_count <= rows_per_partition / 2:
                final_ranges.append(key_range)
                continue
            width = (high - low) // _BUCKETS_PER_PROBE + 1
            bucket_expr = f"FLOOR((CAST({key} AS DECIMAL(21)) - ({low})) / {width})"
            pending_ranges += self._ranges(
                f"SELECT {key} AS k, {bucket_expr} AS bucket FROM {table} WHERE {key} BETWEEN {low} AND {high}"
            )
        boundaries, cumulative_rows = [], 0
        for low, _, row_count in sorted(final_ranges):
            if cumulative_rows >= rows_per_partition * (len(boundaries) + 1):
                boundaries.append(low)
            cumulative_rows += row_count
        return boundaries

    def _ranges(self, bucket_query: str) -> list[_KeyRange]:
        query = f"SELECT MIN(k) AS lo, MAX(k) AS hi, COUNT(*) AS n FROM ({bucket_query}) b GROUP BY bucket"
        return [
            _KeyRange(*map(int, row)) for row in self._select(f"({query}) r").collect()
        ]

    def _select(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )
