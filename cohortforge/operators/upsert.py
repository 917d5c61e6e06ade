"""Upserts for Parquet tables, which do not support MERGE."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortforge.operators.joins import join_lookup, filter_by_batch_keys
from cohortforge.operators.latest import max_row_per_key
from cohortforge.operators.layout import cluster_by
from cohortforge.session import cached
from cohortforge.sources.warehouse import COMPACTION_FAN_IN, Part, Table


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key.

    An upsert appends only the changed rows, and reads take each key from the latest part containing it. Every
    ``fan_in`` parts of similar age are compacted into one part sorted by key, so lookups can skip most of its data.
    """

    table: Table
    keys: Sequence[str]
    fan_in: int = COMPACTION_FAN_IN

    def read(self) -> DataFrame:
        parts = self.table.parts()
        base_df = self.table.read(parts[:1])
        return (
            self._overlay(base_df, self._newest(parts[1:]))
            if len(parts) > 1
            else base_df
        )

    def rows_for(self, batch: DataFrame) -> DataFrame:
        """Return the stored rows for the non-null keys in ``batch``, filtering before any aggregation."""
        return self._newest(self.table.parts(), batch)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Insert or replace the rows in ``df``, which must be unique by key. Idempotent per ``label``."""
        self.table.append(df, label)
        self.table.compact(
            lambda parts: cluster_by(
                self._last_written(_with_file_path(parts)), self.keys
            ),
            self.fan_in,
        )

    def merge(
        self, batch: DataFrame, combine: Callable[[DataFrame], DataFrame], label: str
    ) -> None:
        """Apply ``combine`` to ``batch`` and the stored rows with matching keys, then upsert the result.

        The batch is read only to pre-aggregate it with ``combine``, so ``combine`` must also accept its own output.
        """
        if self.table.has(label):
            return
        if not self.table.exists():
            self.upsert(combine(batch), label)
            return
        with cached(combine(batch)) as reduced:
            self.upsert(combine(reduced.unionByName(self.rows_for(reduced))), label)

    def _newest(
        self, parts: Sequence[Part], batch: DataFrame | None = None
    ) -> DataFrame:
        df = _with_file_path(self.table.read(parts))
        if batch is not None:
            df = filter_by_batch_keys(df, batch, self.keys)
        return self._last_written(df) if len(parts) > 1 else df.drop("_path")

    def _last_written(self, df: DataFrame) -> DataFrame:
        # Part directories are numbered, so the maximum path identifies the latest write.
        return max_row_per_key(df, self.keys, ["_path"]).drop("_path")

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = join_lookup(
            base_df,
            updates_df.select(*self.keys),
            self.keys,
            "left_anti",
            match_nulls=True,
        )
        return unchanged_df.unionByName(updates_df)


def _with_file_path(df: DataFrame) -> DataFrame:
    return df.withColumn("_path", col("_metadata.file_path"))
