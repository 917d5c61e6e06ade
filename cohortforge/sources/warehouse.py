"""Parquet tables with idempotent writes, so a restarted job neither duplicates nor loses rows.

A table is a folder with one Parquet folder (a *part*) per write: ``<number>-add-<label>`` for an append and
``<number>-all-<label>`` for an overwrite. Each part is written to a hidden path and committed by renaming it,
so readers never see a partial write. The label identifies the load or micro-batch and acts as an idempotency
key: a write is skipped if its label is already committed.

Frequently written tables can be compacted, which adds a part ``<number>-sum-<tier>.<first number>`` superseding
the parts from that first number on. Nothing is ever deleted. A superseded part stays in place for active readers
and later moves to ``_retired``, where it no longer slows down listings; see :meth:`Table.superseded`.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from cohortforge.operators.rows import literal_rows
from cohortforge.session import changed_settings, run_concurrently, get_shared_folder
from cohortforge.sources import hadoop

# Label for a table's initial, externally produced rows. This part is never compacted.
HISTORY_FOLDER = "history"
COMPACTION_FAN_IN = 8

_APPEND, _REPLACE, _COMPACT = "add", "all", "sum"
_DIGITS = 8
# A superseded part remains readable for this many subsequent writes.
_GRACE_WRITES = 16
# A task sorts its remaining rows by partition once this many files are open, so two partitions need three writers.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

log = logging.getLogger(__name__)


class Part(NamedTuple):
    """A single committed write."""

    number: int
    kind: str
    label: str
    path: str

    @property
    def tier(self) -> int | None:
        """The number of times the rows have been compacted, or None if the part is excluded from compaction."""
        if self.kind == _COMPACT:
            return int(self.label.split(".")[0])
        return 0 if self.kind == _APPEND and self.label != HISTORY_FOLDER else None


class Table:
    """A warehouse table. Appends with different labels may run concurrently; overwrites need exclusive access."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema: StructType | None = None

    @property
    def part_pattern(self) -> str:
        """A glob for all committed parts. Streaming from it gives a change feed if the table is never compacted."""
        return f"{self.path}/[0-9]*"

    def parts(self) -> list[Part]:
        """Return the active parts, oldest first."""
        return _get_active_parts(self._writes())

    def superseded(self) -> list[Part]:
        """Return the superseded parts that have not yet moved to ``_retired``.

        A retention policy may expire the files there, but must keep the folders, which record the labels.
        """
        writes = self._writes()
        return sorted(set(writes) - set(_get_active_parts(writes)))

    def exists(self) -> bool:
        return bool(self._writes())

    def has(self, label: str) -> bool:
        """Return whether a write with this label was committed, even if it has since been superseded."""
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        matches = hadoop.list_matching_names(
            self.spark, f"{self.path}/{'[0-9]' * _DIGITS}-???-{label}"
        )
        return bool(matches) or hadoop.exists(self.spark, self._retired(label))

    def read(self, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given ``parts``. Later writes don't affect the result."""
        parts = self.parts() if parts is None else parts
        if not parts:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*(part.path for part in parts))

    def sql(self) -> str:
        """Return a SQL query that reads the current snapshot from any Spark session."""
        part_names = ",".join(part.path.rpartition("/")[2] for part in self.parts())
        return f"SELECT * FROM parquet.`{self.path}/{{{part_names}}}`"

    def read_last_write(self) -> DataFrame:
        return self.read(self.parts()[-1:])

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df`` unless ``label`` is already committed."""
        self._write(df, _APPEND, label)

    def append_compacting(self, df: DataFrame, label: str) -> None:
        """Append ``df`` and compact, so that a stream doesn't accumulate small parts. Requires a single writer."""
        self.append(df, label)
        self.compact(lambda parts_df: parts_df.hint("rebalance"))

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` unless ``label`` is already committed, and return its contents."""
        self._write(df, _REPLACE, label)
        return self.read()

    def replace_with_draft(self, temp_path: str, schema: StructType) -> DataFrame:
        """Overwrite the table with the Parquet folder just written to ``temp_path``, and return its contents."""
        self._publish(temp_path, schema, _REPLACE, None)
        return self.read()

    def compact(
        self, combine: Callable[[DataFrame], DataFrame], fan_in: int = COMPACTION_FAN_IN
    ) -> None:
        """Merge the parts of a tier once ``fan_in`` have accumulated, applying ``combine`` to their rows.

        Both the part count and write amplification then grow only logarithmically with the number
        of appends. Like an overwrite, this needs exclusive access.
        """
        while (parts := self.parts()) and (tier := parts[-1].tier) is not None:
            tier_parts_desc = list(
                takewhile(lambda part: part.tier == tier, reversed(parts))
            )
            if len(tier_parts_desc) < fan_in:
                break
            self._write(
                combine(self.read(tier_parts_desc)),
                _COMPACT,
                f"{tier + 1}.{tier_parts_desc[-1].number}",
            )

    def _write(self, df: DataFrame, kind: str, label: str | None) -> None:
        if label is None or not self.has(label):
            temp_path = _make_temp_path(self.path)
            df.write.parquet(temp_path)
            self._publish(temp_path, df.schema, kind, label)

    def _publish(
        self, temp_path: str, schema: StructType, kind: str, label: str | None
    ) -> None:
        writes = self._writes()
        number = max((part.number for part in writes), default=0) + 1
        hadoop.publish(
            self.spark,
            temp_path,
            f"{self.path}/{number:0{_DIGITS}}-{kind}-{label or uuid.uuid4().hex}",
        )
        self._schema = schema
        older_writes = writes[:-_GRACE_WRITES]
        for part in sorted(set(older_writes) - set(_get_active_parts(older_writes))):
            hadoop.publish(self.spark, part.path, self._retired(part.label))

    def _retired(self, label: str) -> str:
        return f"{self.path}/_retired/part-{label}"

    def _writes(self) -> list[Part]:
        writes = []
        for name in hadoop.list_matching_names(self.spark, self.part_pattern):
            number, kind, label = name.split("-", 2)
            writes.append(Part(int(number), kind, label, f"{self.path}/{name}"))
        return writes


class Warehouse:
    """Tables and streaming checkpoints under a single root folder. Tables are named ``layer.table``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared folder."""
        return cls(spark, f"{get_shared_folder(spark)}/warehouse-{uuid.uuid4().hex}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def table(self, name: str) -> Table:
        return self._tables.setdefault(name, Table(self.spark, self.path(name)))

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        return self.table(name).replace(df)

    def append_all(self, outputs: Mapping[str, DataFrame], label: str) -> None:
        """Append to several tables. A retry after an interruption writes only the appends that are missing."""
        appends = [
            partial(self.table(name).append, df, label) for name, df in outputs.items()
        ]
        run_concurrently(self.spark, *appends)

    def replace_all(self, outputs: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables and return their contents, in the order given."""
        return run_concurrently(
            self.spark,
            *(partial(self.replace, name, df) for name, df in outputs.items()),
        )

    def replace_split(
        self, df: DataFrame, condition: Column, matched_table: str, unmatched_table: str
    ) -> list[DataFrame]:
        """Split ``df`` on ``condition`` to overwrite two tables in a single pass, and return the contents of both.

        Regardless of session settings, tasks use concurrent writers to avoid buffering and sorting rows by table.
        """
        temp_path = _make_temp_path(self.path(matched_table))
        routed_df = df.withColumn(
            "_table", when(condition, matched_table).otherwise(unmatched_table)
        )
        with changed_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            routed_df.write.partitionBy("_table").parquet(temp_path)

        def publish_partition(name: str) -> DataFrame:
            partition_path = f"{temp_path}/_table={name}"
            if hadoop.exists(self.spark, partition_path):
                return self.table(name).replace_with_draft(partition_path, df.schema)
            return self.replace(name, self.spark.createDataFrame([], df.schema))

        return [publish_partition(matched_table), publish_partition(unmatched_table)]

    def report(self, name: str, metrics: Mapping[str, float | None]) -> None:
        """Log a job's summary ``metrics`` and overwrite the table ``name`` with rows of ``figure`` and ``value``."""
        log.info("%s: %s", name, dict(metrics))
        metrics_df = literal_rows(
            self.spark,
            [{"figure": metric, "value": value} for metric, value in metrics.items()],
        )
        self.replace(name, metrics_df.withColumn("value", col("value").cast("double")))


def _get_active_parts(writes: Sequence[Part]) -> list[Part]:
    """Return the ``writes`` not superseded by a later overwrite or compaction."""
    parts: list[Part] = []
    for write in writes:
        if write.kind != _APPEND:
            first_superseded = (
                int(write.label.split(".")[1]) if write.kind == _COMPACT else 0
            )
            parts = [part for part in parts if part.number < first_superseded]
        parts.append(write)
    return parts


def _make_temp_path(folder: str) -> str:
    return f"{folder}/_draft-{uuid.uuid4().hex}"
