"""Type 2 slowly changing dimensions (SCD2): each change closes the open version and opens a new one."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lag, lead, lit, struct, when

from cohortforge.functions.times import wall_clock
from cohortforge.sources.warehouse import Warehouse

_RUN_LABEL_FORMAT = "run-%Y%m%dT%H%M%S.%f"

log = logging.getLogger(__name__)


def to_versions(
    snapshots: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Convert ``snapshots``, unique by key and ``valid_from``, into SCD2 versions with a ``valid_to``.

    A snapshot is dropped if its ``tracked_cols`` match the previous snapshot's (null-safe comparison).
    """
    window = Window.partitionBy(*keys).orderBy("valid_from")
    state = struct(*tracked_cols)
    changes = snapshots.withColumn(
        "_same", state.eqNullSafe(lag(state).over(window))
    ).filter("NOT _same")
    return changes.drop("_same").withColumn("valid_to", lead("valid_from").over(window))


class Scd2Dimension:
    """An SCD2 dimension stored in the warehouse.

    A merge commits in a single write, which overwrites the table holding the open and newly closed
    versions. The next merge archives the closed versions to an append-only history table, so merge cost
    doesn't grow with the history and closed versions are never rewritten.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        tracked_cols: Sequence[str],
    ):
        self.keys = keys
        self.tracked = tracked_cols
        self._latest = warehouse.table(name)
        self._history = warehouse.table(f"{name}_history")

    def last_run(self) -> datetime | None:
        """Return the timestamp of the last merged run, or None for a new dimension."""
        parts = self._latest.parts()
        return (
            datetime.strptime(parts[0].label.partition("_")[0], _RUN_LABEL_FORMAT)
            if parts
            else None
        )

    def open_versions(self) -> DataFrame:
        return self._latest.read().filter(col("valid_to").isNull())

    def versions(self) -> DataFrame:
        if not self._history.exists():
            return self._latest.read()
        is_archived = self._history.has(self._latest.parts()[0].label)
        return self._history.read().unionByName(
            self.open_versions() if is_archived else self._latest.read()
        )

    def versions_sql(self) -> str:
        """Return a SQL query equivalent to :meth:`versions` for the current table state."""
        latest_sql = self._latest.sql()
        if not self._history.exists():
            return latest_sql
        is_archived = self._history.has(self._latest.parts()[0].label)
        return f"{self._history.sql()} UNION ALL {latest_sql}{' WHERE valid_to IS NULL' if is_archived else ''}"

    def merge(self, snapshots: DataFrame, cutoff: datetime) -> None:
        """Compare ``snapshots`` up to and including ``cutoff`` with the open versions and apply the changes.

        ``valid_from`` is the snapshot's run time. If a run is replayed with additional rows, new keys are inserted
        and versions opened by that same run are corrected. Snapshots older than a key's open version are ignored,
        so closed versions are immutable. Keys with no snapshot keep their open version, and a rerun with no
        changes skips the write.
        """
        snapshots = snapshots.filter(col("valid_from") <= wall_clock(cutoff))
        last_run = self.last_run()
        if last_run is None:
            self._latest.replace(
                to_versions(snapshots, self.keys, self.tracked),
                cutoff.strftime(_RUN_LABEL_FORMAT),
            )
            return
        (current_part,), open_versions = self._latest.parts(), self.open_versions()
        versions = to_versions(
            self._from_open_version_on(snapshots, open_versions),
            self.keys,
            self.tracked,
        )
        if (
            cutoff <= last_run
            and versions.subtract(open_versions.select(*versions.columns)).isEmpty()
        ):
            log.info(
                "%s already agrees with the runs up to %s and stays as it is.",
                self._latest.path,
                cutoff,
            )
            return
        self._history.append(
            self._latest.read().filter(col("valid_to").isNotNull()), current_part.label
        )
        self._latest.replace(
            versions,
            f"{max(cutoff, last_run):{_RUN_LABEL_FORMAT}}_{current_part.number + 1}",
        )

    def _from_open_version_on(
        self, snapshots: DataFrame, open_versions: DataFrame
    ) -> DataFrame:
        """Return each key's open version (or the same-run snapshot that replaces it) and all later snapshots."""
        start = col("valid_from")
        is_stored = col("_is_stored")
        window = Window.partitionBy(*self.keys)
        stored = open_versions.drop("valid_to").withColumn("_is_stored", lit(True))
        combined = snapshots.withColumn("_is_stored", lit(False)).unionByName(stored)
        combined = combined.withColumn(
            "_opened", F.max(when(is_stored, start)).over(window)
        )
        combined = combined.withColumn(
            "_restated", count_if(start == col("_opened")).over(window) > 1
        )
        keep_row = when(is_stored, ~col("_restated")).otherwise(
            isnull("_opened") | (start >= col("_opened"))
        )
        return combined.filter(keep_row).select(*snapshots.columns)
