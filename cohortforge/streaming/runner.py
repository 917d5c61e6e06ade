"""Run Structured Streaming queries that write to warehouse tables."""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, percentile_approx, size
from pyspark.sql.streaming import StreamingQuery

from cohortforge.functions.times import wall_clock
from cohortforge.operators.joins import estimate_hash_table_bytes
from cohortforge.session import changed_settings
from cohortforge.sources import hadoop
from cohortforge.sources.files import BATCH_BYTES_SETTING
from cohortforge.sources.warehouse import Warehouse
from cohortforge.streaming.feeds import FileFeed

_SWEEP_INTERVAL_SECONDS = 60


@dataclass(frozen=True)
class Stream:
    """A streaming query that calls ``write(batch, label)`` for each micro-batch of ``rows``.

    A replayed batch gets the same label. ``settings`` overrides the Spark configuration for this stream only.
    If the result depends on row order, read the source with ``in_order`` and set ``ordered_by`` to its timestamp
    column. A backlog that exceeds the session's batch size limit is then split into time ranges that are written
    in order. While the stream runs, ``feed`` is scanned for files that Spark's file source skips.
    """

    name: str
    rows: DataFrame
    write: Callable[[DataFrame, str], None]
    warehouse: Warehouse
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)
    ordered_by: str | None = None
    feed: FileFeed | None = None

    @property
    def progress_folder(self) -> str:
        return self.warehouse.path(f"_progress.{self.name}")

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or ``availableNow`` if none is given."""
        started_batch_ids = hadoop.list_matching_names(
            self.warehouse.spark, f"{self.progress_folder}/offsets/[0-9]*"
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            for chunk, label in self._steps(
                batch,
                f"{self.name}-{batch_id}",
                is_replay=str(batch_id) in started_batch_ids,
            ):
                self.write(chunk, label)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.rows.writeStream.foreachBatch(process_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.progress_folder)
            .trigger(**trigger)
        )
        # A query copies the session configuration when it starts.
        with changed_settings(self.rows.sparkSession, self.settings):
            return writer.start()

    def run(self, every: str | None = None) -> None:
        """Process all available input, or run until interrupted if ``every`` is set."""
        run_streams_concurrently(self, every=every)

    def _steps(
        self, batch: DataFrame, label: str, is_replay: bool
    ) -> Iterator[tuple[DataFrame, str]]:
        """Yield the whole batch or its time-range chunks. Replays reuse the original split even if the limit changed."""
        spark = batch.sparkSession
        folder = self.warehouse.path(f"_backlog.{label}")
        if (
            self.ordered_by
            and not is_replay
            and (max_bytes := spark.conf.get(BATCH_BYTES_SETTING, None))
        ):
            _write_time_range_partitions(batch, self.ordered_by, int(max_bytes), folder)
        chunk_ids = sorted(
            int(name.partition("=")[2])
            for name in hadoop.list_matching_names(spark, f"{folder}/_step=*")
        )
        if not chunk_ids:
            yield batch, label
        for chunk_id in chunk_ids:
            yield spark.read.schema(batch.schema).parquet(
                f"{folder}/_step={chunk_id}"
            ), f"{label}.{chunk_id}"


def _write_time_range_partitions(
    batch: DataFrame, time_column: str, max_bytes: int, folder: str
) -> None:
    """If ``batch`` exceeds ``max_bytes``, write it in time-range chunks, capped at its number of partitions."""
    if (n_chunks := batch.rdd.getNumPartitions()) > 1:
        n_chunks = min(
            n_chunks,
            math.ceil(
                batch.agg(estimate_hash_table_bytes(batch.columns)).first()[0]
                / max_bytes
            ),
        )
    if n_chunks > 1:
        bounds = batch.agg(
            percentile_approx(time_column, [i / n_chunks for i in range(1, n_chunks)])
        ).first()[0]
        chunk_id = size(
            F.filter(
                array(*map(wall_clock, bounds)), lambda bound: bound < col(time_column)
            )
        )
        temp_dir = f"{folder}-draft-{uuid.uuid4().hex}"
        batch.withColumn("_step", chunk_id).write.partitionBy("_step").parquet(temp_dir)
        hadoop.publish(batch.sparkSession, temp_dir, folder)


def run_streams_concurrently(*streams: Stream, every: str | None = None) -> None:
    """Run ``streams`` until all have terminated. Stop them all if one fails or the wait is interrupted."""

    def sweep_feeds() -> float:
        for feed in {stream.feed for stream in streams} - {None}:
            feed.sweep()
        return time.monotonic() + _SWEEP_INTERVAL_SECONDS

    with ExitStack() as stack:
        active_queries, next_sweep_at = [], sweep_feeds()
        for stream in streams:
            active_queries.append(stream.start(every))
            stack.callback(active_queries[-1].stop)
        while active_queries := [
            query for query in active_queries if not query.awaitTermination(timeout=1)
        ]:
            if every and time.monotonic() > next_sweep_at:
                next_sweep_at = sweep_feeds()
    for stream in streams:
        spark = stream.warehouse.spark
        if not hadoop.list_matching_names(
            spark, f"{stream.progress_folder}/offsets/[0-9]*"
        ):
            # No input has arrived yet. Write an empty batch so that the output tables exist and can be read.
            stream.write(
                spark.createDataFrame([], stream.rows.schema), f"{stream.name}-empty"
            )
