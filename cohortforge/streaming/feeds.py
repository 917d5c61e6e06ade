"""Streaming readers for source file collections, including files that Spark's file source skips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortforge.sources import hadoop
from cohortforge.sources.csv_records import CsvSchema, split_csv
from cohortforge.sources.files import (
    LISTING_SCHEMA,
    create_file_reader,
    list_empty_and_hidden_files,
    with_file_text,
)
from cohortforge.sources.inputs import list_files, read_csv_records
from cohortforge.sources.warehouse import Warehouse


class FileFeed:
    """Streaming source for the file collection ``name`` in a data directory.

    Spark's file source skips empty files and hidden files (``_x`` or ``.x``), so :meth:`sweep` records
    them in the ``audit.overlooked_<name>`` table, which the streams also read.
    """

    def __init__(self, data_dir: str, name: str, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._data_dir = data_dir
        self._name = name
        self._folder = f"{data_dir}/{name}"
        self._is_folder = hadoop.exists(self._spark, self._folder)
        self._overlooked = warehouse.table(f"audit.overlooked_{name}")

    def sweep(self) -> None:
        """Record any empty or hidden files that have arrived since the last call."""
        if self._is_folder:
            files = list_empty_and_hidden_files(self._spark, self._folder)
            if self._overlooked.exists():
                files = files.join(self._overlooked.read(), "file_path", "left_anti")
            if not files.isEmpty():
                self._overlooked.append(files)

    def files(self) -> DataFrame:
        """Return a stream of file metadata: ``file_path``, ``arrived_at`` and ``size_bytes``."""
        listing = list_files(self._spark, self._data_dir, self._name, stream=True)
        return listing.union(self._swept()) if self._is_folder else listing

    def csv_records(
        self, schema: CsvSchema, required: Sequence[str] = (), *, in_order: bool = False
    ) -> DataFrame:
        """Return a stream of the CSV records in the files."""
        records = read_csv_records(
            self._spark,
            self._data_dir,
            self._name,
            schema,
            required,
            stream=True,
            in_order=in_order,
        )
        if not self._is_folder:
            return records
        return records.union(
            split_csv(with_file_text(self._swept(), self._folder), schema, required)
        )

    def _swept(self) -> DataFrame:
        reader = create_file_reader(self._spark, stream=True, in_order=True)
        return reader.schema(LISTING_SCHEMA).parquet(self._overlooked.part_pattern)
