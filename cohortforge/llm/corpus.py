"""Corpus table schemas, readers and helpers shared by all corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, sha2, substring, unhex

from cohortforge.session import changed_settings, get_shared_folder
from cohortforge.sources import hadoop

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# A function that materializes a DataFrame in the shared folder and reads it back.
Store = Callable[[DataFrame], DataFrame]

_MIN_BYTES_PER_TASK = 512 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES`` from the Parquet file or folder ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table. Repartition a single small Parquet file across cores, as it may not be splittable."""
    docs = read_corpus_table(spark, data_dir, "documents")
    size = hadoop.size_bytes(spark, f"{data_dir}/documents.parquet")
    n_tasks = min(spark.sparkContext.defaultParallelism, size // _MIN_BYTES_PER_TASK)
    return (
        docs.repartition(n_tasks)
        if n_tasks > 1 and size < _ROW_GROUP_BYTES and len(docs.inputFiles()) == 1
        else docs
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def content_hash(text: Column) -> Column:
    """Return a 16-byte hash of ``text``, used as the join key for results because IDs may be null or duplicated."""
    return unhex(substring(sha2(text, 256), 1, 32))


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to a table in the shared folder and read it back, so the result survives executor loss.

    The upstream shuffle files are no longer needed, so Spark is configured to clean them up immediately.
    """
    spark = rows.sparkSession
    path = f"{folder or get_shared_folder(spark)}/table-{uuid.uuid4().hex}"
    with changed_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Store]:
    """Yield a :func:`materialize` function whose tables are deleted when the context exits."""
    with hadoop.temporary_folder(spark, get_shared_folder(spark)) as folder:
        yield partial(materialize, folder=folder)
