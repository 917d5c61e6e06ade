"""Hadoop FileSystem helpers that work on any file system the session is configured for."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, without scheme or host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, for non-Spark readers."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def to_glob_escaped_path(uri: str) -> str:
    """Decode ``uri`` and escape its glob characters so that readers match the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri))


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the entries in a single folder that match the glob ``pattern``."""
    return sorted(_glob_paths(spark, pattern, depth=1))


def list_paths_recursively(spark: SparkSession, folder: str) -> list[str]:
    """Return the relative paths of all files and folders under ``folder``."""
    root = to_glob_escaped_path(get_qualified_uri(spark, folder))
    paths = []
    depth = 1
    while paths_at_depth := _glob_paths(spark, root + "/*" * depth, depth):
        paths += paths_at_depth
        depth += 1
    return paths


def get_file_status(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a file's modification time in milliseconds and its size in bytes, or None for a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return (
        None
        if status.isDirectory()
        else (status.getModificationTime(), status.getLen())
    )


def publish(spark: SparkSession, draft: str, destination: str) -> None:
    """Rename the fully written folder ``draft`` to ``destination``, which must not exist."""
    fs, source = _get_filesystem_and_path(spark, draft)
    _, target = _get_filesystem_and_path(spark, destination)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(
            f"Could not publish {destination}; is another job writing this table?"
        )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete it recursively on exit."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def _glob_paths(spark: SparkSession, pattern: str, depth: int) -> list[str]:
    """Return the last ``depth`` segments of each path matching ``pattern``. Only those may contain wildcards."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(hadoop_path)
    )
    if not paths:
        return []
    # Fetch all paths as a single string to avoid one JVM call per entry.
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    folder = paths[0].toString().rsplit("/", depth)[0]
    return f",{listing[1:-1]}".split(f",{folder}/")[1:]


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
