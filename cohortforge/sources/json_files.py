"""Split JSON files into their top-level elements without applying a schema.

Spark's built-in parsers would read a whole file as one value, and a VARIANT is limited to 128 MB. Instead, a task
parses the file element by element and emits the original text of each.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

_ELEMENT_SCHEMA = "file_path string, arrived_at timestamp_ntz, is_valid boolean, element_no int, element_json string"
_WHITE_SPACE = " \t\r\n"
_AFTER_BRACKET = re.compile(f"[{_WHITE_SPACE}]*")
_AFTER_ELEMENT = re.compile(f"[{_WHITE_SPACE}]*(,?)[{_WHITE_SPACE}]*")
_CHARACTERS_PER_BATCH = 16 * 1024 * 1024


def split_json(files_df: DataFrame) -> DataFrame:
    """Return one row per element of each file's top-level array, or a single row for any other JSON value.

    ``element_no`` is zero-based and ``element_json`` is the element's raw text. A file without elements
    yields one row where both are null; ``is_valid`` distinguishes an empty array from a malformed file.
    """
    return files_df.select(
        "file_path", "arrived_at", col("file_text").cast("binary")
    ).mapInArrow(_split_json_batches, _ELEMENT_SCHEMA)


def _split_json_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_batch in batches:
        rows, buffered_chars = [], 0
        for file_index, content in enumerate(file_batch["file_text"]):
            try:
                elements = _parse_elements(
                    (content.as_py() or b"").decode().strip(_WHITE_SPACE)
                )
            except (ValueError, RecursionError):
                elements = None
            if not elements:
                rows.append((file_index, elements is not None, None, None))
            for element_index, element in enumerate(elements or ()):
                rows.append((file_index, True, element_index, element))
                buffered_chars += len(element)
                if buffered_chars >= _CHARACTERS_PER_BATCH:
                    yield _to_record_batch(file_batch, rows)
                    rows, buffered_chars = [], 0
        if rows:
            yield _to_record_batch(file_batch, rows)


def _parse_elements(text: str) -> list[str]:
    """Return the raw text of each top-level element. Raise unless the pre-trimmed ``text`` is one JSON value."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    decoder = json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=reject_constant
    )
    if not text.startswith("["):
        decoder.decode(text)
        return [text]
    elements = []
    start = _AFTER_BRACKET.match(text, 1).end()
    expects_more = not text.startswith("]", start)
    while expects_more:
        separator = _AFTER_ELEMENT.match(text, decoder.raw_decode(text, start)[1])
        elements.append(text[start : separator.start()])
        expects_more = bool(separator[1])
        start = separator.end()
    if text[start:] != "]":
        raise ValueError("The array does not end with the file.")
    return elements


def _to_record_batch(file_batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    file_indices, is_valid, element_indices, elements = zip(*rows)
    batch = (
        file_batch.drop_columns("file_text")
        .take(list(file_indices))
        .append_column("is_valid", pa.array(is_valid))
    )
    batch = batch.append_column("element_no", pa.array(element_indices, pa.int32()))
    return batch.append_column("element_json", pa.array(elements, pa.string()))
