"""Detect benchmark contamination in documents with fuzzy matching.

The benchmark is indexed in blocks of bounded size (see :mod:`cohortforge.llm.edit_index`). Each index is shipped to
the executors, so documents are searched within their partitions and never shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from cohortforge.functions.binding import let
from cohortforge.llm.arrays import flatten_text_bytes, slice_by_bytes
from cohortforge.llm.corpus import materialize
from cohortforge.llm.edit_index import EditIndex

_BLOCK_BYTES = 4 * 1024 * 1024
_MATCHES_TYPE = "array<struct<item_id: bigint, distance: bigint>>"
_BYTES_PER_ITEM = 64
_SEPARATORS = bytes(range(0x21)) + string.punctuation.encode()
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


@dataclass(frozen=True)
class Matching:
    """Fuzzy matching settings. An item matches if its edit distance is at most ``max_edit_share`` of its byte length.

    ``recall`` is the minimum recall at that threshold; it is higher with fewer edits, and exact copies always match.
    Items longer than ``passage_bytes`` are split into equal-sized passages, and a match on any passage counts.
    Each index covers about ``block_bytes`` of the benchmark and requires one pass over the documents.
    """

    max_edit_share: float = 0.1
    recall: float = 0.95
    passage_bytes: int = 512
    block_bytes: int = 2 * 1024 * 1024

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_share < 1 and 0 < self.recall <= 1):
            raise ValueError(
                "The edit share must be from 0 to below 1, and the recall above 0 and at most 1."
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: Matching = Matching()
) -> DataFrame:
    """Return each row's ``doc_id`` and benchmark ``matches`` (``item_id`` and edit ``distance``, sorted by item ID).

    Texts are compared as lowercase UTF-8, with each run of ASCII punctuation and whitespace collapsed to one space.
    Texts are searched in full regardless of length, and even very short items can match inside words. Null or empty
    texts and items never match, duplicate documents get the same matches, and items with identical text are all
    reported. Matches are deduplicated by item ID, keeping the minimum distance. Null IDs are preserved, other
    columns are ignored, and empty input produces empty output.
    """
    return _with_matches(docs.select("doc_id", "text"), benchmark, config).select(
        "row.doc_id", "matches"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: Matching = Matching()
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`find_contamination` finds no matches.

    Rows with null or empty text are kept, and duplicate rows are treated identically. All columns are passed
    through regardless of name, and empty input produces empty output.
    """
    return (
        _with_matches(docs, benchmark, config)
        .filter(size("matches") == 0)
        .select("row.*")
    )


def normalize(texts: pa.Array) -> list[bytes]:
    """Normalize texts for matching: lowercase, collapse ASCII punctuation and whitespace to one space, and trim."""
    data, offsets = flatten_text_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_TO_SPACES), np.uint8)
    is_space = data == 0x20
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
    collapsed, offsets = np.delete(
        data, extra_spaces
    ).tobytes(), offsets - np.searchsorted(extra_spaces, offsets)
    return [collapsed[start:end].strip() for start, end in pairwise(offsets.tolist())]


def _with_matches(docs: DataFrame, benchmark: DataFrame, config: Matching) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("bigint"), make_valid_utf8("text").alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 0
    )
    n_blocks = math.ceil(total_bytes / config.block_bytes)
    df = docs.select(
        struct("*").alias("row"), array().cast(_MATCHES_TYPE).alias("matches")
    )
    for block in range(n_blocks):
        in_block = isnotnull("text") & (
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        block_matches = _find_matches(
            make_valid_utf8("row.text"), items.filter(in_block).toArrow(), config
        )
        # Materialize the results of earlier blocks so a task never holds more than one index.
        df = (materialize(df) if block else df).withColumn(
            "matches", concat("matches", block_matches)
        )
    return df.withColumn("matches", let(sort_array("matches"), _deduplicate_matches))


def _deduplicate_matches(matches: Column) -> Column:
    return F.filter(
        matches,
        lambda match, i: (i == 0)
        | ~match["item_id"].eqNullSafe(matches[i - 1]["item_id"]),
    )


def _find_matches(text: Column, items: pa.Table, config: Matching) -> Column:
    """Index ``items`` and return an array column of their matches in ``text``."""
    ids_by_text: dict[bytes, list[int | None]] = {}
    for item_id, item in zip(
        items["item_id"].to_pylist(), normalize(items["text"].combine_chunks())
    ):
        n_passages = math.ceil(len(item) / config.passage_bytes)
        for passage_idx in range(n_passages):
            passage = item[
                len(item)
                * passage_idx
                // n_passages : len(item)
                * (passage_idx + 1)
                // n_passages
            ]
            ids_by_text.setdefault(passage, []).append(item_id)
    if not ids_by_text:
        return array().cast(_MATCHES_TYPE)
    index = EditIndex(sorted(ids_by_text), config.max_edit_share, config.recall)

    @arrow_udf(_MATCHES_TYPE)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            matches = [
                [
                    (item_id, distance)
                    for i, distance in distances.items()
                    for item_id in ids_by_text[index.items[i]]
                ]
                for block in slice_by_bytes(texts, _BLOCK_BYTES)
                for distances in index.search(normalize(texts[block]))
            ]
            yield pa.array(
                matches,
                pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int64()})),
            )

    return search(text)
