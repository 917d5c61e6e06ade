"""Exact substring deduplication using a distributed suffix array.

Only suffixes that share their first ``min_bytes`` need to be co-located, so the array is partitioned by content:

1. Key each suffix by the anchor of its first ``min_bytes``. Consecutive suffixes with one anchor form a *segment*.
2. Drop segments whose anchor occurs only once. They cannot contain a duplicate, so their bytes are never shuffled.
3. Deduplicate and count identical segments. Split hot anchors, with too many distinct segments, using longer anchors.
4. Sort the suffixes of a few anchors at a time with the difference-cover algorithm, and compare adjacent suffixes.
5. Join the duplicate ranges back to the texts.

Every step is exact: anchors only determine partitioning, and equality is checked on the bytes themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_if,
    expr,
    first,
    length,
    lit,
    struct,
)

from cohortforge.llm.anchors import find_anchor_runs
from cohortforge.llm.arrays import (
    split_batches,
    counts_to_offsets,
    expand_counts,
    flatten_text_bytes,
)
from cohortforge.llm.corpus import (
    Store,
    content_hash,
    materialize,
    scratch_space,
    text_or_empty,
)
from cohortforge.llm.suffix_array import suffix_array
from cohortforge.operators.joins import join_lookup

_BLOCK_BYTES = 128 * 1024
_SORT_BYTES = 128 * 1024
_RUN_SCHEMA = "text_key binary, start bigint, end bigint, anchor bigint, recurs boolean"
_SEGMENT_SCHEMA = "text_key binary, start bigint, copies bigint, anchor bigint, segment_key binary, bytes binary"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, max_anchor_bytes: int = 1024 * 1024
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once, within or across texts.

    Returns per row: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges, and the remaining bytes as ``kept``.

    All occurrences are removed, so no tie-breaking is needed; a duplicate row counts as another occurrence. Nothing is
    removed from null, empty or short texts. ``kept`` is binary because a range may end inside a multibyte character.
    ``max_anchor_bytes`` limits how much one task sorts at a time and never affects the result. Texts of any length are
    processed in full. Null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("bytes")
    )
    texts = texts.withColumn("text_key", content_hash(F.col("bytes")))
    with scratch_space(docs.sparkSession) as store:
        segments = store(
            _find_shared_segments(
                texts.filter(length("bytes") >= min_bytes), min_bytes, store
            )
        )
        segments = _split_hot_anchors(segments, min_bytes, max_anchor_bytes, store)
        distinct_segments = segments.groupBy("anchor", "segment_key", "bytes").agg(
            F.sum("copies").alias("copies")
        )
        by_anchor = distinct_segments.repartition("anchor").sortWithinPartitions(
            "anchor"
        )
        repeats = by_anchor.mapInArrow(
            partial(_find_repeats, min_bytes),
            "segment_key binary, low bigint, high bigint",
        )
        span = expr("named_struct('start', start + low, 'end', start + high)")
        spans_by_text = segments.join(store(repeats), "segment_key").groupBy("text_key")
        spans_by_text = materialize(
            spans_by_text.agg(collect_list(span).alias("spans"))
        )
    with_spans = texts.join(spans_by_text, "text_key", "left").drop("text_key")
    return with_spans.mapInArrow(
        _remove_spans,
        f"doc_id bigint, n_bytes bigint, removed {_SPANS_TYPE}, kept binary",
    )


def _anchor_lengths(min_bytes: int) -> list[int]:
    """Return increasing anchor lengths, up to the full window.

    Many consecutive windows share a short anchor, while a full-length anchor groups only identical windows.
    """
    lengths = [max(min_bytes // 3, 1)]
    while lengths[-1] < min_bytes:
        lengths.append(min_bytes - (min_bytes - lengths[-1]) // 6)
    return lengths


def _find_shared_segments(texts: DataFrame, min_bytes: int, store: Store) -> DataFrame:
    """Return segments whose anchor occurs more than once. Duplicate texts emit theirs once, with a ``copies`` count."""
    runs = store(
        texts.select("text_key", "bytes").mapInArrow(
            partial(_list_runs, min_bytes), _RUN_SCHEMA
        )
    )
    anchor_counts = runs.groupBy("anchor").agg(
        (count("*") + count_if("recurs")).alias("occurrences")
    )
    shared = join_lookup(
        runs, anchor_counts.filter("occurrences > 1"), ["anchor"], "left_semi"
    ).distinct()
    text_runs = store(
        shared.groupBy("text_key").agg(
            collect_list(struct("start", "end", "anchor")).alias("runs")
        )
    )
    distinct_texts = texts.groupBy("text_key").agg(
        first("bytes").alias("bytes"), count("*").alias("copies")
    )
    with_runs = distinct_texts.join(text_runs, "text_key").withColumn(
        "start", lit(0).cast("bigint")
    )
    return with_runs.mapInArrow(_extract_run_segments, _SEGMENT_SCHEMA)


def _split_hot_anchors(
    segments: DataFrame, min_bytes: int, max_anchor_bytes: int, store: Store
) -> DataFrame:
    """Reduce skew by re-keying the segments of hot anchors with longer anchors.

    Identical windows share an anchor, so they are re-keyed together and stay co-located.
    """
    finalized = []
    for anchor_bytes in _anchor_lengths(min_bytes)[1:]:
        segment_sizes = segments.select(
            "anchor", "segment_key", length("bytes").alias("size")
        ).distinct()
        anchor_sizes = segment_sizes.groupBy("anchor").agg(F.sum("size").alias("size"))
        hot_anchors = store(
            anchor_sizes.filter(F.col("size") > max_anchor_bytes)
            .select("anchor")
            .hint("rebalance")
        )
        if hot_anchors.isEmpty():
            break
        split_segments = partial(_split_by_anchors, min_bytes, anchor_bytes)
        finalized.append(segments.join(hot_anchors, "anchor", "left_anti"))
        segments = store(
            segments.join(hot_anchors, "anchor", "left_semi").mapInArrow(
                split_segments, _SEGMENT_SCHEMA
            )
        )
    return reduce(DataFrame.unionByName, finalized, segments)


def _list_runs(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in split_batches(batches, "bytes", _BLOCK_BYTES):
        runs = find_anchor_runs(
            *flatten_text_bytes(block["bytes"]),
            min_bytes,
            _anchor_lengths(min_bytes)[0],
        )._asdict()
        yield pa.record_batch(
            {"text_key": block["text_key"].take(runs.pop("owner")), **runs}
        )


def _extract_run_segments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in split_batches(batches, "bytes", 8 * _BLOCK_BYTES):
        row_idx, _ = expand_counts(block["runs"].value_lengths().to_numpy())
        yield _extract_segments(
            block,
            row_idx,
            *(field.to_numpy() for field in block["runs"].flatten().flatten()),
        )


def _split_by_anchors(
    min_bytes: int, anchor_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in split_batches(batches, "bytes", _BLOCK_BYTES):
        runs = find_anchor_runs(
            *flatten_text_bytes(block["bytes"]), min_bytes, anchor_bytes
        )
        yield _extract_segments(block, runs.owner, runs.start, runs.end, runs.anchor)


def _extract_segments(
    block: pa.RecordBatch,
    row_idx: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    anchor: np.ndarray,
) -> pa.RecordBatch:
    """Slice segments from the rows of ``block``, which hold either full texts or longer segments."""
    data, offsets = flatten_text_bytes(block["bytes"])
    raw = data.tobytes()
    row_offsets = offsets[row_idx]
    contents = [
        raw[low:high]
        for low, high in zip(
            (row_offsets + start).tolist(), (row_offsets + end).tolist()
        )
    ]
    return pa.record_batch(
        {
            "text_key": block["text_key"].take(row_idx),
            "start": block["start"].to_numpy()[row_idx] + start,
            "copies": block["copies"].take(row_idx),
            "anchor": anchor,
            "segment_key": pa.array(
                [xxhash.xxh3_128_digest(content) for content in contents], pa.binary()
            ),
            "bytes": pa.array(contents, pa.binary()),
        }
    )


def _find_repeats(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find duplicate ranges in segments sorted by anchor, buffering whole anchor groups for each suffix array."""
    rows = (
        row
        for batch in batches
        for row in zip(*(np.asarray(column).tolist() for column in batch.columns))
    )
    buffer, buffered_bytes = [], 0
    for _, segments in groupby(rows, itemgetter(0)):
        for _, key, content, copies in segments:
            buffer.append((key, content, copies))
            buffered_bytes += len(content)
        if buffered_bytes >= _SORT_BYTES:
            yield _find_repeated_ranges(min_bytes, *zip(*buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _find_repeated_ranges(min_bytes, *zip(*buffer))


def _find_repeated_ranges(
    min_bytes: int, keys: tuple, contents: tuple, copies: tuple
) -> pa.RecordBatch:
    """Return the byte ranges of the given segments that are covered by duplicate windows."""
    data = b"".join(contents)
    lengths = np.array([len(content) for content in contents])
    segment_idx, offset = expand_counts(lengths)
    suffixes = suffix_array(np.frombuffer(data, np.uint8))
    suffixes = suffixes[(offset + min_bytes <= lengths[segment_idx])[suffixes]]

    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffixes] = np.array(copies)[segment_idx[suffixes]] > 1
    windows = np.ndarray(len(data) - min_bytes + 1, f"S{min_bytes}", data, strides=(1,))
    chunk_size = max(8 * _SORT_BYTES // min_bytes, 1)
    for chunk_start in range(0, len(suffixes), chunk_size):
        chunk = suffixes[chunk_start : chunk_start + chunk_size + 1]
        prefixes = windows[chunk]
        match_idx = np.flatnonzero(prefixes[:-1] == prefixes[1:])
        is_repeated[chunk[match_idx]] = is_repeated[chunk[match_idx + 1]] = True

    starts = np.flatnonzero(is_repeated)
    row_idx, low, high = _merge_ranges(
        segment_idx[starts], offset[starts], offset[starts] + min_bytes
    )
    return pa.record_batch(
        {
            "segment_key": pa.array(keys, pa.binary()).take(row_idx),
            "low": low,
            "high": high,
        }
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in split_batches(batches, "bytes", 32 * _BLOCK_BYTES):
        data, offsets = flatten_text_bytes(block["bytes"])
        row_idx, _ = expand_counts(
            block["spans"].value_lengths().fill_null(0).to_numpy()
        )
        row_idx, start, end = _merge_ranges(
            row_idx, *(col.to_numpy() for col in block["spans"].flatten().flatten())
        )
        edges = np.concatenate(
            [
                [0],
                np.column_stack([start, end]).ravel() + offsets[row_idx].repeat(2),
                [len(data)],
            ]
        )
        retained_bytes = data[
            np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        ]
        span_offsets = np.searchsorted(row_idx, np.arange(len(offsets))).astype(
            np.int32
        )
        retained_offsets = (
            offsets - counts_to_offsets(end - start)[span_offsets]
        ).astype(np.int32)
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        buffers = [None, pa.py_buffer(retained_offsets), pa.py_buffer(retained_bytes)]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": pa.Array.from_buffers(pa.binary(), len(block), buffers),
            }
        )


def _merge_ranges(
    row_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each row and return them in sorted order."""
    starts = np.sort(row_idx << 32 | start)
    ends = np.sort(row_idx << 32 | end)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
