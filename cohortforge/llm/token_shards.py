"""Read and write packed token ids as binary shards that a trainer can memory-map.

Each task buffers documents until it has enough for a shard, packs them with best-fit decreasing and writes the shard.
Writing needs no shuffle, and all pieces of a document stay in one shard. A shard is a directory of NumPy files:

``input_ids.npy``        shape (sequences, capacity), uint16 or uint32, padded with the EOS id
``position_resets.npy``  one bit per token (``numpy.packbits``), set where position ids reset to 0
``cu_seqlens.npy``       cumulative segment lengths within each sequence, one entry per segment
``segment_bounds.npy``   segment offsets; sequence ``i`` spans entry ``i`` to entry ``i + 1`` (exclusive)
``segments.npy``         ``doc_id``, ``has_doc_id`` and ``piece`` per segment, used to reconstruct documents

The ``manifest`` Parquet table lists the shards. Spark commits it, so it only includes shards from successful tasks;
orphaned shards from a lost executor are never read.
"""

from __future__ import annotations

import io
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_prepend, col, make_valid_utf8

from cohortforge.llm.arrays import split_batches, counts_to_offsets, expand_counts
from cohortforge.llm.best_fit import Placement, plan_packing
from cohortforge.llm.tokens import BLOCK_BYTES, Encoder, Vocabulary, split_into_pieces
from cohortforge.session import get_shuffle_partitions
from cohortforge.sources import hadoop

_ARRAYS = ("input_ids", "position_resets", "cu_seqlens", "segment_bounds", "segments")
_SEGMENT_DTYPE = [("doc_id", "<i8"), ("has_doc_id", "?"), ("piece", "<i4")]
_MANIFEST_SCHEMA = (
    "shard string, n_documents bigint, n_sequences bigint, n_tokens bigint"
)
_SEQUENCE_SCHEMA = (
    "shard string, sequence bigint, doc_ids array<bigint>, pieces array<int>, cu_seqlens array<int>, "
    "input_ids binary, position_ids binary"
)
_TOKENS_PER_BATCH = 1024 * 1024


def write_token_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    shard_tokens: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Write shards of about ``shard_tokens`` tokens to ``folder`` and return the manifest.

    ``folder`` must be new and accessible to all executors. Every row is written, including duplicates, and nothing is
    truncated: null or empty text is encoded as just the EOS id, and text longer than ``capacity`` tokens is split into
    multiple segments. Segments of equal length keep their input order. A null id is recorded as missing, other columns
    are ignored, and empty input produces no shards.
    """
    spark = docs.sparkSession
    write = partial(
        _write_shards,
        hadoop.get_qualified_uri(spark, folder),
        vocabulary,
        capacity,
        shard_tokens,
    )
    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    texts.mapInArrow(write, _MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return _read_manifest(spark, folder)


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per packed sequence, with ``cu_seqlens`` starting at 0 and each segment's document and piece.

    ``input_ids`` and ``position_ids`` are little-endian uint16, or uint32 when the vocabulary size or capacity
    requires it. Position ids also reset to 0 at the start of the padding.
    """
    shards = (
        _read_manifest(spark, folder)
        .select("shard")
        .repartition(get_shuffle_partitions(spark))
    )
    sequences = shards.mapInArrow(
        partial(_read_shards, hadoop.get_qualified_uri(spark, folder)), _SEQUENCE_SCHEMA
    )
    return sequences.withColumn("cu_seqlens", array_prepend("cu_seqlens", 0))


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _write_shards(
    uri: str,
    vocabulary: Vocabulary,
    capacity: int,
    shard_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for blocks in _tokenize_into_shards(vocabulary, shard_tokens, batches):
        doc_ids, ids, lengths = zip(*blocks)
        doc_ids = pa.concat_arrays(doc_ids)
        ids = np.concatenate(ids)
        lengths = np.concatenate(lengths)
        shard = f"shard-{uuid.uuid4().hex}"
        arrays = _pack_shard(doc_ids, ids, lengths, capacity, vocabulary.end_id)
        fs.create_dir(f"{root}/{shard}")
        for name, array in zip(_ARRAYS, arrays):
            with fs.open_output_stream(f"{root}/{shard}/{name}.npy") as stream:
                np.save(stream, array)
        entry = {
            "shard": shard,
            "n_documents": len(lengths),
            "n_sequences": len(arrays[0]),
            "n_tokens": len(ids),
        }
        yield pa.RecordBatch.from_pylist([entry])


def _tokenize_into_shards(
    vocabulary: Vocabulary, shard_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[list[tuple]]:
    """Tokenize documents in blocks and yield one list of blocks per shard."""
    encoder, buffer, n_tokens = None, [], 0
    for block in split_batches(batches, "text", min(BLOCK_BYTES, shard_tokens)):
        encoder = encoder or Encoder(vocabulary)
        ids, lengths = encoder.encode(block["text"])
        buffer.append((pa.array(block["doc_id"].to_pylist(), pa.int64()), ids, lengths))
        n_tokens += len(ids)
        if n_tokens >= shard_tokens:
            yield buffer
            buffer, n_tokens = [], 0
    if buffer:
        yield buffer


def _pack_shard(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, capacity: int, pad_id: int
) -> list[np.ndarray]:
    """Pack tokenized documents into one shard and return its arrays in ``_ARRAYS`` order."""
    pieces = split_into_pieces(lengths, capacity)
    plan = Placement(
        *np.array(plan_packing(Counter(pieces.length.tolist()), capacity)).T
    )
    step, slot = expand_counts(plan.n_sequences * plan.per_sequence)
    rows = plan.first_sequence[step] + slot // plan.per_sequence[step]
    starts = (
        plan.first_offset[step] + slot % plan.per_sequence[step] * plan.length[step]
    )
    sort_idx = np.lexsort((starts, rows))
    rows = rows[sort_idx]
    starts = starts[sort_idx]
    piece_idx = np.argsort(-pieces.length, kind="stable")[sort_idx]
    ends = starts + pieces.length[piece_idx]

    input_ids = np.full((rows[-1] + 1, capacity), pad_id, ids.dtype)
    for row, start, end, src_offset in zip(
        rows, starts, ends, counts_to_offsets(pieces.length)[piece_idx]
    ):
        input_ids[row, start:end] = ids[src_offset : src_offset + end - start]
    resets = np.zeros(input_ids.shape, bool)
    resets[rows, starts] = resets[rows, ends % capacity] = True
    segment_doc_ids = doc_ids.take(pieces.owner[piece_idx])
    fields = [
        segment_doc_ids.fill_null(0).to_numpy(),
        np.asarray(segment_doc_ids.is_valid()),
        pieces.number[piece_idx],
    ]
    segments = np.rec.fromarrays(fields, _SEGMENT_DTYPE)
    return [
        input_ids,
        np.packbits(resets, axis=1),
        ends.astype("<i4"),
        counts_to_offsets(np.bincount(rows)),
        segments,
    ]


def _read_shards(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)

    def load_array(shard: str, name: str) -> np.ndarray:
        with fs.open_input_stream(f"{root}/{shard}/{name}.npy") as stream:
            return np.load(io.BytesIO(stream.read()))

    for batch in batches:
        for shard in batch["shard"].to_pylist():
            yield from _unpack_sequences(
                shard, [load_array(shard, name) for name in _ARRAYS]
            )


def _unpack_sequences(shard: str, arrays: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    input_ids, resets, cu_seqlens, segment_bounds, segments = arrays
    n_sequences, capacity = input_ids.shape
    group_by_sequence = partial(
        pa.ListArray.from_arrays, segment_bounds.astype(np.int32)
    )
    metadata = pa.record_batch(
        {
            "shard": [shard] * n_sequences,
            "sequence": np.arange(n_sequences),
            "doc_ids": group_by_sequence(
                pa.array(segments["doc_id"].copy(), mask=~segments["has_doc_id"])
            ),
            "pieces": group_by_sequence(segments["piece"].copy()),
            "cu_seqlens": group_by_sequence(cu_seqlens),
        }
    )
    positions = np.arange(capacity).astype("<u2" if capacity <= 2**16 else "<u4")
    batch_size = max(_TOKENS_PER_BATCH // capacity, 1)
    for start in range(0, n_sequences, batch_size):
        rows = slice(start, start + batch_size)
        last_reset = np.maximum.accumulate(
            np.unpackbits(resets[rows], axis=1, count=capacity) * positions, axis=1
        )
        batch = metadata[rows].append_column(
            "input_ids", pa.array([row.tobytes() for row in input_ids[rows]])
        )
        yield batch.append_column(
            "position_ids", pa.array([row.tobytes() for row in positions - last_reset])
        )
