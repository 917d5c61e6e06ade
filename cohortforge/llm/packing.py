"""Best-fit-decreasing packing of a whole corpus into training sequences.

Tasks tokenize the documents and keep only the metadata of each piece. The packing plan is built from a histogram of
piece lengths, and each piece's position is then derived from its rank. The result matches a single
best-fit-decreasing run over all pieces, regardless of how the corpus is partitioned.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    expr,
    make_valid_utf8,
    monotonically_increasing_id,
)

from cohortforge.llm.arrays import split_batches, counts_to_offsets
from cohortforge.llm.best_fit import Placement, plan_packing
from cohortforge.llm.corpus import materialize
from cohortforge.llm.tokens import BLOCK_BYTES, Encoder, Vocabulary, split_into_pieces
from cohortforge.operators.sequences import number_rows

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_MAX_BROADCAST_PLACEMENTS = 500_000


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 1024
) -> DataFrame:
    """Pack documents into training sequences and return one row per document piece.

    Output columns are ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    Every document ends with an EOS token, so a null or empty text is one token long. Only documents longer than
    ``capacity`` are split, with the remainder in the first piece. ``ids_crc32`` is computed over the piece's token ids
    as little-endian 32-bit integers. Duplicate rows are each packed. Pieces of equal length are placed in ``doc_id``
    order, nulls first. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    pieces = texts.mapInArrow(
        partial(_describe_pieces, vocabulary, capacity), _PIECE_SCHEMA
    )
    pieces = materialize(pieces.withColumn("tie_break", monotonically_increasing_id()))
    plan = plan_packing(dict(pieces.groupBy("length").count().collect()), capacity)
    placements = docs.sparkSession.createDataFrame(
        pa.table(
            {
                name: pa.array([getattr(step, name) for step in plan], pa.int64())
                for name in Placement._fields
            }
        )
    )
    if len(plan) <= _MAX_BROADCAST_PLACEMENTS:
        placements = broadcast(placements)

    sort_columns = ["shortness", "doc_id", "piece", "ids_crc32", "tie_break"]
    ranked = number_rows(
        pieces.withColumn("shortness", -col("length")), sort_columns, "number"
    ).rows
    relative_rank = col("number") - 1 - col("first_rank")
    assigned = ranked.join(placements, "length").filter(
        relative_rank.between(0, expr("n_sequences * per_sequence - 1"))
    )
    return assigned.select(
        *pieces.drop("tie_break").columns,
        (
            col("first_sequence")
            + call_function("div", relative_rank, col("per_sequence"))
        ).alias("sequence_id"),
        (
            col("first_offset") + relative_rank % col("per_sequence") * col("length")
        ).alias("offset"),
    )


def _describe_pieces(
    vocabulary: Vocabulary, capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for block in split_batches(batches, "text", BLOCK_BYTES):
        encoder = encoder or Encoder(vocabulary)
        token_ids, lengths = encoder.encode(block["text"])
        pieces, ids_u32 = split_into_pieces(lengths, capacity), token_ids.astype("<u4")
        checksums = [
            zlib.crc32(ids_u32[start:end])
            for start, end in pairwise(counts_to_offsets(pieces.length).tolist())
        ]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(pieces.owner),
                "piece": pieces.number,
                "start": pieces.start,
                "length": pieces.length,
                "ids_crc32": checksums,
            }
        )
