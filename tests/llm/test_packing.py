"""Test token IDs against the tokenizer, packing against sequential best fit, and shard write/read round trips."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cohortforge.llm.best_fit import plan_packing
from cohortforge.llm.packing import pack_documents
from cohortforge.llm.token_shards import read_sequences, write_token_shards
from cohortforge.llm.tokens import Encoder, Vocabulary
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_documents_df
from tests.support import assert_same_rows, get_sample_dir, read_table_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file()


@pytest.fixture(scope="module")
def rows():
    sample = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(get_sample_dir("sf0.001"), "documents")
    ]
    return (
        sample
        + EDGE_CASE_DOCUMENTS
        + [(size, " a" * size) for size in (1022, 1023, 1024, 2047)]
    )


def reference_token_ids(vocabulary, texts):
    encodings = Tokenizer.from_str(vocabulary.definition).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def reference_chunks(vocabulary, rows, capacity):
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(vocabulary, [text for _, text in rows])
    ):
        for chunk_idx, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(ids), 0, -capacity))])
        ):
            yield doc_id, chunk_idx, start, ids[start:end]


def reference_best_fit(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def test_cached_word_encoding_matches_full_text_tokenization(vocabulary):
    rng = random.Random(1)
    encoder = Encoder(vocabulary)
    fragments = ["the", "é", "😀", "中", "1", "'s", "'", "!", "<|endoftext|>"]
    fragments += [" ", " ", " ", "\n", "\t", "\u00a0", "\u2003", "\x85"]
    batches = [
        ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
        for _ in range(3)
    ]
    for texts in ([None], *batches, batches[0], ["", None]):
        ids, lengths = encoder.encode(pa.array(texts, pa.string()))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
        ] == reference_token_ids(vocabulary, texts)


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


@pytest.mark.parametrize("capacity", [1, 7, 16, 100])
def test_bulk_packing_matches_sequential_best_fit(capacity):
    rng = random.Random(capacity)
    for _ in range(50):
        lengths = rng.choices(
            rng.choices(range(1, capacity + 1), k=rng.randint(1, 12)),
            k=rng.randrange(150),
        )
        bin_loads = Counter()
        for step in plan_packing(Counter(lengths), capacity):
            for sequence_id in range(
                step.first_sequence, step.first_sequence + step.n_sequences
            ):
                assert bin_loads[sequence_id] == step.first_offset
                bin_loads[sequence_id] += step.per_sequence * step.length
        assert sorted(bin_loads.values()) == reference_best_fit(lengths, capacity)


def test_packing_plan_stays_small_for_trillions_of_chunks():
    rng = random.Random(2)
    assert (
        len(
            plan_packing(
                {length: rng.randrange(10**10) for length in range(1, 1025)}, 1024
            )
        )
        < 10 * 1024
    )


def test_all_chunks_are_packed_contiguously_by_best_fit(spark, vocabulary, rows):
    packed_rows = pack_documents(create_documents_df(spark, rows), vocabulary).collect()
    expected = [
        (*chunk_key, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for *chunk_key, ids in reference_chunks(vocabulary, rows, 1024)
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    bin_loads = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == bin_loads[row.sequence_id]
        bin_loads[row.sequence_id] += row.length
    assert sorted(bin_loads.values()) == reference_best_fit(
        [row.length for row in packed_rows], 1024
    )


def test_shard_round_trip_preserves_all_tokens(spark, vocabulary, rows, tmp_path):
    output_dir = str(tmp_path / "token shärds")
    capacity = 300
    manifest = write_token_shards(
        create_documents_df(spark, rows),
        output_dir,
        vocabulary,
        capacity,
        shard_tokens=30_000,
    ).collect()
    Path(output_dir, "shard-of-a-lost-executor").mkdir()
    assert len(manifest) > 3
    assert sum(entry.n_documents for entry in manifest) == len(rows)
    assert sum(entry.n_tokens for entry in manifest) > 0.97 * capacity * sum(
        entry.n_sequences for entry in manifest
    )

    segments = []
    sequences_by_shard = defaultdict(list)
    for sequence in read_sequences(spark, output_dir).orderBy("sequence").collect():
        ids, bounds = (
            np.frombuffer(sequence.input_ids, "<u2").tolist(),
            sequence.cu_seqlens,
        )
        segments += zip(
            sequence.doc_ids,
            sequence.pieces,
            (ids[start:end] for start, end in pairwise(bounds)),
        )
        positions = [
            position
            for start, end in pairwise([*bounds, capacity])
            for position in range(end - start)
        ]
        assert np.frombuffer(sequence.position_ids, "<u2").tolist() == positions
        assert ids[bounds[-1] :] == [2] * (capacity - bounds[-1])
        sequences_by_shard[sequence.shard].append((ids, len(sequence.pieces)))
    assert_same_rows(
        segments,
        [
            (doc_id, chunk_idx, ids)
            for doc_id, chunk_idx, _, ids in reference_chunks(
                vocabulary, rows, capacity
            )
        ],
    )
    for shard, sequences in sequences_by_shard.items():
        matrix, segment_counts = zip(*sequences)
        assert np.load(
            f"{output_dir}/{shard}/input_ids.npy", mmap_mode="r"
        ).tolist() == list(matrix)
        assert np.load(f"{output_dir}/{shard}/segment_bounds.npy").tolist() == list(
            accumulate(segment_counts, initial=0)
        )
