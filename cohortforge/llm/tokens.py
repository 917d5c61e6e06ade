"""Tokenize text and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cohortforge.llm.arrays import (
    counts_to_offsets,
    expand_counts,
    flatten_text_bytes,
    slice_by_bytes,
)

BLOCK_BYTES = 4 * 1024 * 1024
_MAX_CACHE_BYTES = 48 * 1024 * 1024
_BYTES_PER_CALL = 2048
_AFTER_LETTERS = ".,\n"


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer, serialized as JSON to ship with tasks, and the EOS id appended to each document."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str | None = None, end_id: int = 2) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, defaulting to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
        definition = Path(
            path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
        ).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tok = config.get("pre_tokenizer") or {}
        splits_words = (
            pre_tok.get("type") == "ByteLevel"
            and pre_tok.get("use_regex", True)
            and not pre_tok["add_prefix_space"]
        )
        added = config["added_tokens"]
        delimiters = {" ", *_AFTER_LETTERS}
        spans_words = any(
            delimiters & set(token["content"]) or token["lstrip"] or token["rstrip"]
            for token in added
        )
        if (
            not splits_words
            or spans_words
            or any(config.get(step) for step in ("normalizer", "truncation", "padding"))
        ):
            raise ValueError(
                "Only byte-level tokenizers that keep the text whole and split it by words are supported."
            )
        return cls(definition, end_id)


class Encoder:
    """Produces the same ids as the tokenizer several times faster by caching each distinct word's ids per task.

    Tokens never span a visible character and a following space, or a letter and a following delimiter, so it is
    safe to split text at those boundaries.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._end_id = vocabulary.end_id
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        self._token_bytes = np.zeros(max(sizes) + 1, np.int64)
        self._token_bytes[list(sizes)] = list(sizes.values())
        self.id_type = np.dtype(
            "<u2" if max(max(sizes), vocabulary.end_id) < 2**16 else "<u4"
        )
        self._words = pa.array([], pa.large_binary())
        self._ids = self._tokenize(self._words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts``, with EOS after each text, and the token count per text."""
        data, text_offsets = flatten_text_bytes(texts)
        word_offsets = _word_bounds(data, text_offsets)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return (
            np.insert(encoded.values.to_numpy(), token_offsets[1:], self._end_id),
            np.diff(token_offsets) + 1,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, caching new words until the cache is full."""
        indices = (
            pc.index_in(words, value_set=self._words).fill_null(-1).to_numpy().copy()
        )
        is_new = indices < 0
        new_words = words.filter(is_new)
        indices[is_new] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._tokenize(new_words)])
        if self._words.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Tokenize ``words`` in batches, concatenating them into one string wherever that preserves word boundaries."""
        data, offsets = flatten_text_bytes(words)
        forced_splits = np.setdiff1d(
            offsets, _word_bounds(data, offsets[:0]), assume_unique=True
        )
        splits = np.union1d(
            forced_splits,
            offsets[[chunk.start for chunk in slice_by_bytes(words, _BYTES_PER_CALL)]],
        )
        raw, id_list = data.tobytes(), []
        for start, end in zip(splits.tolist(), splits[1:].tolist()):
            id_list += self._tokenizer.encode_batch_fast(
                [raw[start:end].decode()], add_special_tokens=False
            )[0].ids
        ids = np.array(id_list, self.id_type)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets), ids
        )


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries, including the given ``offsets``.

    A boundary is a space after a visible character, or an ``_AFTER_LETTERS`` delimiter after an ASCII letter.
    Only non-space printable ASCII and U+00C0 to U+07FF count as visible; neither range contains whitespace.
    """
    previous, current = data[:-1], data[1:]
    is_visible = (previous > 0x20) & (previous < 0x7F)
    is_visible[1:] |= (previous[:-1] >= 0xC3) & (previous[:-1] <= 0xDF)
    is_letter = (previous | 0x20) - ord("a") < 26
    is_delimiter = np.any(
        [current == delimiter for delimiter in _AFTER_LETTERS.encode()], axis=0
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & (current == 0x20) | is_letter & is_delimiter
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class Pieces(NamedTuple):
    """Per-piece arrays: document index in the block, piece number, token offset in the document, and token count."""

    owner: np.ndarray
    number: np.ndarray
    start: np.ndarray
    length: np.ndarray


def split_into_pieces(lengths: np.ndarray, capacity: int) -> Pieces:
    """Split documents longer than ``capacity`` tokens without truncation: remainder first, then full-size pieces."""
    counts = -(-lengths // capacity)
    doc_idx, piece_no = expand_counts(counts)
    end = lengths[doc_idx] - (counts[doc_idx] - 1 - piece_no) * capacity
    start = np.maximum(end - capacity, 0)
    return Pieces(doc_idx, piece_no.astype(np.int32), start, end - start)
