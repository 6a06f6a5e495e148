"""Byte-level BPE encoding and decoding using a merge ranks file.

Text is split into pre-tokens, which are encoded in two steps. A vectorized minimal perfect hash lookup resolves all
pre-tokens in a chunk that are already in the vocabulary. Only the misses go through BPE merging. The vocabulary is
broadcast to avoid shuffling the corpus.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Mapping
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from matchform.llm.arrays import (
    from_binary,
    parent_indices,
    to_binary,
    with_arrow_columns,
)
from matchform.llm.columns import decodable_text, repartition_if_small
from matchform.llm.perfect_hash import PerfectHash
from matchform.llm.shipping import broadcast_with_code

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenizer for the default ranks: English contractions, runs of letters, digits or symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_IDS = 1 << 20
_CHUNK_BYTES = 1 << 20
_MAX_CACHED_PIECES = 1 << 18
_MAX_CACHED_PIECE_BYTES = 48


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a pre-token by merging the lowest-ranked adjacent pair (leftmost on ties) until no merges remain.

    Segments form a linked list over the bytes and candidate merges are kept in a heap, giving O(n log n) time for n
    bytes. Candidates invalidated by an earlier merge are skipped when popped.
    """
    size, get_rank = len(piece), ranks.get
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 2))
    merge_heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(merge_heap)
    while merge_heap:
        _, start, end = heappop(merge_heap)
        middle = next_pos[start]
        if next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, size, start
        if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
            heappush(merge_heap, (rank, prev_pos[start], end))
        if end < size and (rank := get_rank(piece[start : next_pos[end]])) is not None:
            heappush(merge_heap, (rank, start, next_pos[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class BytePairCodec:
    """BPE tokenizer in which a token's rank is both its id and its merge priority. It has no special tokens.

    The letters and digits matched by ``pattern`` depend on the Unicode version of the installed ``regex`` module.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        if (
            len(tokens_by_id) < len(ranks)
            or min(tokens_by_id) < 0
            or max(tokens_by_id) >= MAX_IDS
        ):
            raise ValueError(f"ranks must be distinct and lie from 0 to {MAX_IDS - 1}")
        self._pattern = regex.compile(pattern)
        self._tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        )
        self._ids = np.array(sorted(tokens_by_id), np.int32)
        self._whole_tokens = PerfectHash(self._tokens.take(self._ids))

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Load a file with a base64 token and its rank per line. Defaults to ``DEFAULT_RANKS`` in ``TOKENIZER_DIR``."""
        lines = (
            Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line.strip())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_merged"}

    @cached_property
    def _merged(self) -> Callable[[bytes], bytes]:
        """Fallback encoder that merges a pre-token into packed ids, with an LRU cache for short pre-tokens."""
        ranks = dict(zip(self._tokens.take(self._ids).to_pylist(), self._ids.tolist()))

        def encode_piece(piece: bytes) -> bytes:
            return array("i", merge_pairs(piece, ranks)).tobytes()

        encode_cached = lru_cache(_MAX_CACHED_PIECES)(encode_piece)
        return lambda piece: (
            encode_cached(piece)
            if len(piece) <= _MAX_CACHED_PIECE_BYTES
            else encode_piece(piece)
        )

    def _pre_tokens(self, text: str) -> list[str]:
        if self._pattern.groups:
            return [match[0] for match in self._pattern.finditer(text)]
        return self._pattern.findall(text, concurrent=False)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Nulls are treated as empty strings."""
        pieces = pa.array(
            [self._pre_tokens(text or "") for text in texts.to_pylist()],
            pa.list_(pa.large_binary()),
        )
        encoded = pieces.flatten().dictionary_encode()
        indices = self._whole_tokens.find(encoded.dictionary)
        hits = np.flatnonzero(indices >= 0)
        misses = np.flatnonzero(indices < 0)
        hit_ids = to_binary(self._ids[indices[hits]], np.arange(len(hits) + 1))
        merged_ids = list(
            map(
                self._merged,
                encoded.dictionary.take(misses).to_numpy(zero_copy_only=False),
            )
        )
        indices[hits], indices[misses] = np.split(np.arange(len(indices)), [len(hits)])
        packed_ids = pa.concat_arrays(
            [hit_ids, pa.array(merged_ids, pa.large_binary())]
        )
        ids, offsets = from_binary(
            packed_ids.take(indices[encoded.indices.to_numpy()]), np.int32
        )
        return pa.ListArray.from_arrays(
            offsets[pieces.offsets.to_numpy()].astype(np.int32), ids
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list is null or has a null or unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        is_valid = id_lists.is_valid().to_numpy(zero_copy_only=False)
        if tokens.null_count:
            is_valid[
                parent_indices(lengths)[tokens.is_null().to_numpy(zero_copy_only=False)]
            ] = False
        data, offsets = from_binary(tokens, np.uint8)
        return pc.if_else(
            is_valid, to_binary(data, offsets[np.append(0, lengths.cumsum())]), None
        )


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Replace the ``text`` column with token ``ids``, matching tiktoken's ``encode_ordinary``.

    Null or empty text yields an empty list, and invalid UTF-8 bytes become U+FFFD. Very long texts and pre-tokens are
    encoded in a single task without truncation. An existing ``ids`` column is overwritten. All other columns pass
    through and may contain nulls or duplicates. Empty input produces empty output.
    """
    broadcast_codec = broadcast_with_code(docs.sparkSession, codec)
    text_df = repartition_if_small(docs).withColumn("text", decodable_text())

    def encode(chunk: pa.RecordBatch) -> list:
        return [broadcast_codec.value.encode(chunk["text"])]

    return with_arrow_columns(
        text_df, "text", encode, "ids array<int>", ["text"], _CHUNK_BYTES
    )


def decode_ids(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. The ids of a complete text decode to its UTF-8 bytes.

    An empty list yields empty bytes. A null list, or one with a null or unknown id, yields null. An existing
    ``decoded`` column is overwritten, and all other columns pass through. Empty input produces empty output.
    """
    broadcast_codec = broadcast_with_code(df.sparkSession, codec)

    def decode(chunk: pa.RecordBatch) -> list:
        return [broadcast_codec.value.decode(chunk["ids"])]

    return with_arrow_columns(
        df, "ids", decode, "decoded binary", chunk_bytes=_CHUNK_BYTES
    )
