"""Vectorized word splitting and word span removal for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from matchform.functions.hashing import splitmix64
from matchform.llm.arrays import lengths_to_offsets, from_binary, to_binary, to_lists

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
SPANS_TYPE = "array<struct<start:int,end:int>>"
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class Spans(NamedTuple):
    """Word spans, each a row index and a half-open range ``[start, end)`` of word indices within that row."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def from_arrow(cls, span_lists: pa.Array) -> Spans:
        flat = span_lists.flatten()
        row = np.repeat(
            np.arange(len(span_lists)),
            pc.list_value_length(span_lists).fill_null(0).to_numpy(),
        )
        return cls(row, flat.field("start").to_numpy(), flat.field("end").to_numpy())

    def to_arrow(self, n_rows: int) -> pa.Array:
        """Convert to an Arrow array with one list per row. The spans must already be merged."""
        pairs = pa.StructArray.from_arrays(
            [self.start.astype(np.int32), self.end.astype(np.int32)], ["start", "end"]
        )
        return to_lists(pairs, self.row, n_rows)

    def merged(self, *others: Spans) -> Spans:
        """Merge overlapping and adjacent spans and return them in sorted order."""
        row, start, end = (
            np.concatenate(parts).astype(np.int64) for parts in zip(self, *others)
        )
        starts = np.sort(row << 32 | start)
        ends = np.sort(row << 32 | end)
        is_gap = starts[1:] > ends[:-1]
        starts = np.append(starts[:1], starts[1:][is_gap])
        ends = np.append(ends[:-1][is_gap], ends[-1:])
        return Spans(starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF)

    def words_per_row(self, n_rows: int) -> np.ndarray:
        return np.bincount(self.row, self.end - self.start, n_rows).astype(np.int64)


class Words:
    """Texts split into words on ASCII ``separators``, which must include the space. Null texts have no words.

    Words are indexed across the whole batch: text ``i`` has ``counts[i]`` words, starting at index ``bounds[i]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self._texts = texts
        empty, space = pa.array([b"", b" "], pa.large_binary())
        padded = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, space
        )
        data, self._text_starts = from_binary(padded, np.uint8)
        self._data = data.tobytes()
        in_word = np.frombuffer(
            self._data.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        # Alternating start and end byte offsets of the words.
        self._edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self.bounds = np.searchsorted(self._edges, self._text_starts) // 2
        self.counts = np.diff(self.bounds)

    def encode(self, fold_case: bool = False) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and dictionary. Case folding is ASCII-only."""
        data = np.frombuffer(self._data.lower() if fold_case else self._data, np.uint8)
        words_and_gaps = to_binary(data, np.append(self._edges, len(data)))
        encoded = words_and_gaps.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def line_numbers(self) -> np.ndarray:
        """Return the number of newlines before each word, counted across the whole batch."""
        return np.searchsorted(
            np.flatnonzero(np.frombuffer(self._data, np.uint8) == ord("\n")),
            self._edges[::2],
        )

    def text_after(self, row: int, n_words: int) -> tuple[bytes, int, int]:
        """Return the batch's byte buffer and the start and end offsets of a row's text after its first ``n_words``."""
        return (
            self._data,
            self._edges[2 * (self.bounds[row] + n_words) - 1],
            self._text_starts[row + 1],
        )

    def words_before(self, row: int, offset: int) -> int:
        """Count the words in a row that start before ``offset`` in the batch's byte buffer."""
        return int((self._edges.searchsorted(offset) + 1) // 2 - self.bounds[row])

    def without(self, spans: Spans) -> pa.Array:
        """Return the texts with the merged ``spans`` and their trailing separators removed, preserving other bytes."""
        if not len(spans.row):
            return self._texts
        data, offsets = from_binary(self._texts, np.uint8)
        word_starts = np.append(self._edges[::2], len(self._data))
        first_word = self.bounds[spans.row]
        text_end = offsets[spans.row + 1]
        byte_start = word_starts[first_word + spans.start] - spans.row
        byte_end = np.minimum(word_starts[first_word + spans.end] - spans.row, text_end)
        run_lengths = np.diff(
            np.column_stack([byte_start, byte_end]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        n_removed = lengths_to_offsets(
            np.bincount(spans.row, byte_end - byte_start, len(self.counts)).astype(
                np.int64
            )
        )
        texts = (
            to_binary(data[keep_mask], offsets - n_removed)
            .view(pa.large_string())
            .cast(self._texts.type)
        )
        is_truncated = (
            np.bincount(spans.row[byte_end == text_end], minlength=len(texts)) > 0
        )
        texts = pc.if_else(is_truncated, pc.ascii_rtrim_whitespace(texts), texts)
        return pc.if_else(self._texts.is_valid(), texts, None)


def word_hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``length`` word hashes, including windows that span texts."""
    n_windows = max(len(hashes) - length + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(length):
        combined *= _ODD_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return splitmix64(combined)
