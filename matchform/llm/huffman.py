"""Canonical, length-limited Huffman coding, vectorized over arrays of token ids."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from matchform.llm.arrays import lengths_to_offsets

MAX_CODE_BITS = 24
_LENGTH_BITS = 5


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge (Larmore and Hirschberg, 1990).

    Ids with a count of 0 are not assigned a code and have length 0.
    """
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"cannot code {len(used_ids)} ids in {max_bits} bits, of at most {MAX_CODE_BITS}"
        )
    weights = leaves = counts[used_ids]
    levels = [np.ones(len(used_ids), bool)]
    for _ in range(max_bits - 1):
        weights = np.concatenate([leaves, weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        levels.append(order < len(used_ids))
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass
class HuffmanCode:
    """Canonical Huffman code defined by ``lengths``. Codes are ordered by length, then id, and written MSB first."""

    lengths: np.ndarray

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _in_order(self) -> tuple[np.ndarray, np.ndarray]:
        """The coded ids in canonical order, and the number of maximum-length bit patterns prefixed by each code."""
        ids = np.flatnonzero(self.lengths)
        ids = ids[np.argsort(self.lengths[ids], kind="stable")]
        return ids, 1 << (self._longest - self.lengths[ids].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit word."""
        ids, n_patterns = self._in_order
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = lengths_to_offsets(n_patterns)[:-1].astype(np.uint64) << (
            64 - self._longest
        )
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping each maximum-length bit pattern to the id and length of its leading code."""
        ids, n_patterns = self._in_order
        entries = np.repeat(ids << _LENGTH_BITS | self.lengths[ids], n_patterns).astype(
            np.uint32
        )
        return np.pad(entries, (0, (1 << self._longest) - len(entries)))

    def encode(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty rows of ids, starting each row on a byte boundary.

        Returns the encoded bytes and the bit offset of every id, followed by the end offset.
        """
        ids = ids.astype(np.intp)
        n_bits = self.lengths.take(ids)
        n_bits[bounds[1:] - 1] += (
            -np.add.reduceat(n_bits, bounds[:-1], dtype=np.uint8) % 8
        )
        offsets = lengths_to_offsets(n_bits)
        # Add each code to the 64-bit window starting at its 32-bit word. The low half carries over to the next word.
        word_pairs = np.zeros(offsets[-1] // 32 + 2, np.uint64)
        np.add.at(
            word_pairs,
            offsets[:-1] >> 5,
            self._codes.take(ids) >> (offsets[:-1] & 31).view(np.uint64),
        )
        words = (word_pairs >> 32).astype(np.uint32)
        words[1:] |= word_pairs[:-1].astype(np.uint32)
        return words.astype(">u4").view(np.uint8)[: offsets[-1] // 8], offsets

    def decode(
        self, data: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode blocks of ``sizes`` ids at the given bit ``offsets``, in lockstep with one table lookup per id."""
        n_steps = int(sizes.max(initial=0))
        padding = np.zeros(4 * (n_steps + 2) - len(data) % 4, np.uint8)
        words = np.concatenate([data, padding]).view(">u4").astype(np.uint64)
        word_pairs = words[:-1] << 32 | words[1:]
        offsets = offsets.astype(np.uint64)
        entries = np.empty((n_steps, len(sizes)), np.uint32)
        for entry in entries:
            lookahead = word_pairs.take((offsets >> 5).view(np.int64)) << (offsets & 31)
            entry[:] = self._table.take(
                (lookahead >> (64 - self._longest)).view(np.int64)
            )
            offsets += entry & ((1 << _LENGTH_BITS) - 1)
        return (
            np.ascontiguousarray(entries.T)[np.arange(n_steps) < sizes[:, None]]
            >> _LENGTH_BITS
        )
