"""An FM-index (Ferragina and Manzini, 2000) over one shard's words, with vectorized phrase search."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from matchform.llm.arrays import lengths_to_offsets, run_start_mask

_MAX_PACKED_SYMBOLS = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be the only 0.

    Uses prefix doubling: sort suffixes by a short prefix, then double the prefix length until no ties remain.
    """
    size = len(symbols)
    bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // bits_per_symbol, _MAX_PACKED_SYMBOLS, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: size - offset] |= symbols[offset:]
    suffixes = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    tied = slots = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        suffixes[slots] = tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        ranks[tied] = np.maximum.accumulate(slots * is_run_start)
        still_tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        tied, slots = tied[still_tied], slots[still_tied]
        keys = ranks[tied] * size + ranks[tied + prefix_length]
        prefix_length *= 2
    return suffixes


class BitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, words: np.ndarray, size: int):
        self.words, self.size = words, size
        self._ones_before = lengths_to_offsets(np.bitwise_count(words))
        self.n_zeros = size - self._ones_before[-1]

    @classmethod
    def of(cls, bits: np.ndarray) -> BitVector:
        packed = np.packbits(bits, bitorder="little")
        n_words = len(bits) // 64 + 1
        return cls(
            np.pad(packed, (0, 8 * n_words - len(packed))).view("<u8"), len(bits)
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree stored as one bit vector per level, least significant bit first.

    Each level stably partitions zeros before ones, so the leaves are sorted. Traversing from a position for a given
    symbol therefore yields the number of smaller symbols plus the symbol's rank at that position.
    """

    def __init__(self, levels: Sequence[BitVector]):
        self.levels = levels

    @classmethod
    def of(cls, symbols: np.ndarray) -> WaveletTree:
        levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            levels.append(BitVector.of(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        return cls(levels)

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the LF-mapping of each position and symbol, defaulting to the symbol stored at that position."""
        for bit, level in enumerate(self.levels):
            is_set = (
                level.at(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            n_ones = level.rank(positions)
            positions = np.where(is_set, level.n_zeros + n_ones, positions - n_ones)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform (BWT) of a text, with a sampled suffix array."""

    def __init__(
        self, transform: WaveletTree, is_sampled: BitVector, samples: np.ndarray
    ):
        self._transform = transform
        self._is_sampled = is_sampled
        self._samples = samples

    @classmethod
    def of(cls, symbols: np.ndarray, sample_interval: int = 16) -> FMIndex:
        """Build an index over positive symbols, sampling one suffix every ``sample_interval`` text positions."""
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes // sample_interval * sample_interval == suffixes
        return cls(
            WaveletTree.of(symbols[suffixes - 1]),
            BitVector.of(is_sampled),
            suffixes[is_sampled],
        )

    def stored(self) -> tuple[int, bytes, bytes]:
        """Serialize to the BWT length, the packed sample mask and wavelet levels, and the suffix array samples."""
        bits = b"".join(
            vector.words.tobytes()
            for vector in (self._is_sampled, *self._transform.levels)
        )
        return self._is_sampled.size, bits, self._samples.astype("<u4").tobytes()

    @classmethod
    def restored(cls, size: int, bits: bytes, samples: bytes) -> FMIndex:
        vectors = np.frombuffer(bits, "<u8").reshape(-1, size // 64 + 1)
        is_sampled, *levels = (BitVector(words, size) for words in vectors)
        return cls(WaveletTree(levels), is_sampled, np.frombuffer(samples, "<u4"))

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each phrase's suffix array range, using backward search.

        Each phrase is a row of symbols that occur in the text, left-padded with zeros.
        """
        bounds = np.repeat([[0], [self._is_sampled.size]], len(phrases), axis=1)
        active = np.arange(len(phrases))
        for symbols in phrases.T[::-1]:
            active = active[
                (symbols[active] > 0) & (bounds[0, active] < bounds[1, active])
            ]
            bounds[:, active] = self._transform.sorted_rank(
                bounds[:, active], symbols[active]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Map suffix array indices to text positions by stepping back to a sampled suffix."""
        positions = np.empty(len(suffixes), np.int64)
        pending = np.arange(len(suffixes))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled.at(suffixes)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(suffixes[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            suffixes = self._transform.sorted_rank(suffixes[~is_sampled])
            steps += 1
        return positions
