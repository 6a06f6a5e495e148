"""Partition a vocabulary into shards of equal token count, each of which counts, trains on and scores its own words.

Each word has a 64-bit id: a *group* prefix shared by similarly spelled words, followed by a hash of all its bytes. Ids
are range-partitioned, so tokens are routed without a lookup and all occurrences of a word land in the same shard. Only
words too frequent for this (hot keys) are listed explicitly. The first-tier model predicts a *leaf*, either a listed
word or a shard, and the shard's own model then predicts the word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matchform.functions.hashing import splitmix64
from matchform.llm.arrays import from_binary, numbered, index_in, run_start_mask
from matchform.llm.maxent import MaxEntModel, Tokens
from matchform.llm.words import word_hashes

GROUP_BITS = 12
HASH_BITS = 64 - GROUP_BITS
_TOKENS_PER_ROW = 4


def word_ids(words: pa.Array) -> np.ndarray:
    """Compute word ids. The group flags a trailing digit or punctuation and lossily encodes the first two bytes."""
    data, offsets = from_binary(words, np.uint8)
    data = np.append(data, np.uint8(0))
    last_idx = offsets[1:] - 1
    first = data[offsets[:-1]].astype(np.int64)
    second = data[np.minimum(offsets[:-1] + 1, last_idx)]
    group = (
        (data[last_idx] < ord("A")) << 11
        | (first >> 5 == ord("a") >> 5) << 10
        | (first & 31) << 5
        | second & 31
    )
    return (group * (np.diff(offsets) > 0)).astype(
        np.uint64
    ) << HASH_BITS | word_hashes(words) >> GROUP_BITS


def ids_to_fingerprints(ids: np.ndarray) -> np.ndarray:
    return (ids >> 32).astype(np.uint32)


class TokenLookup(NamedTuple):
    """Each token's leaf and its word's training count. The count is -1 if it is only available in the shard."""

    leaves: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class VocabularyLayout:
    """Sorted frequent word ids (``listed``), their training ``counts``, and per-group token counts for other words.

    A listed word with a count of 0 is frequent only outside the training set and does not get its own leaf.
    """

    listed: np.ndarray
    counts: np.ndarray
    group_tokens: np.ndarray
    n_shards: int

    @property
    def shard_weight(self) -> int:
        """Training tokens per shard (at least one), plus one pseudocount shared by its out-of-vocabulary words."""
        return max(int(self.group_tokens.sum()) // self.n_shards, 1) + 1

    @property
    def unknown_score(self) -> float:
        return -math.log10(self.shard_weight)

    def shard_of(self, ids: np.ndarray) -> np.ndarray:
        widths = self.group_tokens * (self.n_shards / max(self.group_tokens.sum(), 1))
        group = (ids >> HASH_BITS).view(np.int64)
        frac = (ids & (1 << HASH_BITS) - 1).view(np.int64) * 0.5**HASH_BITS
        positions = (widths.cumsum() - widths).take(group) + widths.take(group) * frac
        return np.minimum(positions.astype(np.int64), self.n_shards - 1)

    def places(self, ids: np.ndarray) -> np.ndarray:
        """Return the index of each id in ``listed``, or -1 if it is absent."""
        return index_in(pa.array(ids), pa.array(self.listed))

    def look_up(self, ids: np.ndarray) -> TokenLookup:
        """Look up each id's leaf and count. In leaf order, each shard is followed by the listed words in its range."""
        is_known = self.counts > 0
        listed_idx = self.places(ids)
        listed_shards = self.shard_of(self.listed)
        unlisted_idx = np.flatnonzero(listed_idx < 0)

        def get_shard_leaves(shards: np.ndarray) -> np.ndarray:
            return shards + listed_shards[is_known].searchsorted(shards)

        listed_leaves = np.where(
            is_known, listed_shards + is_known.cumsum(), get_shard_leaves(listed_shards)
        )
        leaves, counts = (
            np.append(values, -1).take(listed_idx)
            for values in (listed_leaves, self.counts)
        )
        inverse, shards = numbered(self.shard_of(ids.take(unlisted_idx)))
        leaves[unlisted_idx] = get_shard_leaves(shards).take(inverse)
        return TokenLookup(leaves, counts)

    def first_tier(self, n_classes: int, hash_bits: int) -> MaxEntModel:
        """Build the untrained first-tier model over the leaves."""
        is_known = self.counts > 0
        shards_between = np.diff(
            self.shard_of(self.listed[is_known]), prepend=-1, append=self.n_shards - 1
        )
        insert_idx = np.arange(1, len(shards_between))
        weights = np.insert(
            np.full(len(shards_between), self.shard_weight),
            insert_idx,
            self.counts[is_known] + 1,
        )
        sizes = np.insert(shards_between, insert_idx, 1)
        return MaxEntModel.from_counts(
            weights[sizes > 0], n_classes, hash_bits, sizes[sizes > 0], 32 - GROUP_BITS
        )


class WordShard(NamedTuple):
    """The word index and training count for each token in a shard, and a model of the words seen in training."""

    words: np.ndarray
    counts: np.ndarray
    model: MaxEntModel | None

    @classmethod
    def train(
        cls,
        tokens: Tokens,
        random_keys: np.ndarray,
        is_training: np.ndarray,
        n_classes: int,
    ) -> WordShard:
        """Fit on the training tokens, given as word ids, sizing the hash tables in proportion to the token count.

        Tokens are shuffled by a hash of their content and random key, so the result does not depend on input order.
        """
        inverse, ids = numbered(tokens.words)
        counts = np.bincount(inverse[is_training], minlength=len(ids))
        if not counts.any():
            return cls(inverse, counts[inverse], None)
        groups = ids >> HASH_BITS
        known = np.flatnonzero(counts)
        known = known[np.lexsort((ids[known], -counts[known], groups[known]))]
        word_idx = np.zeros(len(ids), np.int32)
        word_idx[known] = np.arange(len(known))
        runs = np.flatnonzero(run_start_mask(counts[known]))
        hash_bits = (int(counts.sum()) // _TOKENS_PER_ROW + 1).bit_length()
        model = MaxEntModel.from_counts(
            counts[known[runs]], n_classes, hash_bits, np.diff(runs, append=len(known))
        )
        sort_keys = splitmix64(tokens.words + random_keys)
        for context_words in tokens.history:
            sort_keys = splitmix64(sort_keys + context_words)
        words = word_idx[inverse]
        order = np.flatnonzero(is_training)[np.argsort(sort_keys[is_training])]
        new_random_keys = splitmix64(np.arange(len(order), dtype=np.uint64)).astype(
            np.uint32
        )
        model.learn(
            Tokens(words[order], tokens.history.take(order, axis=1)), new_random_keys
        )
        return cls(words, counts[inverse], model)
