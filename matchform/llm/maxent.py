"""A hashed maximum-entropy model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

A word is predicted with one softmax per level of the class hierarchy. Each softmax sums the class's unigram row and
one weight row per context feature, indexed by hashing the class and the feature's whole words. The top levels can also
use the groups of the preceding words, which are informative even when those words are rare or out of vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from matchform.functions.hashing import splitmix64
from matchform.llm.arrays import ranges
from matchform.llm.word_classes import ClassTree

# Token lags for each feature: the bigram, the trigram and two skip bigrams.
FEATURES = ((1,), (1, 2), (2,), (3,))
GROUP_DISTANCES = (1, 2)
GROUP_LEVELS = 2
HISTORY_LENGTH = 3
START_PADDING = 2**32 - 1
GOLDEN_RATIO = 0x9E3779B97F4A7C15
_BATCH_TOKENS = 4096
_MAX_WEIGHT = 10.0
_CACHE_LINE = 64
_PATH_DTYPE = np.dtype([("hash", np.int64), ("shape", np.int32), ("branch", np.int32)])
# Stochastic gradient ascent: minimum batches per epoch, and damping for the first updates to a weight row.
_MIN_BATCHES = 64
_DAMPING = 3.0


class Tokens(NamedTuple):
    """Word ids, with the 32-bit context ids of the preceding words as rows of ``history``, most recent first."""

    words: np.ndarray
    history: np.ndarray

    @classmethod
    def of(
        cls,
        words: np.ndarray,
        offsets: np.ndarray,
        context_ids: np.ndarray | None = None,
    ) -> Tokens:
        """Build tokens from a ragged array with one non-empty row per document. Context ids default to word ids."""
        history = np.empty((HISTORY_LENGTH, len(words)), np.uint32)
        source = words if context_ids is None else context_ids
        for lagged in history:
            lagged[1:] = source[:-1]
            lagged[offsets[:-1]], source = START_PADDING, lagged
        return cls(words, history)


def token_random_keys(seeds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a pseudorandom key for each token, determined by its document's seed and its position."""
    return splitmix64(ranges(seeds, np.diff(offsets)).view(np.uint64)).astype(np.uint32)


def _aligned_zeros(*shape: int) -> np.ndarray:
    """Allocate cache-aligned zeros. Random reads of a row spanning two cache lines take nearly twice as long."""
    buffer = np.zeros(math.prod(shape) + _CACHE_LINE, np.float32)
    return buffer[-buffer.ctypes.data % _CACHE_LINE // buffer.itemsize :][
        : math.prod(shape)
    ].reshape(shape)


class _Softmax(NamedTuple):
    """One tree level of a batch: token indices, their row in each weight table, unnormalised odds and outcomes."""

    level: int
    at: np.ndarray
    rows: np.ndarray
    odds: np.ndarray
    outcome: np.ndarray

    def drawn(self, random_keys: np.ndarray) -> np.ndarray:
        """Sample outcomes from the odds. Observed minus sampled is an unbiased estimate of the score gradient."""
        cdf = self.odds.T.copy()
        for previous, current in pairwise(cdf):
            current += previous
        uniform = (
            random_keys.take(self.at) * pow(GOLDEN_RATIO, self.level, 2**32)
        ).astype(np.float32) * np.float32(2**-32)
        return (
            (cdf[:-1] < cdf[-1] * uniform)
            .view(np.uint8)
            .sum(axis=0, dtype=np.uint8)
            .astype(np.intp)
        )


@dataclass
class MaxEntModel:
    """``unigram`` holds the class tree and its unigram probabilities. ``weights`` has one table per feature.

    If ``group_shift`` is set, a word's group is its context id shifted right by that many bits.
    """

    unigram: ClassTree
    weights: np.ndarray
    group_shift: int = 0

    @classmethod
    def from_counts(
        cls,
        counts: np.ndarray,
        n_classes: int,
        hash_bits: int,
        n_words: np.ndarray | None = None,
        group_shift: int = 0,
    ) -> MaxEntModel:
        """Initialise a model that predicts each word's relative frequency, regardless of context.

        Each count covers one word, or the number of consecutive words given by ``n_words``.
        """
        unigram = ClassTree.from_counts(
            counts, np.ones_like(counts) if n_words is None else n_words, n_classes
        )
        n_tables = len(FEATURES) + len(GROUP_DISTANCES) * bool(group_shift)
        return cls(
            unigram, _aligned_zeros(n_tables, 1 << hash_bits, n_classes), group_shift
        )

    def token_scores(self, tokens: Tokens) -> np.ndarray:
        """Return the log10 probability of each token, given its history."""
        probabilities = np.ones(len(tokens.words))
        for _, indices, _, odds, outcome in self._softmaxes(tokens):
            # Unlike a BLAS product, einsum rounds every row the same way, so scores do not depend on batch position.
            totals = np.einsum("ij->i", odds)
            probabilities[indices] *= (
                odds.take(np.arange(0, odds.size, odds.shape[1]) + outcome) / totals
            )
        return np.log10(probabilities)

    def log10_probabilities(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        context_ids: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log10 probability of each document."""
        return np.add.reduceat(
            self.token_scores(Tokens.of(words, offsets, context_ids)), offsets[:-1]
        )

    def tally(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        seeds: np.ndarray,
        counts: np.ndarray,
        context_ids: np.ndarray | None = None,
    ) -> None:
        """Accumulate each weight's observed feature-outcome count in ``counts[..., 0]``, and its count for outcomes
        sampled from the model in ``counts[..., 1]``.

        The difference is an unbiased estimate of the log-likelihood gradient. Sampling hashes the document's seed and
        the token position, and the counts are integers, so their sum does not depend on how documents are partitioned.
        """
        random_keys = token_random_keys(seeds, offsets)
        flat_counts = counts.reshape(-1)
        for softmax in self._softmaxes(Tokens.of(words, offsets, context_ids)):
            row_starts = 2 * self.weights.shape[2] * softmax.rows
            for column in (2 * softmax.outcome, 2 * softmax.drawn(random_keys) + 1):
                np.add.at(
                    flat_counts,
                    (row_starts + column).ravel(),
                    flat_counts.dtype.type(1),
                )

    def learn(self, tokens: Tokens, random_keys: np.ndarray) -> None:
        """Run one epoch of stochastic gradient ascent in place. The tokens must already be shuffled.

        A row's step size decays with the square root of its update count, and is split among its updates in a batch.
        """
        flat_weights = self.weights.reshape(-1)
        update_counts = np.zeros(np.prod(self.weights.shape[:2]), np.float32)
        for softmax in self._softmaxes(tokens, is_learning=True):
            prev_counts = update_counts.take(softmax.rows)
            row_starts = self.weights.shape[2] * softmax.rows
            np.add.at(update_counts, softmax.rows.ravel(), np.float32(1))
            step_sizes = (
                1
                / (
                    np.sqrt(prev_counts)
                    + update_counts.take(softmax.rows)
                    - prev_counts
                    + _DAMPING
                ).ravel()
            )
            np.add.at(flat_weights, (row_starts + softmax.outcome).ravel(), step_sizes)
            np.add.at(
                flat_weights,
                (row_starts + softmax.drawn(random_keys)).ravel(),
                -step_sizes,
            )

    def _hashed(self, values: np.ndarray) -> np.ndarray:
        """Hash each unsigned integer to a row index in a weight table."""
        return (values * GOLDEN_RATIO >> 65 - self.weights.shape[1].bit_length()).view(
            np.int64
        )

    def _contexts(self, history: np.ndarray) -> np.ndarray:
        """Hash each token's context words or group to one row per table, as an index into the stacked tables."""
        contexts = np.zeros((len(self.weights), history.shape[1]), np.uint64)
        for context, (first_lag, *other_lags) in zip(contexts, FEATURES):
            context[:] = history[first_lag - 1]
            for lag in other_lags:
                context <<= 32
                context |= history[lag - 1]
        for context, lag in zip(contexts[len(FEATURES) :], GROUP_DISTANCES):
            context[:] = history[lag - 1] >> self.group_shift
        return (
            self._hashed(contexts)
            + self.weights.shape[1] * np.arange(len(contexts))[:, None]
        )

    def _paths(self, words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each word's tree depth and its class hash, shape and branch at each level, indexed by word id."""
        depths = np.zeros(int(words.max(initial=0)) + 1, np.uint8)
        levels = []
        depths[words] = 1
        unique_words = np.flatnonzero(depths)
        for level, step in enumerate(self.unigram.descend(unique_words), 1):
            hashes = self._hashed(
                splitmix64((step.first + (level << 48)).view(np.uint64))
            )
            levels.append(np.zeros(len(depths), _PATH_DTYPE))
            depths[unique_words[step.at]] = level
            levels[-1][unique_words[step.at]] = np.rec.fromarrays(
                [hashes, step.shape, step.branch], _PATH_DTYPE
            )
        return depths, levels

    def _softmaxes(
        self, tokens: Tokens, is_learning: bool = False
    ) -> Iterator[_Softmax]:
        """Yield a softmax per batch and level. Batches are sorted deepest first, so each level's tokens are a prefix.

        When the weights are not being updated, they are exponentiated once and their rows are multiplied.
        """
        (depths, levels), n_tokens = self._paths(tokens.words), len(tokens.words)
        priors = self.unigram.log_shares
        tables = self.weights.reshape(-1, self.weights.shape[2])
        batch_size = min(_BATCH_TOKENS, n_tokens // _MIN_BATCHES + 1)
        combine = np.add
        if not is_learning:
            priors = np.exp(priors)
            tables = np.exp(tables, out=_aligned_zeros(*tables.shape))
            batch_size, combine = _BATCH_TOKENS, np.multiply
        for start in range(0, n_tokens, batch_size):
            batch_depths = depths.take(tokens.words[start : start + batch_size])
            indices = start + np.argsort(~batch_depths, kind="stable")
            words = tokens.words.take(indices).astype(np.intp)
            contexts = self._contexts(tokens.history.take(indices, axis=1))
            level_counts = len(indices) - np.bincount(batch_depths).cumsum()[:-1]
            for level, (path, count) in enumerate(zip(levels, level_counts), 1):
                steps = path.take(words[:count])
                hashes, shape, branch = (
                    steps[name].astype(np.int64) for name in _PATH_DTYPE.names
                )
                rows = (
                    contexts[: None if level <= GROUP_LEVELS else len(FEATURES), :count]
                    ^ hashes
                )
                odds = priors.take(shape, axis=0)
                for row in rows:
                    combine(odds, tables.take(row, axis=0), out=odds)
                yield _Softmax(
                    level,
                    indices[:count],
                    rows,
                    np.exp(odds) if is_learning else odds,
                    branch,
                )


class GradientAscent:
    """Updates a model from aggregated counts, scaling down each weight's step by its accumulated curvature."""

    def __init__(
        self,
        model: MaxEntModel,
        learning_rate: float = 0.5,
        decay: float = 0.5,
        damping: float = 3.0,
    ):
        self.model = model
        self._rate = learning_rate
        self._memory = decay
        self._damping = damping
        self._curvature = np.zeros(model.weights.size, np.float32)

    def step(
        self, indices: np.ndarray, observed: np.ndarray, expected: np.ndarray
    ) -> None:
        weights = self.model.weights.reshape(-1)
        decayed = self._memory * self._curvature[indices]
        self._curvature[indices], prior = (
            decayed + (observed + expected) / 2,
            decayed + self._damping,
        )
        # Use the log ratio, as in iterative scaling: a linear step undershoots when a count is far from expected.
        updated = weights[indices] + self._rate * np.log(
            (observed + prior) / (expected + prior)
        )
        weights[indices] = np.clip(updated, -_MAX_WEIGHT, _MAX_WEIGHT)
