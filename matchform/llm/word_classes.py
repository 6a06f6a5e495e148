"""Hierarchical frequency-based word classes, with one leaf per word for a vocabulary of any size."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from matchform.llm.arrays import lengths_to_offsets

LEAF = -1


class TreeLevel(NamedTuple):
    """For each word that reaches a level: its input index, its class's first word and shape, and the branch taken."""

    at: np.ndarray
    first: np.ndarray
    shape: np.ndarray
    branch: np.ndarray


@dataclass(frozen=True)
class ClassTree:
    """A tree of word index ranges (classes), each split into words or subclasses of roughly equal total count.

    Classes of equally frequent words share a *shape* if they have the same size. Only shapes are stored, so the tables
    scale with the number of distinct counts rather than the vocabulary size. Each table has one row per shape and one
    column per branch. They hold the branch's log probability within its class, its own shape, and its start offset in
    the concatenation of all shapes.
    """

    log_shares: np.ndarray
    shapes: np.ndarray
    starts: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, n_words: np.ndarray, n_classes: int
    ) -> ClassTree:
        """Build a tree from runs of ``n_words[i]`` words that each occur ``counts[i]`` times. Both must be positive."""
        cum_words = lengths_to_offsets(n_words).astype(float)
        cum_tokens = lengths_to_offsets(counts * n_words).astype(float)

        def split_ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            splits = [start]
            high = np.interp(end, cum_words, cum_tokens)
            for branch in range(n_classes):
                n_remaining = np.maximum(np.minimum(end - start, n_classes) - branch, 1)
                low = np.interp(splits[-1], cum_words, cum_tokens)
                target = np.rint(
                    np.interp(low + (high - low) / n_remaining, cum_tokens, cum_words)
                ).astype(np.int64)
                splits.append(
                    np.minimum(
                        np.maximum(target, splits[-1] + 1), end - n_remaining + 1
                    )
                )
            return np.column_stack(splits)

        levels, shapes, start, end = (
            [],
            [],
            np.zeros(1, np.int64),
            np.array([n_words.sum()]),
        )
        while len(start):
            levels.append(split_ranges(start, end))
            is_class = np.diff(levels[-1]) > 1
            start, end = levels[-1][:, :-1][is_class], levels[-1][:, 1:][is_class]
            shape_keys = np.where(
                end <= cum_words[cum_words.searchsorted(start, "right")],
                start - end,
                start,
            )
            _, unique_idx, shape_idx = np.unique(
                shape_keys, return_index=True, return_inverse=True
            )
            shapes.append(np.full(is_class.shape, LEAF))
            shapes[-1][is_class] = sum(map(len, levels)) + shape_idx
            start, end = start[unique_idx], end[unique_idx]
        splits = np.concatenate(levels)
        branch_counts = np.diff(np.interp(splits, cum_words, cum_tokens))
        with np.errstate(divide="ignore"):
            log_probs = np.log(
                branch_counts / branch_counts.sum(axis=1, keepdims=True)
            ).astype(np.float32)
        return cls(
            log_probs,
            np.concatenate(shapes),
            lengths_to_offsets(np.diff(splits).ravel())[:-1].reshape(-1, n_classes),
        )

    def descend(self, words: np.ndarray) -> Iterator[TreeLevel]:
        """Traverse the tree from the root to each word's leaf, yielding one level at a time."""
        active_idx = np.arange(len(words))
        class_start = np.zeros(len(words), np.int64)
        shape = np.zeros_like(class_start)
        while len(active_idx):
            shape_offset = self.starts[shape, 0]
            branch = (
                self.starts.ravel().searchsorted(
                    shape_offset + words[active_idx] - class_start, "right"
                )
                - 1
            )
            yield TreeLevel(
                active_idx, class_start, shape, branch - shape * self.starts.shape[1]
            )
            class_start = class_start + self.starts.take(branch) - shape_offset
            shape = self.shapes.take(branch)
            non_leaf_idx = np.flatnonzero(shape != LEAF)
            active_idx = active_idx[non_leaf_idx]
            class_start = class_start[non_leaf_idx]
            shape = shape[non_leaf_idx]
