"""A minimal, inference-only representation of a batch of subtrees, used for broadcast scoring."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from matchform.models.trees.nodes import LEAF, Nodes, DecisionPaths, to_votes
from matchform.models.trees.trunks import Subtrees, TopTrees

_PAIRS_PER_CHUNK = 20_000


class CompactSubtrees(NamedTuple):
    """The subtrees below ``cells``, rooted at ``roots``. ``value`` holds a split threshold or a leaf probability."""

    cells: np.ndarray
    roots: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, top_trees: TopTrees, subtrees: Subtrees) -> CompactSubtrees:
        cells, nodes = subtrees
        value = np.where(
            nodes.feature == LEAF,
            top_trees.tree_above(subtrees).growth.share(nodes.tally),
            nodes.threshold,
        )
        return cls(cells, np.arange(len(cells)), nodes.feature, value, nodes.left)

    @classmethod
    def joined(cls, parts: Iterable[CompactSubtrees]) -> CompactSubtrees:
        reindexed, offset = [], 0
        for part in parts:
            reindexed.append(
                part._replace(roots=offset + part.roots, left=offset + part.left)
            )
            offset += len(part.feature)
        return cls(*map(np.concatenate, zip(*reindexed)))

    def _arrivals(
        self, top_trees: TopTrees, x: np.ndarray
    ) -> Iterator[list[tuple[int, np.ndarray]]]:
        """Route ``x`` through the top trees and yield chunks of (index into ``cells``, row indices) pairs."""
        index_by_cell = {cell: i for i, cell in enumerate(self.cells.tolist())}
        chunk = []
        n_pairs = 0
        for cell, rows in DecisionPaths(top_trees.nodes, self.cells).follow_all(
            np.asfortranarray(x)
        ):
            if cell in index_by_cell:
                chunk.append((index_by_cell[cell], rows))
                n_pairs += len(rows)
            if n_pairs >= _PAIRS_PER_CHUNK:
                yield chunk
                chunk, n_pairs = [], 0
        if chunk:
            yield chunk

    def votes(
        self, top_trees: TopTrees, x: np.ndarray, row_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each row's vote sum and, if ``row_ids`` is given, its out-of-bag vote sum and tree count."""
        nodes = Nodes(
            depth=None,
            feature=self.feature,
            threshold=self.value,
            tally=None,
            left=self.left,
        )
        totals = np.zeros((3, len(x)), np.int64)
        for chunk in self._arrivals(top_trees, x):
            cell_indices, rows_per_cell = zip(*chunk)
            cell_idx = np.repeat(cell_indices, list(map(len, rows_per_cell)))
            row_idx = np.concatenate(rows_per_cell)
            leaf_votes = to_votes(
                self.value.take(nodes.descend(x, row_idx, self.roots.take(cell_idx)))
            )
            np.add.at(totals[0], row_idx, leaf_votes)
            if row_ids is not None:
                oob_idx = np.flatnonzero(
                    top_trees.trees.draws(
                        top_trees.tree_of[self.cells[cell_idx]], row_ids.take(row_idx)
                    )
                    == 0
                )
                np.add.at(totals[1], row_idx.take(oob_idx), leaf_votes.take(oob_idx))
                np.add.at(totals[2], row_idx.take(oob_idx), 1)
        return totals
