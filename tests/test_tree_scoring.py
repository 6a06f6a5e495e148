"""Tests for scoring rows with one batch of a forest's subtrees."""

import numpy as np

from matchform.models.trees.grafts import CompactSubtrees
from matchform.models.trees.nodes import LEAF, VOTE_SCALE, Level, Nodes
from matchform.models.trees.trunks import TopTrees


def test_subtrees_are_traversed_only_for_rows_in_their_cells(monkeypatch):
    levels = [Level.of_leaves(np.zeros((size, 5))) for size in (1, 2)]
    levels[0].feature[:], levels[0].threshold[:] = 0, 989.5
    top_trees = TopTrees(
        ["x"],
        None,
        Nodes.from_levels(levels),
        np.zeros(3, int),
        np.zeros(3),
        None,
        None,
        None,
    )
    right_subtree = CompactSubtrees(*map(np.array, ([2], [0], [LEAF], [0.25], [0])))
    descend, traversal_sizes = Nodes.descend, []
    monkeypatch.setattr(
        Nodes,
        "descend",
        lambda *args: traversal_sizes.append(len(args[-1])) or descend(*args),
    )
    votes, _, _ = right_subtree.votes(top_trees, np.arange(1_000.0)[:, None])
    assert (
        votes.tolist() == [0] * 990 + [VOTE_SCALE // 4] * 10
        and sum(traversal_sizes) == 10
    )
