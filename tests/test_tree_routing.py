"""Tests for routing rows to the tasks that build their cells' subtrees."""

import numpy as np

from matchform.models.training import Batch
from matchform.models.trees.nodes import Level, Nodes
from matchform.models.trees.trunks import NO_TASK, TopTrees


def test_routing_emits_a_separate_batch_per_task():
    rng = np.random.default_rng(0)
    ids = np.arange(2_000)
    x = rng.normal(size=(len(ids), 3))
    levels = [Level.of_leaves(np.zeros((size, 5))) for size in (10, 20)]
    levels[0].feature[:], levels[0].threshold[:] = rng.integers(0, 3, 10), rng.uniform(
        -1, 1, 10
    )
    node_to_tree = np.r_[:10, np.arange(20) // 2]
    node_to_task = np.r_[[NO_TASK] * 10, :20]
    top_trees = TopTrees(
        list("abc"),
        None,
        Nodes.from_levels(levels),
        node_to_tree,
        None,
        node_to_task,
        np.zeros(0),
        None,
    )
    shuffle_batches = list(
        top_trees.parcels(Batch(ids, ids % 5, ids % 2, ids * 0.0, x), range(20))
    )
    assert [batch["cell"].to_pylist() for batch in shuffle_batches] == [
        [task_id] for task_id in range(20)
    ]
    for task_id, batch in enumerate(shuffle_batches):
        unpacked, (leaf_ids,) = top_trees.unpack([batch]), top_trees.nodes.leaves(
            x, [task_id // 2]
        )
        assert (
            unpacked.ids.tolist() == ids[leaf_ids == 10 + task_id].tolist()
            and (unpacked.x == x[unpacked.ids]).all()
        )
