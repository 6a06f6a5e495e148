"""Test nearest-neighbour search within a single index cell."""

import numpy as np
import pyarrow as pa

from matchform.models import neighbours


def test_cell_search_yields_results_in_query_batches(monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_SWEEP", 100)
    x = np.random.default_rng(0).normal(size=(1_500, 2))
    ids = np.arange(1_500)
    cell = pa.table(
        {"id": ids, "fold": ids % 3, "label": ids % 2, "a": x[:, 0], "b": x[:, 1]}
    )
    dists = np.where(
        ids[:, None] % 3 == ids % 3, np.inf, abs(x[:, None] - x).sum(axis=2)
    )
    batches = list(
        neighbours._CellSearch(cell, cell, ["a", "b"], "manhattan", 5).neighbours()
    )
    assert [len(query_indices) for query_indices, _ in batches] == [100] * 15
    for query_indices, neighbour_lists in batches:
        neighbour_ids = (
            neighbour_lists.flatten().field("neighbour_id").to_numpy().reshape(-1, 5)
        )
        assert (
            np.sort(neighbour_ids) == np.sort(dists[query_indices].argsort()[:, :5])
        ).all()
