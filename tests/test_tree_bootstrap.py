"""Tests for Poisson bootstrap sampling of tree training rows."""

import numpy as np

from matchform.functions.hashing import splitmix64
from matchform.models.trees.nodes import _POISSON_THRESHOLDS, bootstrap_draws


def test_bootstrap_draws_are_exact_and_rarely_need_binary_search(monkeypatch):
    keys = splitmix64(np.arange(1, 4, dtype=np.uint64))[:, None]
    ids = np.arange(-50_000, 50_000)
    original_search = np.searchsorted
    search_sizes = []
    expected = original_search(
        _POISSON_THRESHOLDS, splitmix64(keys + ids.astype(np.uint64)) >> 11
    )
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda a, v: search_sizes.append(v.size) or original_search(a, v),
    )
    assert (bootstrap_draws(keys, ids) == expected).all()
    assert sum(search_sizes) < expected.size / 100
