"""Tests for grouping matches into dependency levels for rating updates."""

import numpy as np
import pytest

from matchform.operators.rating_grid import dependency_levels


def test_match_depends_only_on_earlier_matches_with_shared_players():
    levels = dependency_levels([(1, 2), (1, 3), (4, 5), (2, 4), (3, 4), (6, 7)])
    assert list(map(sorted, levels)) == [[0, 2, 5], [1, 3], [4]]
