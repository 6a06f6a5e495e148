"""Group overlapping cells of different trees into regions, so that a row is shuffled once per region, not per cell."""

from __future__ import annotations

import numpy as np

NO_CELL = -1


def assign_cell_regions(
    sample_cells: np.ndarray, tree_by_cell: np.ndarray, capacity: int
) -> np.ndarray:
    """Assign each cell to a region, so that each region covers at most about ``capacity`` sample rows.

    ``sample_cells[tree, row]`` is the cell containing that sample row. Each region starts from the largest unassigned
    cell and greedily adds the cell with the highest fraction of rows already covered. A cell's marginal cost is the
    number of sample rows it adds, plus 0.5 to account for rows outside the sample.
    """
    n_cells = len(tree_by_cell)
    sizes = np.bincount(sample_cells.ravel() - NO_CELL, minlength=n_cells + 1)[1:] + 0.5
    region_by_cell = np.empty(n_cells, np.int64)
    unassigned = np.argsort(-sizes, kind="stable")
    n_regions = 0
    while len(unassigned):
        is_covered = np.zeros(sample_cells.shape[1], bool)
        costs = sizes.copy()
        remaining_capacity = float(capacity)
        selected = np.zeros(1, int)
        while len(selected):
            cells = unassigned[selected]
            unassigned = np.delete(unassigned, selected)
            region_by_cell[cells], remaining_capacity = (
                n_regions,
                remaining_capacity - costs[cells].sum(),
            )
            newly_covered = (
                sample_cells[tree_by_cell[cells[0]]] == cells[0]
            ) & ~is_covered
            is_covered |= newly_covered
            costs -= np.bincount(
                sample_cells[:, newly_covered].ravel() - NO_CELL, minlength=n_cells + 1
            )[1:]
            candidates = np.flatnonzero(costs[unassigned] <= remaining_capacity)
            selected = candidates[costs[unassigned[candidates]] < 1][
                : int(2 * remaining_capacity)
            ]
            if len(candidates) and not len(selected):
                selected = candidates[
                    [(costs / sizes)[unassigned[candidates]].argmin()]
                ]
        n_regions += 1
    return region_by_cell
