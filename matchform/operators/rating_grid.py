"""Vectorized Elo ratings for a grid of K-factors, batching matches that share no player.

A match's dependency *level* is one more than the highest level of either player's previous match. Matches at the same
level are independent, so one array operation updates them for all K-factors. Each player's matches are still processed
in order, so the ratings are identical to those of a sequential replay.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, lit, ln

from matchform.functions.arithmetic import expected_score
from matchform.functions.literals import array_literal_sql, number
from matchform.operators.playing_days import DrawDepth
from matchform.operators.ratings import (
    POOL,
    RESULT_COLUMNS,
    STANDARD_SURFACE_ELO,
    SurfaceElo,
)
from matchform.operators.replay import Replay

_UPDATE_SIGNS = np.array([1.0, -1.0])[:, None, None]


def dependency_levels(pairs: Iterable[tuple]) -> list[np.ndarray]:
    """Group match indices by dependency level, given the player pairs in match order."""
    levels = np.array([level for (level,) in DrawDepth().play({}, pairs)])
    return np.split(np.argsort(levels), np.bincount(levels).cumsum()[:-1])


@dataclass(frozen=True)
class EloGrid:
    """The ``SurfaceElo`` rule for each (overall, surface) K-factor pair. Emits winner-minus-loser rating differences."""

    factors: Sequence[tuple[float, float]]
    others: SurfaceElo = STANDARD_SURFACE_ELO

    reads = ("surface",)
    state = "overall array<double>, surfaces array<struct<surface: string, n_matches: bigint, ratings: array<double>>>"

    @property
    def writes(self) -> str:
        return ", ".join(
            f"{kind}_lead{i} double"
            for kind in ("global", "surface")
            for i in range(len(self.factors))
        )

    def play(self, players: dict, matches: Iterable[tuple]) -> Iterator[list]:
        *sides, surfaces = zip(*matches)
        player_index = {}
        surface_index = {}
        initial = np.full(len(self.factors), self.others.overall.base)
        player_rows = np.array(
            [
                [player_index.setdefault(player, len(player_index)) for player in side]
                for side in sides
            ]
        )
        surface_rows = np.array(
            [
                [
                    surface_index.setdefault(key, len(surface_index))
                    for key in zip(side, surfaces)
                ]
                for side in sides
            ]
        )
        overall = np.array(
            [players.setdefault(player, (initial, {}))[0] for player in player_index]
        )
        n_played, by_surface = map(
            np.array,
            zip(
                *(
                    players[player][1].get(surface, (0, initial))
                    for player, surface in surface_index
                )
            ),
        )
        rating_diffs = np.empty((len(surfaces), 2, len(initial)))
        k_factors = np.transpose(self.factors)[:, None]
        for level in dependency_levels(zip(*sides)):
            p_rows = player_rows[:, level]
            s_rows = surface_rows[:, level]
            prev_overall = overall[p_rows]
            prev_surface = np.where(
                n_played[s_rows, None] >= self.others.min_matches,
                by_surface[s_rows],
                prev_overall,
            )
            level_diffs = np.array(
                [prev_overall[0] - prev_overall[1], prev_surface[0] - prev_surface[1]]
            )
            deltas = k_factors * (
                1.0 - 1.0 / (1.0 + 10.0 ** (-level_diffs / self.others.overall.scale))
            )
            overall[p_rows], by_surface[s_rows] = (
                prev_overall + _UPDATE_SIGNS * deltas[0],
                prev_surface + _UPDATE_SIGNS * deltas[1],
            )
            n_played[s_rows] += 1
            rating_diffs[level] = level_diffs.swapaxes(0, 1)
        players.update(
            (player, (ratings, players[player][1]))
            for player, ratings in zip(player_index, overall)
        )
        for (player, surface), *record in zip(
            surface_index, n_played.tolist(), by_surface
        ):
            players[player][1][surface] = record
        yield from rating_diffs.reshape(len(rating_diffs), -1).tolist()

    def load(self, fields: dict) -> tuple[list, dict]:
        return fields["overall"], {
            row["surface"]: (row["n_matches"], row["ratings"])
            for row in fields["surfaces"]
        }

    def dump(self, entry: tuple[Sequence[float], dict]) -> dict:
        surfaces = [
            {"surface": name, "n_matches": n, "ratings": list(ratings)}
            for name, (n, ratings) in entry[1].items()
        ]
        return {"overall": list(entry[0]), "surfaces": surfaces}


def evaluate_k_factors(
    matches: DataFrame, grid: EloGrid, surface_weights: Sequence[float]
) -> DataFrame:
    """Compute the accuracy and log loss of blended pre-match ratings per ``k``, ``surface_k`` and surface weight.

    Expects valid matches. Tied ratings count as half correct.
    """
    rated = Replay(grid, POOL).annotate(matches.select(*RESULT_COLUMNS, *grid.reads))
    stack_args = ", ".join(
        f"{number(float(k))}, {number(float(surface_k))}, global_lead{i}, surface_lead{i}"
        for i, (k, surface_k) in enumerate(grid.factors)
    )
    win_probability = expected_score("lead", lit(0.0), grid.others.overall.scale)
    return (
        rated.selectExpr(
            f"stack({len(grid.factors)}, {stack_args}) AS (k, surface_k, global_lead, surface_lead)"
        )
        .selectExpr(
            "*",
            f"explode({array_literal_sql(surface_weights, 'double')}) AS surface_weight",
        )
        .selectExpr(
            "*",
            "surface_weight * surface_lead + (1 - surface_weight) * global_lead AS lead",
        )
        .groupBy("k", "surface_k", "surface_weight")
        .agg(
            count("*").alias("n_matches"),
            expr(
                "avg(CASE WHEN abs(lead) < 1e-9 THEN 0.5D WHEN lead > 0 THEN 1D ELSE 0D END) AS accuracy"
            ),
            avg(-ln(win_probability)).alias("log_loss"),
        )
    )
