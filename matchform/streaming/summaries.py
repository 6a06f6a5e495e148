"""Compact per-player summaries of all matches seen so far, stored in Spark's keyed state.

A reduce function combines rows into fewer rows with the same schema, and gives the same result whether or not some of
its input was already reduced. It therefore runs once as a map-side partial aggregation, which prevents reducer skew
from players with many matches, and again to merge with the player's state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

Rows = dict[str, np.ndarray]


def _take_rows(rows: Rows, indices: np.ndarray) -> Rows:
    return {name: values[indices] for name, values in rows.items()}


def united_spells(longest_break: int, spells: Rows) -> Rows:
    """Merge each player's activity sessions that are at most ``longest_break`` days apart, summing their counts."""
    spells = _take_rows(spells, np.lexsort((spells["first_day"], spells["player_id"])))
    # Offset each player's days far beyond the previous player's, so one cumulative maximum works for all players.
    offset = np.unique(spells["player_id"], return_inverse=True)[1] << 33
    active_until = np.maximum.accumulate(spells["last_day"] + offset)
    starts = np.flatnonzero(
        np.append(
            True, (spells["first_day"] + offset)[1:] - active_until[:-1] > longest_break
        )
    )
    merged = _take_rows(spells, starts) | {
        "last_day": np.maximum.reduceat(spells["last_day"], starts)
    }
    return merged | {
        name: np.add.reduceat(spells[name], starts) for name in ("n_matches", "n_wins")
    }


def latest_matches(count: int, matches: Rows) -> Rows:
    """Return each player's latest ``count`` matches, newest first."""
    order = np.lexsort(
        [matches[name] for name in ("match_id", "match_num", "day", "player_id")]
    )
    players = matches["player_id"][order]
    return _take_rows(
        matches,
        order[
            np.searchsorted(players, players, "right") - np.arange(len(order)) <= count
        ][::-1],
    )


def summarize_players(df: DataFrame, reduce_fn: Callable[[Rows], Rows]) -> DataFrame:
    """Reduce a stream of non-null numeric rows to per-player updates: ``player_id`` and an array per other column."""
    fields = {
        name: f"{name} array<{dtype}>"
        for name, dtype in df.dtypes
        if name != "player_id"
    }
    state_ddl = ", ".join(fields.values())

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                reduce_fn({name: batch[name].to_numpy() for name in batch.column_names})
            )

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        summary = state.get if state.exists else [[]] * len(fields)
        for batch in batches:
            combined = {
                name: np.array([*previous, *batch[name].tolist()])
                for name, previous in zip(fields, summary)
            }
            reduced = reduce_fn(
                combined | {"player_id": np.zeros(len(summary[0]) + len(batch), int)}
            )
            summary = [reduced[name].tolist() for name in fields]
        state.update(tuple(summary))
        yield pd.DataFrame([(*key, *summary)], columns=["player_id", *fields])

    by_player = df.mapInArrow(pre_aggregate, df.schema).groupBy("player_id")
    output_ddl = f"player_id bigint, {state_ddl}"
    return by_player.applyInPandasWithState(
        update_state, output_ddl, state_ddl, "update", GroupStateTimeout.NoTimeout
    )
