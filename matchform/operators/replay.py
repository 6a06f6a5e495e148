"""Stateful, ordered replay of matches, where each match reads and updates the state of both players.

Window functions cannot express this, because a player's next value depends on the opponent's history. Spark partitions
and sorts the rows by independent group (rating pool, tournament), and each task streams its matches through an update
rule, keeping only the current group's players in memory.

A group too large for one task is split into consecutive slices. The first slices of all such groups run in parallel,
one task each, then the second slices, and so on. A player's state is written to the next slice in which that player
appears, so a slice reads and writes only its own players. Each slice's output is checkpointed to shared storage, so
losing an executor means recomputing only one slice, and no task ever processes an entire large group.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    from_json,
    lag,
    lead,
    lit,
    max_by,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchform.operators.blocks import RangeBlocks
from matchform.operators.cleaning import RESULT_ORDER
from matchform.session import TASK_ROWS, ScratchDirectory, new_scratch_path, task_count
from matchform.sources.files import escaped, find

_log = logging.getLogger(__name__)

# State is serialized as JSON because Spark is very slow to convert a mostly null nested column to Arrow.
_STATE_COLUMN = "_state"
_MIN_TASK_ROWS = 10_000


class UpdateRule(Protocol):
    """Defines how a match updates the state of its two players."""

    reads: Sequence[str]
    """The input columns that ``play`` needs in addition to the two player ids."""
    writes: str
    """The DDL schema of the numeric columns that ``play`` yields."""
    state: str
    """The DDL schema of one player's serialized state."""

    def play(self, players: dict, matches: Iterable[tuple]) -> Iterator[tuple]:
        """Yield the output columns for each ``(winner, loser, *reads)`` tuple and update ``players`` in place."""

    def load(self, fields: dict) -> Any:
        """Deserialize state fields into an entry of ``players``."""

    def dump(self, entry: Any) -> dict:
        """Serialize an entry of ``players`` to state fields. Inverse of ``load``."""


def _replay_partition(
    batches: Iterator[pa.RecordBatch],
    rule: UpdateRule,
    group: str,
    schema: pa.Schema,
    matches: bool,
    states: bool,
) -> Iterator[pa.RecordBatch]:
    """Apply the rule to a sorted partition. In input and output, a non-null state marks a player row, not a match."""
    current_key, players, state_buffer = None, {}, []

    def close_group() -> None:
        if states:
            state_buffer.extend(
                (current_key, player, json.dumps(rule.dump(entry)))
                for player, entry in players.items()
            )
        players.clear()

    def flush_states() -> pa.RecordBatch:
        values = dict(zip((group, "winner_id", _STATE_COLUMN), zip(*state_buffer)))
        columns = [
            pa.array(values.get(field.name, [None] * len(state_buffer)), field.type)
            for field in schema
        ]
        state_buffer.clear()
        return pa.record_batch(columns, schema)

    for batch in batches:
        keys, is_state = (
            column.to_numpy(zero_copy_only=False)
            for column in (batch[group], batch[_STATE_COLUMN].is_valid())
        )
        match_rows = batch.filter(~is_state)
        state_rows = batch.select(["winner_id", _STATE_COLUMN]).filter(is_state)
        input_columns = match_rows.select(
            ["winner_id", "loser_id", *rule.reads]
        ).columns
        match_iter = zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in input_columns
            )
        )
        state_iter, results = zip(*state_rows.to_pydict().values()), []
        run_starts = np.flatnonzero(
            np.r_[True, (keys[1:] != keys[:-1]) | (is_state[1:] != is_state[:-1])]
        )
        for key, has_states, length in zip(
            keys[run_starts].tolist(),
            is_state[run_starts],
            np.diff(run_starts, append=len(keys)),
        ):
            if key != current_key:
                close_group()
                current_key = key
            if has_states:
                players.update(
                    (player, rule.load(json.loads(state)))
                    for player, state in islice(state_iter, length)
                )
            else:
                results.extend(
                    chain.from_iterable(rule.play(players, islice(match_iter, length)))
                )
        if matches and results:
            outputs = map(
                pa.array,
                np.reshape(results, (len(match_rows), -1)).T,
                schema.types[batch.num_columns :],
            )
            yield pa.record_batch([*match_rows.columns, *outputs], schema)
        if state_buffer:
            yield flush_states()
    close_group()
    if state_buffer:
        yield flush_states()


def _union_states(matches: DataFrame, states: DataFrame | None) -> DataFrame:
    events = matches.withColumn(_STATE_COLUMN, lit(None).cast("string"))
    return (
        events
        if states is None
        else events.unionByName(states, allowMissingColumns=True)
    )


@dataclass(frozen=True)
class Replay:
    """Applies an update rule to the matches of each ``group``, sorted by ``order``.

    Matches must have a ``winner_id`` and a ``loser_id``. A state table has the group key, a ``player_id`` and the
    rule's state columns; pass one as ``initial_states`` to resume from it. Pass ``n_rows``, if known, to skip a count.
    """

    rule: UpdateRule
    group: str
    order: Sequence[str] = RESULT_ORDER

    def annotate(
        self,
        matches: DataFrame,
        initial_states: DataFrame | None = None,
        n_rows: int | None = None,
    ) -> DataFrame:
        """Add the rule's output columns to ``matches``. All input columns are shuffled, so prune them first."""
        return self._run(matches, initial_states, n_rows, want_states=False).drop(
            _STATE_COLUMN
        )

    def final_states(
        self,
        matches: DataFrame,
        initial_states: DataFrame | None = None,
        n_rows: int | None = None,
    ) -> DataFrame:
        """Return the state of each player in ``matches`` after their last match."""
        projected = matches.select(
            self.group, *self.order, "winner_id", "loser_id", *self.rule.reads
        )
        states = self._run(projected, initial_states, n_rows, want_states=True)
        parsed = states.withColumn(
            _STATE_COLUMN,
            from_json(_STATE_COLUMN, self.rule.state, {"mode": "FAILFAST"}),
        )
        return parsed.selectExpr(
            self.group, "winner_id AS player_id", f"{_STATE_COLUMN}.*"
        )

    def _run(
        self,
        matches: DataFrame,
        initial_states: DataFrame | None,
        n_rows: int | None,
        want_states: bool,
    ) -> DataFrame:
        if initial_states is not None:
            state = to_json(
                struct(*StructType.fromDDL(self.rule.state).names),
                {"ignoreNullFields": "false"},
            )
            initial_states = initial_states.select(
                self.group,
                col("player_id").alias("winner_id"),
                state.alias(_STATE_COLUMN),
            )
        spark = matches.sparkSession
        n_rows = matches.count() if n_rows is None else n_rows
        blocks = RangeBlocks.plan(
            matches, [self.group], self.order, n_rows, TASK_ROWS.of(spark)
        )
        n_tasks = task_count(
            spark, n_rows, _MIN_TASK_ROWS, max(TASK_ROWS.of(spark), _MIN_TASK_ROWS)
        )
        unsliced, sliced = (
            blocks.separate(matches, "slice", "_lane")
            if blocks.spans
            else (matches, None)
        )
        events = _union_states(
            unsliced,
            (
                None
                if initial_states is None
                else self._of_players_in(unsliced, initial_states)
            ),
        )
        replayed = self._play(
            events.repartition(n_tasks, self.group),
            matches=not want_states,
            states=want_states,
        )
        if sliced is None:
            return replayed
        results = self._play_slices(
            sliced,
            initial_states,
            list(map(len, blocks.spans)),
            keep_matches=not want_states,
        )
        if want_states:
            latest = results.groupBy(self.group, "winner_id").agg(
                max_by(_STATE_COLUMN, "slice").alias(_STATE_COLUMN)
            )
            return replayed.select(*latest.columns).unionByName(latest)
        return replayed.unionByName(
            results.where(f"{_STATE_COLUMN} IS NULL").drop("slice")
        )

    def _play_slices(
        self,
        rows: DataFrame,
        initial_states: DataFrame | None,
        slices_per_group: Sequence[int],
        keep_matches: bool,
    ) -> DataFrame:
        spark = rows.sparkSession
        player_key = [self.group, "winner_id"]
        output_path = new_scratch_path(spark, "replayed")
        scratch = ScratchDirectory(spark, "slices")
        staging_dir = scratch.path
        state_template = _union_states(rows, None).select(
            *player_key, "_lane", _STATE_COLUMN
        )

        def stage_table(df: DataFrame, name: str) -> DataFrame:
            df.hint("rebalance", "slice").write.partitionBy("slice").parquet(
                f"{staging_dir}/{name}"
            )
            return spark.read.schema(df.schema).parquet(
                escaped(f"{staging_dir}/{name}")
            )

        rows = stage_table(rows, "matches")
        player_slices = rows.selectExpr(
            self.group,
            "explode(array(winner_id, loser_id)) AS winner_id",
            "_lane",
            "slice",
        )
        window = Window.partitionBy(*player_key).orderBy("slice")
        link_columns = {
            "_is_first": lag("slice").over(window).isNull(),
            "_next": lead("slice").over(window),
        }
        player_slices = stage_table(
            player_slices.distinct().withColumns(link_columns), "visits"
        )
        if initial_states is not None:
            stage_table(
                initial_states.join(
                    player_slices.where("_is_first"), player_key
                ).select(*state_template.columns, "slice"),
                "states/start",
            )
        for slice_id in range(max(slices_per_group)):
            n_groups = sum(count > slice_id for count in slices_per_group)
            _log.info(
                "replaying slice %d of %d, of %d groups",
                slice_id + 1,
                max(slices_per_group),
                n_groups,
            )
            state_paths = map(
                escaped,
                find(spark, f"{escaped(staging_dir)}/states/*/slice={slice_id}"),
            )
            states = spark.read.schema(state_template.schema).parquet(*state_paths)
            events = _union_states(
                rows.where(f"slice = {slice_id}").drop("slice"), states
            )
            replayed = self._play(
                events.repartitionById(n_groups, "_lane").drop("_lane"),
                keep_matches,
                states=True,
            )
            replayed.write.parquet(f"{output_path}/slice={slice_id}")
            if slice_id + 1 < max(slices_per_group):
                slice_output = spark.read.schema(replayed.schema).parquet(
                    escaped(f"{output_path}/slice={slice_id}")
                )
                next_slices = player_slices.where(
                    f"slice = {slice_id} AND _next IS NOT NULL"
                )
                next_states = slice_output.where(f"{_STATE_COLUMN} IS NOT NULL").join(
                    next_slices, player_key
                )
                stage_table(
                    next_states.selectExpr(*state_template.columns, "_next AS slice"),
                    f"states/{slice_id}",
                )
        scratch.remove()
        return spark.read.parquet(escaped(output_path))

    def _of_players_in(self, rows: DataFrame, states: DataFrame) -> DataFrame:
        player_keys = rows.selectExpr(
            self.group, "explode(array(winner_id, loser_id)) AS winner_id"
        ).distinct()
        return states.join(player_keys, player_keys.columns, "left_semi")

    def _play(self, events: DataFrame, matches: bool, states: bool) -> DataFrame:
        """Sort and replay each partition of ``events``. All rows of a group must be in the same partition."""
        schema = StructType(
            [*events.schema, *StructType.fromDDL(self.rule.writes)]
        ).toNullable()
        partition_fn = partial(
            _replay_partition,
            rule=self.rule,
            group=self.group,
            schema=to_arrow_schema(schema),
            matches=matches,
            states=states,
        )
        # Initial state rows have null order columns, so they sort before their group's matches.
        return events.sortWithinPartitions(self.group, *self.order).mapInArrow(
            partition_fn, schema
        )
