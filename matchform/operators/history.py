"""Point-in-time features for a key, such as a player or a pair of players, as of just before each of its events.

All features share one shuffle. A hot key is split into blocks, and each block also receives the last few preceding
events, daily totals for the lookback period, and yearly totals for all earlier days. The features need no other data
from outside the block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    expr,
    lit,
    trunc,
    try_divide,
    when,
)

from matchform.functions.literals import quoted
from matchform.operators.blocks import BLOCK_COLUMN, RangeBlocks
from matchform.operators.joins import with_group_aggregates
from matchform.session import get_num_partitions

PLAYING_ORDER = ("pseudo_date", "match_num", "match_id")

# Row roles within a block: its own events, copies of preceding events, preceding totals, and as-of lookups.
_OWN, _COPY, _TOTAL, _PROBE = range(4)


class WindowFeature(NamedTuple):
    """A window expression and its lookback: a number of events, or a column summed over preceding days.

    A sum covers ``days_back`` days, or the calendar year given by the column that ``by_season`` names.
    """

    sql: Callable[[Timeline], str]
    events_back: int = 0
    summed: str | None = None
    days_back: int = 0
    by_season: str | None = None


@dataclass(frozen=True)
class Timeline:
    """Events partitioned by ``keys`` and sorted by a unique ``order`` whose first column is a date."""

    keys: Sequence[str] = ("player_id",)
    order: Sequence[str] = PLAYING_ORDER

    @property
    def date(self) -> str:
        return self.order[0]

    def previous(self, value: str, offset: int = 1) -> str:
        """Return SQL for ``value`` lagged by ``offset`` events, ignoring nulls."""
        window = f"PARTITION BY {', '.join([*self.keys, BLOCK_COLUMN])} ORDER BY {', '.join(self.order)}"
        return f"lag(if(_role IN ({_OWN}, {_COPY}), {value}, NULL), {offset}) IGNORE NULLS OVER ({window})"

    def sum_before(
        self, value: str, days: int | None, extra_keys: Sequence[str] = ()
    ) -> str:
        """Return SQL for the sum of ``value`` over the preceding ``days`` days, or all preceding days if None."""
        window = f"PARTITION BY {', '.join([*self.keys, BLOCK_COLUMN, *extra_keys])} ORDER BY {self.date}"
        frame = f"RANGE BETWEEN {'UNBOUNDED' if days is None else days} PRECEDING AND 1 PRECEDING"
        return f"coalesce(sum(if(_role IN ({_OWN}, {_TOTAL}), {value}, NULL)) OVER ({window} {frame}), 0)"

    def before_events(
        self, events: DataFrame, features: Mapping[str, WindowFeature]
    ) -> DataFrame:
        """Add each feature's value as of just before the event."""
        feature_rows = self._look_back(events, features).where(f"_role = {_OWN}")
        return feature_rows.selectExpr(*map(quoted, [*events.columns, *features]))

    def as_of(
        self,
        probes: DataFrame,
        probe_id: str,
        events: DataFrame,
        features: Mapping[str, WindowFeature],
    ) -> DataFrame:
        """Add features to each probe row (a key and a date), using only events before that date.

        A probe's season is the year of its date.
        """
        seasons = {
            feature.by_season: expr(f"string(year({self.date}))")
            for feature in features.values()
            if feature.by_season
        }

        def look_up_features(probe_dates: DataFrame) -> DataFrame:
            feature_rows = self._look_back(
                events, features, probe_dates.withColumns(seasons)
            ).where(f"_role = {_PROBE}")
            return feature_rows.selectExpr(
                *map(quoted, [*probe_dates.columns, *features])
            )

        return with_group_aggregates(
            probes, [*self.keys, self.date], probe_id, [], look_up_features
        )

    def _look_back(
        self,
        events: DataFrame,
        features: Mapping[str, WindowFeature],
        probe_dates: DataFrame | None = None,
    ) -> DataFrame:
        events_back = max(feature.events_back for feature in features.values())
        sum_columns = sorted(
            {feature.summed for feature in features.values() if feature.summed}
        )
        n_events = events.count()
        blocks = RangeBlocks.plan(
            events, self.keys, self.order, n_events, min_rows=events_back
        )
        rows_by_role = {_OWN: blocks.tag(events)}
        if blocks.spans and events_back:
            rows_by_role[_COPY] = blocks.edge_rows(rows_by_role[_OWN], events_back)
        if blocks.spans and sum_columns:
            days_back = max(feature.days_back for feature in features.values())
            rows_by_role[_TOTAL] = self._earlier_totals(
                blocks, rows_by_role[_OWN], sum_columns, days_back
            )
        if probe_dates is not None:
            rows_by_role[_PROBE] = blocks.tag(
                probe_dates.withColumns(self._first_of_day(events))
            )
        df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            (
                rows.withColumn("_role", lit(role))
                for role, rows in rows_by_role.items()
            ),
        )
        df = df.repartition(
            get_num_partitions(events.sparkSession, n_events), *self.keys, BLOCK_COLUMN
        )
        # Compute event-based features first so that day-based features can reuse their sort order.
        stages = {}
        for name, feature in features.items():
            stages.setdefault((feature.by_season or "", bool(feature.summed)), {})[
                name
            ] = expr(feature.sql(self))
        for (season_column, _), columns in sorted(stages.items()):
            if season_column:
                df = (
                    self._by_period(df, season_column)
                    .withColumns(columns)
                    .where("_asks")
                )
                df = df.drop("_period", "_counts", "_asks")
            else:
                df = df.withColumns(columns)
        return df

    def _earlier_totals(
        self,
        blocks: RangeBlocks,
        events: DataFrame,
        sum_columns: Sequence[str],
        days_back: int,
    ) -> DataFrame:
        """Replicate daily totals to the blocks within lookback range, and roll them up by year for later blocks."""
        daily = events.where(f"{BLOCK_COLUMN} < {blocks.last_of_key}").groupBy(
            *self.keys, BLOCK_COLUMN, self.date
        )
        daily = daily.agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        ).withColumnRenamed(BLOCK_COLUMN, "_own_block")
        expiry_columns = {
            "_day": col(self.date),
            self.date: date_add(self.date, days_back + 1),
        }
        with_expiry = blocks.tag(
            daily.withColumns({**expiry_columns, **self._first_of_day(events)})
        )
        recent = with_expiry.selectExpr(
            *self.keys,
            f"_own_block {BLOCK_COLUMN}",
            f"_day {self.date}",
            f"{BLOCK_COLUMN} _last",
            *sum_columns,
        )
        by_day = blocks.earlier_totals(
            recent, [self.date, "_last"], sum_columns, "_last"
        ).drop("_last")
        expired = with_expiry.withColumn(self.date, trunc("_day", "year"))
        return by_day.unionByName(
            blocks.earlier_totals(expired, [self.date], sum_columns, blocks.last_of_key)
        )

    def _first_of_day(self, events: DataFrame) -> dict[str, Column]:
        return {
            name: lit(None).cast(events.schema[name].dataType)
            for name in self.order[1:]
        }

    def _by_period(self, df: DataFrame, season_column: str) -> DataFrame:
        """Assign each row a ``_period``, emitting it twice if its calendar year and season differ.

        A row contributes to the sum for its calendar year but reads the sum for its season.
        """
        year = f"string(year({self.date}))"

        def period_sql(period: str, contributes: bool, is_output: bool) -> str:
            return f"struct({period} AS _period, {contributes} AS _counts, {is_output} AS _asks)"

        single = period_sql(season_column, True, True)
        pair = (
            f"{period_sql(year, True, False)}, {period_sql(season_column, False, True)}"
        )
        return df.selectExpr(
            "*", f"inline(if({season_column} = {year}, array({single}), array({pair})))"
        )


def recent_values(value: str, length: int) -> WindowFeature:
    """Build a feature: an array of the non-null ``value`` of up to ``length`` preceding events, newest first."""
    offsets = range(1, length + 1)
    return WindowFeature(
        lambda timeline: f"array_compact(array({', '.join(timeline.previous(value, offset) for offset in offsets)}))",
        length,
    )


def _days_since_previous(timeline: Timeline) -> str:
    return f"datediff({timeline.date}, {timeline.previous(timeline.date)})"


def last_value_within(value: str, days: int) -> WindowFeature:
    """Build a feature: the previous event's ``value`` if that event was 1 to ``days`` days earlier, else 0."""

    def build_sql(timeline: Timeline) -> str:
        return f"if({_days_since_previous(timeline)} BETWEEN 1 AND {days}, ({timeline.previous(f'array({value})')})[0], 0)"

    return WindowFeature(build_sql, events_back=1)


def inactivity_flag(days: int) -> WindowFeature:
    """Build a feature: 1 if there is no previous event or it was more than ``days`` days earlier, else 0."""
    return WindowFeature(
        lambda timeline: f"if({_days_since_previous(timeline)} <= {days}, 0, 1)",
        events_back=1,
    )


def trailing_sum(column: str, days: int) -> WindowFeature:
    """Build a feature: the sum of ``column`` over the preceding ``days`` days, or 0. Excludes the current day."""
    return WindowFeature(
        lambda timeline: timeline.sum_before(column, days),
        summed=column,
        days_back=days,
    )


def season_to_date_sum(column: str, season_column: str = "season") -> WindowFeature:
    """Build a feature: the sum of ``column`` over preceding days of the calendar year in ``season_column``, or 0."""
    contribution = f"if(_counts, {column}, NULL)"
    return WindowFeature(
        lambda timeline: timeline.sum_before(contribution, None, ["_period"]),
        summed=column,
        by_season=season_column,
    )


def with_prior_flag(
    events: DataFrame, name: str, condition: Column, timeline: Timeline = Timeline()
) -> DataFrame:
    """Add ``name``: 1 if any prior event of the key satisfies ``condition``, else 0."""
    indicator = when(condition, 1).otherwise(0)
    cumulative = RangeBlocks.plan(events, timeline.keys, timeline.order).running_totals(
        events, {name: indicator}
    )
    return cumulative.select(
        *events.columns, (col(name) > indicator).cast("int").alias(name)
    )


def with_prior_rate(
    events: DataFrame,
    name: str,
    condition: Column,
    default: float,
    timeline: Timeline = Timeline(),
) -> DataFrame:
    """Add ``name``: the fraction of the key's prior events that satisfy ``condition``, or ``default`` if it has none."""
    indicator = when(condition, 1).otherwise(0)
    cumulative = RangeBlocks.plan(events, timeline.keys, timeline.order).running_totals(
        events, {name: indicator, "_events": lit(1)}
    )
    rate = coalesce(try_divide(col(name) - indicator, col("_events") - 1), lit(default))
    return cumulative.select(*events.columns, rate.alias(name))
