"""Estimate the date of each match, since results only include the tournament start date."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from matchform.operators.cleaning import RESULT_ORDER
from matchform.operators.replay import Replay

# The tournaments that give players a day of rest between matches.
MAJORS = ("Australian Open", "Roland Garros", "Wimbledon", "US Open")
PASSTHROUGH_COLUMNS = ("tourney_id", *RESULT_ORDER, "winner_id", "loser_id")


class DrawDepth:
    """Update rule that assigns each match the greater of its players' depths, so a bye does not move it earlier."""

    reads = ()
    writes = "depth int"
    state = "next_depth int"

    def play(self, players: dict, matches: Iterable[tuple]) -> Iterator[tuple]:
        for winner, loser in matches:
            depth = max(players.get(winner, 0), players.get(loser, 0))
            players[winner] = players[loser] = depth + 1
            yield (depth,)

    def load(self, fields: dict) -> int:
        return fields["next_depth"]

    def dump(self, entry: int) -> dict:
        return {"next_depth": entry}


def default_days_between_rounds() -> Column:
    return when(col("tourney_name").isin(*MAJORS), 2).otherwise(1)


def with_playing_days(
    matches: DataFrame,
    extra_columns: Sequence[str] = (),
    days_per_round: Column | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add the draw ``depth`` and ``pseudo_date`` (start date plus ``depth * days_per_round``) to valid matches.

    Of the input columns, only the player ids, tournament id, sort keys and ``extra_columns`` are retained.
    """
    days_per_round = (
        default_days_between_rounds() if days_per_round is None else days_per_round
    )
    projected = matches.select(
        *PASSTHROUGH_COLUMNS, *extra_columns, days_per_round.alias("_apart")
    )
    with_depth = Replay(DrawDepth(), "tourney_id").annotate(projected, n_rows=n_rows)
    return with_depth.withColumn(
        "pseudo_date", expr("date_add(tourney_date, depth * _apart)")
    ).drop("_apart")
