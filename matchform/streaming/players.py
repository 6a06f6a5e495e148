"""Streaming jobs that maintain per-player tables. ``pace`` options are passed to ``StreamRun``.

Workload, activity sessions and serve form use Spark's keyed state, so a micro-batch updates only its own players and
reads no table. The changed rows are upserted into the output table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, expr, size, struct, year

from matchform.functions.literals import array_literal_sql
from matchform.functions.parsing import parse_decimal
from matchform.operators.cleaning import RESULT_ORDER, get_valid_matches
from matchform.operators.form import ServeForm
from matchform.operators.joins import make_lookup_join
from matchform.operators.ratings import POOL, RESULT_COLUMNS, rating_ledger, standings
from matchform.operators.revisions import late_pools, ratings_before
from matchform.operators.sides import SERVE_MEASURES, to_appearances
from matchform.operators.workload import LONGEST_BREAK, daily_workload
from matchform.session import materialize
from matchform.sources.schemas import RAW_MATCHES, SERVE_COLUMNS
from matchform.sources.stored import PART, StoredTable
from matchform.streaming.runner import StreamRun
from matchform.streaming.summaries import (
    latest_matches,
    summarize_players,
    united_spells,
)

_MIN_LONG = -(2**63)


def stream_trailing_workload(
    spark: SparkSession, data_dir: str, output: str | None = None, **pace
) -> DataFrame:
    """Maintain each player's minutes played per start date, and over the preceding ten days, in ``workload``."""
    stream = StreamRun(spark, data_dir, output, **pace)
    matches = get_valid_matches(stream.read(RAW_MATCHES)).withColumn(
        "minutes", parse_decimal("minutes")
    )
    workload = daily_workload(to_appearances(matches, ["tourney_date", "minutes"]))
    return stream.mirror(workload, "workload", ["player_id", "tourney_date"])


def stream_active_spells(
    spark: SparkSession, data_dir: str, output: str | None = None, **pace
) -> DataFrame:
    """Maintain each player's activity sessions in ``spells``. A late match can fill a gap and merge two sessions."""
    stream = StreamRun(spark, data_dir, output, **pace)
    appearances = to_appearances(
        get_valid_matches(stream.read(RAW_MATCHES)), ["unix_date(tourney_date) AS day"]
    )
    initial = appearances.selectExpr(
        "player_id",
        "day first_day",
        "day last_day",
        "1L n_matches",
        "bigint(won) n_wins",
    )
    merged = summarize_players(initial, partial(united_spells, LONGEST_BREAK))
    sessions = merged.selectExpr(
        "player_id", "inline(arrays_zip(first_day, last_day, n_matches, n_wins))"
    )
    dates = (
        f"date_from_unix_date({bound}_day) AS {bound}_date"
        for bound in ("first", "last")
    )
    return stream.mirror(
        sessions.selectExpr("player_id", *dates, "n_matches", "n_wins"),
        "spells",
        ["player_id"],
    )


def stream_serve_form(
    spark: SparkSession, data_dir: str, output: str | None = None, **pace
) -> DataFrame:
    """Maintain each player's ``serve_form`` over their last five matches with complete serve statistics."""
    stream = StreamRun(spark, data_dir, output, **pace)
    form = ServeForm()
    complete_matches = get_valid_matches(stream.read(RAW_MATCHES)).dropna(
        subset=SERVE_COLUMNS
    )
    cast_matches = complete_matches.withColumns(
        {name: expr(f"double({name})") for name in SERVE_COLUMNS}
    )
    sort_keys = (
        f"coalesce({name}, {_MIN_LONG}L) AS {name}"
        for name in ("match_num", "match_id")
    )
    appearances = to_appearances(
        cast_matches, ["unix_date(tourney_date) AS day", *sort_keys], SERVE_MEASURES
    )
    latest = summarize_players(
        appearances.drop("won", "opponent_id"), partial(latest_matches, form.length)
    )
    recent = latest.select(
        "player_id",
        size("day").alias("n_recent"),
        arrays_zip(*SERVE_MEASURES).alias("recent"),
    )
    return stream.mirror(
        form.with_rates(recent).drop("recent"), "serve_form", ["player_id"]
    )


def _of_players_in(matches: DataFrame, ratings: StoredTable) -> DataFrame:
    players = to_appearances(matches, [POOL]).select(*ratings.key).distinct()
    pool_ratings = ratings.read(col(PART).isin(ratings.parts_of(players)))
    return materialize(pool_ratings.join(players, ratings.key, "left_semi"))


def _get_rows_to_replay(
    batch: DataFrame, current: DataFrame, ledger: StoredTable, n_buckets: int
) -> DataFrame | None:
    """Return the ledger rows that follow the batch's late matches, pruning partitions by pool bucket and year."""
    replay_points = materialize(late_pools(batch, current))
    start_partitions = ledger.parts_of(replay_points.select(POOL, "rewind_to.*"))
    if not start_partitions:
        return None
    min_partitions = {
        partition % n_buckets: partition
        for partition in sorted(start_partitions, reverse=True)
    }
    min_partitions_sql = array_literal_sql(
        [min_partitions.get(bucket) for bucket in range(n_buckets)], "bigint"
    )
    candidates = ledger.read(
        expr(f"{PART} >= {min_partitions_sql}[pmod({PART}, {n_buckets})]")
    )
    joined = make_lookup_join(replay_points, POOL, "match_id")(candidates)
    return materialize(joined.where(struct(*RESULT_ORDER) >= col("rewind_to")))


def stream_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None, **pace
) -> DataFrame:
    """Maintain each player's overall rating in ``ratings``, applying late matches in event-time order.

    A late match can change every rating in its pool, and a single state key must not hold a whole pool's history, so
    this job keeps its state in tables partitioned by pool. Matches later than their players' previous ones are rated
    incrementally from the stored ratings without reading any history. To handle late matches, a ``ledger`` table, also
    partitioned by year, stores every match with its pre-match ratings, so a pool is replayed only from the batch's
    earliest match.
    """
    stream = StreamRun(spark, data_dir, output, **pace)
    matches = get_valid_matches(stream.read(RAW_MATCHES)).select(*RESULT_COLUMNS)
    ratings = stream.results.table("ratings", [POOL, "player_id"], stream.bucket(POOL))
    ledger = stream.results.table(
        "ledger",
        ["match_id"],
        year("tourney_date") * stream.n_parts + stream.bucket(POOL),
    )

    def update_ledger(rated_matches: DataFrame, batch_id: int) -> DataFrame:
        rated_matches = materialize(rated_matches)
        if not ledger.has_reached(batch_id):
            ledger.upsert(rated_matches, progress=batch_id)
        return standings(rated_matches)

    def process_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        if not ratings.exists():
            return update_ledger(rating_ledger(batch), batch_id)
        to_rate = batch = materialize(batch)
        initial = current = _of_players_in(batch, ratings)
        if (
            to_replay := _get_rows_to_replay(batch, current, ledger, stream.n_parts)
        ) is not None:
            # A retried batch may already be in the ledger.
            to_rate = materialize(
                to_replay.join(batch, "match_id", "left_anti")
                .select(*RESULT_COLUMNS)
                .union(batch)
            )
            current = _of_players_in(to_rate, ratings)
            initial = ratings_before(to_replay, current)
        deltas = to_appearances(batch, [POOL]).selectExpr(
            *ratings.key, "1L AS n_matches"
        )
        counts = (
            deltas.union(current.select(*deltas.columns))
            .groupBy(*ratings.key)
            .agg(expr("sum(n_matches) n_matches"))
        )
        updated = update_ledger(rating_ledger(to_rate, initial), batch_id)
        return (
            updated.drop("n_matches").join(counts, ratings.key).select(*updated.columns)
        )

    return stream.apply(ratings, matches, process_batch).drop("last_match")
