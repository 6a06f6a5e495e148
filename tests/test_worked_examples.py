"""Tests for jobs on three synthetic matches against hand-computed values.

Player 1 beats 2 on 7 January and 3 on the 9th, and loses to 2 on the 14th. Every winner wins 70 of 100 serve points
with 10 aces, and every loser 40 of 80 with 4. The last match's missing duration is imputed with the median, 80 minutes.
"""

import math
from datetime import UTC, date, datetime

import pytest

from matchform.plans import forecasts, matches, styles
from matchform.sources.schemas import SERVE_COLUMNS
from matchform.streaming import players
from tests.building import make_delivery, result, write_tables
from tests.comparing import rows, stored

SERVE_COUNTS = dict(
    zip(
        SERVE_COLUMNS,
        (10, 2, 100, 60, 50, 20, 12, 1, 2, 4, 4, 80, 40, 25, 15, 11, 3, 6),
    )
)
# Over the six appearances the mean age is 24 and the mean height 186.
AGE = {1: 20.0, 2: 30.0, 3: 24.0}
HEIGHT = {1: "180", 2: "190 cm", 3: "196"}


def elo_win_probability(rating, opponent_rating):
    return 1 / (1 + 10 ** ((opponent_rating - rating) / 400))


# The first match changes both Elo ratings by 16 points. These are the rating changes for the other two.
SECOND_ELO_DELTA = 32 * (1 - elo_win_probability(1516, 1500))
THIRD_ELO_DELTA = 32 * (1 - elo_win_probability(1484, 1516 + SECOND_ELO_DELTA))


def played(match_id, winner, loser, day, surface, minutes):
    player_attrs = {"winner_age": AGE[winner], "winner_ht": HEIGHT[winner]}
    player_attrs |= {"loser_age": AGE[loser], "loser_ht": HEIGHT[loser]}
    return result(
        match_id,
        winner,
        loser,
        f"201901{day:02d}",
        surface=surface,
        minutes=minutes,
        **SERVE_COUNTS,
        **player_attrs,
    )


MATCHES = [
    played(1, 1, 2, 7, "Hard", "100"),
    played(2, 1, 3, 9, "Hard", "60"),
    played(3, 2, 1, 14, "Clay", "?"),
]


def near(*expected):
    return [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    pairings = [
        {
            "pairing_id": i,
            "pool_id": 1,
            "match_date": day and date(2019, 1, day),
            "playera_id": 1,
            "playerb_id": opponent_id,
        }
        for i, (day, opponent_id) in enumerate([(14, 2), (18, 2), (8, 9), (None, 2)])
    ]
    feed = [
        make_delivery(1, 1, MATCHES[1], withdrawn=True),
        make_delivery(2, 1, played(4, 2, 3, 12, "Clay", "30")),
    ]
    tables = {"raw_matches": MATCHES, "upcoming_matches": pairings, "result_feed": feed}
    return write_tables(tmp_path_factory.mktemp("worked"), **tables)


def index_by_player(row, *fields):
    return {
        row[f"{side}_id"]: tuple(row[f"{side}_{field}"] for field in fields)
        for side in ("playera", "playerb")
    }


def test_fill_value_report_and_player_appearances(spark, folder):
    report = {
        column: stats
        for column, *stats in rows(matches.fill_value_report(spark, folder))
    }
    assert report["minutes"] == ["median", 0, 1, 80, None] and report["loser_ht"] == [
        "median",
        0,
        0,
        190,
        None,
    ]
    assert report["surface"] == ["mode", 0, 0, None, "Hard"] and report[
        "winner_rank"
    ] == ["max", 3, 0, None, None]
    assert rows(matches.player_appearances(spark, folder).where("match_id = 2")) == [
        (2, 0, 1, 3, 1, "2019", date(2019, 1, 9), "U", 80, 40, 100, 30),
        (2, 1, 1, 1, 3, "2019", date(2019, 1, 9), "U", 100, 70, 80, 40),
    ]


def test_absolute_deviations_from_mean_age_and_height(spark, folder):
    player1 = (20, 180, 4, 6)
    player2 = (30, 190, 6, 4)
    player3 = (24, 196, 0, 10)
    assert rows(matches.prime_age_height(spark, folder)) == near(
        (1, 0, *player2),
        (1, 1, *player1),
        (2, 0, *player3),
        (2, 1, *player1),
        (3, 0, *player1),
        (3, 1, *player2),
    )


def test_two_player_profiles_form_two_style_clusters(spark, folder, tmp_path):
    clusters_df = styles.play_style_clusters(
        spark, folder, str(tmp_path), min_matches=2
    )
    assert rows(clusters_df.drop("cluster_no")) == near(
        (1, 3, 24 / 280, 8 / 280, 160 / 280, 125 / 160, 55 / 120, 110 / 260, 0),
        (2, 2, 14 / 180, 6 / 180, 100 / 180, 75 / 100, 35 / 80, 70 / 180, 0),
    )
    assert rows(
        stored(spark, tmp_path, "styles").select("cluster_no", "n_players")
    ) == [(0, 1), (1, 1)]
    assert styles.play_style_clusters(spark, folder).count() == 0


def test_streaming_trailing_workload_and_serve_form(spark, folder):
    workload_df = players.stream_trailing_workload(spark, folder).where("player_id = 1")
    expected = [(7, 100, 0), (9, 60, 100), (14, 0, 160)]
    assert rows(workload_df) == [
        (1, date(2019, 1, day), 1, minutes, trailing)
        for day, minutes, trailing in expected
    ]
    assert rows(players.stream_serve_form(spark, folder)) == near(
        (1, 3, 330 / 540, 210 / 540, 300 / 540, 42 / 540),
        (2, 2, 180 / 280, 110 / 260, 160 / 280, 24 / 280),
        (3, 1, 0.5, 0.3, 0.5, 0.05),
    )


def test_validate_matches_reports_each_problem_type(spark, tmp_path):
    overrides_by_problem = {
        "bad_date": {"tourney_date": "20190230"},
        "missing_player": {"loser_id": None},
        "self_match": {"loser_id": 1},
        "repeated_result": {"tourney_id": "2019-1"},
        "no_points": dict.fromkeys(SERVE_COLUMNS, 0),
        "bad_serve_counts": {"l_2ndwon": 41},
    }
    invalid_matches = [
        result(i, 1, 2, **SERVE_COUNTS) | overrides
        for i, overrides in enumerate(overrides_by_problem.values(), 10)
    ]
    problems_df = matches.validate_matches(
        spark, write_tables(tmp_path, raw_matches=MATCHES + invalid_matches)
    )
    assert rows(problems_df.select("match_id", "problem")) == list(
        enumerate(overrides_by_problem, 10)
    )


def test_forecast_classification_report(spark, tmp_path):
    prediction_label_pairs = [
        (1, 1),
        (1, 1),
        (1, 1),
        (1, 0),
        (0, 0),
        (0, 1),
        (0, 1),
        (None, 1),
    ]
    metadata = {
        "model_name": "made up",
        "match_id": 1,
        "scored_at": datetime(2024, 1, 1, tzinfo=UTC),
    }
    records = [
        metadata | {"forecast_id": i, "predicted": prediction, "log_target": label}
        for i, (prediction, label) in enumerate(prediction_label_pairs)
    ]
    report_df = forecasts.forecast_class_report(
        spark, write_tables(tmp_path, forecasts=records + records[:1])
    )
    assert rows(report_df.drop("model_name")) == near(
        ("0", 1 / 3, 1 / 2, 2 / 5, 2, 4 / 7),
        ("1", 3 / 4, 3 / 5, 2 / 3, 5, 4 / 7),
        ("macro", 13 / 24, 11 / 20, 8 / 15, 7, 4 / 7),
        ("weighted", 53 / 84, 4 / 7, 62 / 105, 7, 4 / 7),
    )
