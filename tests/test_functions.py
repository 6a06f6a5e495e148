"""Test column expressions on hand-written inputs. The malformed values are synthetic."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit, struct

from matchform.functions.arithmetic import expected_score, rounded_ratio, weighted_ratio
from matchform.functions.hashing import fair_coin
from matchform.functions.literals import array_literal_sql, number
from matchform.functions.parsing import (
    extract_number,
    normalize_score,
    parse_compact_date,
    parse_decimal,
    score_margin,
    utc_date,
)
from matchform.session import create_small_df


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn("value")).collect()]


def check(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_parse_compact_date_accepts_only_valid_yyyymmdd(spark):
    valid = {
        "20190114": date(2019, 1, 14),
        "20200229": date(2020, 2, 29),
        "15821010": date(1582, 10, 10),
    }
    invalid = [
        "20190230",
        "20191340",
        "00000101",
        "2019011",
        "2019-01-14",
        " 20190114",
        "20190114\n",
        "",
        None,
    ]
    check(spark, parse_compact_date, valid | dict.fromkeys(invalid))


def test_parse_decimal_accepts_only_plain_decimals(spark):
    invalid = ["95 min", "1:35", "NaN", "1e2", ".5", "5.", "\t5", "5\n", "", None]
    check(
        spark,
        parse_decimal,
        {"95": 95.0, " -1.5 ": -1.5, "+7": 7.0} | dict.fromkeys(invalid),
    )


def test_extract_number_returns_first_digit_sequence(spark):
    check(
        spark,
        extract_number,
        {
            "185.5": 185.0,
            "34/45": 3445.0,
            "45, 3": 45.0,
            "nan": None,
            "١٨٥": None,
            None: None,
        },
    )


def test_score_parsing_strips_annotations_and_computes_margin(spark):
    cases = {
        "6-4 7-6(5)": ("6-4 7-6", 3),
        "6-4 2-1 ret": ("6-4 2-1", 3),
        "0-6 7-6(3) 7-6(4)": ("0-6 7-6 7-6", -4),
        "6-3 4-6 [10-8]": ("6-3 4-6 [10-8]", 1),
        "6-4-2 6- 6-1": ("6-4-2 6- 6-1", 5),
        " 6-1 6-2\t": ("6-1 6-2", 9),
        "6-4 (6-0": ("6-4 (6-0", 2),
        "6–4 1234567890-1": ("6–4 1234567890-1", 0),
        "W/O": ("/", 0),
        "Walkover": ("", None),
        None: ("", None),
    }
    check(
        spark,
        lambda text: struct(normalize_score(text), score_margin(normalize_score(text))),
        cases,
    )


def test_long_score_is_not_truncated(spark):
    score = "6-4" + " " * 100_000 + "remark " * 20_000 + "6-0"
    assert evaluate(
        spark, lambda text: score_margin(normalize_score(text)), [score]
    ) == [8]


def test_utc_date_uses_utc_day_boundaries(spark):
    timestamps = [
        datetime(2023, 1, 31, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
    ]
    check(
        spark,
        utc_date,
        {timestamp: timestamp.date() for timestamp in timestamps},
        "timestamp",
    )


def test_rounded_ratio_rounds_half_to_even(spark):
    cases = {81.0: 0.5062, 83.0: 0.5188, -1.0: -0.0062}
    check(
        spark,
        lambda numerator: rounded_ratio(numerator, lit(160.0), 4),
        cases,
        "double",
    )
    check(
        spark,
        lambda denominator: rounded_ratio(lit(1.0), denominator, 4),
        {0.0: None},
        "double",
    )


def test_400_point_elo_lead_gives_ten_to_one_odds(spark):
    probabilities = evaluate(
        spark,
        lambda rating: expected_score(rating, lit(1500.0)),
        [1500.0, 1900.0],
        "double",
    )
    assert probabilities == pytest.approx([0.5, 10 / 11])


@pytest.mark.parametrize(
    ("favour", "expected"), [("newest", 70 / 250), ("oldest", 50 / 200)]
)
def test_weighted_ratio_uses_linear_weights_from_one_to_history_length(
    spark, favour, expected
):
    histories = [[(30.0, 100.0), (10.0, 50.0)], [], [(0.0, 0.0)], [(1.0, -4.0)]]
    data_type = "array<struct<won: double, played: double>>"
    rates = evaluate(
        spark,
        lambda col: weighted_ratio(col, "won", "played", 5, 0.65, favour),
        histories,
        data_type,
    )
    assert rates == pytest.approx([expected, 0.65, 0.65, 0.65])


def test_fair_coin_is_unbiased_and_deterministic_per_key(spark):
    assert evaluate(spark, fair_coin, [0, 1, 2], "bigint") == [False, True, False]
    assert 4_800 < spark.range(10_000).where(fair_coin("id")).count() < 5_200


def test_literals_round_trip_through_sql(spark):
    numbers = [0.1 + 0.2, -1e-300, float("-inf"), 2**62 + 1, None]
    texts = ["it's", "${x}", 'a\\"b', "é\n", None]
    row = (
        spark.range(1)
        .selectExpr(*map(number, numbers), array_literal_sql(texts, "string"))
        .first()
    )
    assert list(row) == [*numbers, texts]
