"""Tests for the operators and shuffle counts in physical query plans."""

import re

import pytest

from matchform.plans import forecasts, matches, preparation, regression, tuning


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (matches.orient_sides, 0),
        (matches.player_appearances, 0),
        (preparation.discriminant_scores, 0),
        (regression.predict_points_share, 0),
        (preparation.chronological_split, 1),
        (tuning.stratified_folds, 1),
        (forecasts.forecast_metrics, 2),
    ],
)
def test_final_plan_runs_in_jvm_with_expected_shuffle_count(
    spark, small_dir, capsys, job, shuffles
):
    plan = get_query_plan(job(spark, small_dir), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Arrow", plan)


@pytest.mark.parametrize("job", [matches.validate_matches])
def test_materialized_plans_avoid_single_partitions_cross_joins_and_udfs(
    spark, small_dir, capsys, monkeypatch, job
):
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def capture_plan(method):
        def wrapper(df):
            plans.append(get_query_plan(df, capsys))
            return method(df)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", capture_plan(original_checkpoint))
    monkeypatch.setattr(df_class, "write", property(capture_plan(original_write)))
    plans.append(get_query_plan(job(spark, small_dir), capsys))
    assert len(plans) > 1 and not re.search(
        "SinglePartition|Cartesian|NestedLoop|BatchEvalPython", "".join(plans)
    )
