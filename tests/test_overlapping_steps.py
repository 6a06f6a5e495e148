"""Test that independent pipeline steps run concurrently."""

from threading import Barrier

import pytest

from matchform.plans import end_to_end, experiments


class BothStarted(Exception):
    pass


@pytest.fixture
def meet(monkeypatch):
    """Return a helper that patches two steps of a module to wait on a shared barrier, then abort the job."""
    barrier = Barrier(2, timeout=60)

    def stub_step(*_, **__):
        barrier.wait()
        raise BothStarted

    def patch_steps(module, *names):
        for name in names:
            monkeypatch.setattr(f"matchform.{module}.{name}", stub_step)
        return pytest.raises(BothStarted)

    return patch_steps


def test_match_dates_and_ratings_are_computed_concurrently(spark, small_dir, meet):
    with meet("operators.features", "_dated", "with_surface_ratings"):
        end_to_end.predict_winners_from_raw(spark, small_dir)


def test_extra_history_features_and_feature_table_are_computed_concurrently(
    spark, small_dir, meet
):
    with meet("plans.experiments", "store_features", "_of_side_a"):
        experiments.feature_ablation_study(spark, small_dir, added=["h2h_diff"])
