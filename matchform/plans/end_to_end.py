"""End-to-end pipeline from raw match results to win probabilities. Stages share data only through persisted tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from matchform.models.gaussian import search_discriminant
from matchform.models.search import predict
from matchform.operators.preparation import PreprocessingPipeline
from matchform.operators.splits import split_by_time
from matchform.plans.features import store_features
from matchform.plans.model_table import build_cv_training_set
from matchform.plans.preparation import store_model_tables
from matchform.sources.files import compute_file_signature
from matchform.sources.schemas import (
    FEATURE_ROWS,
    LABEL,
    RAW_MATCHES,
    REDUCED_ROWS,
    Table,
)
from matchform.sources.stored import Output
from matchform.sources.tables import load

_log = logging.getLogger(__name__)


def _read_stage_input(results: Output, table: Table) -> DataFrame:
    return table.check(results.table(table.name).read())


def _build_features(data_dir: str, results: Output, stamp: int) -> None:
    store_features(load(results.spark, data_dir, RAW_MATCHES), results, stamp)


def _prepare(data_dir: str, results: Output, stamp: int) -> None:
    store_model_tables(
        PreprocessingPipeline(_read_stage_input(results, FEATURE_ROWS)), results, stamp
    )


def _predict(data_dir: str, results: Output, stamp: int) -> None:
    split = split_by_time(_read_stage_input(results, REDUCED_ROWS))
    with build_cv_training_set(split) as training_set:
        scored_df = predict(search_discriminant(training_set).best_model, split.test)
    players_df = (
        results.table(FEATURE_ROWS.name)
        .read()
        .select("match_id", "playera_id", "playerb_id")
    )
    columns = [
        "match_id",
        "pseudo_date",
        "playera_id",
        "playerb_id",
        LABEL,
        "probability",
        "predicted",
    ]
    results.table("predictions").replace(
        scored_df.join(players_df, "match_id").select(*columns), stamp
    )


class _Stage(NamedTuple):
    """A pipeline stage. ``run`` writes the output table ``product`` last, tagged with the version of its input."""

    product: str
    run: Callable[[str, Output, int], None]


STAGES = {
    "features": _Stage(FEATURE_ROWS.name, _build_features),
    "prepare": _Stage(REDUCED_ROWS.name, _prepare),
    "predict": _Stage("predictions", _predict),
}


def predict_winners_from_raw(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    stage: str | None = None,
) -> DataFrame:
    """Build and reduce features, then predict win probabilities for the latest 20% of matches.

    Predictions come from a tuned discriminant model. A stage is skipped if its output is complete and up to date with
    the input files or the previous stage's output, so an interrupted run resumes and new input triggers a full rerun.
    Set ``stage`` to ``features``, ``prepare`` or ``predict`` to force only that stage to run and return its output.
    """
    if stage not in (None, *STAGES):
        raise ValueError(f"stage must be one of {', '.join(STAGES)}, not {stage!r}")
    results = Output(spark, output, "winners")
    input_version = (
        compute_file_signature(load(spark, data_dir, RAW_MATCHES))
        if stage in (None, "features")
        else 0
    )
    for name, (table_name, run) in STAGES.items():
        table = results.table(table_name)
        if name == stage or (stage is None and table.progress() != input_version):
            _log.info("running stage %s into %s", name, results.location)
            run(data_dir, results, input_version)
        if name == stage:
            break
        input_version = table.version()
    return table.read()
