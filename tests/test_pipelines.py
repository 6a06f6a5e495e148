"""Tests for the Spark ML stages, pipeline persistence and classifier-agnostic hyperparameter search."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
)
from pyspark.ml.linalg import SparseVector

from matchform.ml.base import PipelineCheckpoint
from matchform.ml.categories import SparseEncoder
from matchform.ml.logistic import PenalizedLogistic
from matchform.ml.preparation import FeatureAssembler, QuartileClipper, Standardizer
from matchform.ml.tuning import search_pipeline, with_predictions
from matchform.models.search import grid
from matchform.operators.splits import with_stratified_folds
from matchform.operators.vocabulary import Vocabulary
from matchform.plans import pipelines, preparation, preparation_sql
from matchform.session import BROADCAST_ROWS, TASK_ROWS
from matchform.sources.schemas import COMPONENTS, INDICATORS, NUMERIC_FEATURES
from tests.building import (
    make_feature_df,
    reference_folds,
    result,
    make_rings,
    write_tables,
)
from tests.comparing import assert_close, frame, rows, run_sql, stored


def test_reloaded_pipeline_reproduces_model_table_without_training_data(
    spark, crowded_dir, tmp_path
):
    actual = frame(
        pipelines.assemble_feature_vectors(spark, crowded_dir, str(tmp_path))
    )
    reduced = frame(preparation.prepare_model_table(spark, crowded_dir))
    scaled = (
        run_sql(crowded_dir, preparation_sql.STANDARDIZED_FEATURES)
        .sort_by("match_id")
        .to_pandas()
    )
    assert actual[["match_id", "split", "log_target"]].equals(
        reduced[["match_id", "split", "log_target"]]
    )
    assert_close(np.stack(actual.reduced_features), reduced[[*COMPONENTS, *INDICATORS]])
    assert_close(
        np.stack(actual.features),
        np.hstack([scaled[list(NUMERIC_FEATURES)], reduced[list(INDICATORS)]]),
    )
    names = frame(stored(spark, tmp_path, "vector_entries"), "vector", "position").name
    assert list(names) == [*NUMERIC_FEATURES, *INDICATORS, *COMPONENTS, *INDICATORS]

    new_session = spark.newSession()
    match_df = new_session.read.parquet(f"{crowded_dir}/feature_rows.parquet").where(
        f"match_id = {actual.match_id[0]}"
    )
    transformed_row = (
        PipelineCheckpoint(new_session, str(tmp_path / "model"))
        .load()
        .transform(match_df)
        .first()
    )
    assert list(transformed_row.reduced_features) == list(actual.reduced_features[0])


def test_saved_pipeline_includes_custom_columns_and_classifier(
    spark, small_dir, tmp_path
):
    table = pq.read_table(f"{small_dir}/feature_rows.parquet")
    hint = pa.array(["a.lost", "a.won"]).take(table["log_target"])
    pq.write_table(table.append_column("hint", hint), tmp_path / "feature_rows.parquet")
    options = {
        "numeric": ["raw_age_diff"],
        "categorical": ["hint"],
        "classifier": "DecisionTreeClassifier",
    }
    actual = frame(
        pipelines.assemble_feature_vectors(
            spark, str(tmp_path), str(tmp_path), **options
        )
    )
    assert (
        list(np.stack(actual.features)[:, 1]) == list(actual.log_target)
        and len(actual.reduced_features[0]) == 2
    )
    new_df = spark.createDataFrame(
        [(1.0, "a.won"), (1.0, "unseen"), (1.0, None)],
        "raw_age_diff double, hint string",
    )
    scored_df = (
        PipelineCheckpoint(spark, str(tmp_path / "model")).load().transform(new_df)
    )
    assert [row.prediction for row in scored_df.collect()] == [1, 0, 0]


def reference_preprocess(train, test):
    """Return seven PCA scores and three indicators for both sets, fitting every step on the training set."""
    x, x_test = (split[list(NUMERIC_FEATURES)].to_numpy() for split in (train, test))
    q1, q3 = np.quantile(x, [0.25, 0.75], axis=0)
    x, x_test = (
        values.clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        for values in (x, x_test)
    )
    x, x_test = [(values - x.mean(axis=0)) / x.std(axis=0) for values in (x, x_test)]
    axes = np.linalg.svd(x, full_matrices=False).Vh[:7].T
    return [
        np.column_stack(
            [
                values @ axes,
                split.rusty_diff == 0,
                split.rusty_diff == 1,
                split.best_of == 5,
            ]
        )
        for values, split in ((x, train), (x_test, test))
    ]


def fit_reference_logistic(x, labels, penalty, c):
    """Run fixed-step proximal gradient descent to convergence and return a function that predicts probabilities."""
    design = np.column_stack([np.ones(len(x)), x])
    step, weights = 4 / (c * np.linalg.norm(design, 2) ** 2), np.zeros(design.shape[1])
    prev_weights = np.inf
    while abs(weights - prev_weights).max() > 1e-8:
        prev_weights, weights = weights, weights - step * c * design.T @ (
            1 / (1 + np.exp(-design @ weights)) - labels
        )
        coefs = weights[1:]
        coefs[:] = (
            np.sign(coefs) * np.maximum(abs(coefs) - step, 0)
            if penalty == "l1"
            else coefs / (1 + step)
        )
    return lambda features: 1 / (1 + np.exp(-weights[0] - features @ weights[1:]))


def test_cv_scores_match_reference_with_per_fold_preprocessing(
    spark, small_dir, tmp_path
):
    actual = frame(
        pipelines.tune_any_classifier(spark, small_dir, str(tmp_path)),
        *pipelines.LOGISTIC_GRID,
        "fold",
    )
    table = run_sql(
        small_dir, f"FROM feature_rows NATURAL JOIN ({preparation_sql.NUMBERED_SPLIT})"
    )
    train, test = (
        table.sort_by("match_id").to_pandas().query(f"split == '{split}'")
        for split in ("train", "test")
    )
    folds = reference_folds(train)

    def predict_proba(fit_rows, holdout, n_components, penalty, log10_c):
        x, x_test = (
            np.delete(arr, range(n_components, 7), axis=1)
            for arr in reference_preprocess(fit_rows, holdout)
        )
        return fit_reference_logistic(
            x, fit_rows.log_target.to_numpy(), penalty, 10.0**log10_c
        )(x_test)

    assert len(actual) == 100
    for row in actual.itertuples(index=False):
        holdout = train[folds == row.fold]
        probs = predict_proba(train[folds != row.fold], holdout, *row[:3])
        true_class_probs = np.where(holdout.log_target == 1, probs, 1 - probs)
        assert row.n_rows == len(holdout) and row.log_loss == pytest.approx(
            -np.log(true_class_probs).mean(), abs=1e-4
        )
        assert (
            (true_class_probs > 0.5001).mean()
            <= row.accuracy
            <= (true_class_probs > 0.4999).mean()
        )
    mean_accuracies = actual.accuracy.to_numpy().reshape(20, 5).mean(axis=1)
    assert_close(actual.cv_accuracy, mean_accuracies.repeat(5))
    assert (
        list(np.flatnonzero(actual.is_best) // 5)
        == [mean_accuracies.round(12).argmax()] * 5
    )

    metrics = stored(spark, tmp_path, "metrics").first()
    df = spark.read.parquet(f"{small_dir}/feature_rows.parquet")
    expected = predict_proba(train, test, **json.loads(metrics.best_params))
    scored = frame(
        with_predictions(
            PipelineCheckpoint(spark, str(tmp_path / "model")).load(), df
        ).select("*", "call.*")
    )
    assert_close(
        scored.set_index("match_id").probability[test.match_id], expected, 1e-3
    )
    assert metrics.accuracy == ((expected > 0.5) == test.log_target).mean()
    assert stored(spark, tmp_path, "class_report").count() == 4


def test_search_matches_standalone_pipelines_and_reuses_preprocessing(
    spark, monkeypatch
):
    train_df = make_feature_df(spark, *make_rings(300, seed=0))
    fit_calls = []
    original_fit = QuartileClipper._fit
    steps = {
        "clip": QuartileClipper(["x0", "x1"]),
        "assemble": FeatureAssembler(["x0", "x1"]),
        "tree": DecisionTreeClassifier(maxBins=300),
    }
    candidates = grid(maxDepth=[1, 5]) + grid(
        **{"clip.reach": [0.0], "tree.impurity": ["entropy"]}
    )
    monkeypatch.setattr(
        QuartileClipper,
        "_fit",
        lambda stage, df: fit_calls.append(1) or original_fit(stage, df),
    )
    search = search_pipeline(train_df, steps, candidates, "label", n_folds=2)
    assert len(fit_calls) == 2 * 2 + 1 and search.best > 0
    actual = frame(search.table(spark), "maxDepth", "fold")
    folds_df = with_stratified_folds(train_df, "label", 2)
    assert list(actual.columns[:3]) == ["maxDepth", "clip_reach", "tree_impurity"]
    pipeline, (clip, _, tree) = Pipeline(stages=list(steps.values())), steps.values()
    for i, params in (
        (0, {tree.maxDepth: 1}),
        (4, {clip.reach: 0.0, tree.impurity: "entropy"}),
    ):
        scored_df = pipeline.fit(folds_df.where("fold = 1"), params).transform(
            folds_df.where("fold = 0")
        )
        assert actual.accuracy[i] == pytest.approx(
            scored_df.selectExpr("avg(int(prediction = label))").first()[0]
        )


def test_log_loss_is_null_for_non_probabilistic_classifier(spark):
    steps = {"assemble": FeatureAssembler(["x0", "x1"]), "svm": LinearSVC(maxIter=2)}
    search = search_pipeline(
        make_feature_df(spark, *make_rings(60, seed=0)), steps, [{}], "label", n_folds=2
    )
    assert [(row.log_loss, row.is_best) for row in search.table(spark).collect()] == [
        (None, True)
    ] * 2


@pytest.mark.parametrize("name", ["inputCols", "unknown", "scale.reach"])
def test_search_rejects_ambiguous_or_unknown_param(spark, name):
    steps = {
        "clip": QuartileClipper(),
        "scale": Standardizer(),
        "classify": PenalizedLogistic(),
    }
    with pytest.raises(ValueError, match="exactly one step"):
        search_pipeline(spark.range(1), steps, [{name: 1}], "label")


def test_incomplete_checkpoint_falls_back_to_previous_version(spark, tmp_path):
    checkpoint = PipelineCheckpoint(spark, str(tmp_path))
    df = spark.range(3)
    for n_rows in (3, 100):
        checkpoint.save(
            Pipeline(stages=[Standardizer(["id"])]).fit(spark.range(n_rows))
        )
    (tmp_path / "v00000002" / "_SUCCESS").unlink()
    assert_close(frame(checkpoint.load().transform(df)).id, [-(1.5**0.5), 0, 1.5**0.5])


def test_vocabulary_above_broadcast_threshold_is_not_collected_to_driver(
    spark, configure, monkeypatch
):
    configure(BROADCAST_ROWS, 100)
    configure(TASK_ROWS, 2_000)
    input_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id - 20) AS player", "string(id % 11) AS town"
    )
    collected = []
    original_collect = type(input_df).collect
    monkeypatch.setattr(
        type(input_df),
        "collect",
        lambda df: collected.extend(batch := original_collect(df)) or batch,
    )
    encoded = frame(Vocabulary.fit(input_df, ["player", "town"]).encode(input_df, "id"))
    players, towns = (
        np.unique(column, return_inverse=True)[1].tolist()
        for column in (encoded.player, encoded.town)
    )
    n_players = max(players)
    expected = [
        [a - 1] * (a > 0) + [n_players + b - 1] * (b > 0)
        for a, b in zip(players, towns)
    ]
    assert list(map(list, encoded.active)) == expected and len(collected) < 100


def test_sparse_encoder_vocabulary_is_saved_with_model(spark, tmp_path):
    schema = "match_id long, name string, size double, label int"
    names = ["b", "B", " b", "é", "\U0001f3be", "Ａ"]
    train_df = spark.createDataFrame(
        [(i, name, i % 2 - 1.0, int(name == "é")) for i, name in enumerate(names)],
        schema,
    )
    checkpoint = PipelineCheckpoint(spark, str(tmp_path))
    stages = [SparseEncoder(["name", "size"], "features")]
    checkpoint.save(
        Pipeline(stages=[*stages, LogisticRegression(maxIter=5)]).fit(train_df)
    )
    new_rows = [
        (0, "é", -0.0, 0),
        (1, "\U0001f3be", 7.0, 0),
        (2, " b", -1.0, 0),
        (3, None, None, 0),
    ]
    scored = sorted(
        checkpoint.load().transform(spark.createDataFrame(new_rows, schema)).collect()
    )
    assert [row.features for row in scored] == [
        SparseVector(6, dict.fromkeys(idx, 1)) for idx in ([2, 5], [4], [], [])
    ]
    assert [row.prediction for row in scored[:2]] == [1, 0]


def test_new_matches_are_encoded_with_stored_vocabulary(spark, tmp_path):
    def encode(name, hands, **options):
        match_rows = [
            result(i, 1, 2, winner_hand=hand, loser_hand=hand)
            for i, hand in enumerate(hands)
        ]
        data_dir = write_tables(tmp_path / name, raw_matches=match_rows)
        encoded = pipelines.encode_high_cardinality_columns(
            spark, data_dir, data_dir, columns=["playerb_hand"], **options
        )
        return list(map(list, frame(encoded).active))

    assert encode("first", "LRUUX") == [[], [0], [1], [1], []]
    assert encode("later", "U", model=str(tmp_path / "first")) == [[1]]
    assert stored(
        spark, tmp_path / "later", "encoded_matches"
    ).first().indicators == SparseVector(2, {1: 1})
