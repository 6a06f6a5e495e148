"""Test explicit kernel feature maps against exact kernel values."""

import numpy as np
import pytest
from pyspark.ml import Pipeline

from matchform.ml.base import PipelineCheckpoint
from matchform.ml.kernels import KernelMapper
from matchform.ml.logistic import PenalizedLogistic
from matchform.plans.pipelines import kernel_feature_maps
from tests.building import make_feature_df, get_feature_matrix, model_table, make_rings
from tests.comparing import assert_close, frame, stored


def rbf_kernel(x, y, gamma):
    return np.exp(-gamma * ((x[:, None] - y) ** 2).sum(axis=2))


def test_similarities_match_per_class_kernel_means(spark, medium_dir, tmp_path):
    train, test = model_table(medium_dir)
    x = get_feature_matrix(train)
    x_test = get_feature_matrix(test.sort_values("match_id"))
    scale = 1 / (9 * x.var())
    class_masks = np.array([train.log_target == 1, train.log_target == 0]).T
    kernels = {
        f"poly{degree}": (scale * x_test @ x.T) ** degree for degree in (2, 3, 4)
    }
    kernels |= {
        f"rbf_{name}": rbf_kernel(x_test, x, scale if name == "scale" else name)
        for name in (1, 0.1, 0.01, "scale")
    }
    similarities = frame(kernel_feature_maps(spark, medium_dir, str(tmp_path)))
    errors = frame(stored(spark, tmp_path, "errors")).set_index("kernel").error
    assert len(similarities) == 7 * len(test)
    for name, kernel in kernels.items():
        actual = similarities[similarities.kernel == name][
            ["win_similarity", "loss_similarity"]
        ].to_numpy()
        expected = kernel @ class_masks / class_masks.sum(axis=0)
        if name.startswith("poly"):
            assert_close([*actual.ravel(), errors[name]], [*expected.ravel(), 0])
        else:
            assert (
                np.sqrt(np.mean((actual - expected) ** 2))
                < 0.04 * expected.mean() ** 0.5
                and 0 < errors[name] < 0.03
            )

    sample_df = spark.read.parquet(f"{medium_dir}/reduced_rows.parquet").limit(2)
    first, second = (
        PipelineCheckpoint(spark, str(tmp_path / "model"))
        .load()
        .transform(sample_df)
        .collect()
    )
    points = get_feature_matrix(frame(sample_df))
    assert first.poly4.dot(second.poly4) == pytest.approx(
        (scale * points[0] @ points[1]) ** 4
    )
    assert first["rbf_0.1"].dot(second["rbf_0.1"]) == pytest.approx(
        rbf_kernel(points, points, 0.1)[0, 1], abs=0.1
    )


@pytest.mark.parametrize(
    "settings",
    [{"kernel": "poly", "degree": 2}, {"gamma": 0.5, "n_terms": 32}],
    ids=str,
)
def test_linear_model_on_kernel_features_separates_rings(spark, settings):
    stages = [
        KernelMapper(["x0", "x1"], "features", **settings),
        PenalizedLogistic(log10_c=-1),
    ]
    model = Pipeline(stages=stages).fit(
        make_feature_df(spark, *make_rings(400, seed=0))
    )
    assert (
        model.transform(make_feature_df(spark, *make_rings(200, seed=1)))
        .where("prediction != label")
        .count()
        <= 2
    )
