"""Binary classification metrics, computed for any number of models at once. Class 1 is the positive class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lead,
    lit,
    percentile_approx,
    struct,
)

from matchform.functions.literals import array_literal_sql, quoted
from matchform.operators.blocks import RangeBlocks
from matchform.session import materialize
from matchform.sources.schemas import LABEL

_CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
_TOTAL_SQL = "(tp + fp + fn + tn)"


def _share(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio that defaults to 0 on division by zero."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _class_metrics_sql(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": _share(tp, f"{tp} + {fp}"),
        "recall": _share(tp, f"{tp} + {fn}"),
        "f1": _share(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


_ACCURACY_SQL = _share("tp + tn", _TOTAL_SQL)
_OF_CLASS0 = _class_metrics_sql("tn", "fn", "fp")
_OF_CLASS1 = _class_metrics_sql("tp", "fp", "fn")


def confusion_counts(
    df: DataFrame, by: Sequence[str], label: str = LABEL, prediction: str = "predicted"
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group, ignoring rows with a null prediction or label."""
    count_exprs = [
        expr(
            f"count_if({quoted(prediction)} = {predicted} AND {quoted(label)} = {actual}) AS {cell}"
        )
        for cell, (predicted, actual) in _CONFUSION_CELLS.items()
    ]
    return (
        df.where(f"{quoted(prediction)} IS NOT NULL AND {quoted(label)} IS NOT NULL")
        .groupBy(*by)
        .agg(*count_exprs)
    )


def with_accuracy(counts: DataFrame) -> DataFrame:
    return counts.withColumn("accuracy", expr(_ACCURACY_SQL))


def with_binary_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall, specificity and F1 to confusion counts."""
    return with_accuracy(counts).selectExpr(
        "*",
        f"{_OF_CLASS1['precision']} AS precision",
        f"{_OF_CLASS1['recall']} AS recall",
        f"{_OF_CLASS0['recall']} AS specificity",
        f"{_OF_CLASS1['f1']} AS f1",
    )


def class_report(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute per-class precision, recall, F1 and support from confusion counts, with macro and weighted averages."""
    per_class = {name: (_OF_CLASS0[name], _OF_CLASS1[name]) for name in _OF_CLASS0}
    macro = {name: f"({neg} + {pos}) / 2" for name, (neg, pos) in per_class.items()}
    weighted = {
        name: _share(f"{neg} * (tn + fp) + {pos} * (tp + fn)", _TOTAL_SQL)
        for name, (neg, pos) in per_class.items()
    }
    rows = [("0", _OF_CLASS0, "tn + fp"), ("1", _OF_CLASS1, "tp + fn")]
    rows += [("macro", macro, _TOTAL_SQL), ("weighted", weighted, _TOTAL_SQL)]
    values = ", ".join(
        f"'{row_name}', {', '.join(metrics.values())}, {support}"
        for row_name, metrics, support in rows
    )
    stack_sql = (
        f"stack({len(rows)}, {values}) AS (report_row, {', '.join(per_class)}, support)"
    )
    return counts.selectExpr(*by, stack_sql, f"{_ACCURACY_SQL} AS accuracy")


class RocAnalysis:
    """Exact ROC curves and AUC.

    Rows are aggregated to counts per distinct score, and cumulative sums are computed in range blocks, so the work
    stays distributed even for a single model with high-cardinality scores.
    """

    def __init__(
        self,
        scored: DataFrame,
        by: Sequence[str],
        label: str = LABEL,
        score: str = "score",
    ):
        rows = scored.selectExpr(
            *by, f"{quoted(label)} AS label", f"{quoted(score)} AS threshold"
        )
        counts = (
            rows.where("label IS NOT NULL AND threshold IS NOT NULL")
            .groupBy(*by, "threshold")
            .agg(
                expr("count_if(label = 1) AS positives"),
                expr("count_if(label = 0) AS negatives"),
            )
        )
        counts = materialize(counts).withColumn("_descending", -col("threshold"))
        self._by = list(by)
        self._blocks = RangeBlocks.plan(counts, by, ["_descending"])
        self._points = self._blocks.running_totals(
            counts, {"tp": col("positives"), "fp": col("negatives")}
        )

    def areas(self) -> DataFrame:
        """Return class counts and ``auc``, the fraction of positive-negative pairs ranked correctly (ties count 0.5)."""
        return self._points.groupBy(*self._by).agg(
            expr("sum(positives) AS n_positive"),
            expr("sum(negatives) AS n_negative"),
            expr(
                "try_divide(sum(negatives * (tp - positives / 2)), double(sum(positives)) * sum(negatives)) AS auc"
            ),
        )

    def curves(self) -> DataFrame:
        """Return the points of each ROC curve, starting at the origin and dropping points between identical steps."""
        blocks = self._blocks
        step = struct("positives", "negatives")
        is_first = expr("tp = positives AND fp = negatives")
        step_changes = ~lead(step).over(blocks.window).eqNullSafe(step)
        points = blocks.with_neighbours(
            self._points, {"_is_first": is_first, "_turns": step_changes}, after=1
        )
        points = points.where("(_is_first OR _turns) AND tp_total > 0 AND fp_total > 0")
        numbered = blocks.running_totals(
            materialize(points) if blocks.spans else points, {"point_no": lit(1)}
        )
        point = "struct(point_no, threshold, tp, fp)"
        origin = "struct(0L AS point_no, double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
        curve = numbered.selectExpr(
            *self._by,
            "tp_total",
            "fp_total",
            f"inline(if(_is_first, array({origin}, {point}), array({point})))",
        )
        return curve.selectExpr(
            "* EXCEPT (tp_total, fp_total)",
            "tp / tp_total AS tpr",
            "fp / fp_total AS fpr",
        )


def evaluate_probabilities(
    scored: DataFrame, by: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute ``accuracy``, ``auc`` and ``mean_squared_error`` per group from the ``probability`` column."""
    means = scored.groupBy(*by).agg(
        expr(f"avg(int(int(probability > 0.5) = {quoted(label)})) AS accuracy"),
        expr(f"avg(pow(probability - {quoted(label)}, 2)) AS mean_squared_error"),
    )
    auc_df = RocAnalysis(scored, by, label, "probability").areas()
    return means.join(auc_df, list(by)).select(
        *by, "accuracy", "auc", "mean_squared_error"
    )


def approximate_auc(
    scored: DataFrame,
    by: Sequence[str],
    label: str = LABEL,
    score: str = "score",
    resolution: int = 500,
) -> DataFrame:
    """Approximate ``RocAnalysis.areas`` to within 1.5 / ``resolution``, in one pass and without sorting the scores.

    The scores of each class in each group are summarized by evenly spaced quantiles. The error is rank-based, so it
    does not depend on the score distribution.
    """
    probabilities = expr(
        array_literal_sql([(i + 0.5) / resolution for i in range(resolution)], "double")
    )
    rows = scored.selectExpr(
        *by, f"{quoted(label)} AS label", f"{quoted(score)} AS score"
    )
    quantiles = (
        rows.where("label IS NOT NULL AND score IS NOT NULL")
        .groupBy(*by, "label")
        .agg(
            count("*").alias("size"),
            percentile_approx("score", probabilities, 4 * resolution).alias("score"),
        )
        .withColumn("score", explode("score"))
    )
    negatives_first = Window.partitionBy(*by).orderBy("score", "label")
    negatives_last = Window.partitionBy(*by).orderBy("score", desc("label"))
    negative_count = count_if(col("label") == 0)
    outranked_fraction = (
        negative_count.over(negatives_first) + negative_count.over(negatives_last)
    ) / (2 * resolution)
    auc_df = (
        quantiles.withColumn("beaten", outranked_fraction)
        .groupBy(*by)
        .agg(
            expr("max(if(label = 1, size, 0)) AS n_positive"),
            expr("max(if(label = 0, size, 0)) AS n_negative"),
            expr("avg(beaten) FILTER (WHERE label = 1) AS auc"),
        )
    )
    return auc_df.withColumn("auc", expr("if(n_negative > 0, auc, NULL)"))
