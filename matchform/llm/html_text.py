"""Extract the main text of web pages by classifying their text blocks (based on Kohlschuetter et al., 2010).

A decision tree classifies each block using its word count and link density, those of its neighbours, and markup
hints. The tree is small enough to serialize with each task, so classification needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, rand

from matchform.llm.arrays import lengths_to_offsets, with_arrow_columns
from matchform.llm.columns import decodable_text, repartition_if_small
from matchform.llm.html_blocks import FEATURES, text_blocks
from matchform.llm.html_examples import generate_example_pages
from matchform.session import create_small_df


@dataclass(frozen=True)
class BlockTree:
    """A decision tree node: a leaf predicting ``is_main``, or a split into ``low`` (<= ``limit``) and ``high``."""

    is_main: bool
    feature: int = -1
    limit: float = 0.0
    low: BlockTree | None = None
    high: BlockTree | None = None

    @classmethod
    def grow(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        max_depth: int,
        min_samples_leaf: int,
    ) -> BlockTree:
        """Fit a tree by minimizing Gini impurity at each split. Ties go to the first feature and lowest threshold."""
        n_rows, n_main = len(labels), int(labels.sum())
        leaf = cls(2 * n_main > n_rows)
        if max_depth == 0 or n_main in (0, n_rows):
            return leaf
        order = np.argsort(features.T, axis=1)
        sorted_values = np.take_along_axis(features.T, order, axis=1)
        n_main_below = labels[order].cumsum(axis=1)[:, :-1]
        n_below = np.arange(1, n_rows)
        purity = n_main_below**2 / n_below + (n_main - n_main_below) ** 2 / (
            n_rows - n_below
        )
        is_valid_split = (sorted_values[:, 1:] > sorted_values[:, :-1]) & (
            np.minimum(n_below, n_rows - n_below) >= min_samples_leaf
        )
        if not is_valid_split.any():
            return leaf
        feature, split_idx = np.unravel_index(
            np.argmax(np.where(is_valid_split, purity, -1)), purity.shape
        )
        threshold = float(sorted_values[feature, split_idx : split_idx + 2].mean())
        is_low = features[:, feature] <= threshold
        low, high = (
            cls.grow(features[mask], labels[mask], max_depth - 1, min_samples_leaf)
            for mask in (is_low, ~is_low)
        )
        return (
            low
            if low == high
            else cls(leaf.is_main, int(feature), threshold, low, high)
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        predictions = np.full(len(features), self.is_main)
        if self.low and len(features):
            is_low = features[:, self.feature] <= self.limit
            predictions[is_low] = self.low.predict(features[is_low])
            predictions[~is_low] = self.high.predict(features[~is_low])
        return predictions


def label_blocks(examples: DataFrame) -> DataFrame:
    """Return each block's features and ``is_main`` label, given pages with ``html`` and ``main_text`` columns."""

    def label_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html, main_text in zip(*batch.to_pydict().values()):
                (texts, features), main_blocks = text_blocks(html), set(
                    main_text.split("\n")
                )
                labels = pa.array([text in main_blocks for text in texts], pa.bool_())
                yield pa.record_batch(
                    [*features.T, labels], names=[*FEATURES, "is_main"]
                )

    pages = examples.select(
        *(decodable_text(name).alias(name) for name in ("html", "main_text"))
    )
    return pages.mapInArrow(
        label_partition,
        "".join(f"{name} float, " for name in FEATURES) + "is_main boolean",
    )


def fit_block_tree(
    labelled_blocks: DataFrame,
    max_rows: int = 50_000,
    max_depth: int = 12,
    min_samples_leaf: int = 8,
) -> BlockTree:
    """Fit a decision tree on labelled blocks, dropping rows with nulls and sampling at most ``max_rows`` rows."""
    training_data = labelled_blocks.select(
        *FEATURES, col("is_main").cast("boolean")
    ).dropna()
    *features, labels = training_data.orderBy(rand(0)).limit(max_rows).toArrow().columns
    if not len(labels):
        raise ValueError("there are no labelled blocks")
    return BlockTree.grow(
        np.column_stack(features).astype(np.float32),
        labels.to_numpy(),
        max_depth,
        min_samples_leaf,
    )


def default_block_tree(spark: SparkSession) -> BlockTree:
    """Fit the default tree on the synthetic pages from ``generate_example_pages``."""
    return fit_block_tree(
        label_blocks(
            create_small_df(
                spark, generate_example_pages(), "html string, main_text string"
            )
        )
    )


def extract_main_text(pages: DataFrame, tree: BlockTree | None = None) -> DataFrame:
    """Replace ``html`` with ``text`` (the main content blocks in document order, one per line) and ``n_chars``.

    Existing columns with these names are overwritten. All others pass through and may contain nulls or duplicates.
    Null pages and pages without main content produce empty text. Malformed markup is parsed on a best-effort basis,
    invalid UTF-8 is replaced with U+FFFD, and long pages are not truncated. Empty input produces an empty result.
    """
    tree = tree or default_block_tree(pages.sparkSession)

    def extract_text(chunk: pa.RecordBatch) -> list:
        texts, features = zip(*map(text_blocks, chunk["html"].to_pylist()))
        predictions = np.split(
            tree.predict(np.concatenate(features)),
            lengths_to_offsets(list(map(len, texts)))[1:-1],
        )
        return [["\n".join(compress(*page)) for page in zip(texts, predictions)]]

    pages = repartition_if_small(pages).withColumn("html", decodable_text("html"))
    extracted = with_arrow_columns(
        pages, "html", extract_text, "text string", drop=["html"]
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))
