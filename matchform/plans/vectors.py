"""Jobs for high-dimensional feature vectors, such as embeddings.

A vector is valid if all its values are finite and it has the most common length among such vectors. Others are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchform.functions.hashing import DEFAULT_SEED
from matchform.models.vector_search import find_neighbours, with_majority_label
from matchform.models.wide_components import WideComponents
from matchform.operators.tiles import TiledScatter
from matchform.operators.vectors import get_valid_vectors
from matchform.session import create_small_df
from matchform.sources.schemas import EMBEDDINGS
from matchform.sources.stored import Output
from matchform.sources.tables import load


def approx_vector_neighbours(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    n_neighbours: int = 25,
    recall: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find each vector's approximate nearest neighbours using hash tables and assign a label by majority vote.

    Writes and returns ``neighbours``. Also writes the measured recall and the table and probe counts to ``search``.
    """
    vectors = get_valid_vectors(
        load(spark, data_dir, EMBEDDINGS, ["embedding", "label"]), "embedding"
    )
    pairs, *search_stats = find_neighbours(
        vectors, "vec_id", n_neighbours, recall, seed=seed
    )
    return Output(spark, output, "vector-neighbours").publish(
        neighbours=with_majority_label(
            pairs, vectors.rows.select("vec_id", "label")
        ).withColumnRenamed("id", "vec_id"),
        search=create_small_df(
            spark, [search_stats], "audited_recall double, n_tables int, n_probes int"
        ),
    )


def wide_principal_components(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    variance_threshold: float = 0.95,
) -> DataFrame:
    """Run PCA on standardized vectors of any dimension, retaining ``variance_threshold`` of the total variance.

    Writes and returns ``loadings``. Also writes per-vector ``scores``, per-dimension ``scaling``, and the
    ``covariances`` and correlations of all pairs of dimensions.
    """
    vectors = get_valid_vectors(
        load(spark, data_dir, EMBEDDINGS, ["embedding"]), "embedding"
    )
    scatter = TiledScatter.fit(vectors)
    components = WideComponents.fit(scatter, variance_threshold)
    scaling = zip(range(vectors.length), components.mean, components.scale)
    return Output(spark, output, "wide-components").publish(
        loadings=components.to_table(spark),
        scores=vectors.rows.select(
            "vec_id", components.scores(spark, vectors.values).alias("scores")
        ),
        scaling=create_small_df(
            spark, scaling, "position int, mean double, scale double"
        ),
        covariances=scatter.covariance_table(),
    )
