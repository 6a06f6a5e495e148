"""Exact k-nearest-neighbour (k-NN) search as a spatial join, and a k-NN classifier built on it.

The feature space is partitioned into cells with roughly equal row counts. Each query first searches its home cell to
get an upper bound on the distance to its k-th neighbour, then searches only the other cells within that bound. With
many cells, the closest are searched first to tighten the bound and prune the rest. In nine dimensions the number of
cells searched still grows with the table, though far more slowly, so cells are as large as a task can handle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    posexplode,
    row_number,
    sort_array,
)

from matchform.functions.hashing import uniform
from matchform.models.geometry import (
    METRICS,
    KDTree,
    distances,
    is_within_radius,
    find_pairs_within_radius,
)
from matchform.models.search import Candidate, GridSearch, grid
from matchform.models.training import NO_FOLD, TrainingSet, as_matrix
from matchform.operators.joins import cogroup_cells_iter
from matchform.session import (
    TASK_ROWS,
    Setting,
    run_concurrently,
    materialize,
    task_count,
)

# Hyperparameter grid: distance metric, number of neighbours and vote weighting.
CANDIDATES = grid(
    metric=["euclidean", "manhattan"],
    k=range(1, 26, 2),
    weighting=["uniform", "distance"],
)

CELL_ROWS = Setting("spark.matchform.neighbourCellRows", 250_000)
# Cells grow beyond CELL_ROWS if needed to stay under this count, which bounds the sample used to build the k-d tree.
MAX_CELLS = 20_000
_MIN_CELLS = 3
_SAMPLED_PER_CELL = 40
_TILE_ROWS = 512
_QUERIES_AT_ONCE = 256
_QUERIES_PER_SWEEP = 8_192
# With at least _MANY_CELLS cells, those within _INNER_SHARE of a query's radius are searched in a separate pass.
# That pass shuffles the training rows again, which costs more than the pruning saves when there are fewer cells.
_MANY_CELLS = 512
_INNER_SHARE = 0.4
_NEIGHBOURS = (
    "neighbours array<struct<distance:double,neighbour_id:long,neighbour_label:int>>"
)


class _NeighbourPairs(NamedTuple):
    query: np.ndarray
    point: np.ndarray
    distance: np.ndarray

    def take(self, indexer: np.ndarray) -> _NeighbourPairs:
        return _NeighbourPairs(*(field[indexer] for field in self))

    def kth_distances(self, k: int, n_queries: int) -> np.ndarray:
        """Return each query's k-th smallest distance, or infinity if it has fewer than k pairs."""
        distance_order = self.distance.argsort()
        counts = np.bincount(self.query, minlength=n_queries)
        sort_keys = np.sort(
            self.query[distance_order] * len(self.query) + np.arange(len(self.query))
        )
        result = np.full(n_queries, np.inf)
        kth_ranks = sort_keys[(counts.cumsum() - counts + k - 1)[counts >= k]] % len(
            self.query
        )
        result[counts >= k] = self.distance[distance_order[kth_ranks]]
        return result

    def nearest(self, k: int, n_queries: int) -> _NeighbourPairs:
        """Return each query's k nearest pairs, including ties."""
        if np.bincount(self.query, minlength=1).max() <= k:
            return self
        return self.take(self.distance <= self.kth_distances(k, n_queries)[self.query])

    def as_lists(
        self, point_columns: dict[str, np.ndarray], n_queries: int
    ) -> pa.Array:
        """Return one list per query, holding each neighbour's distance and its ``point_columns`` values."""
        _, point_idx, distance = self.take(self.query.argsort())
        point_columns = {
            name: values.take(point_idx) for name, values in point_columns.items()
        }
        offsets = np.r_[
            0, np.bincount(self.query, minlength=n_queries).cumsum()
        ].astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets,
            pa.record_batch({"distance": distance, **point_columns}).to_struct_array(),
        )


class _CellSearch:
    """In-memory k-NN search of one cell, which is partitioned into tiles just as the table is into cells."""

    def __init__(
        self,
        cell: pa.Table,
        queries: pa.Table,
        features: Sequence[str],
        metric: str,
        k: int,
    ):
        self.metric, self.k = metric, k
        self.points, self.queries = (
            as_matrix(table.select(features).columns) for table in (cell, queries)
        )
        self.point_folds = cell["fold"].to_numpy()
        self.query_folds = queries["fold"].to_numpy()
        self.tiles = KDTree.around(self.points, max(_TILE_ROWS, 8 * k))
        self.members = dict(
            _group_by_key(
                np.arange(len(self.points)), self.tiles.containing(self.points)
            )
        )
        self.home_tiles = self.tiles.containing(self.queries)
        self.about = {
            f"neighbour_{name}": cell[name].to_numpy() for name in ("id", "label")
        }

    def neighbours(
        self, radii: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield batches of query indices with their k nearest points in other folds within ``radii``, plus ties."""
        for query_idx in _iter_chunks(self.home_tiles.argsort(), _QUERIES_PER_SWEEP):
            pairs = self._sweep(
                query_idx,
                self._first_radii(query_idx) if radii is None else radii[query_idx],
            )
            yield query_idx, pairs.as_lists(self.about, len(query_idx))

    def _first_radii(self, query_idx: np.ndarray) -> np.ndarray:
        """Return each query's distance to the k-th neighbour in its home tile, or infinity if there are fewer."""
        radii = np.full(len(query_idx), np.inf)
        for tile, positions in _group_by_key(
            np.arange(len(query_idx)), self.home_tiles[query_idx]
        ):
            if len(point_idx := self.members[tile]) >= self.k:
                for chunk in _iter_chunks(positions, _QUERIES_AT_ONCE):
                    dists = distances(
                        self.queries[query_idx[chunk]],
                        self.points[point_idx],
                        self.metric,
                    )
                    dists[
                        self.query_folds[query_idx[chunk], None]
                        == self.point_folds[point_idx]
                    ] = np.inf
                    radii[chunk] = np.partition(dists, self.k - 1, axis=1)[
                        :, self.k - 1
                    ]
        return radii

    def _sweep(self, query_idx: np.ndarray, radii: np.ndarray) -> _NeighbourPairs:
        """Return the nearest pairs for each position in ``query_idx``, tightening the radii as tiles are scanned."""
        pair_batches = [
            _NeighbourPairs(np.empty(0, int), np.empty(0, int), np.empty(0))
        ]
        n_new = 0
        queries = self.queries[query_idx]
        folds = self.query_folds[query_idx]
        for tile, positions in sorted(
            self.tiles.near(queries, radii, self.metric), key=lambda item: -len(item[1])
        ):
            point_idx = self.members[tile]
            points = self.points.take(point_idx, 0)
            point_folds = self.point_folds.take(point_idx)
            tile_queries = queries.take(positions, 0)
            bbox_offsets = tile_queries - tile_queries.clip(
                points.min(axis=0), points.max(axis=0)
            )
            positions = positions[
                is_within_radius(bbox_offsets, radii.take(positions), self.metric)
            ]
            for chunk in _iter_chunks(positions, _QUERIES_AT_ONCE):
                matches = _NeighbourPairs(
                    *find_pairs_within_radius(
                        queries.take(chunk, 0), radii.take(chunk), points, self.metric
                    )
                )
                matches = matches.take(
                    np.flatnonzero(
                        folds.take(chunk).take(matches.query)
                        != point_folds.take(matches.point)
                    )
                )
                pair_batches.append(
                    _NeighbourPairs(
                        chunk.take(matches.query),
                        point_idx.take(matches.point),
                        matches.distance,
                    )
                )
                if (n_new := n_new + len(matches.query)) > self.k * len(query_idx):
                    pairs = _NeighbourPairs(*map(np.concatenate, zip(*pair_batches)))
                    radii = np.minimum(
                        radii, pairs.kth_distances(self.k, len(query_idx))
                    )
                    pair_batches = [
                        pairs.take(
                            np.flatnonzero(pairs.distance <= radii.take(pairs.query))
                        )
                    ]
                    n_new = 0
        return _NeighbourPairs(*map(np.concatenate, zip(*pair_batches))).nearest(
            self.k, len(query_idx)
        )


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _group_by_key(
    values: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = keys.argsort(kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(values[order], starts[1:]))


class NeighbourIndex:
    """Spatial index that partitions the training rows into cells for searches of up to ``k`` neighbours."""

    def __init__(self, training: TrainingSet, k: int):
        self.features = training.features
        self.key = training.key
        self.k = k
        # Ties are broken by id, so among duplicate points in a fold only the k smallest ids can ever be neighbours.
        duplicate_rank = row_number().over(
            Window.partitionBy("fold", *self.features).orderBy("id")
        )
        capped_df = training.rows.withColumn("_copy", duplicate_rank).where(
            f"_copy <= {k}"
        )
        self.points = materialize(
            capped_df.select("id", "fold", "label", *self.features)
        )
        rows_per_cell = min(
            CELL_ROWS.of(training.spark), max(training.n_rows // _MIN_CELLS, _TILE_ROWS)
        )
        rows_per_cell = max(rows_per_cell, 2 * training.n_rows // MAX_CELLS)
        sample_df = self.points.where(
            uniform("id") < _SAMPLED_PER_CELL / rows_per_cell
        ).select(*self.features)
        self.cells = KDTree.around(
            as_matrix(sample_df.toArrow().columns), _SAMPLED_PER_CELL
        )

    def _sent_to_cells(self, rows: DataFrame, metric: str | None = None) -> DataFrame:
        """Add a ``cell`` column holding each row's home cell.

        If ``metric`` is given, instead emit one row for every other cell within ``radius`` but beyond ``searched``.
        """
        cells, features = self.cells, self.features

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = as_matrix(batch.select(features).columns)
                row_idx = np.arange(len(x))
                cell_ids = cells.containing(x)
                if metric:
                    row_idx, nearby_cells = cells.within(
                        x, batch["radius"].to_numpy(), metric
                    )
                    is_searched = cells.is_within(
                        nearby_cells,
                        x[row_idx],
                        batch["searched"].to_numpy()[row_idx],
                        metric,
                    )
                    needs_search = (nearby_cells != cell_ids[row_idx]) & ~is_searched
                    row_idx = row_idx[needs_search]
                    cell_ids = nearby_cells[needs_search]
                yield batch.take(row_idx).append_column(
                    "cell", pa.array(cell_ids, pa.int32())
                )

        return rows.mapInArrow(
            assign_cells, rows.withColumn("cell", lit(0)).schema.toNullable()
        )

    def _in_own_cells(self, queries: DataFrame, metric: str) -> DataFrame:
        """Add a ``neighbours`` column holding each query's nearest neighbours in its home cell."""
        make_search = partial(
            _CellSearch, features=self.features, metric=metric, k=self.k
        )
        columns = queries.columns
        schema = f"{queries.schema.toNullable().toDDL()}, {_NEIGHBOURS}"

        def search_cell(
            cell: pa.Table, cell_queries: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            for query_idx, neighbours in make_search(cell, cell_queries).neighbours():
                yield from cell_queries.select(columns).take(query_idx).append_column(
                    "neighbours", neighbours
                ).to_batches()

        return cogroup_cells_iter(
            self._sent_to_cells(self.points),
            self._sent_to_cells(queries),
            "id",
            search_cell,
            schema,
        )

    def _improved(
        self, neighbours_df: DataFrame, queries: DataFrame, metric: str
    ) -> DataFrame:
        """Merge ``neighbours_df`` with matches within ``limit`` in other cells, keeping each id's sorted k nearest."""
        make_search = partial(
            _CellSearch, features=self.features, metric=metric, k=self.k
        )
        columns = ["id", "fold", "label"]
        schema = f"id long, fold int, label int, {_NEIGHBOURS}"

        def search_cell(
            cell: pa.Table, cell_queries: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            for query_idx, neighbours in make_search(cell, cell_queries).neighbours(
                cell_queries["limit"].to_numpy()
            ):
                results = (
                    cell_queries.select(columns)
                    .take(query_idx)
                    .append_column("neighbours", neighbours)
                )
                yield from results.filter(
                    neighbours.value_lengths().to_numpy() > 0
                ).to_batches()

        matches_df = cogroup_cells_iter(
            self._sent_to_cells(self.points),
            self._sent_to_cells(queries, metric),
            "id",
            search_cell,
            schema,
        )
        nearest = F.slice(
            sort_array(flatten(collect_list("neighbours"))), 1, self.k
        ).alias("neighbours")
        by_query = (
            neighbours_df.select(matches_df.columns)
            .union(matches_df)
            .repartition("id")
            .groupBy("id")
        )
        return by_query.agg(
            F.min("fold").alias("fold"), F.min("label").alias("label"), nearest
        )

    def nearest(
        self, queries: DataFrame, metric: str = "euclidean", reach: float = 1.0
    ) -> DataFrame:
        """Return each query's ``k`` nearest training rows from other folds, ranked by distance and then id.

        Queries need an ``id``, a ``fold``, a pass-through ``label`` and the feature columns. A ``reach`` below 1 makes
        the search approximate: it skips cells at the edge of a query's radius, at the cost of missing a few neighbours.
        """
        exploded_df = self.nearest_lists(queries, metric, reach).select(
            "id", "fold", "label", posexplode("neighbours")
        )
        neighbour_exprs = (
            "col.neighbour_id",
            "col.neighbour_label",
            "col.distance",
            "pos + 1 AS neighbour_no",
        )
        return exploded_df.selectExpr("id", "fold", "label", *neighbour_exprs)

    def nearest_lists(
        self, queries: DataFrame, metric: str = "euclidean", reach: float = 1.0
    ) -> DataFrame:
        """Like ``nearest``, but return one row per query with a sorted ``neighbours`` array."""
        if metric not in METRICS:
            raise ValueError(f"metric must be one of {METRICS}, not {metric!r}")
        neighbours_df = materialize(
            self._in_own_cells(
                queries.select("id", "fold", "label", *self.features), metric
            )
        )
        kth_distance = coalesce(
            get(sort_array("neighbours.distance"), self.k - 1), lit(np.inf)
        )
        pending_df = neighbours_df.withColumns(
            {"limit": kth_distance, "searched": lit(-np.inf)}
        ).drop("neighbours")
        spark = queries.sparkSession
        radius = col("limit") * reach
        if self.cells.n_undivided >= _MANY_CELLS:
            neighbours_df = materialize(
                self._improved(
                    neighbours_df,
                    pending_df.withColumn("radius", radius * _INNER_SHARE),
                    metric,
                )
            )
            pending_df = pending_df.withColumn("searched", radius * _INNER_SHARE).drop(
                "limit"
            )
            # An explicit partition count stops Spark from coalescing these narrow rows just before they fan out.
            n_partitions = task_count(
                spark, neighbours_df.count(), _QUERIES_AT_ONCE, TASK_ROWS.of(spark)
            )
            tightened_df = pending_df.repartition(n_partitions, "id").join(
                neighbours_df.select("id", kth_distance.alias("limit")), "id"
            )
            pending_df = materialize(tightened_df.where(radius > col("searched")))
        return self._improved(
            neighbours_df, pending_df.withColumn("radius", radius), metric
        )

    def as_queries(self, df: DataFrame) -> DataFrame:
        """Convert rows outside the training set to the query schema, using its key column as ``id``."""
        return df.selectExpr(
            f"{self.key} AS id", f"{NO_FOLD} AS fold", "0 AS label", *self.features
        )

    def nearest_to_new(
        self, df: DataFrame, metric: str = "euclidean", reach: float = 1.0
    ) -> DataFrame:
        """Run ``nearest`` for rows outside the training set, identified by its key column."""
        return (
            self.nearest(self.as_queries(df), metric, reach)
            .drop("fold", "label")
            .withColumnRenamed("id", self.key)
        )


def vote_shares(
    neighbours: pa.Array, k_values: Sequence[int], weighting: str
) -> np.ndarray:
    """Return the class 1 vote share for each neighbour list and k, using the whole list if it is shorter than k.

    Lists must be sorted and non-empty. Distance weighting uses inverse distances, except that neighbours at distance 0,
    if there are any, share the whole vote.
    """
    lengths = neighbours.value_lengths().to_numpy()
    flattened = neighbours.flatten()
    valid_mask = np.arange(max(lengths.max(initial=0), *k_values)) < lengths[:, None]
    dists = np.full(valid_mask.shape, np.inf)
    labels = np.zeros(valid_mask.shape)
    labels[valid_mask] = flattened.field("neighbour_label").to_numpy()
    dists[valid_mask] = {
        "uniform": 1.0,
        "distance": flattened.field("distance").to_numpy(),
    }[weighting]
    has_exact_match = dists[:, 0] == 0
    dists[has_exact_match] = np.where(dists[has_exact_match] == 0, 1.0, np.inf)
    kth_idx = np.array(k_values) - 1
    return (labels / dists).cumsum(axis=1)[:, kth_idx] / (1 / dists).cumsum(axis=1)[
        :, kth_idx
    ]


@dataclass(frozen=True)
class NeighbourClassifier:
    index: NeighbourIndex
    metric: str
    k: int
    weighting: str

    def transform(self, df: DataFrame) -> DataFrame:
        key = self.index.key
        k = self.k
        weighting = self.weighting

        def predict_proba(neighbours: pa.Array) -> pa.Array:
            return pa.array(vote_shares(neighbours, [k], weighting)[:, 0])

        neighbours_df = self.index.nearest_lists(
            self.index.as_queries(df), self.metric
        ).where("size(neighbours) > 0")
        return df.join(
            neighbours_df.select(
                "id", arrow_udf(predict_proba, "double")("neighbours")
            ).toDF(key, "probability"),
            key,
        )


def tune_knn(
    training: TrainingSet, candidates: Sequence[Candidate] = CANDIDATES
) -> GridSearch:
    """Cross-validate the candidates, reusing one search per metric across all folds, values of k and weightings."""
    metrics, k_values, weightings = (
        sorted({params[name] for params in candidates})
        for name in ("metric", "k", "weighting")
    )
    index = NeighbourIndex(training, max(k_values))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()[:, None]
            correct_masks = {
                name: (vote_shares(batch["neighbours"], k_values, name) > 0.5) == labels
                for name in weightings
            }
            for fold, row_idx in _group_by_key(
                np.arange(len(batch)), batch["fold"].to_numpy()
            ):
                correct_counts = {
                    name: is_correct[row_idx].sum(axis=0)
                    for name, is_correct in correct_masks.items()
                }
                yield pa.record_batch(
                    {"k": k_values, "fold": [fold] * len(k_values), **correct_counts}
                )

    def count_correct(metric: str) -> list:
        neighbours_df = index.nearest_lists(training.rows, metric).where(
            "size(neighbours) > 0"
        )
        scores_df = neighbours_df.mapInArrow(
            score_batches,
            ", ".join(f"{name} long" for name in ("k", "fold", *weightings)),
        )
        return (
            scores_df.groupBy("k", "fold")
            .agg(*(F.sum(name).alias(name) for name in weightings))
            .collect()
        )

    counts_by_metric = dict(
        zip(
            metrics,
            run_concurrently(
                training.spark, (partial(count_correct, metric) for metric in metrics)
            ),
        )
    )
    correct_counts = np.zeros((len(candidates), training.n_folds), np.int64)
    for i, candidate in enumerate(candidates):
        for row in counts_by_metric[candidate["metric"]]:
            if row.k == candidate["k"]:
                correct_counts[i, row.fold] = row[candidate["weighting"]]
    return GridSearch(
        training,
        candidates,
        correct_counts,
        lambda i: NeighbourClassifier(index, **candidates[i]),
    )
