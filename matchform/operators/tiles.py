"""Scatter matrices of high-dimensional vectors, stored as square tiles that are never collected to the driver.

``moments`` generates one SQL sum per column pair, which suits about a dozen features. Here each task multiplies blocks
of its rows as matrices, and Spark sums the resulting tiles. Only tiles on or above the diagonal are stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matchform.models.training import from_bytes, sum_over_partitions, serialize_arrays
from matchform.operators.vectors import VectorDataset, to_matrix
from matchform.session import Setting, materialize

TILE_WIDTH = Setting("spark.matchform.tileWidth", 256)
_TILE_SCHEMA = "top int, left int, tile binary"
_BUFFERED_VALUES = 1 << 23
_FAN_IN = 64


def _serialize_tile(top: int, left: int, tile: np.ndarray) -> pa.RecordBatch:
    offsets = {"top": pa.array([top], pa.int32()), "left": pa.array([left], pa.int32())}
    return pa.record_batch({**offsets, "tile": [serialize_arrays([tile])]})


def _iter_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Deserialize each tile and yield its row slice, column slice and values."""
    for batch in batches:
        for top, left, payload in zip(
            batch["top"].to_pylist(), batch["left"].to_pylist(), batch["tile"]
        ):
            (tile,) = from_bytes(payload.as_py())
            yield slice(top, top + tile.shape[0]), slice(
                left, left + tile.shape[1]
            ), tile


def _sum_tiles(tiles_df: DataFrame, *group_cols: str) -> DataFrame:
    def sum_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = _iter_tiles(batches)
        rows, columns, first_tile = next(tiles)
        yield _serialize_tile(
            rows.start, columns.start, sum((tile for *_, tile in tiles), first_tile)
        )

    return tiles_df.groupBy("top", "left", *group_cols).applyInArrow(
        sum_group, _TILE_SCHEMA
    )


def _iter_matrix_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Buffer a partition's vectors into large chunks, since each chunk adds a full set of tiles to the shuffle."""
    buffer = []
    for batch in batches:
        buffer.append(to_matrix(batch[0]))
        if sum(matrix.size for matrix in buffer) >= _BUFFERED_VALUES:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


@dataclass(frozen=True)
class TiledScatter:
    """A distributed scatter matrix (sums of centred cross-products), with the row count and mean vector."""

    n_rows: int
    mean: np.ndarray
    tiles: DataFrame

    @classmethod
    def fit(cls, vectors: VectorDataset) -> TiledScatter:
        """Fit in two scans without shuffling the vectors. Tiles are summed in two stages to limit per-task fan-in."""
        df = vectors.rows.select(vectors.values.alias("values"))
        width = TILE_WIDTH.of(vectors.rows.sparkSession)
        mean = np.zeros(0)
        if vectors.n_rows:
            # Shift by an actual row so that the mean of a constant dimension is exact.
            origin = np.array(df.first()[0])

            def sum_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
                return ((to_matrix(batch[0]) - origin).sum(axis=0) for batch in batches)

            mean = (
                origin
                + sum_over_partitions(df, df.rdd.getNumPartitions(), sum_offsets)
                / vectors.n_rows
            )

        def compute_partial_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for x in _iter_matrix_chunks(batches):
                x -= mean
                for top, left in combinations_with_replacement(
                    range(0, len(mean), width), 2
                ):
                    yield _serialize_tile(
                        top, left, x[:, top : top + width].T @ x[:, left : left + width]
                    )

        partition_group = expr(f"spark_partition_id() DIV {_FAN_IN}")
        partial_sums = _sum_tiles(
            df.mapInArrow(compute_partial_tiles, _TILE_SCHEMA).withColumn(
                "senders", partition_group
            ),
            "senders",
        )
        return cls(vectors.n_rows, mean, materialize(_sum_tiles(partial_sums)))

    def _gathered(self, row_blocks_df: DataFrame, width: int) -> np.ndarray:
        blocks = [
            tile
            for *_, tile in _iter_tiles(
                row_blocks_df.toArrow().sort_by("top").to_batches()
            )
        ]
        return np.concatenate([np.zeros((0, width)), *blocks])

    @cached_property
    def variance(self) -> np.ndarray:
        """The population variance of each dimension."""

        def extract_diagonals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_tile(rows.start, 0, tile.diagonal()[:, None])
                for rows, _, tile in _iter_tiles(batches)
            )

        return (
            self._gathered(
                self.tiles.where("top = left").mapInArrow(
                    extract_diagonals, _TILE_SCHEMA
                ),
                1,
            ).ravel()
            / self.n_rows
        )

    @property
    def scale(self) -> np.ndarray:
        """The population standard deviation of each dimension, or 1 for constant dimensions."""
        return np.where(self.variance > 0, np.sqrt(self.variance), 1.0)

    def times(self, block: np.ndarray) -> np.ndarray:
        """Multiply by a block of column vectors. The block is broadcast, so the caller must limit its size."""
        broadcast_block = self.tiles.sparkSession.sparkContext.broadcast(block)

        def multiply_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, columns, tile in _iter_tiles(batches):
                yield _serialize_tile(
                    rows.start, 0, tile @ broadcast_block.value[columns]
                )
                if rows != columns:
                    yield _serialize_tile(
                        columns.start, 0, tile.T @ broadcast_block.value[rows]
                    )

        product = self._gathered(
            _sum_tiles(self.tiles.mapInArrow(multiply_tiles, _TILE_SCHEMA)),
            block.shape[1],
        )
        broadcast_block.destroy()
        return product

    def covariance_table(self) -> DataFrame:
        """Return the sample covariance, standardized covariance and correlation for every ordered pair of dimensions.

        All three are null with fewer than two rows. The correlation is also null if either dimension is constant.
        """
        n_rows = self.n_rows
        scale = self.scale
        stddev = np.where(self.variance > 0, self.scale, np.nan)

        def compute_pair_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, columns, tile in _iter_tiles(batches):
                i, j = (
                    axis.ravel().astype(np.int32) for axis in np.mgrid[rows, columns]
                )
                covariance = tile.ravel() / (n_rows - 1 or np.nan)
                correlation = np.clip(
                    tile.ravel() / (n_rows * stddev[i] * stddev[j]), -1, 1
                )
                stats = (covariance, covariance / (scale[i] * scale[j]), correlation)
                arrays = [pa.array(stat, from_pandas=True) for stat in stats]
                for pair in [(i, j), (j, i)][: 1 + (rows != columns)]:
                    yield pa.record_batch([*pair, *arrays], names=field_names)

        field_names = [
            "position_i",
            "position_j",
            "covariance",
            "standardized_covariance",
            "correlation",
        ]
        field_types = ["int", "int", "double", "double", "double"]
        return self.tiles.mapInArrow(
            compute_pair_stats, ", ".join(map(" ".join, zip(field_names, field_types)))
        )
