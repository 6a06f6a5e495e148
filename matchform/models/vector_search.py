"""Approximate nearest neighbour search with multi-probe LSH, for high dimensions where bounding-box pruning fails.

Vectors are shuffled into hash table buckets and compared only within a bucket. Oversized buckets are rehashed around
their own medians, so none is ever truncated. Duplicate vectors, which no hash can separate, are handled up front.

The number of tables and probes needed depends on the data, so a small *audit* sample is first searched exactly. This
ground truth is used to tune the probe configuration, and tables are added until the sample reaches the target recall.
Each vector's current k-th neighbour distance is its search *radius* in later tables, which return nothing beyond it.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count_if,
    expr,
    get,
    greatest,
    inline,
    lit,
    md5,
    mode,
    pmod,
    row_number,
    size,
    sort_array,
)

from matchform.functions.hashing import DEFAULT_SEED, splitmix64, uniform
from matchform.functions.literals import array_literal_sql, quoted
from matchform.models.hash_tables import (
    MAX_BITS,
    MAX_PROBES,
    NEIGHBOUR_LIST_SCHEMA,
    ProbeConfig,
    Hyperplanes,
    NeighbourPairs,
    Points,
    tune_probe_config,
)
from matchform.operators.joins import make_lookup_join
from matchform.operators.vectors import VectorDataset, to_matrix
from matchform.session import materialize, create_small_df, task_count

_log = logging.getLogger(__name__)

_BUCKET_ENTRY_SCHEMA = (
    "id long, vector binary, radius double, table int, bucket long, is_member boolean"
)
_BUCKET_OVERFLOW_FACTOR = 4
_THRESHOLD_ROWS = 200
_TUNING_NEIGHBOURS = 8
_EXACT_VALUES = 1 << 20
_ENTRIES_PER_TASK = 50_000
_MAX_PROBE_FACTOR = 16


class NeighbourSearchResult(NamedTuple):
    """``links`` has ``id``, ``neighbour_no``, ``neighbour_id`` and ``distance``. ``recall`` is for the audit sample."""

    links: DataFrame
    recall: float
    n_tables: int
    n_probes: int


class _ExecutorTasks(NamedTuple):
    """The steps that run on the executors. Vectors are serialized as raw ``dtype`` bytes."""

    dtype: type
    n_neighbours: int
    seed: int

    def pack(self, vectors: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in to_matrix(vectors).astype(self.dtype) + 0],
            pa.binary(),
        )

    def unpack(self, rows: pa.Table | pa.RecordBatch) -> Points:
        values = np.frombuffer(
            b"".join(rows["vector"].to_numpy(zero_copy_only=False)), self.dtype
        )
        return Points(
            rows["id"].to_numpy(), values.reshape(len(rows), -1).astype(float)
        )

    def hash(
        self, level: int, n_probes: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Hash entries into sub-buckets. Members probe several of them; probe entries go only to the best match."""
        for batch in batches:
            group_keys = np.column_stack(
                [batch["table"], batch["thresholds"].value_lengths()]
            )
            for table, n_bits in np.unique(group_keys, axis=0).tolist():
                group = batch.filter((group_keys == (table, n_bits)).all(axis=1))
                thresholds = (
                    group["thresholds"].flatten().to_numpy().reshape(len(group), n_bits)
                )
                codes = Hyperplanes(self.seed, table, level, n_bits).codes(
                    self.unpack(group).x, thresholds, n_probes
                )
                buckets = (
                    splitmix64(group["bucket"].to_numpy().view(np.uint64) + 1).view(
                        np.int64
                    )[:, None]
                    + codes
                )
                is_member = group["is_member"].to_numpy(zero_copy_only=False)
                for probe, bucket in enumerate(buckets.T):
                    hashed = group.select(
                        ["id", "vector", "radius", "table"]
                    ).append_column("bucket", pa.array(bucket))
                    hashed = hashed.append_column(
                        "is_member", pa.array(is_member & (probe == 0))
                    )
                    yield hashed.filter(is_member) if probe else hashed

    def split(self, level: int, sample: pa.Table) -> pa.Table:
        planes = Hyperplanes(
            self.seed, sample["table"][0].as_py(), level, sample["n_bits"][0].as_py()
        )
        return pa.table(
            {
                "bucket": sample["bucket"][:1],
                "thresholds": [planes.thresholds(self.unpack(sample).x)],
            }
        )

    def search(self, bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("id")
        entries = self.unpack(bucket)
        is_member = bucket["is_member"].to_numpy()
        if not is_member.any():
            return NeighbourPairs(
                entries.ids[:0], np.zeros(0), entries.ids[:0]
            ).to_lists()
        return entries.nearest_among(
            entries.take(is_member), self.n_neighbours, bucket["radius"].to_numpy()
        ).to_lists()

    def merge(self, neighbour_lists: pa.Table) -> pa.Table:
        return NeighbourPairs.best(
            [NeighbourPairs.from_lists(neighbour_lists)], self.n_neighbours
        ).to_lists()


class _LshSearch:
    """LSH search over ``points``, which must contain at most ``n_neighbours + 1`` copies of any vector."""

    def __init__(
        self, points: DataFrame, length: int, tasks: _ExecutorTasks, bucket_rows: int
    ):
        self._points = points
        self._n_points = points.count()
        self._length = length
        self._tasks = tasks
        self._spark = points.sparkSession
        self._bucket_rows = max(
            2 * (tasks.n_neighbours + 1), min(bucket_rows, math.isqrt(self._n_points))
        )
        self._n_bits = min(
            max(self._n_points // self._bucket_rows, 1).bit_length() - 1, MAX_BITS
        )

    def _n_tasks(self, n_entries: int) -> int:
        return task_count(
            self._spark, n_entries, _ENTRIES_PER_TASK // 20, _ENTRIES_PER_TASK
        )

    def _merged(self, neighbours: DataFrame, n_lists: int) -> DataFrame:
        n_partitions = self._n_tasks(n_lists)
        merge = self._tasks.merge
        partitioned = neighbours.withColumn(
            "part", pmod(F.hash("id"), lit(n_partitions))
        ).repartitionById(n_partitions, "part")
        return partitioned.groupBy("part").applyInArrow(
            lambda group: merge(group), NEIGHBOUR_LIST_SCHEMA
        )

    def _of_ids(self, df: DataFrame, ids: np.ndarray) -> pa.Table:
        ids_df = broadcast(self._spark.createDataFrame(pa.table({"id": ids})))
        return df.join(ids_df, "id", "left_semi").toArrow().sort_by("id")

    def _exactly(self, queries: pa.Table) -> DataFrame:
        """Compute exact neighbour lists by broadcasting a bounded block of queries and scanning all points."""
        tasks = self._tasks
        broadcast_queries = self._spark.sparkContext.broadcast(queries)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_points = tasks.unpack(broadcast_queries.value)
            top_k = []
            k = tasks.n_neighbours
            for batch in batches:
                top_k = [
                    NeighbourPairs.best(
                        [*top_k, query_points.nearest_among(tasks.unpack(batch), k)], k
                    )
                ]
            for pairs in top_k:
                yield from pairs.to_lists().to_batches()

        n_lists = len(queries) * self._points.rdd.getNumPartitions()
        return self._merged(
            self._points.mapInArrow(search_partition, NEIGHBOUR_LIST_SCHEMA), n_lists
        )

    def _splits(
        self, entries: DataFrame, level: int, n_probes: int
    ) -> DataFrame | None:
        """Estimate split thresholds from a sample of each bucket that has far too many members or probes."""
        expected_size = self._n_points / 2**self._n_bits
        loads = entries.groupBy("bucket").agg(
            F.count("*").alias("n_entries"), count_if("is_member").alias("members")
        )
        loads = loads.withColumn(
            "load", greatest("members", col("n_entries") / n_probes) / expected_size
        )
        oversized = loads.where(f"load > {_BUCKET_OVERFLOW_FACTOR}").selectExpr(
            "bucket", "n_entries", "int(log2(load)) AS n_bits"
        )
        if (oversized := materialize(oversized)).isEmpty():
            return None
        is_sampled = (
            uniform("id", "bucket", seed=self._tasks.seed) * col("n_entries")
            < _THRESHOLD_ROWS
        )
        samples = (
            make_lookup_join(oversized, "bucket", "id")(entries)
            .where(is_sampled)
            .groupBy("bucket")
        )
        split = self._tasks.split
        return samples.applyInArrow(
            lambda group: split(level, group), "bucket long, thresholds array<double>"
        )

    def _candidates(
        self, tables: range, n_probes: int, sample: np.ndarray, neighbours: DataFrame
    ) -> DataFrame:
        """Return a candidate list per point, table and probe with a match within the radius set by ``neighbours``."""
        table_planes = (
            Hyperplanes(self._tasks.seed, table, 0, self._n_bits) for table in tables
        )
        roots = [
            {"table": planes.table, "thresholds": planes.thresholds(sample).tolist()}
            for planes in table_planes
        ]
        exploded_tables = inline(
            expr(
                array_literal_sql(
                    roots, "struct<table: int, thresholds: array<double>>"
                )
            )
        )
        radii = neighbours.select(
            "id", get("distances", self._tasks.n_neighbours - 1).alias("radius")
        )
        points = self._points.join(radii.hint("merge"), "id", "left").fillna(
            math.inf, ["radius"]
        )
        # An explicit partition count stops Spark from coalescing partitions just before the rows are exploded.
        n_entries = self._n_points * len(tables) * n_probes
        n_map_tasks = task_count(
            self._spark, n_entries, _ENTRIES_PER_TASK, 20 * _ENTRIES_PER_TASK
        )
        pending = materialize(points.repartition(n_map_tasks, "id")).select(
            "*", exploded_tables
        )
        pending = pending.selectExpr(
            "*", "bigint(table) AS bucket", "TRUE AS is_member"
        )
        assigned = []
        for level in count():
            entries = pending.mapInArrow(
                partial(self._tasks.hash, level, n_probes), _BUCKET_ENTRY_SCHEMA
            )
            if (splits := self._splits(entries, level + 1, n_probes)) is None:
                break
            joined = make_lookup_join(splits, "bucket", "id", 8 * size("thresholds"))(
                entries
            )
            assigned.append(joined.where("thresholds IS NULL").drop("thresholds"))
            pending = materialize(joined.where("thresholds IS NOT NULL"))
        n_tasks = self._n_tasks(n_entries)
        search = self._tasks.search
        buckets = (
            reduce(DataFrame.unionByName, assigned, entries)
            .repartition(n_tasks, "bucket")
            .groupBy("bucket")
        )
        return buckets.applyInArrow(lambda group: search(group), NEIGHBOUR_LIST_SCHEMA)

    def _completed(self, neighbours: DataFrame) -> DataFrame:
        """Fall back to exact search, block by block, for points where LSH found too few neighbours."""
        complete = neighbours.where(
            size("neighbours") == min(self._tasks.n_neighbours, self._n_points - 1)
        )
        if not (n_incomplete := self._n_points - complete.count()):
            return complete
        n_blocks = min(
            n_incomplete * max(self._length, self._tasks.n_neighbours) // _EXACT_VALUES
            + 1,
            n_incomplete,
        )
        incomplete = materialize(
            self._points.join(complete.hint("merge"), "id", "left_anti")
        )
        blocks = (
            incomplete.where(pmod(F.hash("id"), lit(n_blocks)) == i).toArrow()
            for i in range(n_blocks)
        )
        return reduce(
            DataFrame.union,
            (materialize(self._exactly(block)) for block in blocks if len(block)),
            complete,
        )

    def _effort(
        self, audit_points: Points, ground_truth: NeighbourPairs, recall: float
    ) -> ProbeConfig:
        true_ids = ground_truth.neighbour.reshape(len(audit_points.ids), -1)
        true_ids = true_ids[:, :: math.ceil(true_ids.shape[1] / _TUNING_NEIGHBOURS)]
        neighbours = self._tasks.unpack(self._of_ids(self._points, true_ids.ravel()))
        # Tuning uses only a subset of the neighbours, so target a slightly higher recall.
        target = recall + (1 - recall) / 5
        return tune_probe_config(
            audit_points.x,
            neighbours.x[neighbours.ids.searchsorted(true_ids)],
            self._n_bits,
            self._tasks.seed,
            target,
        )

    def run(self, recall: float, audit_rows: int) -> NeighbourSearchResult:
        sample_size = min(audit_rows, max(self._n_points // 4, self._bucket_rows))
        sample = (
            self._points.orderBy(uniform("id", seed=self._tasks.seed))
            .limit(sample_size)
            .toArrow()
            .sort_by("id")
        )
        audit_points = self._tasks.unpack(sample)
        ground_truth = NeighbourPairs.from_lists(
            self._exactly(sample).toArrow().sort_by("id")
        )
        radii = ground_truth.distance.reshape(len(sample), -1)[:, -1]
        planned_tables, n_probes = self._effort(audit_points, ground_truth, recall)
        # Process tables in waves to cap the number of copies of each vector in any one shuffle.
        wave_size = math.ceil(
            planned_tables / math.ceil(planned_tables / (MAX_PROBES // n_probes))
        )
        neighbours = create_small_df(self._spark, [], NEIGHBOUR_LIST_SCHEMA)
        for n_tables in range(
            wave_size, _MAX_PROBE_FACTOR * planned_tables + 1, wave_size
        ):
            candidates = self._candidates(
                range(n_tables - wave_size, n_tables),
                n_probes,
                audit_points.x,
                neighbours,
            )
            neighbours = materialize(
                self._merged(
                    neighbours.union(candidates),
                    self._n_points * (1 + wave_size * n_probes),
                )
            )
            retrieved = NeighbourPairs.from_lists(
                self._of_ids(neighbours, audit_points.ids)
            )
            n_correct = np.count_nonzero(
                retrieved.distance
                <= radii[audit_points.ids.searchsorted(retrieved.query)]
            )
            audit_recall = n_correct / len(ground_truth.query)
            _log.info(
                "%d tables with %d probes each reach a recall of %.3f",
                n_tables,
                n_probes,
                audit_recall,
            )
            if audit_recall >= recall:
                return NeighbourSearchResult(
                    self._completed(neighbours), audit_recall, n_tables, n_probes
                )
        raise RuntimeError(
            f"{n_tables} tables reach a recall of only {audit_recall:.3f}; ask for less or larger buckets"
        )


def find_neighbours(
    vectors: VectorDataset,
    id_col: str,
    n_neighbours: int = 25,
    recall: float = 0.95,
    bucket_rows: int = 1_024,
    audit_rows: int = 400,
    seed: int = DEFAULT_SEED,
) -> NeighbourSearchResult:
    """Find ``n_neighbours`` approximate neighbours per vector (all others if fewer), with exact Euclidean distances.

    ``id_col`` must hold unique integers. A neighbour is correct if it is no farther than the true k-th neighbour, and
    ``recall`` is the fraction that must be correct in a random sample of up to ``audit_rows`` vectors. Buckets hold about
    ``bucket_rows`` members, or fewer for small inputs. Results depend on the seed, but not on row order or partitioning.
    """
    if n_neighbours < 1 or not 0 < recall < 1:
        raise ValueError(
            "ask for at least one neighbour, and for a recall between 0 and 1"
        )
    is_float32 = dict(vectors.rows.dtypes)[vectors.column] == "array<float>"
    tasks = _ExecutorTasks(np.float32 if is_float32 else np.float64, n_neighbours, seed)

    def pack(values: pa.Array) -> pa.Array:
        return tasks.pack(values)

    vector_id = col(quoted(id_col)).cast("long")
    packed = arrow_udf(pack, "binary")(vectors.values)
    packed_df = vectors.rows.select(
        vector_id.alias("id"), packed.alias("vector")
    ).withColumn("digest", md5("vector"))
    # Spark applies this limit within each task before the shuffle, so heavily duplicated vectors do not cause skew.
    copy_no = row_number().over(Window.partitionBy("digest").orderBy("id"))
    points = materialize(
        packed_df.withColumn("copy_no", copy_no).where(f"copy_no <= {n_neighbours + 1}")
    )
    if vectors.n_rows < 2:
        result = NeighbourSearchResult(
            create_small_df(packed_df.sparkSession, [], NEIGHBOUR_LIST_SCHEMA),
            1.0,
            0,
            0,
        )
    else:
        result = _LshSearch(
            points.select("id", "vector"), vectors.length, tasks, bucket_rows
        ).run(recall, audit_rows)
    neighbours = result.links
    if points.count() < vectors.n_rows:
        copies = points.groupBy("digest").agg(
            sort_array(collect_list("id")).alias("copies")
        )
        join_copies = make_lookup_join(
            copies.where(size("copies") > n_neighbours),
            "digest",
            "id",
            8 * size("copies"),
        )
        excess_duplicates = join_copies(packed_df.select("id", "digest")).where(
            "NOT array_contains(copies, id)"
        )
        neighbour_exprs = [
            "id",
            f"slice(copies, 1, {n_neighbours})",
            f"array_repeat(0D, {n_neighbours})",
        ]
        neighbours = neighbours.union(excess_duplicates.selectExpr(*neighbour_exprs))
    exploded = neighbours.selectExpr(
        "id", "posexplode(arrays_zip(neighbours, distances))"
    )
    links = exploded.selectExpr(
        "id",
        "pos + 1 neighbour_no",
        "col.neighbours neighbour_id",
        "col.distances distance",
    )
    return result._replace(links=links)


def with_majority_label(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``predicted_label``, the most frequent label among an ID's neighbours, breaking ties by smallest label.

    ``labels`` has two columns, an ID and its label. Null labels are ignored.
    """
    labelled = make_lookup_join(
        labels.toDF("neighbour_id", "label"), "neighbour_id", "id"
    )(links)
    majority_label = mode("label", deterministic=True).over(Window.partitionBy("id"))
    return labelled.select(*links.columns, majority_label.alias("predicted_label"))
