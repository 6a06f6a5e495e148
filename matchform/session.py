"""Spark session setup, configuration, and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short queries; these three settings reduce per-query overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "500",
}


class Setting(NamedTuple):
    """An integer session config entry that controls how work is partitioned across tasks."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


TASK_ROWS = Setting("spark.matchform.taskRows", 250_000)
BROADCAST_ROWS = Setting("spark.matchform.broadcastRows", 1_000_000)
MAX_TASKS = 100_000
_MIN_TASK_ROWS = 10_000
_MAX_CONCURRENT_ACTIONS = 16


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Jobs also run on any caller-provided session."""
    builder = SparkSession.builder.appName("matchform").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession, n_rows: int, min_rows: int, max_rows: int) -> int:
    """Return a task count between 2 and ``MAX_TASKS`` that targets at most ``max_rows`` rows per task.

    Uses more tasks, up to the cluster's parallelism, as long as each gets about ``min_rows`` rows.
    """
    return max(
        2,
        min(parallelism(spark), math.ceil(n_rows / min_rows)),
        min(math.ceil(n_rows / max_rows), MAX_TASKS),
    )


def get_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a shuffle partition count for ``n_rows`` that keeps partition size bounded as the table grows."""
    return task_count(
        spark, n_rows, _MIN_TASK_ROWS, max(TASK_ROWS.of(spark), _MIN_TASK_ROWS)
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="matchform-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


class ScratchDirectory:
    """A temporary directory under the checkpoint directory. The caller must remove it after the last read."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self.path = new_scratch_path(spark, prefix)

    def remove(self) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so the result survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        # With concurrent callers, only the thread that changed the setting restores it.
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as coefficients or candidate scores. NaN becomes null."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    arrays = [
        pa.array(values, field.type, from_pandas=True)
        for values, field in zip(columns, fields, strict=True)
    ]
    return spark.createDataFrame(pa.table(arrays, fields))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(min(len(actions), _MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
