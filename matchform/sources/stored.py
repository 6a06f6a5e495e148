"""Versioned output tables that stay readable while they are replaced or upserted.

Every write is a regular Spark write to a new version directory, and is committed only once Spark has created its
``_SUCCESS`` marker. Interrupted writes are therefore invisible to readers, and nothing is overwritten or deleted. A
table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from matchform.session import run_concurrently, new_scratch_path
from matchform.sources.files import escaped, find

MAX_CHANGE_SETS = 16
PART = "part_no"
_FOLDER = re.compile(r"/v(\d+)(-changes)?(?:-through(\d+))?$")


def get_success_marker_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the ``_SUCCESS`` marker even if the cluster configuration disables it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


class Version(NamedTuple):
    """A single table version: either a full snapshot or a change set."""

    number: int
    path: str
    is_full: bool
    progress: int | None


class Versions:
    """The version directories of one output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _list(self, marker: str = "") -> list[Version]:
        paths = [
            path.removesuffix(marker)
            for path in find(self.spark, f"{escaped(self.path)}/v*{marker}")
        ]
        parsed_names = (
            match.group(0, 1, 2, 3)
            for match in filter(None, map(_FOLDER.search, paths))
        )
        return sorted(
            Version(
                int(number),
                self.path + directory,
                not changes_suffix,
                progress and int(progress),
            )
            for directory, number, changes_suffix, progress in parsed_names
        )

    def current(self, progress_below: int | None = None) -> list[Version]:
        """Return the latest committed snapshot and subsequent committed change sets; empty if there is no snapshot.

        With ``progress_below``, return the versions as of the last write with a lower progress value, or an empty list
        if any of them has been cleaned up.
        """
        committed = self._list("/_SUCCESS")
        while (
            progress_below is not None
            and committed
            and (committed[-1].progress or 0) >= progress_below
        ):
            committed.pop()
        active = committed[
            max(
                (i for i, version in enumerate(committed) if version.is_full),
                default=len(committed),
            ) :
        ]
        if active and progress_below is not None:
            missing = set(range(active[0].number, active[-1].number)) - {
                version.number for version in self._list()
            }
            return [] if missing else active
        return active

    def following(self, is_full: bool = True, progress: int | None = None) -> Version:
        """Return the next version to write. Version numbers of incomplete writes are not reused."""
        number = 1 + max((version.number for version in self._list()), default=0)
        name = (
            f"v{number:08d}"
            + ("" if is_full else "-changes")
            + ("" if progress is None else f"-through{progress}")
        )
        return Version(number, f"{self.path}/{name}", is_full, progress)

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer use, for a retention policy to remove."""
        current = self.current()
        older = (
            version
            for version in self._list()
            if current and version.number < current[-1].number
        )
        return [version.path for version in older if version not in current]


class StoredTable:
    """A merge-on-read Parquet table that supports full replacement and upserts by key.

    An upsert writes only the changed rows. Readers merge them with the latest snapshot and do not need to supply the
    key. ``progress`` is the loader's high-water mark (a year or micro-batch ID), committed atomically with the rows so
    that a repeated load can be detected. After ``MAX_CHANGE_SETS`` upserts the table is compacted into a new snapshot.

    ``part`` is a low-cardinality integer expression that must never change for a given key. If provided, the files are
    partitioned by it under the column name ``PART``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        part: Column | None = None,
    ):
        self.spark = spark
        self.key = list(key)
        self.part = part
        self.versions = Versions(spark, path)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        return bool(self.versions.current())

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max((version.number for version in self.versions.current()), default=0)

    def progress(self) -> int | None:
        """Return the progress recorded by the latest committed write."""
        current = self.versions.current()
        return current[-1].progress if current else None

    def has_reached(self, progress: int) -> bool:
        committed_progress = self.progress()
        return committed_progress is not None and committed_progress >= progress

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values for ``rows``."""
        return [
            partition for (partition,) in rows.select(self.part).distinct().collect()
        ]

    def read(
        self,
        partition_filter: Column | None = None,
        versions: Sequence[Version] | None = None,
    ) -> DataFrame:
        """Read the current table, or the table as of ``versions``. Later writes do not affect the result.

        ``partition_filter`` is a predicate on ``PART`` that Spark uses for partition pruning.
        """
        versions = versions or self.versions.current()
        if not versions:
            raise FileNotFoundError(f"no finished table under {self.versions.path}")
        self._schema = self._schema or self._files(versions[:1]).schema
        snapshot = self._files(versions[:1], self._schema, partition_filter)
        if len(versions) == 1:
            return snapshot
        key = self.key or self._files(versions[-1:]).schema["_version"].metadata["key"]
        change_schema = (
            StructType(list(self._schema))
            .add("_version", "long")
            .add("_deleted", "boolean")
        )
        changes = self._files(versions[1:], change_schema, partition_filter)
        upserts = (
            _get_latest_changes(changes, key)
            .where("NOT _deleted")
            .drop("_version", "_deleted")
        )
        return upserts.unionByName(
            snapshot.join(changes.select(*key), key, "left_anti")
        )

    def replace(self, rows: DataFrame, progress: int | None = None) -> None:
        self._write(rows, self.versions.following(progress=progress))
        self._schema = rows.schema

    def upsert(
        self,
        rows: DataFrame,
        deleted: DataFrame | None = None,
        progress: int | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with the same keys, and delete the keys in ``deleted``."""
        if not self.key:
            raise ValueError("only a table with a key can be updated")
        current = self.versions.current()
        if not current:
            self.replace(rows, progress)
            return
        changes = rows.withColumn("_deleted", lit(False))
        if deleted is not None:
            tombstones = deleted.select(*self.key, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        version = self.versions.following(is_full=False, progress=progress)
        version_column = (
            lit(version.number)
            .cast("long")
            .alias("_version", metadata={"key": self.key})
        )
        self._write(changes.select("*", version_column), version)
        if len(current) >= MAX_CHANGE_SETS:
            self.replace(self.read(), progress)

    def _write(self, rows: DataFrame, version: Version) -> None:
        if self.part is None:
            get_success_marker_writer(rows).parquet(version.path)
            return
        # A partitioned write with no rows creates no data files, so write an empty partition to preserve the schema.
        rows.limit(0).write.parquet(f"{version.path}/{PART}=-1")
        partitioned = rows.withColumn(PART, self.part).hint("rebalance", PART)
        get_success_marker_writer(partitioned).mode("append").partitionBy(PART).parquet(
            version.path
        )

    def _files(
        self,
        versions: Sequence[Version],
        schema: StructType | None = None,
        partition_filter: Column | None = None,
    ) -> DataFrame:
        paths = [escaped(version.path) for version in versions]
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        if partition_filter is None:
            return reader.parquet(*paths, recursiveFileLookup=True)
        return (
            reduce(DataFrame.union, map(reader.parquet, paths))
            .where(partition_filter)
            .drop(PART)
        )


def _get_latest_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    version_rank = rank().over(Window.partitionBy(*key).orderBy(desc("_version")))
    return (
        changes.withColumn("_recency", version_rank)
        .where("_recency = 1")
        .drop("_recency")
    )


class Output:
    """The output directory for one job's tables. Defaults to a new path in the shared scratch directory."""

    def __init__(self, spark: SparkSession, location: str | None, job: str):
        self.spark = spark
        self.location = (location or new_scratch_path(spark, job)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def table(
        self, name: str, key: Sequence[str] = (), part: Column | None = None
    ) -> StoredTable:
        return StoredTable(self.spark, self.path(name), key, part)

    def publish(self, **results: DataFrame) -> DataFrame:
        """Replace the named tables concurrently, then read back and return the first one."""
        tables = [self.table(name) for name in results]
        run_concurrently(
            self.spark,
            (partial(table.replace, df) for table, df in zip(tables, results.values())),
        )
        return tables[0].read()
