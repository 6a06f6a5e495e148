"""Read a table's files as a stream, and apply each micro-batch to the output tables exactly once.

No job sets a watermark: results may arrive years late and must still be applied at their event time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from matchform.session import Setting, materialize, parallelism, create_small_df
from matchform.sources.files import escaped, exists
from matchform.sources.schemas import Table
from matchform.sources.stored import Output, StoredTable, Versions

STATE_PARTITIONS = Setting("spark.matchform.stateParts", 200)
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset in the session. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamRun:
    """A single run of a streaming job. Rerunning with the same ``output`` resumes from the last checkpoint.

    Without ``poll_seconds`` the run processes the available files and stops; with it, it keeps polling for new files.
    ``files_per_batch`` limits the size of a micro-batch. The first run pins the source path and the number of state
    partitions, and saves them in the ``layout`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str | None,
        files_per_batch: int | None = None,
        poll_seconds: int | None = None,
    ):
        self.spark = spark
        self.results = Output(spark, output, "stream")
        self._data_dir = data_dir
        self._files_per_batch = files_per_batch
        self._poll_seconds = poll_seconds
        self._layout: Row | None = None

    def read(self, table: Table) -> DataFrame:
        """Stream the files of ``<name>.parquet``, or of the table another job stored as ``<name>``."""
        source = self._source_of(table)
        layout_table = self.results.table("layout")
        if layout_table.exists():
            self._layout = layout_table.read().first()
        else:
            # Default to the current parallelism only in local mode, as a cluster may scale out after the first run.
            is_local = re.match(r"local($|\[)", self.spark.sparkContext.master)
            setting = (
                STATE_PARTITIONS._replace(default=parallelism(self.spark))
                if is_local
                else STATE_PARTITIONS
            )
            n_partitions = setting.of(self.spark)
            self._layout = Row(source=source, n_parts=n_partitions)
            layout_table.replace(
                create_small_df(
                    self.spark, [self._layout], "source string, n_parts int"
                )
            )
        if self._layout.source != source:
            raise ValueError(
                f"{self.results.location} follows {self._layout.source}; give {source} a new output"
            )
        reader = self.spark.readStream.schema(table.ddl).option("maxFileAge", "36500d")
        if self._files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._files_per_batch)
        # A glob pattern lets Spark stream from a single file as well as from a directory.
        parent_dir, _, name = f"{self._data_dir.rstrip('/')}/{source}".rpartition("/")
        return reader.parquet(f"{escaped(parent_dir)}/{{{name}}}")

    def _source_of(self, table: Table) -> str:
        """Return the path of the table's files, relative to the input directory."""
        base_path = f"{self._data_dir.rstrip('/')}/{table.name}"
        versions = (
            []
            if exists(self.spark, f"{base_path}.parquet")
            else Versions(self.spark, base_path).current()
        )
        if len(versions) > 1:
            raise ValueError(
                f"{base_path} has had rows replaced or deleted, which a stream of new rows cannot follow"
            )
        if versions:
            return f"{table.name}/{versions[0].path.rpartition('/')[2]}"
        if not (self._poll_seconds or exists(self.spark, f"{base_path}.parquet")):
            raise FileNotFoundError(
                f"there is neither {base_path}.parquet nor a stored table {base_path}"
            )
        return f"{table.name}.parquet"

    @property
    def n_parts(self) -> int:
        return self._layout.n_parts

    def bucket(self, key: str) -> Column:
        """Return the hash bucket of ``key``, used to partition a stored table."""
        return pmod(xxhash64(key), lit(self.n_parts))

    def run(self, writer: DataStreamWriter) -> None:
        """Start a streaming query and wait for it to terminate.

        Unless overridden in the session, state uses ``n_parts`` partitions and, as it never expires, is kept on disk
        in RocksDB.
        """
        trigger = (
            {"processingTime": f"{self._poll_seconds} seconds"}
            if self._poll_seconds
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", self.results.path("_checkpoint")
        ).trigger(**trigger)
        with _apply_default_conf(
            self.spark,
            {
                _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
                "spark.sql.shuffle.partitions": self.n_parts,
            },
        ):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def mirror(
        self,
        aggregate: DataFrame,
        name: str,
        key: Sequence[str],
        is_deleted: str | None = None,
    ) -> DataFrame:
        """Upsert a streaming aggregate into a stored table. Retries are idempotent, as they write the same rows."""
        target = self.results.table(name, key)

        def write_batch(updates: DataFrame, batch_id: int) -> None:
            if is_deleted is None:
                target.upsert(updates, progress=batch_id)
            else:
                updates = materialize(updates)
                target.upsert(
                    updates.where(f"NOT {is_deleted}").drop(is_deleted),
                    updates.where(is_deleted),
                    batch_id,
                )

        return self._keep(target, aggregate, write_batch, "update")

    def apply(
        self,
        target: StoredTable,
        df: DataFrame,
        transform: Callable[[DataFrame, int], DataFrame],
    ) -> DataFrame:
        """Upsert the result of ``transform`` for each batch, skipping batch IDs the table has already committed."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            if not target.has_reached(batch_id):
                target.upsert(transform(batch, batch_id), progress=batch_id)

        return self._keep(target, df, write_batch, "append")

    def _keep(
        self,
        target: StoredTable,
        df: DataFrame,
        write_batch: Callable,
        output_mode: str,
    ) -> DataFrame:
        """Run ``write_batch`` on each batch. If none has ever run, create the table from an empty batch with no ID."""
        self.run(df.writeStream.outputMode(output_mode).foreachBatch(write_batch))
        if not target.exists():
            write_batch(
                create_small_df(self.spark, [], df.schema.toNullable().toDDL()), None
            )
        return target.read()
