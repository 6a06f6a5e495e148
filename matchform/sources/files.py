"""File utilities built on the Hadoop FileSystem API, so they work with any location Spark can read."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def escaped(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in statuses or ()]


def compute_file_signature(df: DataFrame) -> int:
    """Hash the input file metadata of ``df`` to detect added, removed or rewritten files without opening them."""
    files = df.sparkSession.read.format("binaryFile").load(
        [escaped(unquote(path)) for path in df.inputFiles()]
    )
    return (
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
        or 0
    ) % 2**63


def exists(spark: SparkSession, path: str) -> bool:
    return bool(find(spark, escaped(path)))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` if it does not exist."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(
        hadoop_path
    )
