"""Shared utilities for Spark ML stages: params, vector columns and pipeline persistence."""

from __future__ import annotations

from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, from_json, lit, struct, to_json
from pyspark.sql.types import StructType

from matchform.functions.literals import quoted
from matchform.sources.files import touch
from matchform.sources.stored import Versions


def make_param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class PersistableStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A stage that stores its settings and fitted values as JSON-serializable params, so Spark ML can persist it."""

    def __init__(self, **settings: Any):
        super().__init__()
        self._set(**settings)


def alias_with_size(vector: Column, name: str, size: int) -> Column:
    """Alias a vector column and record its size in the metadata, so downstream stages need not read a row for it."""
    return vector.alias(name, metadata={"ml_attr": {"num_attrs": size}})


def vector_size(df: DataFrame, column: str) -> int:
    """Return a column's vector size from its metadata, falling back to the first non-null row."""
    num_attrs = df.schema[column].metadata.get("ml_attr", {}).get("num_attrs")
    return (
        len(df.select(quoted(column)).dropna().first()[0])
        if num_attrs is None
        else num_attrs
    )


def get_feature_names(df: DataFrame, column: str) -> list[str]:
    """Return the feature names of an assembled vector column in index order."""
    attr_groups = df.schema[column].metadata["ml_attr"].get("attrs", {}).values()
    return [
        name
        for _, name in sorted(
            (attr["idx"], attr["name"]) for attrs in attr_groups for attr in attrs
        )
    ]


def indicator_vector(indices: Column, size: int) -> Column:
    """Build a sparse vector with ones at ``indices``, which must be in ascending order.

    Spark has no built-in function for this, but it can parse a vector from JSON, which avoids a Python UDF.
    """
    if size >= 2**31:
        raise ValueError(
            f"a Spark ML vector cannot have {size} entries; use the lists of numbers themselves"
        )
    ones = array_repeat(lit(1.0), F.size(indices))
    fields = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        ones.alias("values"),
    )
    return from_json(
        to_json(struct(fields.alias("vector"))), StructType().add("vector", VectorUDT())
    )["vector"]


class PipelineCheckpoint:
    """A fitted pipeline saved in versioned directories.

    As with stored tables, a version is committed only after all of its stages have been written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._versions = Versions(spark, path)

    def exists(self) -> bool:
        return bool(self._versions.current())

    def save(self, model: PipelineModel) -> None:
        spark = self._versions.spark
        version_path = self._versions.following().path
        model.write().session(spark).save(version_path)
        touch(spark, f"{version_path}/_SUCCESS")

    def load(self) -> PipelineModel:
        if not (current := self._versions.current()):
            raise FileNotFoundError(f"no finished pipeline under {self._versions.path}")
        return PipelineModel.read().session(self._versions.spark).load(current[-1].path)
