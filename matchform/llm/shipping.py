"""Broadcast this package's objects to executors that do not have the package installed."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _CloudpickleWrapper:
    """Wrapper that serializes a value with cloudpickle and unpickles as that value.

    Broadcasts use standard pickle, which would send only the class name and not its definition.
    """

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of bounded size. Each worker deserializes it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
