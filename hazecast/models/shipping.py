"""Serialization helpers for shipping code to executors."""

import sys

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions into each task, so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


class _ByValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as the value itself."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return cloudpickle.loads, (self._pickled,)


def broadcast[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value of bounded size, including its classes if their modules are registered for pickling by value."""
    return spark.sparkContext.broadcast(_ByValue(value))


register_pickle_by_value(__name__)
