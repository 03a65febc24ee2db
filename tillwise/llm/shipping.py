"""Send models and texts to Python workers without requiring this package to be installed on the executors."""

import ctypes
import pickle
import sys

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from tillwise.llm.words import CHUNK_BYTES

_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"


class _PickleByValue:
    """Unpickles as the wrapped value. Needed because broadcasts use plain pickle, which stores classes by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a ``model`` of bounded size. Each Python worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``CHUNK_BYTES``, unless a limit is already configured.

    Several copies of a batch are held in JVM off-heap memory and in the worker, so Spark's 64 MB default uses far
    more memory per core than the processing itself. The option is not restored, because results are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_BATCH_BYTES_OPTION, CHUNK_BYTES)


def release_memory() -> None:
    """Release the Python worker's freed memory to the operating system. Call this from within a task.

    Workers are reused across jobs, and the Arrow and libc allocators each retain their peak allocation. Without
    this, an executor's memory usage includes the peaks of all earlier steps on top of the current one.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
