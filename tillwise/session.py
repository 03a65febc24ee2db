"""SparkSession creation, configuration and concurrency helpers."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These options only affect performance and stability. Results do not depend on them.
RECOMMENDED_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default, set and sketch aggregates fall back to sort-based aggregation at 128 groups per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Micro-batches and iterative jobs reuse more plans than fit in the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Use RocksDB because per-customer streaming state exhausts the heap long before it fills the disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Config key for the target number of rows that one task sorts or aggregates in memory.
ROWS_PER_TASK_OPTION = "spark.tillwise.rowsPerTask"
_ROWS_PER_TASK = 1_000_000

_MAX_CONCURRENT_STEPS = 8

_Result = TypeVar("_Result")


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended options. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("tillwise").config(
        map={**RECOMMENDED_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count for ``row_count`` rows that uses all cores and limits the rows per task.

    Spark sizes partitions by compressed input bytes, which underestimates memory use for rows that compress
    well or fan out later. Spark does not adjust a partition count passed explicitly to ``repartition``.
    """
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_OPTION, None) or _ROWS_PER_TASK)
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )


def get_option_bytes(spark: SparkSession, key: str) -> int:
    """Parse the value of a size option, such as ``10MB``, ``1g`` or ``-1``, into bytes."""
    number, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)i?b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Set SQL options and restore them on exit. The changes are visible to all threads sharing the session."""
    # Skip options that already have the requested value: another thread may have set them and will restore them.
    previous_values = {
        key: current
        for key, value in options.items()
        if (current := spark.conf.get(key, None)) != value
    }
    try:
        for key in previous_values:
            spark.conf.set(key, options[key])
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], _Result]]
) -> list[_Result]:
    """Run independent ``steps`` concurrently, so small jobs do not leave the cluster idle, and return their results.

    Steps inherit the caller's job group, tags and context. If one fails, its exception is raised after all finish.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
