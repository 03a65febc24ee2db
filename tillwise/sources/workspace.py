"""Scratch space on shared storage that is accessible to all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import session_options, get_shuffle_partitions
from tillwise.sources import files

_scoped_scratch_folders: ContextVar[list[files.TemporaryFolder]] = ContextVar(
    "made_in_block"
)
_scratch_folder_by_df: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Where none is set, a session in local mode gets a temporary folder. On a cluster that would be a
    different folder on every machine, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
    return sc.getCheckpointDir()


def generate_output_path(spark: SparkSession) -> str:
    """Generate a unique path in the shared directory for a job with no explicit output path."""
    return files.join(get_shared_folder(spark), "tillwise", files.unique_name("output"))


def create_scratch_folder(spark: SparkSession) -> files.TemporaryFolder:
    """Create a shared scratch folder, deleted when the enclosing :func:`short_lived_scratch` or application exits."""
    folder = files.TemporaryFolder(
        spark, files.join(get_shared_folder(spark), "tillwise")
    )
    _scoped_scratch_folders.get([]).append(folder)
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and read it back. Row order is not preserved.

    This truncates the lineage in a way that survives executor loss. It also gives downstream plans accurate
    size statistics and enables column pruning. The upstream shuffle files are never read again, so Spark
    is configured to clean them up immediately.
    """
    spark = frame.sparkSession
    folder = create_scratch_folder(spark)
    path = files.join(folder.path, "rows")
    with session_options(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        frame.write.parquet(path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    _scratch_folder_by_df[materialized_df] = folder
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _scratch_folder_by_df.pop(df, None):
            folder.discard()


@contextmanager
def short_lived_scratch() -> Iterator[list[files.TemporaryFolder]]:
    """Delete scratch tables created in this context when it exits, rather than at application shutdown."""
    scratch_folders: list[files.TemporaryFolder] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield scratch_folders
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scratch_folders:
            folder.discard()


def materialize_with_cleanup(
    transform: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Materialize ``transform(*args)`` and delete its intermediate scratch tables."""
    with short_lived_scratch() as scratch_folders:
        result_df = materialize(transform(*args))
        scratch_folders.remove(_scratch_folder_by_df[result_df])
    _scoped_scratch_folders.get([]).append(_scratch_folder_by_df[result_df])
    return result_df


def materialize_in_order(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a reliable checkpoint, preserving row order."""
    checkpoint_dir = get_shared_folder(frame.sparkSession)
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return frame.checkpoint()


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file scan by ``keys`` before expensive per-row work, unless it has more partitions than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, *keys)
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the context. Lost cache blocks are recomputed from lineage."""
    # Without this option, even a tiny result is cached with the full number of shuffle partitions.
    with session_options(
        frame.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def cached_by(
    frame: DataFrame, *keys: str, for_joins: bool = False
) -> Iterator[DataFrame]:
    """Cache ``frame`` partitioned by ``keys`` so aggregations, and optionally joins, on them avoid another shuffle."""
    if for_joins:
        # The other side of a join can only be co-partitioned if small partitions are not coalesced.
        frame = frame.repartition(
            get_shuffle_partitions(frame.sparkSession), *keys
        ).sortWithinPartitions(*keys)
    else:
        frame = frame.repartition(*keys)
    with cached(frame):
        # The planner only uses the output partitioning once the cache is materialized.
        frame.count()
        yield frame
