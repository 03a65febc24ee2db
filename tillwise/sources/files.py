"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

import uuid
from datetime import datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *names: str) -> str:
    """Join path components, preserving a URI scheme such as ``s3a://``."""
    return "/".join([str(folder).rstrip("/"), *names])


def timestamped_name(stem: str, timestamp: datetime) -> str:
    """Append a sortable timestamp to ``stem``."""
    return f"{stem}_{timestamp:%Y%m%d_%H%M%S}"


def unique_name(stem: str) -> str:
    """Return a timestamped name with a random suffix that makes it unique across runs."""
    return f"{timestamped_name(stem, datetime.now())}_{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``FileNotFoundError`` if nothing matches ``path``, which may be a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.globStatus(hadoop_path):
        raise FileNotFoundError(f"{description} not found: {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def list_empty_files(spark: SparkSession, path: str) -> list[str]:
    """List zero-byte files at a path or glob pattern, in Spark's URI format. Spark's readers skip these files."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    matches = filesystem.globStatus(hadoop_path) or []
    listings = (
        [match] if match.isFile() else filesystem.listStatus(match.getPath())
        for match in matches
    )
    statuses = (status for listing in listings for status in listing)
    empty_paths = (
        status.getPath()
        for status in statuses
        if status.getLen() == 0 and status.isFile()
    )
    visible_paths = (
        file.toString()
        for file in empty_paths
        if not file.getName().startswith((".", "_"))
    )
    return [
        _resolve_hadoop_path(spark, file_path)[1].toUri().toString()
        for file_path in visible_paths
    ]


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if needed and return its fully qualified URI, which resolves the same way on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. An existing file is never overwritten."""
    folder, _, name = path.rpartition("/")
    staging_path = join(folder or ".", f".{unique_name(name)}")
    filesystem, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    rename(spark, staging_path, path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    filesystem, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if filesystem.exists(target_path):
        raise FileExistsError(f"{target} exists already")
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


class TemporaryFolder:
    """A uniquely named directory under ``parent``, deleted on application exit or by :meth:`discard`.

    These directories are the only data the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = join(parent, unique_name("scratch"))
        self._filesystem, self._location = _resolve_hadoop_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def discard(self) -> None:
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)
