"""Parquet tables with atomic commits.

Each write puts its data files in a new folder, then adds a small versioned commit file listing the folders that
make up the table. Readers use the latest commit. A job that fails midway therefore leaves the previous
snapshot intact, and a job can safely read the table it is about to overwrite::

    sales/_commits/0000000002.json
    sales/data_20250101_020000_5f0c2a9be311/_part=2024-11/part-....parquet
    sales/data_20250102_020000_90d7c41a6b02/_part=2024-12/part-....parquet

This module never deletes data. :meth:`StoredTable.unused_folders` lists what a retention job can remove.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring_index, year
from pyspark.sql.types import StructType

from tillwise.operators.joins import null_safe_join
from tillwise.sources import files

UNDATED_PARTITION = "undated"

_PARTITION_COLUMN = "_part"
_DEFAULT_PARTITION = "all"
_WRITTEN, _MERGED = "data", "data_merged"


def partition_by_month(date_col: str) -> Column:
    """Return the yyyy-MM partition value for ``date_col``, or ``undated`` for null dates."""
    return coalesce(
        substring_index(col(date_col).cast("string"), "-", 2), lit(UNDATED_PARTITION)
    )


def partition_by_year(date_col: str) -> Column:
    """Return the year partition value for ``date_col``, or ``undated`` for null dates."""
    return coalesce(year(date_col).cast("string"), lit(UNDATED_PARTITION))


@dataclass(frozen=True)
class Commit:
    """Metadata for one table snapshot.

    ``partitions`` maps each partition to its data folders. ``source_versions`` maps each source to its last
    applied version, such as a micro-batch ID.
    """

    version: int = 0
    schema: dict | None = None
    partitions: dict[str, list[str]] = field(default_factory=dict)
    source_versions: dict[str, int] = field(default_factory=dict)

    def folders(self, partitions: Collection[str] | None = None) -> set[str]:
        """Return the data folders of the given ``partitions`` (all by default)."""
        names = self.partitions if partitions is None else partitions
        return {folder for name in names for folder in self.partitions.get(name, ())}


class StoredTable:
    """A versioned Parquet table in ``folder``. Concurrent writers are not supported.

    ``partition`` computes each row's partition value, which must be valid in a folder name. It is only needed
    for writes. Jobs that write to the same table in turn each use their own ``source`` name.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition: Column | None = None,
        source: str = "input",
    ):
        self.spark = spark
        self.folder = str(folder)
        self._partition = partition
        self._source = source
        self._seen_version = 0

    def commit(self, version: int | None = None) -> Commit:
        """Load the commit for ``version`` (the latest by default). Version 0 is the table before any write."""
        version = self._current_version() if version is None else version
        return (
            Commit(**json.loads(files.read_text(self.spark, self._record(version))))
            if version
            else Commit()
        )

    def exists(self) -> bool:
        return self._current_version() > 0

    def source_version(self) -> int | None:
        """Return the last applied version of this source, or ``None`` if there is none."""
        return self.commit().source_versions.get(self._source)

    def has_applied(self, source_version: int) -> bool:
        """Return whether input up to ``source_version`` has already been committed."""
        applied_version = self.source_version()
        return applied_version is not None and applied_version >= source_version

    def read(
        self, partitions: Collection[str] | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the given ``partitions`` (all by default) from the current snapshot, unaffected by later writes.

        If the table does not exist, return an empty DataFrame with the schema of ``like``, or raise
        ``FileNotFoundError`` if ``like`` is not given.
        """
        commit = self.commit()
        if commit.schema is not None:
            return self._read_folders(commit, commit.folders(partitions))
        if like is None:
            raise FileNotFoundError(f"no table is stored in {self.folder}")
        return like.limit(0)

    def read_last_write(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        commit = self.commit()
        return self._read_folders(
            commit, commit.folders() - self.commit(commit.version - 1).folders()
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        if self._partition is None:
            return {_DEFAULT_PARTITION}
        return {name for (name,) in rows.select(self._partition).distinct().collect()}

    def partitions_changed_since(self, version: int) -> set[str]:
        previous = self.commit(version).partitions
        current = self.commit().partitions
        return {
            name
            for name in previous | current
            if previous.get(name) != current.get(name)
        }

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        source_version: int | None = None,
    ) -> None:
        """Atomically drop the given ``partitions`` (all by default) and add ``rows``."""
        self._exchange(
            self.commit().folders(partitions), self._gathered(rows), source_version
        )

    def append(self, rows: DataFrame, source_version: int | None = None) -> None:
        self.replace(rows, (), source_version)

    def revise(
        self,
        partitions: Collection[str],
        retained_df: DataFrame,
        new_df: DataFrame,
        source_version: int | None = None,
    ) -> None:
        """Rewrite ``partitions`` to keep only the rows in ``retained_df``, and append ``new_df``.

        The retained rows come from files that are already partitioned, so only the new rows are rebalanced.
        """
        combined_df = self._labelled(retained_df).unionByName(self._gathered(new_df))
        self._exchange(self.commit().folders(partitions), combined_df, source_version)

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        source_version: int | None = None,
    ) -> None:
        """Upsert ``updates_df`` by ``keys``, rewriting only the affected partitions.

        The keys must determine a row's partition. ``updates_df`` is evaluated more than once.
        """
        if not self.exists():
            self.append(updates_df, source_version)
            return
        affected_partitions = self.partitions_of(updates_df)
        unchanged_df = null_safe_join(
            self.read(affected_partitions), updates_df.select(*keys), keys, "anti"
        )
        self.replace(
            unchanged_df.unionByName(updates_df), affected_partitions, source_version
        )

    def compact(self, from_folders: int = 2) -> None:
        """Compact each partition that has at least ``from_folders`` uncompacted folders.

        Compacted folders are skipped, so repeated runs never rewrite the same row twice.
        """
        commit = self.commit()
        uncompacted = [
            [path for path in paths if not path.startswith(_MERGED)]
            for paths in commit.partitions.values()
        ]
        to_compact = {
            path
            for paths in uncompacted
            if len(paths) >= from_folders
            for path in paths
        }
        if to_compact:
            self._exchange(
                to_compact,
                self._gathered(self._read_folders(commit, to_compact)),
                stem=_MERGED,
            )

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the current commit, including those orphaned by failed jobs."""
        active = {folder.split("/")[0] for folder in self.commit().folders()}
        names = files.list_names(self.spark, self.folder)
        return [
            files.join(self.folder, name)
            for name in names
            if name.startswith(_WRITTEN) and name not in active
        ]

    def _current_version(self) -> int:
        """Find the latest version by exponential search. Streams create too many commits to list on every call."""
        step = 1
        while step:
            if files.exists(self.spark, self._record(self._seen_version + step)):
                self._seen_version += step
                step *= 2
            else:
                step //= 2
        return self._seen_version

    def _record(self, version: int) -> str:
        return files.join(self.folder, "_commits", f"{version:010d}.json")

    def _read_folders(self, commit: Commit, folders: Collection[str]) -> DataFrame:
        paths = [files.join(self.folder, folder) for folder in sorted(folders)]
        df = self.spark.read.schema(StructType.fromJson(commit.schema)).parquet(*paths)
        return df if paths else df.limit(0)

    def _labelled(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if self._partition is None
            else rows.withColumn(_PARTITION_COLUMN, self._partition)
        )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it to avoid small files while splitting skewed partitions."""
        return (
            rows
            if self._partition is None
            else self._labelled(rows).hint("rebalance", _PARTITION_COLUMN)
        )

    def _exchange(
        self,
        removed: set[str],
        df: DataFrame,
        source_version: int | None = None,
        stem: str = _WRITTEN,
    ) -> None:
        """Write ``df`` and commit a snapshot in which it replaces the ``removed`` folders.

        For a partitioned table, ``df`` must already include the partition column.
        """
        base = self.commit()
        schema = (df if self._partition is None else df.drop(_PARTITION_COLUMN)).schema
        retained = [
            (name, path)
            for name, paths in base.partitions.items()
            for path in paths
            if path not in removed
        ]
        if (
            retained
            and schema.simpleString() != StructType.fromJson(base.schema).simpleString()
        ):
            raise ValueError(
                f"the rows do not have the columns of the table in {self.folder}"
            )
        partitions: dict[str, list[str]] = {}
        for name, path in [
            *retained,
            *self._write_files(df, files.unique_name(stem)).items(),
        ]:
            partitions.setdefault(name, []).append(path)
        source_versions = base.source_versions | (
            {} if source_version is None else {self._source: source_version}
        )
        commit = Commit(
            base.version + 1, schema.jsonValue(), partitions, source_versions
        )
        files.create_text(
            self.spark, self._record(commit.version), json.dumps(asdict(commit))
        )

    def _write_files(self, df: DataFrame, folder: str) -> dict[str, str]:
        """Write ``df`` to a new ``folder`` and return a mapping of partition values to relative paths."""
        path = files.join(self.folder, folder)
        if self._partition is None:
            df.write.parquet(path)
            return {_DEFAULT_PARTITION: folder}
        df.write.partitionBy(_PARTITION_COLUMN).parquet(path)
        prefix = f"{_PARTITION_COLUMN}="
        partition_dirs = [
            entry
            for entry in files.list_names(self.spark, path)
            if entry.startswith(prefix)
        ]
        return {
            entry.removeprefix(prefix): files.join(folder, entry)
            for entry in partition_dirs
        }
