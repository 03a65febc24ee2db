"""Output locations and logging helpers for jobs."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession

from tillwise.sources import files
from tillwise.sources.stored import StoredTable
from tillwise.sources.workspace import generate_output_path

MAX_LOGGED_ROWS = 100

_log = logging.getLogger(__name__)


class Outputs:
    """The output folder ``root`` and its subfolders: ``tables``, ``results``, ``exports``, ``reports`` and so on.

    ``root`` defaults to a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or generate_output_path(spark))
        if not root:
            _log.info("no output folder is set; writing to %s", self.root)

    def folder(self, *parts: str) -> str:
        return files.join(self.root, *parts)

    def table(self, name: str, partition: Column | None = None) -> StoredTable:
        return StoredTable(self.spark, self.folder("tables", name), partition)

    def result(self, name: str) -> StoredTable:
        return StoredTable(self.spark, self.folder("results", name))

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def report(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as JSON Lines to a timestamped folder under ``reports``, and log the first rows."""
        path = self.folder("reports", files.unique_name(name))
        df.write.json(path, ignoreNullFields=False)
        log_rows(name, self.spark.read.schema(df.schema).json(path))

    def stored(self) -> dict[str, StoredTable]:
        """Return a handle for each table location, keyed by SQL name. Streaming tables are named ``<stream>_<table>``.

        On a name collision, tables take precedence over results, and results over streaming tables.
        """
        return dict(self._places())

    def status(self) -> list[dict[str, object]]:
        """Return each stored table's version and the unused folders that a retention job can delete."""
        return [
            {
                "table": table.folder,
                "version": table.commit().version,
                "unused_folders": table.unused_folders(),
            }
            for _, table in self._places()
            if table.exists()
        ]

    def _places(self) -> list[tuple[str, StoredTable]]:
        streams = files.list_names(self.spark, self.folder("streams"))
        parent_dirs = [
            (f"{stream}_", self.folder("streams", stream)) for stream in streams
        ]
        parent_dirs += [("", self.folder("results")), ("", self.folder("tables"))]
        return [
            (prefix + name, StoredTable(self.spark, files.join(parent_dir, name)))
            for prefix, parent_dir in parent_dirs
            for name in files.list_names(self.spark, parent_dir)
        ]


def log_rows(label: str, df: DataFrame, level: int = logging.INFO) -> None:
    """Log up to ``MAX_LOGGED_ROWS`` rows of ``df``, with a note if the output is truncated."""
    rows = [row.asDict() for row in df.take(MAX_LOGGED_ROWS + 1)]
    if len(rows) > MAX_LOGGED_ROWS:
        rows[-1] = {"note": f"only the first {MAX_LOGGED_ROWS} rows are logged"}
    for row in rows:
        _log.log(
            level,
            "%s: %s",
            label,
            ", ".join(f"{name}={value}" for name, value in row.items()),
        )
