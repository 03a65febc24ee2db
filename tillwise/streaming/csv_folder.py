"""Streaming ingestion of CSV files."""

from pyspark.sql import DataFrame

from tillwise.plans.loading import SalesStore
from tillwise.plans.outputs import Outputs
from tillwise.sources import csv_files, files
from tillwise.sources.tables import create_stream_reader
from tillwise.streaming.job import StreamJob


class CsvFileIngestor(StreamJob):
    """Appends each fully valid CSV file to the sales table ``table`` once, and records every file in its load log.

    Files that have already been loaded are skipped. The input is a stream of numbered lines in the format described
    in :mod:`tillwise.sources.csv_files`, with all lines of a file in the same micro-batch. A job resumes from
    the checkpoint of the previous run with the same ``name``.
    """

    def __init__(self, outputs: Outputs, table: str, name: str = "csv_deliveries"):
        super().__init__(outputs.spark, outputs.folder("streams", f"{name}_to_{table}"))
        self.store = SalesStore(outputs, table, name)
        self._tables += [self.store.sales, self.store.load_log]

    def lines_of(self, batch_df: DataFrame) -> DataFrame:
        return batch_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.append(self.lines_of(batch_df), batch_id)

    def read(self) -> DataFrame:
        """Return the load log with each file's status, record count, loaded row count and revenue."""
        return self.store.load_log.read().drop("reason", "first_bad_line")


class CsvFolderWatcher(CsvFileIngestor):
    """A :class:`CsvFileIngestor` that watches ``raw_dir``. Producers must move files in only once fully written."""

    def __init__(self, outputs: Outputs, table: str, raw_dir: str):
        super().__init__(outputs, table, "csv_folder")
        self.raw_dir = raw_dir

    def arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        """Return the job's input stream of text lines from the ``.csv`` files in ``raw_dir``."""
        files.require_path(self.spark, self.raw_dir, "CSV input")
        text_df = (
            create_stream_reader(self.spark, files_per_batch)
            .option("pathGlobFilter", "*.csv")
            .text(self.raw_dir)
        )
        return text_df.selectExpr(*csv_files.TEXT_SOURCE_COLUMNS)

    def lines_of(self, batch_df: DataFrame) -> DataFrame:
        empty_files = [
            path
            for path in files.list_empty_files(self.spark, self.raw_dir)
            if path.endswith(".csv")
        ]
        return csv_files.number_lines(batch_df, empty_files)
