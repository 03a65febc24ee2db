"""Base class and shared helpers for streaming jobs.

After a restart, Spark replays the last micro-batch with the same batch ID and rows. Each stored table
commits the batch ID atomically with the data and skips batches it has already applied. Together, these
provide exactly-once processing.

No job uses a watermark, because late data must never be dropped.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.sources import files
from tillwise.sources.stored import StoredTable
from tillwise.sources.workspace import materialize, short_lived_scratch

# Each batch adds a folder to every partition it appends to. Compact a partition once it has this many new folders.
MERGE_FROM_FOLDERS = 64


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint together in ``folder``, as they must stay in sync."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._tables: list[StoredTable] = []

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to :meth:`apply`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to call while the stream is running."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger_interval``, process all available data and then stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self._apply_and_tidy)
            .outputMode(self.output_mode)
            .option("checkpointLocation", files.join(self.folder, "checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            self.apply(batch_df, batch_id)
        for table in self._tables:
            table.compact(MERGE_FROM_FOLDERS)

    def _table(self, name: str, partition: Column | None = None) -> StoredTable:
        table = StoredTable(self.spark, files.join(self.folder, name), partition)
        self._tables.append(table)
        return table


def upsert_running_totals(
    table: StoredTable, increments_df: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add the non-key columns of ``increments_df`` to the stored totals by ``keys``. Idempotent per ``batch_id``."""
    if table.has_applied(batch_id):
        return
    sum_exprs = [
        F.sum(name).alias(name) for name in increments_df.columns if name not in keys
    ]
    totals_df = increments_df.groupBy(*keys).agg(*sum_exprs)
    affected_partitions: set[str] = set()
    if table.exists():
        totals_df = materialize(totals_df)
        affected_partitions = table.partitions_of(totals_df)
        totals_df = (
            totals_df.unionByName(table.read(affected_partitions))
            .groupBy(*keys)
            .agg(*sum_exprs)
        )
    table.replace(totals_df, affected_partitions, batch_id)
