"""Streaming aggregations over the sales stream."""

from abc import abstractmethod
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.segments import DEFAULT_RULES, SegmentRules
from tillwise.operators import versions
from tillwise.operators.customers import with_rfm
from tillwise.operators.ranking import top_per_group
from tillwise.operators.totals import (
    profit,
    revenue,
    row_count,
    totals_by,
    with_measures,
)
from tillwise.session import session_options, get_shuffle_partitions
from tillwise.sources.stored import partition_by_year
from tillwise.sources.workspace import materialize
from tillwise.streaming.job import StreamJob, upsert_running_totals


class _RunningTotals(StreamJob):
    """A streaming aggregation whose updated rows are upserted into a stored table.

    The state store holds one entry per result row, and each task partially aggregates before the shuffle.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, base_path: str, partition_expr: Column | None = None
    ):
        super().__init__(spark, base_path)
        self.totals = self._table("totals", partition_expr)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.totals.has_applied(batch_id):
            # Spark commits state only when the batch is consumed, so run an action even if it was already applied.
            batch_df.count()
        else:
            self.upsert(batch_df, batch_id)

    @abstractmethod
    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Write the updated totals, evaluating ``updates_df`` exactly once."""


class DailyCategorySales(_RunningTotals):
    """Aggregates sales and profit by day and category. Late rows update their sale date and count as ``late_rows``."""

    KEYS = ("sale_date", "category")
    # Every batch commits every state partition. Key cardinality is low, so a few partitions are enough.
    MAX_STATE_PARTS = 16

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path, partition_by_year("sale_date"))

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        num_partitions = min(
            get_shuffle_partitions(stream_df.sparkSession), self.MAX_STATE_PARTS
        )
        with session_options(
            stream_df.sparkSession,
            {"spark.sql.shuffle.partitions": str(num_partitions)},
        ):
            return super().start(stream_df, trigger_interval)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_late = col("received_at").cast("date") > col("sale_date")
        return totals_by(stream_df, *self.KEYS, late_rows=count_if(is_late)).select(
            *self.KEYS,
            row_count().alias("transactions"),
            revenue().alias("revenue"),
            col("units").alias("items_sold"),
            profit().alias("profit"),
            "late_rows",
        )

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        self.totals.upsert(materialize(updates_df), self.KEYS, batch_id)

    def read(self) -> DataFrame:
        return self.totals.read()


class CustomerRfm(_RunningTotals):
    """Tracks each customer's last purchase, frequency, spend and RFM segment.

    The customers in a batch are spread across the table's files, so a copy-on-write upsert would rewrite the
    whole table. Updates are instead appended and deduplicated on read. Compaction drops the superseded rows
    every ``rewrite_every`` batches.

    Recency changes even without new sales, so the table stores the measures and scores are computed on read.
    Resuming the job with a later ``as_of`` therefore also rescores inactive customers.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        as_of: date | None = None,
        rules: SegmentRules = DEFAULT_RULES,
        rewrite_every: int = 50,
    ):
        super().__init__(spark, base_path)
        self.as_of = as_of
        self.rules = rules
        self.rewrite_every = rewrite_every

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return totals_by(stream_df, "customer_id").select(
            "customer_id", "last_date", "sale_rows", "revenue_cents"
        )

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and batch_id % self.rewrite_every == 0:
            self.totals.replace(
                self._newest(self.totals.read().unionByName(updates_df)),
                source_version=batch_id,
            )
        else:
            self.totals.append(updates_df, batch_id)

    def read(self) -> DataFrame:
        return with_rfm(
            self._newest(self.totals.read()), self.as_of, self.rules
        ).select(
            "customer_id",
            col("last_date").alias("last_purchase"),
            row_count().alias("transaction_frequency"),
            revenue().alias("monetary_value"),
            "rfm_total",
            "customer_segment",
        )

    @staticmethod
    def _newest(totals_df: DataFrame) -> DataFrame:
        """Return the latest row for each customer, identified by the highest sale count."""
        return top_per_group(totals_df, ["customer_id"], [desc("sale_rows")])


class CorrectedRevenue(StreamJob):
    """Aggregates daily revenue and profit over each sale's latest version, from a ``build_version_history`` stream.

    The job keeps an append-only journal. Each new latest version is recorded with ``sign`` 1, and the version it
    supersedes is retracted with sign -1. Each batch's entries are then added to the daily totals, which avoids
    executor state and large rewrites. The journal is partitioned by id range; a batch reads only matching partitions.
    """

    MEASURES = (
        "sale_rows",
        "revenue_cents",
        "revenue_rows",
        "profit_cents",
        "profit_rows",
        "corrected_sales",
    )

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.journal = self._table("journal", versions.id_range_bucket().cast("string"))
        self.days = self._table("days", partition_by_year("sale_date"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        measures_df = with_measures(stream_df).withColumn(
            "corrected_sales", isnotnull("correction_id").cast("long")
        )
        return measures_df.select(
            "id",
            "updated_at",
            "correction_id",
            "is_deleted",
            "sale_date",
            *self.MEASURES,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.journal.has_applied(batch_id):
            self.journal.append(self._entries_for(batch_df), batch_id)
        signed_measures = (
            (col(name) * col("sign")).alias(name) for name in self.MEASURES
        )
        deltas_df = (
            self.journal.read_last_write()
            .filter(~col("is_deleted"))
            .select("sale_date", *signed_measures)
        )
        upsert_running_totals(self.days, deltas_df, ["sale_date"], batch_id)

    def read(self) -> DataFrame:
        return (
            self.days.read()
            .filter(col("sale_rows") > 0)
            .select(
                "sale_date",
                row_count().alias("transactions"),
                when(col("revenue_rows") > 0, revenue()).alias("revenue"),
                when(col("profit_rows") > 0, profit()).alias("profit"),
                "corrected_sales",
            )
        )

    def winners_near(self, batch_df: DataFrame) -> DataFrame:
        """Return the current and formerly current versions in the id-range partitions of ``batch_df``."""
        return self.journal.read(self.journal.partitions_of(batch_df)).filter(
            col("sign") == 1
        )

    def _entries_for(self, batch_df: DataFrame) -> DataFrame:
        if not self.journal.exists():
            return versions.get_latest_versions(batch_df).withColumn("sign", lit(1))
        added_df, superseded_df = versions.diff_versions(
            self.winners_near(batch_df), batch_df
        )
        return added_df.withColumn("sign", lit(1)).unionByName(
            superseded_df.withColumn("sign", lit(-1))
        )
