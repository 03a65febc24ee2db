"""Streaming jobs for the till feed, which may deliver an exact duplicate of a sale at any time.

Without a watermark, Spark's built-in deduplication would hold every id in executor state forever. These jobs
instead store the ids in a table partitioned by sale month. Duplicates share a sale date, so each batch is
checked only against the partitions for its own months.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, isnull, lit

from tillwise.functions.money import amount, cents
from tillwise.functions.times import epoch_second_to_timestamp, epoch_second
from tillwise.operators.costing import DEFAULT_MARGIN, complete_till_sales
from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import lookup_join, union_all
from tillwise.operators.versions import filter_by_batch_ids
from tillwise.schema import TILL_COLUMNS
from tillwise.sources.stored import StoredTable, partition_by_month
from tillwise.sources.workspace import materialize
from tillwise.streaming.job import StreamJob, upsert_running_totals


def deduplicate_sales(batch_df: DataFrame, seen_table: StoredTable) -> DataFrame:
    """Return the distinct sales in ``batch_df`` whose ids are not already in ``seen_table``."""
    if not seen_table.exists():
        return batch_df.distinct()
    distinct_df = materialize(batch_df.distinct())
    duplicates_df = filter_by_batch_ids(
        seen_table.read(seen_table.partitions_of(distinct_df)), distinct_df
    )
    return distinct_df.join(duplicates_df.select("id"), "id", "anti")


class TillIngest(StreamJob):
    """Deduplicates the till feed, adds unit cost and line total, and appends the result to a sales table."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        margins_df: DataFrame,
        default_margin: float = DEFAULT_MARGIN,
    ):
        super().__init__(spark, base_path)
        self.sales = self._table("sales", partition_by_month("sale_date"))
        self.margins = margins_df
        self.default_margin = default_margin

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*TILL_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.sales.has_applied(batch_id):
            new_sales_df = deduplicate_sales(batch_df, self.sales)
            self.sales.append(
                complete_till_sales(new_sales_df, self.margins, self.default_margin),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self.sales.read()


class _EventTimeSalesJob(StreamJob):
    """Passes deduplicated sales that have a valid event time to :meth:`add`, with ``second`` and ``value_cents``."""

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.seen = self._table("seen", partition_by_month("sale_date"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        events_df = stream_df.select(
            "id",
            "sale_date",
            epoch_second("sale_date", col("sale_time")).alias("second"),
            "customer_id",
            "quantity",
            (col("quantity") * cents("price_per_unit")).alias("value_cents"),
        )
        return filter_not_null(events_df, "second")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.seen.has_applied(batch_id):
            return
        # Write the ids last so that a retried batch deduplicates to the same set of new sales.
        new_sales_df = materialize(deduplicate_sales(batch_df, self.seen))
        self.add(new_sales_df, batch_id)
        self.seen.append(new_sales_df.select("id", "sale_date"), batch_id)

    @abstractmethod
    def add(self, sales: DataFrame, batch_id: int) -> None:
        """Merge new sales into the stored aggregates, unless this batch was already applied."""


def _get_time_bucket(length: timedelta) -> Column:
    """Return the index of the time bucket of duration ``length`` that contains the sale."""
    return floor(col("second") / length.total_seconds()).alias("slot")


class SlidingWindowRevenue(_EventTimeSalesJob):
    """Aggregates transactions and revenue by customer city over windows of ``length`` that slide by ``step``."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        customers_df: DataFrame,
        length: timedelta = timedelta(hours=1),
        step: timedelta = timedelta(minutes=15),
    ):
        if length % step:
            raise ValueError("length must be a multiple of step")
        super().__init__(spark, base_path)
        self.spans = self._table("spans", partition_by_month("window_start"))
        self.cities = customers_df.select("customer_id", "city")
        self.length = length
        self.step = step

    def add(self, sales: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by slide interval so that totals, not individual sales, are expanded into overlapping windows.
        bucket_totals_df = (
            lookup_join(sales, self.cities, "customer_id")
            .groupBy("city", _get_time_bucket(self.step))
            .agg(
                epoch_second_to_timestamp(F.min("second")).alias("moment"),
                count("*").alias("transactions"),
                F.sum("value_cents").alias("value_cents"),
            )
        )
        window = F.window(
            "moment",
            *(
                f"{period.total_seconds():.0f} seconds"
                for period in (self.length, self.step)
            ),
        )
        deltas_df = bucket_totals_df.select(
            window["start"].alias("window_start"), "city", "transactions", "value_cents"
        )
        upsert_running_totals(self.spans, deltas_df, ["window_start", "city"], batch_id)

    def read(self) -> DataFrame:
        return (
            self.spans.read()
            .withColumn("revenue", amount("value_cents"))
            .drop("value_cents")
        )


class ShoppingSessions(_EventTimeSalesJob):
    """Sessionizes each customer's sales: a session ends when no further sale occurs within ``gap``.

    Each batch is pre-aggregated to one partial session per customer and time bucket of length ``gap``, since a
    bucket cannot contain a session boundary. Even for a skewed customer, the row count is then bounded by the time
    range. Partial sessions are merged with the customer's stored sessions, so a late sale can extend a session or
    merge two. Only the month partitions that contain a superseded session are rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, base_path)
        self.sessions = self._table("sessions", partition_by_month("session_end"))
        self.gap = gap

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_not_null(super().prepare(stream_df), "customer_id")

    def add(self, sales: DataFrame, batch_id: int) -> None:
        if self.sessions.has_applied(batch_id):
            return
        partials_df = sales.groupBy("customer_id", _get_time_bucket(self.gap)).agg(
            epoch_second_to_timestamp(F.min("second")).alias("session_start"),
            epoch_second_to_timestamp(F.max("second")).alias("session_end"),
            count("*").alias("transactions"),
            F.sum("quantity").alias("items"),
            F.sum("value_cents").alias("value_cents"),
        )
        if not self.sessions.exists():
            self.sessions.append(self._united(self._with_trip(partials_df)), batch_id)
            return
        affected_df = materialize(
            self._with_adjoining_trips(partials_df, self._months_in_reach(sales))
        )
        superseded_df = affected_df.filter(isnull("slot"))
        months = self.sessions.partitions_of(superseded_df)
        unchanged_df = self.sessions.read(months).join(
            superseded_df, ["customer_id", "session_start"], "anti"
        )
        self.sessions.revise(months, unchanged_df, self._united(affected_df), batch_id)

    def _with_adjoining_trips(
        self, partials_df: DataFrame, months: set[str]
    ) -> DataFrame:
        """Return the partial sessions and the stored sessions (null ``slot``) they merge with, indexed by ``trip``."""
        stored_df = self.sessions.read(months).join(
            partials_df.select("customer_id").distinct(), "customer_id", "semi"
        )
        has_new_sales = (
            count("slot").over(Window.partitionBy("customer_id", "trip")) > 0
        )
        return (
            self._with_trip(union_all([partials_df, stored_df]))
            .withColumn("touched", has_new_sales)
            .filter("touched")
        )

    def _months_in_reach(self, sales: DataFrame) -> set[str]:
        """Return the month partitions that may hold sessions ending at or after the earliest sale minus ``gap``."""
        cutoff_df = sales.agg(
            (epoch_second_to_timestamp(F.min("second")) - lit(self.gap)).alias(
                "session_end"
            )
        )
        cutoff_months = self.sessions.partitions_of(cutoff_df.dropna())
        return {
            month
            for month in self.sessions.commit().partitions
            if cutoff_months and month >= min(cutoff_months)
        }

    def _with_trip(self, partials_df: DataFrame) -> DataFrame:
        """Add a ``trip`` column with the per-customer session index of each partial session."""
        customer_window = Window.partitionBy("customer_id").orderBy("session_start")
        prev_max_end = F.max("session_end").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = partials_df.withColumn(
            "follows_break", col("session_start") > prev_max_end + lit(self.gap)
        )
        return flagged_df.withColumn(
            "trip", count_if("follows_break").over(customer_window)
        )

    @staticmethod
    def _united(partials_df: DataFrame) -> DataFrame:
        sessions_df = partials_df.groupBy("customer_id", "trip").agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(
                F.sum(name).alias(name)
                for name in ("transactions", "items", "value_cents")
            ),
        )
        return sessions_df.drop("trip")

    def read(self) -> DataFrame:
        return (
            self.sessions.read()
            .withColumn("order_value", amount("value_cents"))
            .drop("value_cents")
        )
