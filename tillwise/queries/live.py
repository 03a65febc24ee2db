"""Streaming jobs that process all available input and then stop.

If an output folder is configured, later runs resume from the checkpoint there and read only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.versions import build_version_history
from tillwise.plans.outputs import Outputs
from tillwise.settings import DEFAULT_SETTINGS, Settings
from tillwise.sources.tables import read_table, stream_table
from tillwise.streaming.csv_folder import CsvFileIngestor
from tillwise.streaming.sales import CorrectedRevenue, CustomerRfm, DailyCategorySales
from tillwise.streaming.till import ShoppingSessions, SlidingWindowRevenue, TillIngest


def _get_stream_folder(spark: SparkSession, settings: Settings, name: str) -> str:
    return Outputs(spark, settings.output_dir).folder("streams", name)


def stream_csv_folder(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append each new CSV file to the sales table exactly once, and return the load log."""
    job = CsvFileIngestor(Outputs(spark, settings.output_dir), settings.sales_table)
    # One CSV file's lines may span several part files of the input table, so process all new files in one batch.
    return job.catch_up(stream_table(spark, data_dir, "sales_csv_lines"))


def stream_till_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Enrich each sale in the till feed with cost and total, and append it to a sales table exactly once."""
    margins = read_table(spark, data_dir, "category_margins")
    job = TillIngest(
        spark,
        _get_stream_folder(spark, settings, "till_ingest"),
        margins,
        settings.default_margin,
    )
    return job.catch_up(
        stream_table(spark, data_dir, "till_sales", settings.files_per_batch)
    )


def stream_sliding_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate revenue per city over a one-hour window that slides every 15 minutes."""
    customer_master = read_table(spark, data_dir, "retail_customers")
    job = SlidingWindowRevenue(
        spark, _get_stream_folder(spark, settings, "sliding_revenue"), customer_master
    )
    return job.catch_up(
        stream_table(spark, data_dir, "till_sales", settings.files_per_batch)
    )


def stream_shopping_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group the till feed into shopping sessions and compute each session's order value."""
    job = ShoppingSessions(
        spark, _get_stream_folder(spark, settings, "shopping_sessions")
    )
    return job.catch_up(
        stream_table(spark, data_dir, "till_sales", settings.files_per_batch)
    )


def stream_daily_category_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain daily sales and profit per category, updating past days when late data arrives."""
    job = DailyCategorySales(
        spark, _get_stream_folder(spark, settings, "daily_category_sales")
    )
    return job.catch_up(
        stream_table(spark, data_dir, "retail_sales", settings.files_per_batch)
    )


def stream_customer_rfm(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally update each customer's RFM metrics and segment."""
    job = CustomerRfm(
        spark,
        _get_stream_folder(spark, settings, "customer_rfm"),
        settings.as_of,
        settings.segments,
    )
    return job.catch_up(
        stream_table(spark, data_dir, "retail_sales", settings.files_per_batch)
    )


def stream_corrected_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally update daily revenue and profit from the sales and corrections streams."""
    job = CorrectedRevenue(
        spark, _get_stream_folder(spark, settings, "corrected_revenue")
    )
    sales = stream_table(spark, data_dir, "retail_sales", settings.files_per_batch)
    corrections = stream_table(
        spark, data_dir, "sale_corrections", settings.files_per_batch
    )
    return job.catch_up(build_version_history(sales, corrections))
