"""Queries for sales summaries, data profiling and trends."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import cube, filters, overview, profiling, trends
from tillwise.settings import DEFAULT_SETTINGS, Settings
from tillwise.sources.tables import read_sales


def basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the entire sales table."""
    return overview.basic_stats(read_sales(spark, data_dir))


def gender_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count, revenue and mean age by gender."""
    return overview.gender_breakdown(read_sales(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row profile for sanity-checking a new dataset."""
    return profiling.dataset_profile(read_sales(spark, data_dir))


def describe_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, null count and distinct count."""
    return profiling.describe_table(read_sales(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each category and each gender."""
    return profiling.value_counts(read_sales(spark, data_dir), ("category", "gender"))


def preview_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five sales."""
    return profiling.preview(read_sales(spark, data_dir))


def filter_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return sales within the configured value bounds, excluding refunds."""
    return filters.filter_transactions(read_sales(spark, data_dir), settings.filters)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, revenue and units by calendar month."""
    return trends.monthly_sales(read_sales(spark, data_dir))


def monthly_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean, median and 90th percentile order value, treating each visit as one order."""
    return trends.monthly_order_values(read_sales(spark, data_dir))


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by day of week."""
    return trends.weekday_sales(read_sales(spark, data_dir))


def hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by hour of day."""
    return trends.hourly_sales(read_sales(spark, data_dir))


def daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with its moving average and seven-trading-day lag."""
    return trends.daily_growth(read_sales(spark, data_dir))


def sales_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by day, week, month, quarter and year."""
    return trends.sales_by_period(read_sales(spark, data_dir))


def seasonal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales in each month of the year with the monthly average."""
    return trends.seasonal_trends(read_sales(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, profit and customers by month, category and gender, including all subtotals."""
    return cube.sales_cube(read_sales(spark, data_dir))
