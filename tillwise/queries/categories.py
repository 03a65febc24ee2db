"""Per-category and cross-category queries."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import categories, overview, trends
from tillwise.operators.totals import with_measures
from tillwise.settings import DEFAULT_SETTINGS, Settings
from tillwise.sources.tables import read_sales


def category_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count, revenue and units sold per category."""
    return overview.category_overview(read_sales(spark, data_dir))


def category_detail(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare categories by volume, price, customer reach and profit."""
    return categories.category_detail(
        with_measures(read_sales(spark, data_dir), settings.money_decimals)
    )


def category_price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact range, mean and quartiles of unit prices per category."""
    return categories.category_price_distribution(read_sales(spark, data_dir))


def category_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly revenue month over month and year over year."""
    return trends.category_year_over_year(read_sales(spark, data_dir))


def category_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per category, with a seven-day moving average."""
    return trends.category_daily_trend(read_sales(spark, data_dir))


def daily_revenue_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect daily revenue outliers per category, using the previous eight same weekdays as the baseline."""
    return trends.daily_revenue_alerts(
        read_sales(spark, data_dir), settings.alert_deviations
    )


def category_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers by their full set of purchased categories and return the twenty most common sets."""
    return categories.category_cross_sell(read_sales(spark, data_dir))


def category_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure customer co-purchase affinity between pairs of categories."""
    return categories.category_pair_affinity(read_sales(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent category itemsets with a minimum support of 1% of customers."""
    return categories.frequent_category_sets(read_sales(spark, data_dir))
