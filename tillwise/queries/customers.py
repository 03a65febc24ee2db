"""Customer segmentation, lifetime value and retention queries."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import customers, overview, retention
from tillwise.plans.outputs import Outputs
from tillwise.settings import DEFAULT_SETTINGS, Settings
from tillwise.sources.tables import read_sales, read_table


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend, with the categories they bought from."""
    return overview.top_customers(read_sales(spark, data_dir))


def demographic_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise spend and purchase diversity by age group and gender."""
    return customers.demographic_segments(
        read_sales(spark, data_dir), settings.segments
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's recency, frequency and monetary value, with RFM scores and segment."""
    return customers.rfm_scores(
        read_sales(spark, data_dir), settings.as_of, settings.segments
    )


def rfm_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise the size and purchase behaviour of each RFM segment."""
    return customers.rfm_segments(
        read_sales(spark, data_dir), settings.as_of, settings.segments
    )


def rfm_quintile_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return quintile-based RFM scores, for shops where fixed thresholds are a poor fit."""
    return customers.rfm_quintile_scores(read_sales(spark, data_dir), settings.as_of)


def rfm_category_profit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return sales and profit by RFM segment and category."""
    return customers.rfm_category_profit(
        read_sales(spark, data_dir), settings.as_of, settings.segments
    )


def rfm_segment_migration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return customer transitions between RFM segments for each of the last eight quarters."""
    return retention.rfm_segment_migration(
        read_sales(spark, data_dir), settings.as_of, rules=settings.segments
    )


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's projected annual value and value tier."""
    return customers.customer_lifetime_value(
        read_sales(spark, data_dir), settings.segments
    )


def value_segment_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the distribution of customers and revenue across value tiers."""
    return customers.value_segment_summary(
        read_sales(spark, data_dir), settings.segments
    )


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by spend and compute the cumulative revenue share."""
    return customers.customer_revenue_concentration(read_sales(spark, data_dir))


def customer_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build and store a consolidated profile for each customer."""
    sales = read_sales(spark, data_dir)
    customer_master = read_table(spark, data_dir, "retail_customers")
    profiles = customers.customer_profiles(
        sales, customer_master, settings.as_of, settings.segments
    )
    return Outputs(spark, settings.output_dir).store("customer_profiles", profiles)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention over time for each monthly acquisition cohort."""
    return retention.cohort_retention(read_sales(spark, data_dir))


def customer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly customer and revenue changes by new, retained, reactivated and lapsed customers."""
    return retention.customer_growth_accounting(read_sales(spark, data_dir))


def second_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of new customers who make a second purchase, by days since their first."""
    return retention.second_purchase_curve(read_sales(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers for each day over rolling 1-, 30- and 90-day windows."""
    return retention.rolling_active_customers(read_sales(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time between a customer's repeat purchases in the same category."""
    return retention.repurchase_intervals(read_sales(spark, data_dir))
