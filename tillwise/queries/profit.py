"""Queries for cost, profit and margin analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import costing, profitability
from tillwise.operators.totals import with_measures
from tillwise.settings import DEFAULT_SETTINGS, Settings
from tillwise.sources.tables import read_sales, read_table


def _sales(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return with_measures(read_sales(spark, data_dir), settings.money_decimals)


def overall_profit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute total revenue, cost, gross profit and margin."""
    return profitability.overall_profit(_sales(spark, data_dir, settings))


def category_profit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Which categories earn the most."""
    return profitability.category_profit(_sales(spark, data_dir, settings))


def monthly_profit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute revenue, cost, profit and margin per calendar month."""
    return profitability.monthly_profit(_sales(spark, data_dir, settings))


def top_profitable_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the 20 most profitable combinations of category, price and cost."""
    return profitability.top_profitable_products(_sales(spark, data_dir, settings))


def segment_profit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate profit by age group and gender."""
    return profitability.segment_profit(
        _sales(spark, data_dir, settings), settings.segments
    )


def margin_against_target(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each product's profit with its category's target margin."""
    return profitability.margin_against_target(
        _sales(spark, data_dir, settings),
        read_table(spark, data_dir, "retail_products"),
        read_table(spark, data_dir, "category_margins"),
        settings.default_margin,
    )


def profit_bridge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decompose each category's year-over-year profit change into volume, price, cost and product range effects."""
    return profitability.profit_bridge(
        _sales(spark, data_dir, settings), base_year=settings.as_of.year - 1
    )


def sub_cent_costing(
    spark: SparkSession, data_dir: str, settings: Settings = Settings(money_decimals=4)
) -> DataFrame:
    """Compute profit per category using sub-cent unit costs, and the error that rounding them would introduce."""
    till_sales_df = read_table(spark, data_dir, "till_sales")
    margins_df = read_table(spark, data_dir, "category_margins")
    return costing.sub_cent_costing(
        till_sales_df, margins_df, settings.money_decimals, settings.default_margin
    )
