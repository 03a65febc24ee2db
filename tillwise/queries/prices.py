"""Queries for pricing and promotion analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import pricing
from tillwise.sources.tables import read_sales, read_table


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales priced below half or above twice the product's median price."""
    return pricing.price_outliers(read_sales(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of the quantity per sale for each category."""
    return pricing.price_elasticity(read_sales(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's shelf price history from its sales."""
    return pricing.product_price_history(read_sales(spark, data_dir))


def promotion_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unit uplift and profit impact of promotions per category."""
    return pricing.promotion_effects(
        read_sales(spark, data_dir), read_table(spark, data_dir, "retail_products")
    )


def price_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the list-value-to-profit waterfall (shelf prices, coupons, refunds, cost) per category and quarter."""
    return pricing.price_waterfall(
        read_sales(spark, data_dir), read_table(spark, data_dir, "retail_products")
    )
