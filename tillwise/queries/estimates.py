"""Approximate queries and sampling, for when exact results over all sales are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import sketches
from tillwise.plans.outputs import Outputs
from tillwise.plans.publishing import publish_sample
from tillwise.settings import DEFAULT_SETTINGS, Settings
from tillwise.sources.tables import read_sales


def approx_unique_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store a sketch per month and category, then estimate distinct customers by month, quarter and year."""
    monthly_sketches = sketches.monthly_customer_sketches(read_sales(spark, data_dir))
    stored = Outputs(spark, settings.output_dir).store(
        "customer_sketches", monthly_sketches
    )
    return sketches.approx_unique_customers(stored)


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles per category."""
    return sketches.approx_price_quartiles(read_sales(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear in at least 0.2% of sales (heavy hitters) without counting every product."""
    return sketches.approx_frequent_products(read_sales(spark, data_dir))


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customer intersection and union sizes for each pair of categories."""
    return sketches.approx_category_overlap(read_sales(spark, data_dir))


def stratified_sales_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish a reproducible 1% stratified sample that covers every category."""
    return publish_sample(
        read_sales(spark, data_dir), Outputs(spark, settings.output_dir)
    )
