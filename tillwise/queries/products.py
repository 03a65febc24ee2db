"""Queries for product performance, geographic sales and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import affinity, products
from tillwise.operators.baskets import Baskets
from tillwise.sources.tables import read_sales, read_table


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by units sold."""
    products_df = read_table(spark, data_dir, "retail_products")
    return products.product_popularity(read_sales(spark, data_dir), products_df)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative revenue: the first 80%, the next 15% and the rest."""
    return products.product_abc_classes(read_sales(spark, data_dir))


def geographic_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, revenue and customers by city."""
    customers_df = read_table(spark, data_dir, "retail_customers")
    return products.geographic_sales(read_sales(spark, data_dir), customers_df)


def top_products_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each city and quarter."""
    return products.top_products_by_city(
        read_sales(spark, data_dir),
        read_table(spark, data_dir, "retail_customers"),
        read_table(spark, data_dir, "retail_products"),
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support and lift for product pairs bought in the same basket."""
    return affinity.product_pair_affinity(Baskets.of(read_sales(spark, data_dir)))


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group frequently co-purchased products for bundling and shelf placement."""
    return affinity.product_groups(Baskets.of(read_sales(spark, data_dir)))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph to identify cross-sell anchors."""
    return affinity.product_centrality(Baskets.of(read_sales(spark, data_dir)))
