"""Approximate aggregations using fixed-size sketches, for when exact results are too expensive."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    percentile,
    posexplode,
    row_number,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)

from tillwise.functions.times import explode_periods, period_start
from tillwise.operators.categories import QUARTILES
from tillwise.operators.filters import filter_not_null
from tillwise.operators.lanes import group_by_salted, find_frequent_values
from tillwise.operators.series import repeat_rows
from tillwise.sources.workspace import materialize


def monthly_customer_sketches(sales: DataFrame, precision: int = 14) -> DataFrame:
    """Build one HyperLogLog sketch of customer ids per month and category.

    Each sketch has ``2 ** precision`` registers; the default has a standard error of 0.8% and uses at most 16 KB.
    """
    month = period_start("sale_date", "monthly").alias("month_start")
    return (
        group_by_salted(
            filter_not_null(sales, "customer_id", "sale_date"), month, "category"
        )
        .agg(hll_sketch_agg("customer_id", precision).alias("customers"))
        .groupBy("month_start", "category")
        .agg(hll_union_agg("customers").alias("customers"))
    )


def approx_unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per category by month, quarter and year by merging the monthly sketches."""
    return (
        sketches.select(
            "category",
            "customers",
            explode_periods("month_start", ("monthly", "quarterly", "yearly")),
        )
        .groupBy("period", "period_start", "category")
        .agg(hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"))
    )


def approx_price_quartiles(sales: DataFrame, rank_error: float = 0.004) -> DataFrame:
    """Estimate price quartiles per category, with a relative rank error of at most ``rank_error``.

    Each salt bucket is summarized by a fixed number of evenly spaced quantiles, weighted by its row count.
    """
    num_quantiles = math.ceil(2 / rank_error)
    probabilities_sql = ", ".join(
        f"{(i + 0.5) / num_quantiles}D" for i in range(num_quantiles)
    )
    bucket_quantiles = expr(
        f"percentile_approx(price_per_unit, array({probabilities_sql}), {num_quantiles})"
    )
    estimates = percentile("price", list(QUARTILES.values()), col("prices"))
    return (
        group_by_salted(filter_not_null(sales, "price_per_unit"), "category")
        .agg(count("*").alias("prices"), bucket_quantiles.alias("stand_ins"))
        .select("category", "prices", posexplode("stand_ins").alias("place", "price"))
        .groupBy("category")
        .agg(
            F.sum(when(col("place") == 0, col("prices"))).alias("price_count"),
            *(estimates[i].alias(name) for i, name in enumerate(QUARTILES)),
        )
    )


def approx_frequent_products(sales: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return all products with a transaction share of at least ``min_support``, and none below half of that."""
    frequent_products = find_frequent_values(
        filter_not_null(sales, "product_id"), "product_id", min_support
    )
    return frequent_products.toDF("product_id", "approx_transactions")


def approx_category_overlap(sales: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the size of the customer union and intersection for each pair of categories.

    Sales are aggregated into one theta sketch per category, with ``2 ** precision`` entries; the default has a
    standard error of 0.8% of the union. Only the sketches are joined pairwise, once per output row.
    """
    sketches = materialize(
        group_by_salted(filter_not_null(sales, "customer_id", "category"), "category")
        .agg(theta_sketch_agg("customer_id", precision).alias("customers"))
        .groupBy("category")
        .agg(theta_union_agg("customers", precision).alias("customers"))
    )
    indexed_categories = sketches.select(
        "category", row_number().over(Window.orderBy("category"))
    )
    category_pairs = repeat_rows(
        indexed_categories.toDF("category_b", "place_b"), col("place_b") - 1, "place_a"
    )
    union = theta_sketch_estimate(theta_union("of_a", "of_b", precision))
    overlap = theta_sketch_estimate(theta_intersection("of_a", "of_b"))
    return (
        category_pairs.join(indexed_categories.toDF("category_a", "place_a"), "place_a")
        .join(sketches.toDF("category_a", "of_a"), "category_a")
        .join(sketches.toDF("category_b", "of_b"), "category_b")
        .select(
            "category_a",
            "category_b",
            union.alias("approx_either"),
            least(overlap, union).alias("approx_both"),
        )
    )
