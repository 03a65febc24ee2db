"""Category metrics and cross-sell analysis."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
    when,
)

from tillwise.functions.money import amount, mean_amount
from tillwise.operators.filters import filter_not_null
from tillwise.operators.ranking import exact_percentiles
from tillwise.operators.totals import (
    category_set,
    to_measure_cents,
    margin_pct,
    mean_sale,
    profit,
    revenue,
    row_count,
    totals_by,
    totals_with_customers,
    units_sold,
)
from tillwise.sources.workspace import cached, materialize

QUARTILES = {"price_p25": 0.25, "price_median": 0.5, "price_p75": 0.75}


def category_detail(sales: DataFrame) -> DataFrame:
    """Summarize volume, price, unique customers and profit per category. Mean price is not weighted by quantity."""
    return (
        totals_with_customers(sales, "category")
        .select(
            "category",
            row_count().alias("transaction_count"),
            revenue().alias("total_revenue"),
            mean_sale().alias("avg_transaction_value"),
            units_sold().alias("total_quantity"),
            try_divide("units", "unit_rows").alias("avg_quantity_per_transaction"),
            mean_amount("price_cents", "price_rows").alias("avg_price_per_unit"),
            "unique_customers",
            profit().alias("total_profit"),
            margin_pct().alias("profit_margin_pct"),
        )
        .orderBy(desc("total_revenue"), asc_nulls_last("category"))
    )


def category_price_distribution(sales: DataFrame) -> DataFrame:
    """Compute the exact range, mean and quartiles of unit prices per category, ordered by descending mean."""
    price_counts = totals_by(
        sales, "category", to_measure_cents(sales, "price_per_unit").alias("value")
    ).selectExpr(
        "category", "value", "price_rows AS weight", "price_rows * value AS price_cents"
    )
    return (
        exact_percentiles(
            price_counts, ["category"], {"min_price": 0, "max_price": 1, **QUARTILES}
        )
        .select(
            "category",
            amount("min_price").alias("min_price"),
            amount("max_price").alias("max_price"),
            mean_amount("price_cents", "weight").alias("avg_price"),
            *(amount(name).alias(name) for name in QUARTILES),
        )
        .orderBy(desc("avg_price"), asc_nulls_last("category"))
    )


def _collect_category_sets(sales: DataFrame) -> DataFrame:
    """Collect each customer's purchased ``categories`` into a sorted array, dropping empty arrays."""
    category_sets = sales.groupBy("customer_id").agg(
        category_set(sales).alias("categories")
    )
    return category_sets.select("categories").filter(size("categories") > 0)


def category_cross_sell(sales: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` exact combinations of two or more categories by customer count.

    A buyer of A, B and C counts toward that set only, not its subsets. For pairs see :func:`category_pair_affinity`.
    """
    return (
        _collect_category_sets(sales)
        .filter(size("categories") > 1)
        .groupBy(
            array_join("categories", ", ").alias("categories_bought"),
            size("categories").cast("long").alias("category_count"),
        )
        .agg(count("*").alias("customer_count"))
        .select("categories_bought", "customer_count", "category_count")
        .orderBy(desc("customer_count"), "categories_bought", "category_count")
        .limit(k)
    )


def category_pair_affinity(sales: DataFrame) -> DataFrame:
    """Compute shared customers, confidence and lift for every category pair with a customer in common.

    Customers are pre-aggregated by category set, so each distinct set is exploded only once. Self-pairs
    provide the per-category customer counts in the same pass.
    """
    set_counts = (
        _collect_category_sets(filter_not_null(sales, "customer_id"))
        .groupBy("categories")
        .count()
    )
    remaining_categories = F.slice("categories", col("place") + 1, size("categories"))
    pairs = materialize(
        set_counts.select("*", posexplode("categories").alias("place", "category_a"))
        .withColumn("category_b", explode(remaining_categories))
        .groupBy("category_a", "category_b")
        .agg(
            F.sum("count").alias("customers_both"),
            F.sum(when(col("place") == 0, col("count"))).alias("sets_starting_here"),
        )
    )
    self_pairs = pairs.filter(col("category_a") == col("category_b"))
    total_customers = self_pairs.agg(F.sum("sets_starting_here")).scalar()
    customers_both, customers_a, customers_b = (
        col(f"customers_{suffix}").cast("double") for suffix in ("both", "a", "b")
    )
    return (
        pairs.filter(col("category_a") != col("category_b"))
        .join(
            self_pairs.selectExpr("category_a", "customers_both AS customers_a"),
            "category_a",
        )
        .join(
            self_pairs.selectExpr("category_b", "customers_both AS customers_b"),
            "category_b",
        )
        .select(
            "category_a",
            "category_b",
            "customers_a",
            "customers_b",
            "customers_both",
            (customers_both / customers_a).alias("confidence_a_to_b"),
            (customers_both / customers_b).alias("confidence_b_to_a"),
            (customers_both * total_customers / (customers_a * customers_b)).alias(
                "lift"
            ),
        )
    )


def frequent_category_sets(sales: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find all sets of two or more categories purchased by at least a ``min_support`` fraction of customers.

    Uses parallel FP-growth to avoid enumerating the subsets of each customer's categories.
    """
    with cached(
        _collect_category_sets(filter_not_null(sales, "customer_id"))
    ) as category_sets:
        total_customers = category_sets.count()
        min_count = math.ceil(Fraction(str(min_support)) * total_customers)
        # FP-growth rounds support * total_customers up, so subtract 0.5 to guard against floating-point error.
        adjusted_support = (min_count - 0.5) / total_customers if min_count else 0.0
        frequent_itemsets = (
            FPGrowth(itemsCol="categories", minSupport=adjusted_support)
            .fit(category_sets)
            .freqItemsets
        )
        return materialize(
            frequent_itemsets.filter(size("items") > 1).select(
                sort_array("items").alias("categories"),
                size("items").cast("long").alias("set_size"),
                col("freq").alias("customer_count"),
                try_divide("freq", lit(total_customers)).alias("support"),
            )
        )
