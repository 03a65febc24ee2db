"""Sales overview: summary statistics, category and gender breakdowns, and top customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    concat,
    countDistinct,
    desc,
    explode,
    lit,
    nullifzero,
    size,
    try_divide,
    when,
)

from tillwise.functions.money import amount, divide_half_up
from tillwise.operators.joins import null_safe_join
from tillwise.operators.totals import (
    category_set,
    has_category_sets,
    mean_sale,
    revenue,
    row_count,
    sales_metrics,
    totals_by,
    totals_with_customers,
    units_sold,
)


def basic_stats(sales: DataFrame) -> DataFrame:
    """Return one row of summary statistics, even for empty input. The mean sale is rounded to cents."""
    category = explode("categories") if has_category_sets(sales) else col("category")
    category_count = (
        sales.select(category.alias("category")).agg(countDistinct("category")).scalar()
    )
    date_range = concat(
        col("first_date").cast("string"), lit(" - "), col("last_date").cast("string")
    )
    # Double the numerator and denominator so an odd count halves exactly, which matters for fractional cents.
    doubled = (
        col("revenue_cents").try_cast("decimal(30,4)") * 2,
        nullifzero("revenue_rows") * 2,
    )
    can_round = F.abs(mean_sale()) < 2**53
    return totals_with_customers(sales).select(
        row_count().alias("total_records"),
        "unique_customers",
        category_count.alias("unique_categories"),
        date_range.alias("date_range"),
        revenue().alias("total_revenue"),
        when(can_round, amount(divide_half_up(*doubled)))
        .otherwise(mean_sale())
        .alias("avg_transaction"),
        units_sold().alias("total_items_sold"),
    )


def category_overview(sales: DataFrame) -> DataFrame:
    """Aggregate transactions, revenue and units by category, ordered by revenue descending."""
    return (
        totals_by(sales, "category")
        .select("category", *sales_metrics(), units_sold().alias("items_sold"))
        .orderBy(desc("revenue"), asc_nulls_last("category"))
    )


def gender_breakdown(sales: DataFrame) -> DataFrame:
    """Aggregate transactions, revenue and mean age by gender. Age is averaged over sales, not customers."""
    return totals_by(sales, "gender").select(
        "gender",
        row_count().alias("transactions"),
        revenue().alias("revenue"),
        try_divide("age_years", "age_rows").alias("avg_age"),
    )


def top_customers(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by spend, with a sorted list of the categories they bought from.

    Sales with a null customer id are grouped as a single customer. Categories are collected only for the top ``k``.
    """
    sort_order = [desc("revenue_cents"), asc_nulls_last("customer_id")]
    top_ids = (
        totals_by(sales, "customer_id")
        .orderBy(*sort_order)
        .limit(k)
        .select("customer_id")
    )
    top_customer_sales = null_safe_join(
        sales, broadcast(top_ids), ["customer_id"], "semi"
    )
    category_list = when(size("categories") > 0, array_join("categories", ", "))
    return (
        totals_by(top_customer_sales, "customer_id", categories=category_set(sales))
        .orderBy(*sort_order)
        .limit(k)
        .select(
            "customer_id",
            row_count().alias("transaction_count"),
            revenue().alias("total_spent"),
            mean_sale().alias("avg_per_transaction"),
            category_list.alias("categories_bought"),
        )
    )
