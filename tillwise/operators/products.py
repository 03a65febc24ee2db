"""Product rankings, ABC classification and sales by city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit, when

from tillwise.functions.money import percent
from tillwise.functions.times import period_start
from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import null_safe_join, lookup_join
from tillwise.operators.ranking import top_per_group, with_running_totals
from tillwise.operators.totals import revenue, row_count, totals_by
from tillwise.sources.workspace import materialize


def product_popularity(sales: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` products by units sold, with the catalogue name and category where available."""
    sort_order = [desc("units_sold"), "product_id"]
    top_products = (
        totals_by(filter_not_null(sales, "product_id"), "product_id")
        .select(
            "product_id",
            col("units").alias("units_sold"),
            revenue().alias("revenue"),
            row_count().alias("transactions"),
        )
        .orderBy(*sort_order)
        .limit(k)
    )
    return (
        top_products.join(
            products.select("product_id", "product_name", "category"),
            "product_id",
            "left",
        )
        .select(
            "product_id",
            "product_name",
            "category",
            "units_sold",
            "revenue",
            "transactions",
        )
        .orderBy(*sort_order)
        .limit(k)
    )


def product_abc_classes(
    sales: DataFrame, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes for inventory planning.

    Class A is the smallest set of products that accounts for ``a_pct`` percent of revenue, class B extends
    the cumulative share to ``b_pct``, and the long tail is class C.
    """
    per_product = totals_by(filter_not_null(sales, "product_id"), "product_id").filter(
        col("revenue_cents") > 0
    )
    ranked = with_running_totals(
        per_product.select("product_id", "revenue_cents"),
        [desc("revenue_cents"), asc("product_id")],
        {"revenue_rank": lit(1), "earned": col("revenue_cents")},
    )
    preceding_pct = percent(col("earned") - col("revenue_cents"), "earned_overall")
    return ranked.select(
        "product_id",
        revenue().alias("revenue"),
        "revenue_rank",
        percent("earned", "earned_overall").alias("cumulative_share_pct"),
        when(preceding_pct < a_pct, "A")
        .when(preceding_pct < b_pct, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def geographic_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate transactions, revenue and customer count by customer city; unknown cities are grouped under null.

    Sales are pre-aggregated by customer, so the join input has one row per customer.
    """
    buyers = totals_by(sales, "customer_id").join(
        customers.select("customer_id", "city"), "customer_id", "left"
    )
    return totals_by(buyers, "city", unique_customers=count("customer_id")).select(
        "city",
        row_count().alias("transactions"),
        revenue().alias("revenue"),
        "unique_customers",
    )


def top_products_by_city(
    sales: DataFrame, customers: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` products by revenue for each city and quarter, with their revenue share."""
    group_keys = ["city", "quarter_start"]
    sales_with_city = lookup_join(
        filter_not_null(sales, "product_id", "sale_date", "total_sale"),
        customers.select("customer_id", "city"),
        "customer_id",
    ).withColumn("quarter_start", period_start("sale_date", "quarterly"))
    per_product = materialize(
        totals_by(sales_with_city, *group_keys, "product_id").select(
            *group_keys, "product_id", "revenue_cents", "sale_rows"
        )
    )
    group_totals = per_product.groupBy(*group_keys).agg(
        F.sum("revenue_cents").alias("market_cents")
    )
    top_products = top_per_group(
        per_product,
        group_keys,
        [desc("revenue_cents"), "product_id"],
        k,
        "revenue_rank",
    )
    return (
        null_safe_join(top_products, group_totals, group_keys, "inner")
        .join(products.select("product_id", "product_name"), "product_id", "left")
        .select(
            *group_keys,
            "revenue_rank",
            "product_id",
            "product_name",
            revenue().alias("revenue"),
            row_count().alias("transactions"),
            percent("revenue_cents", "market_cents").alias("revenue_share_pct"),
        )
    )
