"""Profitability analyses. A sale's profit is its total minus its unit cost times its quantity."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    when,
    zeroifnull,
)

from tillwise.functions.money import (
    amount,
    mean_amount,
    percent,
    deterministic_mean,
    deterministic_sum,
)
from tillwise.functions.refunds import is_flagged_refund
from tillwise.functions.segments import DEFAULT_RULES, SegmentRules
from tillwise.functions.times import month_label, period_start
from tillwise.operators.costing import DEFAULT_MARGIN, with_margin
from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import lookup_join
from tillwise.operators.totals import (
    to_measure_cents,
    margin_pct,
    profit,
    profit_metrics,
    revenue,
    rollup_by,
    row_count,
    totals_by,
    totals_with_customers,
    units_sold,
)
from tillwise.operators.trends import monthly_totals


def _mean_profit() -> Column:
    return mean_amount("profit_cents", "profit_rows").alias(
        "avg_profit_per_transaction"
    )


def overall_profit(sales: DataFrame) -> DataFrame:
    """Return one row with total revenue, cost, gross profit and margin, even for empty input."""
    return totals_by(sales).select(
        revenue().alias("total_revenue"),
        amount("cost_cents").alias("total_cogs"),
        profit().alias("total_profit"),
        margin_pct().alias("overall_margin_pct"),
        _mean_profit(),
        row_count().alias("total_transactions"),
    )


def category_profit(sales: DataFrame) -> DataFrame:
    """Return revenue, cost, profit and margin per category, highest profit first."""
    return (
        totals_by(sales, "category")
        .select(
            "category",
            *profit_metrics(),
            _mean_profit(),
            row_count().alias("transaction_count"),
        )
        .orderBy(desc("profit"), asc_nulls_last("category"))
    )


def monthly_profit(sales: DataFrame) -> DataFrame:
    """Return revenue, cost, profit and margin per calendar month; sales with a null date sort last."""
    return (
        monthly_totals(sales)
        .select("month", *profit_metrics(), row_count().alias("transaction_count"))
        .orderBy(asc_nulls_last("month"))
    )


def monthly_category_profit(sales: DataFrame) -> DataFrame:
    """Return transaction and customer counts, revenue, cost, profit and margin per calendar month and category."""
    sales_with_month = sales.withColumn(
        "month_start", period_start("sale_date", "monthly")
    )
    return totals_with_customers(sales_with_month, "month_start", "category").select(
        month_label("month_start").alias("month"),
        "category",
        row_count().alias("transaction_count"),
        "unique_customers",
        *profit_metrics(),
    )


def top_profitable_products(
    sales: DataFrame, k: int = 20, min_sales: int = 5
) -> DataFrame:
    """Return the top ``k`` products by profit among those sold at least ``min_sales`` times.

    Products are keyed by category, price and cost, so no product id is required.
    """
    product_keys = ("category", "price_per_unit", "cogs")
    price = to_measure_cents(sales, "price_per_unit")
    unit_profit = price - to_measure_cents(sales, "cogs")
    return (
        rollup_by(sales, *product_keys)
        .filter(col("sale_rows") >= min_sales)
        .orderBy(desc("profit_cents"), *map(asc_nulls_last, product_keys))
        .limit(k)
        .select(
            "category",
            "price_per_unit",
            amount(unit_profit).alias("unit_profit"),
            percent(unit_profit, price).alias("unit_margin_pct"),
            units_sold().alias("total_quantity_sold"),
            profit().alias("total_profit_contribution"),
            row_count().alias("transaction_count"),
        )
    )


def segment_profit(sales: DataFrame, rules: SegmentRules = DEFAULT_RULES) -> DataFrame:
    """Return profit per age group and gender as unweighted means over customers, most profitable first.

    Gender and age are recorded per sale, so a customer is counted once for each distinct combination.
    """
    return (
        rollup_by(sales, "customer_id", "gender", "age")
        .groupBy(rules.age_group(col("age")).alias("age_group"), "gender")
        .agg(
            count("*").alias("customer_count"),
            mean_amount(F.sum("profit_cents"), count("profit_cents")).alias(
                "avg_profit_per_customer"
            ),
            amount(F.sum("profit_cents")).alias("segment_total_profit"),
            deterministic_mean(mean_amount("profit_cents", "sale_rows")).alias(
                "avg_profit_per_transaction"
            ),
        )
        .orderBy(desc("avg_profit_per_customer"), "age_group", asc_nulls_last("gender"))
    )


def margin_against_target(
    sales: DataFrame,
    products: DataFrame,
    margins: DataFrame,
    default_margin: float = DEFAULT_MARGIN,
) -> DataFrame:
    """Compare each product's profit with its catalogue category's target margin; count sales below list or cost."""
    costed_sales = filter_not_null(
        sales, "product_id", "quantity", "cogs", "total_sale"
    ).drop("category")
    product_totals = totals_by(
        lookup_join(
            costed_sales,
            products.select("product_id", "category", "list_price"),
            "product_id",
        ),
        "product_id",
        "category",
        below_list_rows=count_if(col("price_per_unit") < col("list_price")),
        below_cost_rows=count_if(col("price_per_unit") < col("cogs")),
    )
    target_profit_cents = col("margin").cast("decimal(9,4)") * col("revenue_cents")
    return with_margin(product_totals, margins, default_margin).select(
        "product_id",
        "category",
        col("margin").alias("target_margin"),
        revenue().alias("revenue"),
        profit().alias("profit"),
        margin_pct().alias("margin_pct"),
        amount(col("profit_cents") - target_profit_cents).alias("profit_gap"),
        "below_list_rows",
        "below_cost_rows",
    )


def profit_bridge(sales: DataFrame, base_year: int) -> DataFrame:
    """Decompose each category's profit change from ``base_year`` to the next year into four effects.

    For products sold in both years, volume is valued at the old unit profit, and price and cost at the new
    volume. Products sold in only one of the years make up the range effect.
    """
    eligible_sales = filter_not_null(sales, "product_id", "cogs", "total_sale").filter(
        col("sale_date").between(date(base_year, 1, 1), date(base_year + 1, 12, 31))
        & (col("quantity") > 0)
        & ~is_flagged_refund(sales)
    )
    is_base_year = col("sale_date") <= date(base_year, 12, 31)
    measures = ("units", "revenue_cents", "cost_cents")
    yearly_aggs = {
        f"{year}_{measure}": F.sum(when(in_year, col(measure)))
        for year, in_year in (("old", is_base_year), ("new", ~is_base_year))
        for measure in measures
    }
    old_units, old_revenue, old_cost, new_units, new_revenue, new_cost = map(
        col, yearly_aggs
    )
    old_profit = old_revenue - old_cost
    new_profit = new_revenue - new_cost
    volume_ratio = new_units / old_units
    effects_in_cents = {
        f"profit_{base_year}": old_profit,
        f"profit_{base_year + 1}": new_profit,
        "volume_effect": (volume_ratio - 1) * old_profit,
        "price_effect": new_revenue - volume_ratio * old_revenue,
        "cost_effect": volume_ratio * old_cost - new_cost,
        "range_effect": when(volume_ratio.isNull(), coalesce(new_profit, -old_profit)),
    }
    effects = [
        amount(zeroifnull(deterministic_sum(expr))).alias(name)
        for name, expr in effects_in_cents.items()
    ]
    return (
        totals_by(eligible_sales, "category", "product_id", **yearly_aggs)
        .groupBy("category")
        .agg(*effects)
    )
