"""Enrich point-of-sale (POS) records with unit cost and line total."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint

from tillwise.functions.money import (
    CENT_DECIMALS,
    amount,
    cents,
    percent,
    divide_half_up,
)
from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import lookup_join
from tillwise.schema import SALE_COLUMNS

# Target profit margin, as a fraction of the price, for categories with no configured margin.
DEFAULT_MARGIN = 0.35

_BASIS_POINTS = 10_000


def with_margin(
    df: DataFrame, margins: DataFrame, default: float = DEFAULT_MARGIN
) -> DataFrame:
    """Add the target ``margin`` for each row's category, using ``default`` for unmatched and null categories."""
    joined = lookup_join(df, margins.select("category", "margin"), "category")
    return joined.select(*df.columns, coalesce("margin", lit(default)).alias("margin"))


def with_unit_cost(
    sales: DataFrame, margins: DataFrame, default: float = DEFAULT_MARGIN
) -> DataFrame:
    """Add ``cogs``: the unit price minus the category margin, rounded to cents (half away from zero)."""
    cost_bps = _BASIS_POINTS - rint(col("margin") * _BASIS_POINTS).cast("long")
    unit_cost = divide_half_up(cents("price_per_unit") * cost_bps, lit(_BASIS_POINTS))
    return (
        with_margin(sales, margins, default)
        .withColumn("cogs", amount(unit_cost))
        .drop("margin")
    )


def with_line_total(sales: DataFrame) -> DataFrame:
    """Add ``total_sale``: quantity times price, exact to the cent."""
    return sales.withColumn(
        "total_sale", amount(col("quantity") * cents("price_per_unit"))
    )


def complete_till_sales(
    pos_records: DataFrame, margins: DataFrame, default: float = DEFAULT_MARGIN
) -> DataFrame:
    """Convert POS records to the full eleven-column sales schema."""
    return with_line_total(with_unit_cost(pos_records, margins, default)).select(
        *SALE_COLUMNS
    )


def sub_cent_costing(
    pos_records: DataFrame,
    margins: DataFrame,
    decimals: int = 4,
    default: float = DEFAULT_MARGIN,
) -> DataFrame:
    """Compute cost and profit per category to ``decimals`` decimal places, and the impact of rounding unit costs.

    ``rounding_gap`` is the increase in profit if each unit cost is first rounded to cents. Units are
    pre-aggregated by price, so decimal arithmetic runs once per price rather than once per sale.
    """
    by_price = filter_not_null(pos_records, "quantity", "price_per_unit").groupBy(
        "category", "price_per_unit"
    )
    price = col("price_per_unit").cast(f"decimal(22, {decimals})")
    unit_cost = price * (1 - col("margin").cast("decimal(7, 6)"))

    def sum_over_units(per_unit: Column) -> Column:
        return F.sum(col("units") * per_unit)

    revenue = sum_over_units(price)
    cost = sum_over_units(F.round(unit_cost, decimals))
    metrics = {
        "revenue": revenue,
        "total_cogs": cost,
        "profit": revenue - cost,
        "margin_pct": percent(revenue - cost, revenue),
        "rounding_gap": cost - sum_over_units(F.round(unit_cost, CENT_DECIMALS)),
    }
    enriched = with_margin(
        by_price.agg(F.sum("quantity").alias("units")), margins, default
    )
    return enriched.groupBy("category").agg(
        *(metric.cast("double").alias(name) for name, metric in metrics.items())
    )
