"""Re-aggregatable totals from which the analyses are computed.

Every measure is stored as a sum, count, minimum or maximum, and averages are derived last. Fine-grained totals
therefore roll up to the same results as the raw sales, so an analysis accepts either as input, as long as the
grain includes the columns it groups by. Jobs use this to serve many analyses from one scan.
Spark prunes the measures that a query does not use, along with their source columns.

Totals are identified by a marker in their schema metadata, so sales may have extra columns of any name.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    flatten,
    greatest,
    lit,
    sort_array,
    zeroifnull,
)

from tillwise.functions.bit_sets import bitset_block, bitset_agg
from tillwise.functions.money import (
    CENT_DECIMALS,
    amount,
    cents_sql,
    exceeds_scale,
    mean_amount,
    percent,
)
from tillwise.schema import MONEY_COLUMNS

# Metadata key on ``sale_rows`` that marks totals. Its value is the SQL template that converted an amount to cents.
_TOTALS_METADATA_KEY = "tillwise.totals"
_WHOLE_CENTS_SQL = cents_sql("{}")
# Metadata key on ``sale_rows`` that lists the grouping keys of a rollup.
_GRAIN_METADATA_KEY = "tillwise.keys"

# Totals in cents cannot overflow while the sum of all amounts and units stays below this limit.
_MAX_EXACT_TOTAL = 9e16

_log = logging.getLogger(__name__)


def _get_measure_definitions(
    cents_template: str = _WHOLE_CENTS_SQL, units_sql: str = "quantity"
) -> dict[str, tuple[str, str]]:
    """Map each measure to its aggregate function and its row-level SQL expression.

    A sale without a cost has no profit but still has revenue, so total profit need not equal revenue minus cost.
    """

    def not_null_indicator(*columns: str) -> str:
        return (
            f"CAST({' AND '.join(f'{name} IS NOT NULL' for name in columns)} AS BIGINT)"
        )

    revenue_sql = cents_template.format("total_sale")
    cost_sql = f"{cents_template.format('cogs')} * quantity"
    return {
        "sale_rows": ("sum", "1L"),
        "revenue_cents": ("sum", revenue_sql),
        "revenue_rows": ("sum", not_null_indicator("total_sale")),
        "cost_cents": ("sum", cost_sql),
        "profit_cents": ("sum", f"{revenue_sql} - {cost_sql}"),
        "profit_rows": ("sum", not_null_indicator("total_sale", "cogs", "quantity")),
        "units": ("sum", units_sql),
        "unit_rows": ("sum", not_null_indicator("quantity")),
        "price_cents": ("sum", cents_template.format("price_per_unit")),
        "price_rows": ("sum", not_null_indicator("price_per_unit")),
        "age_years": ("sum", "CAST(age AS DOUBLE)"),
        "age_rows": ("sum", not_null_indicator("age")),
        "first_date": ("min", "sale_date"),
        "last_date": ("max", "sale_date"),
    }


def _get_totals_marker(df: DataFrame) -> str | None:
    return next(
        (
            field.metadata.get(_TOTALS_METADATA_KEY)
            for field in df.schema
            if field.name == "sale_rows"
        ),
        None,
    )


def _add_measures(
    sales: DataFrame, cents_template: str, units_sql: str = "quantity"
) -> DataFrame:
    return sales.withColumns(
        {
            name: expr(sql)
            for name, (_, sql) in _get_measure_definitions(
                cents_template, units_sql
            ).items()
        }
    )


def with_measures(sales: DataFrame, decimals: int = CENT_DECIMALS) -> DataFrame:
    """Add row-level measures, with amounts rounded to ``decimals`` places. Totals are returned unchanged."""
    if _get_totals_marker(sales):
        return sales
    cents_template = cents_sql("{}", decimals)
    return _add_measures(sales, cents_template).withMetadata(
        "sale_rows", {_TOTALS_METADATA_KEY: cents_template}
    )


def check_amounts(sales: DataFrame, decimals: int = CENT_DECIMALS) -> bool:
    """Return whether totals are safe from overflow. Warn if not, or if amounts exceed ``decimals`` places."""
    units = greatest(F.abs(col("quantity").cast("double")), lit(1.0))
    price, cost, sale_amount = (zeroifnull(F.abs(name)) for name in MONEY_COLUMNS)
    needs_rounding = greatest(
        *(exceeds_scale(name, decimals) for name in MONEY_COLUMNS)
    )
    rounded_count, upper_bound = sales.agg(
        count_if(needs_rounding), F.sum(price + sale_amount + (cost + 1) * units)
    ).first()
    if rounded_count:
        _log.warning(
            "%d sales have amounts that analyses round to %d decimals; see money_decimals",
            rounded_count,
            decimals,
        )
    if not (within_limit := (upper_bound or 0) < _MAX_EXACT_TOTAL):
        _log.warning("some amounts or quantities are too large for exact totals")
    return within_limit


def with_checked_measures(sales: DataFrame, decimals: int = CENT_DECIMALS) -> DataFrame:
    """Run :func:`check_amounts` on unvalidated sales, then add measures as :func:`with_measures` does.

    If a total might overflow, cents are summed as doubles. Whole cents then stay exact in all totals below
    9 * 10**13, and larger totals are rounded.
    """
    if check_amounts(sales, decimals):
        return with_measures(sales, decimals)
    cents_template = (
        f"(rint({{}} * {10**decimals}) / {10 ** (decimals - CENT_DECIMALS)})"
    )
    measures_df = _add_measures(
        sales, cents_template, "CAST(quantity AS DECIMAL(38, 0))"
    )
    return measures_df.withMetadata("sale_rows", {_TOTALS_METADATA_KEY: cents_template})


def to_measure_cents(sales: DataFrame, column: str) -> Column:
    """Convert ``column`` to cents, using the same representation as the measures of ``sales``."""
    return expr((_get_totals_marker(sales) or _WHOLE_CENTS_SQL).format(column))


def totals_by(sales: DataFrame, *keys: Column | str, **extra_aggs: Column) -> DataFrame:
    """Group by ``keys`` and aggregate all measures along with ``extra_aggs``.

    Each task partially aggregates its rows before the shuffle, so a heavily skewed key costs no more
    than any other.
    """
    marker = _get_totals_marker(sales)
    measures_df = sales if marker else _add_measures(sales, _WHOLE_CENTS_SQL)
    count_agg = F.sum("sale_rows").alias(
        "sale_rows", metadata={_TOTALS_METADATA_KEY: marker or _WHOLE_CENTS_SQL}
    )
    measure_aggs = [
        expr(f"{agg_func}({name}) AS {name}")
        for name, (agg_func, _) in _get_measure_definitions().items()
        if name != "sale_rows" and name in measures_df.columns
    ]
    aliased_aggs = (aggregate.alias(name) for name, aggregate in extra_aggs.items())
    return measures_df.groupBy(*keys).agg(count_agg, *measure_aggs, *aliased_aggs)


def rollup_by(sales: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    """Like :func:`totals_by`, but record the grain in metadata to skip re-aggregation by the same ``keys``.

    The metadata implies one row per key, so a union of rollups must go through :func:`totals_by` first.
    """
    input_grain = (
        sales.schema["sale_rows"].metadata.get(_GRAIN_METADATA_KEY)
        if _get_totals_marker(sales)
        else None
    )
    if input_grain == list(keys) and set(extra_aggs) <= set(sales.columns):
        return sales
    totals = totals_by(sales, *keys, **extra_aggs)
    return totals.withMetadata(
        "sale_rows",
        {
            _TOTALS_METADATA_KEY: _get_totals_marker(totals),
            _GRAIN_METADATA_KEY: list(keys),
        },
    )


def totals_by_block(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate by ``keys`` and ``block`` of consecutive customer ids, with the customers in the ``members`` bitset."""
    return totals_by(
        sales,
        *keys,
        bitset_block("customer_id").alias("block"),
        members=bitset_agg("customer_id"),
    )


def totals_with_customers(sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by ``keys``, adding the exact distinct customer count as ``unique_customers``."""
    return totals_by(
        totals_by_block(sales, *keys),
        *keys,
        unique_customers=zeroifnull(F.sum(bit_count("members"))),
    )


def has_category_sets(df: DataFrame) -> bool:
    """Return whether ``df`` holds totals with a ``categories`` column."""
    return _get_totals_marker(df) is not None and "categories" in df.columns


def category_set(sales: DataFrame) -> Column:
    """Return an aggregate of the sorted distinct categories in raw sales, or in totals with a ``categories`` column.

    The set's size is bounded by the number of categories, regardless of purchase volume.
    """
    if has_category_sets(sales):
        return sort_array(array_distinct(flatten(collect_list("categories"))))
    return sort_array(collect_set("category"))


def row_count() -> Column:
    """Return the sale count of a totals row, which is zero for the grand total of an empty table."""
    return coalesce("sale_rows", lit(0))


def units_sold() -> Column:
    """Return the units sold in a totals row, or null if the value overflows 64 bits."""
    return col("units").try_cast("long")


def revenue() -> Column:
    return amount("revenue_cents")


def mean_sale() -> Column:
    return mean_amount("revenue_cents", "revenue_rows")


def profit() -> Column:
    return amount("profit_cents")


def margin_pct() -> Column:
    return percent("profit_cents", "revenue_cents")


def sales_metrics() -> list[Column]:
    """Return the ``transactions``, ``revenue`` and ``avg_transaction`` columns for a totals row."""
    return [
        row_count().alias("transactions"),
        revenue().alias("revenue"),
        mean_sale().alias("avg_transaction"),
    ]


def profit_metrics() -> list[Column]:
    """Return the ``revenue``, ``total_cogs``, ``profit`` and ``margin_pct`` columns for a totals row."""
    return [
        revenue().alias("revenue"),
        amount("cost_cents").alias("total_cogs"),
        profit().alias("profit"),
        margin_pct().alias("margin_pct"),
    ]
