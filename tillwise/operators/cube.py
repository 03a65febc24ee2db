"""Sales cube over month, category and gender, including all subtotals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    explode,
    expr,
    when,
    zeroifnull,
)

from tillwise.functions.money import amount
from tillwise.functions.times import month_label, period_start
from tillwise.operators.totals import totals_by, totals_by_block
from tillwise.session import estimate_num_partitions

_DIMENSIONS = ("month", "category", "gender")


def sales_cube(sales: DataFrame) -> DataFrame:
    """Compute transactions, revenue, profit and exact distinct customers for every grouping set of the dimensions.

    ``total_level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for category and 1 for gender.

    Subtotals are derived from the finest-grain aggregates and partitioned by customer block, so even the grand total
    runs in parallel. The partition count is sized for the worst case of one group per sale on each of the eight levels.
    """
    month = period_start("sale_date", "monthly").alias("month")
    num_partitions = estimate_num_partitions(
        sales.sparkSession, sales.count() * 2 ** len(_DIMENSIONS)
    )
    base_totals = totals_by_block(sales, month, "category", "gender").repartition(
        num_partitions, "block"
    )
    level = col("total_level")
    masked_dims = {
        name: when(level.bitwiseAND(bit) == 0, col(name))
        for name, bit in zip(_DIMENSIONS, (4, 2, 1))
    }
    expanded = base_totals.withColumn(
        "total_level", explode(expr("sequence(0L, 7L)"))
    ).withColumns(masked_dims)
    return (
        totals_by(
            expanded, "total_level", *_DIMENSIONS, "block", members=bit_or("members")
        )
        .groupBy("total_level", *_DIMENSIONS)
        .agg(
            F.sum("sale_rows").alias("transactions"),
            amount(F.sum("revenue_cents")).alias("revenue"),
            amount(F.sum("profit_cents")).alias("profit"),
            zeroifnull(F.sum(bit_count("members"))).alias("unique_customers"),
        )
        .withColumn("month", month_label("month"))
    )
