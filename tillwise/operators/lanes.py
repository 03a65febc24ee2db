"""Two-stage sketch aggregation using salting.

Each scan task builds its own partial sketch per group. On a large table, there are too many for one task to merge, so
input partitions are assigned to salt buckets (``lane``). Sketches are merged per bucket in parallel, then combined.
"""

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, spark_partition_id

SALT_BUCKETS = 256


def group_by_salted(df: DataFrame, *keys: Column | str) -> GroupedData:
    """Group by ``keys`` and a salt column, ``lane``, derived from the row's partition id."""
    return df.withColumn("lane", spark_partition_id() % SALT_BUCKETS).groupBy(
        *keys, "lane"
    )


def find_frequent_values(df: DataFrame, column: str, support: float) -> DataFrame:
    """Return each ``item`` of ``column`` that occurs in at least a ``support`` fraction of rows, with its ``count``.

    A frequent-items sketch with ``20 / support`` counters has an error below ``support / 5``. A cutoff of
    ``0.75 * support`` therefore keeps every frequent item and excludes all items below ``support / 2``.
    """
    max_items = math.ceil(2 / support)
    num_counters = math.ceil(20 / support)
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_items})"
    )
    return (
        group_by_salted(df.select(column))
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate({column}, {num_counters})").alias("sketch"),
        )
        # Group by a constant so empty input yields no rows; a global aggregate fails with no sketches to combine.
        .groupBy(lit(True))
        .agg(F.sum("rows").alias("rows"), top_items.alias("frequent"))
        .select("rows", inline("frequent"))
        .filter(col("count") >= 0.75 * support * col("rows"))
        .drop("rows")
    )
