"""Gap filling for sparse series and row replication by count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)


def fill_gaps(
    df: DataFrame, keys: Sequence[str], period_col: str, first: Column, last: Column
) -> DataFrame:
    """Add zero-filled rows for each group's missing ``period_col`` values from ``first`` to ``last``.

    ``period_col`` holds a date or a calendar period index, so group size is bounded by the number of periods. Each
    row is exploded to cover the gap after it, so no calendar table or join is needed.
    """
    period_window = Window.partitionBy(*keys).orderBy(period_col)
    start = when(row_number().over(period_window) == 1, first).otherwise(
        col(period_col)
    )
    stop = coalesce(lead(period_col).over(period_window) - 1, last)
    is_original_row = col("_position") == col(period_col)
    measures = [name for name in df.columns if name != period_col and name not in keys]
    return (
        df.withColumns({"_start": start, "_stop": stop})
        .withColumn("_position", explode(sequence("_start", "_stop")))
        .select(
            *keys,
            col("_position").alias(period_col),
            *(
                when(is_original_row, col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )


def repeat_rows(
    df: DataFrame, num_copies: Column, index_col: str, block_size: int = 10_000
) -> DataFrame:
    """Repeat each row ``num_copies`` times, with a 1-based copy index in ``index_col``.

    Each row is first exploded into blocks that are repartitioned across the cluster, so any copy count is supported.
    """
    blocks = (
        df.withColumn("_times", num_copies.cast("long"))
        .filter(col("_times") > 0)
        .withColumn("_from", explode(sequence(lit(1), "_times", lit(block_size))))
    )
    block_indices = sequence("_from", least(col("_from") + (block_size - 1), "_times"))
    return (
        blocks.repartition(*blocks.columns)
        .withColumn(index_col, explode(block_indices))
        .drop("_times", "_from")
    )
