"""Exact percentiles, ranks and running totals that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    floor,
    lit,
    log1p,
    row_number,
    signum,
    spark_partition_id,
)

from tillwise.operators.joins import null_safe_join
from tillwise.sources.workspace import materialize

# Bands per factor of e. Each band has a relative width of 0.4%, and 23,000 bands cover all 64-bit integers.
_BAND_RESOLUTION = 256


def order_statistics(
    counts: DataFrame, keys: Sequence[str], positions: Mapping[str, Column]
) -> DataFrame:
    """Return the values at the given positions in each group's sorted values.

    ``counts`` holds the frequency (``weight``) of each integer ``value`` per ``keys``; a null value must have
    weight 0. The result has one row per group, with the sums of ``weight`` and of any additional columns of
    ``counts``, and one column for each entry in ``positions``. Each position is a zero-based index, given as an
    expression over the group's total ``weight``.

    Values are first bucketed into logarithmic bands. Only the few bands containing a requested position are then
    sorted, each independently.
    """
    sum_cols = [name for name in counts.columns if name != "value" and name not in keys]
    banded_counts = counts.withColumn(
        "band", floor(signum("value") * log1p(F.abs("value")) * _BAND_RESOLUTION)
    )
    group_window = Window.partitionBy(*keys)
    target_bands = (
        banded_counts.groupBy(*keys, "band")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .withColumn("through", F.sum("weight").over(group_window.orderBy("band")))
        .withColumn("before", col("through") - col("weight"))
        .withColumns({name: F.sum(name).over(group_window) for name in sum_cols})
        .withColumn("places", array(*positions.values()))
        .filter(
            "weight = 0 OR exists(places, place -> before <= place AND place < through)"
        )
    )
    values = banded_counts.select(*keys, "band", "value", col("weight").alias("copies"))
    band_window = Window.partitionBy(*keys, "band").orderBy("value")
    aggs = [
        expr(f"min(value) FILTER (WHERE through > places[{i}]) AS {name}")
        for i, name in enumerate(positions)
    ]
    return (
        null_safe_join(values, target_bands, [*keys, "band"], "inner")
        .withColumn("through", col("before") + F.sum("copies").over(band_window))
        .groupBy(*keys, *sum_cols)
        .agg(*aggs)
    )


def exact_percentiles(
    counts: DataFrame, keys: Sequence[str], percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact percentiles with linear interpolation; see :func:`order_statistics` for the input format.

    ``percentiles`` maps each output column to its percentile, between 0 and 1. Positions use integer arithmetic.
    """
    positions, percentile_exprs = {}, {}
    for name, percentile in percentiles.items():
        numerator, denominator = Fraction(str(percentile)).as_integer_ratio()
        lower = f"{name}_lower"
        upper = f"{name}_upper"
        scaled = f"(weight - 1) * {numerator}"
        positions[lower] = expr(f"{scaled} DIV {denominator}")
        positions[upper] = expr(f"({scaled} + {denominator - 1}) DIV {denominator}")
        percentile_exprs[name] = expr(
            f"{lower} + ({upper} - {lower}) * ({scaled} % {denominator} / {denominator})"
        )
    return (
        order_statistics(counts, keys, positions)
        .withColumns(percentile_exprs)
        .drop(*positions)
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    totals: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add running totals per ``keys``, or over all rows. Summing a literal 1 gives the row number.

    For each name in ``totals``, the column of that name holds the cumulative sum including the current row, and
    ``<name>_overall`` holds the group total.

    Rows are range-partitioned evenly and materialized so that task retries cannot change the partition
    boundaries. Each partition is summed independently, then offset by the total of the preceding partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *keys,
            "_range",
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"_before_{name}"
                )
                for name in totals
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_overall")
                for name in totals
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sum_exprs = {
        name: col(f"_before_{name}") + F.sum(value).over(running_window)
        for name, value in totals.items()
    }
    return (
        null_safe_join(partitioned_df, offsets, [*keys, "_range"], "inner")
        .withColumns(sum_exprs)
        .drop("_range", *(f"_before_{name}" for name in totals))
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``rank_col`` if given.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task shuffles only its local top
    ``k`` rows per group, so large groups do not cause skew.
    """
    ranked_df = df.withColumn(
        "_rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    top_k_df = ranked_df.filter(col("_rank") <= k)
    return (
        top_k_df.withColumn(rank_col, col("_rank").cast("long"))
        if rank_col
        else top_k_df
    ).drop("_rank")
