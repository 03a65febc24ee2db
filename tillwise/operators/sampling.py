"""Deterministic sampling of sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count,
    least,
    lit,
    shiftrightunsigned,
    sqrt,
    xxhash64,
    zeroifnull,
)

from tillwise.functions.bit_sets import bitset_block, bitset_agg
from tillwise.operators.joins import lookup_join
from tillwise.operators.ranking import with_running_totals
from tillwise.operators.series import repeat_rows
from tillwise.schema import SALE_COLUMNS
from tillwise.sources.workspace import materialize

# Nearly all rows occur at most this many times. Affects only shuffle volume, not the result.
_USUAL_COPIES = 8


def stratified_sample(
    sales: DataFrame, one_in: int = 100, seed: int = 42, margin: float = 10
) -> DataFrame:
    """Sample exactly one in ``one_in`` rows per category, rounded up, and add a ``sample_weight`` column.

    Each row is hashed to a sort key between 0 and 1, and the lowest keys are selected, so the sample does not
    depend on partitioning. Duplicate rows get evenly spaced keys and are sampled individually. Only likely
    candidates are shuffled and ranked: the quota plus ``margin`` standard deviations. If that leaves a quota
    unfilled, sampling falls back to ranking all rows, so ``margin`` does not affect the result.
    """
    quota = col("quota")
    sales = sales.select(*SALE_COLUMNS)
    threshold = least((quota + margin * (sqrt(quota) + margin)) / col("size"), lit(1.0))
    sample, expected_count = _draw_sample(sales, one_in, seed, threshold)
    return (
        sample
        if sample.count() == expected_count
        else _draw_sample(sales, one_in, seed, lit(1.0))[0]
    )


def _draw_sample(
    sales: DataFrame, one_in: int, seed: int, threshold: Column
) -> tuple[DataFrame, int]:
    """Return a sample of the rows with sort keys below ``threshold``, and its expected size if all quotas are met."""
    stratum_size = col("size")
    quota = col("quota")
    copies = col("copies")
    strata = materialize(
        sales.groupBy("category")
        .agg(count("*").alias("size"))
        .withColumn("quota", ceil(stratum_size / one_in))
        .withColumn("highest_lot", threshold)
    )
    hash_offset = shiftrightunsigned(xxhash64(lit(seed), *SALE_COLUMNS), 11) / float(
        2**53
    )
    distinct_rows = (
        lookup_join(_with_duplicate_bound(sales), strata, "category", match_nulls=True)
        .filter(hash_offset < col("highest_lot") * col("most_copies"))
        .groupBy(*SALE_COLUMNS, stratum_size, quota, "highest_lot")
        .agg(count("*").alias("copies"))
    )
    eligible_copies = ceil(col("highest_lot") * copies - hash_offset)
    sort_key = (col("copy") - 1 + hash_offset) / copies
    candidates = repeat_rows(distinct_rows, eligible_copies, "copy").withColumn(
        "lot", sort_key
    )
    sort_cols = [col(name) for name in ("lot", *SALE_COLUMNS)]
    sample = materialize(
        with_running_totals(candidates, sort_cols, {"place": lit(1)}, ["category"])
        .filter(col("place") <= quota)
        .select(*SALE_COLUMNS, (stratum_size / quota).alias("sample_weight"))
    )
    return sample, strata.agg(zeroifnull(F.sum(quota))).first()[0]


def _with_duplicate_bound(sales: DataFrame) -> DataFrame:
    """Add ``most_copies``, an upper bound on each row's occurrence count, computed from ids alone.

    Duplicates share an id, so a row's extra copies cannot exceed its block's row count minus its distinct id count.
    """
    sales_with_block = sales.withColumn("block", bitset_block("id"))
    max_duplicates = count("*") - zeroifnull(bit_count(bitset_agg("id")))
    bounds = sales_with_block.groupBy("block").agg(
        (max_duplicates + 1).alias("most_copies")
    )
    hot_blocks = materialize(bounds.filter(col("most_copies") > _USUAL_COPIES))
    return lookup_join(sales_with_block, hot_blocks, "block", match_nulls=True).fillna(
        {"most_copies": _USUAL_COPIES}
    )
