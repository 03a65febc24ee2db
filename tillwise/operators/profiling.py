"""Basic profiling for a newly generated or loaded dataset."""

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    try_divide,
    zeroifnull,
)

from tillwise.operators.joins import union_all
from tillwise.operators.totals import (
    mean_sale,
    revenue,
    row_count,
    totals_with_customers,
)
from tillwise.schema import SALE_COLUMNS


def dataset_profile(sales: DataFrame) -> DataFrame:
    """Return one unrounded row with the row count, date range, customer count, total sales, mean age and mean sale."""
    return totals_with_customers(sales).select(
        row_count().alias("row_count"),
        "first_date",
        "last_date",
        "unique_customers",
        revenue().alias("total_sales"),
        try_divide("age_years", "age_rows").alias("mean_age"),
        mean_sale().alias("mean_transaction"),
    )


def value_counts(
    df: DataFrame, columns: Sequence[str] = ("category", "gender")
) -> DataFrame:
    """Count each non-null value of ``columns`` in a single pass, most frequent first."""
    return (
        df.unpivot(
            [],
            [col(name).cast("string").alias(name) for name in columns],
            "column_name",
            "value",
        )
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(count("*").alias("frequency"))
        .orderBy("column_name", desc("frequency"), "value")
    )


def preview(sales: DataFrame, k: int = 5) -> DataFrame:
    """Return the first ``k`` sales ordered by id, then arrival time, regardless of storage layout."""
    arrival_cols = ["received_at"] if "received_at" in sales.columns else []
    sort_cols = map(asc_nulls_last, ["id", *arrival_cols, *SALE_COLUMNS[1:]])
    return sales.orderBy(*sort_cols).limit(k).select(*SALE_COLUMNS)


def describe_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, nullability, null count and exact distinct count.

    Columns of the same type are unpivoted and aggregated together. On columnar files this reads no more than a
    single scan. Each value is shuffled on its own, whereas a multi-distinct aggregate would expand it to a full row.
    """
    structs_by_type = defaultdict(list)
    column_metadata = []
    for position, field in enumerate(df.schema, start=1):
        structs_by_type[field.dataType].append(
            expr(f"struct({position}L AS column_position, _{position} AS value)")
        )
        column_metadata.append(
            (field.name, position, field.dataType.simpleString(), field.nullable)
        )
    positional_df = df.toDF(*(f"_{position}" for _, position, _, _ in column_metadata))
    frequencies = union_all(
        positional_df.select(inline(array(*structs)))
        .groupBy("column_position", "value")
        .count()
        .selectExpr("column_position", "if(value IS NULL, count, 0) AS nulls")
        for structs in structs_by_type.values()
    )
    column_stats = frequencies.groupBy("column_position").agg(
        F.sum("nulls").alias("null_count"),
        count_if(col("nulls") == 0).alias("distinct_count"),
    )
    metadata_cols = ["column_name", "column_position", "column_type", "nullable"]
    return (
        df.sparkSession.createDataFrame(
            pa.table(list(zip(*column_metadata)), metadata_cols)
        )
        .join(column_stats, "column_position", "left")
        .select(
            *metadata_cols,
            *(
                zeroifnull(name).alias(name)
                for name in ("null_count", "distinct_count")
            ),
        )
        .orderBy("column_position")
    )
