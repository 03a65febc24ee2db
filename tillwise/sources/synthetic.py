"""Generate synthetic sales data at any scale for demos and load tests."""

from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    date_add,
    format_string,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillwise.functions.money import amount
from tillwise.operators.costing import complete_till_sales

# (category, min unit price, max unit price, max quantity per sale, target margin)
PRODUCT_CATEGORIES = (
    ("Electronics", 50, 2000, 3, 0.25),
    ("Clothing", 15, 200, 5, 0.60),
    ("Home & Garden", 20, 500, 4, 0.40),
    ("Beauty & Personal Care", 5, 150, 6, 0.70),
    ("Sports & Outdoors", 25, 800, 3, 0.35),
    ("Books & Media", 8, 80, 5, 0.20),
    ("Food & Beverages", 2, 50, 10, 0.30),
    ("Automotive", 30, 1000, 2, 0.25),
    ("Toys & Games", 10, 300, 4, 0.45),
    ("Health & Wellness", 15, 200, 3, 0.50),
)

# (min age, max age, percentage of sales)
AGE_BANDS = (
    (18, 24, 15),
    (25, 34, 25),
    (35, 44, 25),
    (45, 54, 20),
    (55, 65, 10),
    (66, 80, 5),
)

START, END = date(2023, 1, 1), date(2024, 12, 31)
CUSTOMER_ID_RANGE = (1001, 9999)
OPENING_HOURS = (8, 22)


def generate_sales(
    spark: SparkSession,
    count: int,
    start: date = START,
    end: date = END,
    seed: int = 42,
    customer_id_range: tuple[int, int] = CUSTOMER_ID_RANGE,
) -> DataFrame:
    """Generate ``count`` sales dated from ``start`` (inclusive) to ``end`` (exclusive).

    Each value is derived from a hash of the seed, the sale ID and a per-column salt. Executors therefore need no
    coordination, and the output is deterministic regardless of partitioning or task retries.
    """
    if count < 0 or start >= end:
        raise ValueError("count must not be negative, and start must lie before end")

    def sample_int(salt: str, low: Column | int, high: Column | int) -> Column:
        return low + pmod(xxhash64(lit(seed), lit(salt), "id"), lit(high - low + 1))

    fields = ("category", "lowest_price", "highest_price", "most_units", "margin")
    categories = array(
        *(
            struct(*(lit(v).alias(n) for n, v in zip(fields, row)))
            for row in PRODUCT_CATEGORIES
        )
    )
    category = categories[
        sample_int("category", 0, len(PRODUCT_CATEGORIES) - 1).cast("int")
    ]
    cumulative_pcts = accumulate(percentage for _, _, percentage in AGE_BANDS)
    age_exprs = (
        when(
            sample_int("age band", 1, 100) <= cumulative_pct,
            sample_int("age", min_age, max_age),
        )
        for (min_age, max_age, _), cumulative_pct in zip(AGE_BANDS, cumulative_pcts)
    )
    open_hour, close_hour = OPENING_HOURS
    time_parts = (
        sample_int("hour", open_hour, close_hour - 1),
        sample_int("minute", 0, 59),
        sample_int("second", 0, 59),
    )
    till_sales_df = spark.range(1, count + 1).select(
        "id",
        date_add(
            lit(start), sample_int("day", 0, (end - start).days - 1).cast("int")
        ).alias("sale_date"),
        format_string("%02d:%02d:%02d", *time_parts).alias("sale_time"),
        sample_int("customer", *customer_id_range).alias("customer_id"),
        when(sample_int("gender", 0, 1) == 0, "Male")
        .otherwise("Female")
        .alias("gender"),
        coalesce(*age_exprs).alias("age"),
        category["category"].alias("category"),
        sample_int("units", 1, category["most_units"]).alias("quantity"),
        amount(
            sample_int(
                "price", category["lowest_price"] * 100, category["highest_price"] * 100
            )
        ).alias("price_per_unit"),
    )
    return complete_till_sales(till_sales_df, spark.range(1).select(inline(categories)))
