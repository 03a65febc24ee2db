"""Tests that memory-intensive stages scale their partition count with the row count without changing results."""

import re
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from tests.support import assert_same_rows, create_df, get_physical_plan, rows
from tillwise.models import recommendations
from tillwise.operators import bookkeeping, cube
from tillwise.session import ROWS_PER_TASK_OPTION, session_options

DAY = date(2024, 5, 6)


def get_partition_counts_by_keys(
    spark, query: Callable[[], DataFrame], rows_per_task: int
) -> dict[str, int]:
    """Return the plan's explicit partition counts by hash keys, asserting that ``query`` returns the same rows."""
    with session_options(spark, {ROWS_PER_TASK_OPTION: str(rows_per_task)}):
        result_df = query()
    matches = re.findall(
        r"hashpartitioning\((.*), (\d+)\), REPARTITION_BY_NUM",
        get_physical_plan(result_df),
    )
    assert_same_rows(rows(result_df), rows(query()))
    return {
        re.sub(r"#\d+L?", "", keys): int(num_partitions)
        for keys, num_partitions in matches
    }


def make_one_sale_per_customer(spark, count: int) -> DataFrame:
    """Create a DataFrame with one sale for each of ``count`` customers."""
    sale = {"sale_date": DAY, "total_sale": 5.0}
    return create_df(
        spark,
        [
            {"id": n, "customer_id": 50 * n, "product_id": n % 7, **sale}
            for n in range(count)
        ],
    )


def test_recommendation_scoring_partitions_scale_with_candidate_count(spark):
    num_customers = 2 * spark.sparkContext.defaultParallelism
    sales_df = make_one_sale_per_customer(spark, num_customers)
    # Each customer bought one product and gets six candidate positions in each of two ranked product lists.
    partition_counts = get_partition_counts_by_keys(
        spark, lambda: recommendations.recommend_products(sales_df, DAY), 13
    )
    assert partition_counts["customer_id, part"] == num_customers


def test_customer_with_thousands_of_products_gets_top_recommendations_across_chunks(
    spark,
):
    purchases = {1: range(2500), 2: range(2510), 3: [2509]}
    history = [
        {"customer_id": c, "product_id": p, "sale_date": DAY}
        for c in purchases
        for p in purchases[c]
    ]
    holdout = [
        {"customer_id": 1, "product_id": p, "sale_date": date(2024, 6, 1)}
        for p in (2503, 2504)
    ]
    sales_df = create_df(spark, history + holdout)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        offers_df = recommendations.recommend_products(sales_df, DAY).filter(
            "customer_id = 1"
        )
        assert rows(offers_df.orderBy("offer_rank"), "product_id") == [
            (2509,),
            (2500,),
            (2501,),
            (2502,),
            (2503,),
        ]
        assert rows(
            recommendations.recommendation_quality(offers_df, sales_df, DAY)
        ) == [(5, 1, 1)]


def test_sale_and_payment_deduplication_partitions_scale_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    payments = [
        {"customer_id": 50 * (n // 2), "transaction_date": DAY, "total_amount": 5.0}
        for n in range(6 * cores)
    ]
    sales_df = make_one_sale_per_customer(spark, 4 * cores)
    ledger_df = create_df(spark, payments, "transaction_ledger")
    partition_counts = get_partition_counts_by_keys(
        spark, lambda: bookkeeping.ledger_difference_causes(sales_df, ledger_df), 2
    )
    assert partition_counts == {
        "id": 2 * cores,
        "customer_id, business_date, distinct_cents": 3 * cores,
    }


def test_cube_aggregation_partitions_scale_with_row_count(spark):
    num_sales = 2 * spark.sparkContext.defaultParallelism
    sales_df = make_one_sale_per_customer(spark, num_sales)
    assert get_partition_counts_by_keys(
        spark, lambda: cube.sales_cube(sales_df), 8
    ) == {"block": num_sales}
