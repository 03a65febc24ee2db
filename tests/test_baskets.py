"""Tests that basket counts are exact regardless of the size thresholds for ordinary, bulk and huge baskets."""

import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tests.support import assert_same_rows, create_df, rows
from tillwise.operators.affinity import product_centrality
from tillwise.operators.baskets import Baskets

DAY = date(2024, 5, 6)


@pytest.mark.parametrize(
    ("max_ordinary_rows", "min_huge_size"),
    [(0, 0), (4, 0), (4, 10), (4, 1000), (100, 1000)],
)
def test_counts_match_brute_force_pair_enumeration(
    spark, max_ordinary_rows, min_huge_size
):
    rng = random.Random(6)
    transactions = [
        rng.choices(range(40), k=rng.choice([1, 2, 3, 4, 6, 6, 20])) for _ in range(60)
    ] + [[99] * 9]
    transactions += (
        [list(range(30, 50))] * 2
        + [list(range(45, 60))] * 3
        + [[30, 49], [70, 71], list(range(80, 95))]
    )
    sales = create_df(
        spark,
        [
            {
                "customer_id": customer,
                "sale_date": DAY,
                "sale_time": "10:00:00",
                "product_id": product,
            }
            for customer, products in enumerate(transactions)
            for product in [*products, None]
        ],
    )
    pair_counts = Counter(
        pair
        for products in transactions
        for pair in combinations(sorted(set(products)), 2)
    )
    baskets = Baskets.of(sales, max_ordinary_rows, min_huge_size)
    assert baskets.count() == len(transactions)
    product_counts = Counter(
        product for products in transactions for product in set(products)
    )
    frequent_pairs = [
        (a, b, product_counts[a], product_counts[b], n)
        for (a, b), n in pair_counts.items()
        if n >= 3
    ]
    assert_same_rows(rows(baskets.frequent_pairs(3)), frequent_pairs)
    high_overlap_pairs = [
        (a, b, n_a, n_b, n)
        for a, b, n_a, n_b, n in frequent_pairs
        if 100 * n >= 30 * (n_a + n_b - n)
    ]
    assert_same_rows(
        rows(baskets.frequent_pairs(3, min_overlap_pct=30)), high_overlap_pairs
    )
    assert dict(rows(baskets.partner_counts())) == Counter(
        product for pair in pair_counts for product in pair
    )


def test_counts_huge_basket_without_enumerating_pairs(spark):
    # Customer 0's basket of 100,000 products would generate five billion pairs.
    size = 100_000
    huge_basket = spark.range(size).selectExpr("0L AS customer_id", "id AS product_id")
    small_baskets = spark.range(4).selectExpr(
        "1 + id DIV 2 AS customer_id", "id % 2 AS product_id"
    )
    baskets = Baskets.of(
        huge_basket.union(small_baskets).withColumns(
            {"sale_date": lit(DAY), "sale_time": lit("10:00:00")}
        )
    )
    assert rows(baskets.frequent_pairs(3)) == [(0, 1, 3, 3, 3)]
    ranks = product_centrality(baskets, iterations=2)
    summary = ranks.agg(
        count("*"),
        F.min("linked_products"),
        F.max("linked_products"),
        F.sum("centrality"),
    )
    assert rows(summary) == [(size, size - 1, size - 1, pytest.approx(1))]


def test_counts_overlapping_huge_baskets_without_enumerating_pairs(spark):
    size = 100_000
    transactions = spark.range(2).selectExpr(
        "id AS customer_id", f"id * {size // 2} AS first"
    )
    sales = transactions.selectExpr(
        "customer_id", f"explode(sequence(first, first + {size - 1})) AS product_id"
    )
    baskets = Baskets.of(
        sales.withColumns({"sale_date": lit(DAY), "sale_time": lit("10:00:00")})
    )
    assert rows(baskets.frequent_pairs(3)) == []
    degree_counts = (
        product_centrality(baskets, iterations=2).groupBy("linked_products").count()
    )
    assert dict(rows(degree_counts)) == {size - 1: size, size * 3 // 2 - 1: size // 2}
    assert rows(baskets.per_product.agg(F.sum("baskets"), F.max("companions"))) == [
        (2 * size, 2 * (size - 1))
    ]
