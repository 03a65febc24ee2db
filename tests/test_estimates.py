"""Check that sketches and samples match exact results within their stated error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from tests.support import create_df, rows
from tillwise.operators import sketches
from tillwise.operators.sampling import stratified_sample
from tillwise.queries import estimates
from tillwise.schema import SALE_COLUMNS

parametrize_datasets = pytest.mark.parametrize(
    "shop", ["sample", "awkward", "blank", "empty"]
)


def load_dataset(data_dir):
    """Return the data directory and its sales table as a list of dicts."""
    return data_dir, pq.read_table(f"{data_dir}/retail_sales.parquet").to_pylist()


def select_non_null(sales, *columns):
    return [
        tuple(sale[name] for name in columns)
        for sale in sales
        if sale[columns[0]] is not None
    ]


@parametrize_datasets
def test_unique_customers(spark, data_dirs, shop):
    data_dir, sales = load_dataset(data_dirs[shop])
    exact = defaultdict(set)
    for customer, day, category in select_non_null(
        sales, "customer_id", "sale_date", "category"
    ):
        for period, months in (
            (("monthly", 1), ("quarterly", 3), ("yearly", 12)) if day else ()
        ):
            exact[
                period,
                date(day.year, (day.month - 1) // months * months + 1, 1),
                category,
            ].add(customer)
    actual = {
        row[:3]: row[3]
        for row in rows(estimates.approx_unique_customers(spark, data_dir))
    }
    assert actual == pytest.approx(
        {key: len(customers) for key, customers in exact.items()}, rel=0.05, abs=2
    )


@parametrize_datasets
def test_price_quartiles(spark, data_dirs, shop):
    data_dir, sales = load_dataset(data_dirs[shop])
    prices = defaultdict(list)
    for price, category in select_non_null(sales, "price_per_unit", "category"):
        prices[category].append(price)
    actual = rows(estimates.approx_price_quartiles(spark, data_dir))
    assert {category: count for category, count, *_ in actual} == {
        name: len(values) for name, values in prices.items()
    }
    for category, count, *quartiles in actual:
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                sum(price < estimate for price in prices[category])
                <= (quantile + 0.01) * count + 1
            )
            assert (
                sum(price <= estimate for price in prices[category])
                >= (quantile - 0.01) * count - 1
            )


@parametrize_datasets
def test_frequent_products(spark, data_dirs, shop):
    data_dir, sales = load_dataset(data_dirs[shop])
    exact = Counter(product for (product,) in select_non_null(sales, "product_id"))
    error_bound = exact.total() / 1000
    actual = dict(rows(estimates.approx_frequent_products(spark, data_dir)))
    assert {
        product for product, count in exact.items() if count >= 2 * error_bound
    } <= set(actual)
    assert all(
        abs(count - exact[product]) <= error_bound <= exact[product]
        for product, count in actual.items()
    )


@parametrize_datasets
def test_category_overlap(spark, data_dirs, shop):
    data_dir, sales = load_dataset(data_dirs[shop])
    buyers = defaultdict(set)
    for customer, category in select_non_null(sales, "customer_id", "category"):
        buyers[category].add(customer)
    actual = rows(estimates.approx_category_overlap(spark, data_dir))
    assert sorted(row[:2] for row in actual) == list(
        combinations(sorted(set(buyers) - {None}), 2)
    )
    for a, b, union_size, intersection_size in actual:
        exact = len(buyers[a] | buyers[b]), len(buyers[a] & buyers[b])
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(2, 0.05 * exact[0])
        )


def test_sketches_stay_within_error_bounds_at_capacity(spark):
    # A has 300,000 customers; B has a third of those plus 100,000 others. Nearly every product sells once.
    # The two frequent products come first, where they are most likely to be evicted once the sketch is full.
    sales = spark.range(500_000).selectExpr(
        "if(id < 300000, id, id - 100000) AS customer_id",
        "if(id < 300000, 'A', 'B') AS category",
        "CASE WHEN id < 1000 THEN -1 WHEN id < 1499 THEN -2 ELSE id END AS product_id",
        "make_date(2024, 1 + id % 3, 1) AS sale_date",
    )
    ((_, _, union_size, intersection_size),) = rows(
        sketches.approx_category_overlap(sales)
    )
    assert (union_size, intersection_size) == pytest.approx(
        (400_000, 100_000), abs=20_000
    )
    assert rows(sketches.approx_frequent_products(sales)) == [
        (-1, pytest.approx(1000, abs=500))
    ]
    yearly_df = sketches.approx_unique_customers(
        sketches.monthly_customer_sketches(sales)
    ).filter("period = 'yearly'")
    assert dict(rows(yearly_df, "category", "approx_customers")) == pytest.approx(
        {"A": 300_000, "B": 200_000}, rel=0.05
    )


def test_quartiles_weight_partitions_by_row_count(spark):
    # Eight partitions hold 100 low prices each, and one skewed partition holds the rest.
    prices = spark.range(0, 800, numPartitions=8).union(
        spark.range(800, 100_000, numPartitions=1)
    )
    actual = rows(
        sketches.approx_price_quartiles(
            prices.selectExpr("'Tea' AS category", "1D * id AS price_per_unit")
        )
    )
    assert actual == [
        (
            "Tea",
            100_000,
            *(pytest.approx(price, abs=400) for price in (25_000, 50_000, 75_000)),
        )
    ]


@parametrize_datasets
def test_sample_is_subset_of_input_with_exact_stratum_quotas(spark, data_dirs, shop):
    data_dir, sales = load_dataset(data_dirs[shop])
    sizes = Counter(sale["category"] for sale in sales)
    sample = estimates.stratified_sales_sample(spark, data_dir).collect()
    assert Counter(row.category for row in sample) == {
        name: math.ceil(n / 100) for name, n in sizes.items()
    }
    assert all(
        row.sample_weight == sizes[row.category] / math.ceil(sizes[row.category] / 100)
        for row in sample
    )
    assert Counter(row[:-1] for row in sample) <= Counter(
        select_non_null(sales, *SALE_COLUMNS)
    )


def test_sample_is_deterministic_and_unbiased_for_duplicates(spark):
    ids = spark.range(60_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("id")
    )
    sales = create_df(spark, []).unionByName(ids, allowMissingColumns=True)
    sampled_ids = sorted(rows(stratified_sample(sales, one_in=20), "id"))
    assert sampled_ids == sorted(
        rows(stratified_sample(sales.repartition(3), one_in=20), "id")
    )
    assert sampled_ids != sorted(
        rows(stratified_sample(sales, one_in=20, seed=1), "id")
    )
    bucket_counts = Counter(
        "copy" if sale_id < 0 else sale_id // 30_000 for (sale_id,) in sampled_ids
    )
    assert bucket_counts.total() == 3000 and list(
        bucket_counts.values()
    ) == pytest.approx([1000] * 3, abs=100)


def test_pruning_rows_before_shuffle_does_not_change_sample(spark, monkeypatch):
    ids = spark.range(30_000).selectExpr(
        "CASE WHEN id < 20000 THEN id WHEN id < 29000 THEN id % 700 END AS id"
    )
    sales = create_df(spark, []).unionByName(
        ids.union(spark.range(0, 20_000, 20)), allowMissingColumns=True
    )
    sampled_ids = Counter(rows(stratified_sample(sales), "id"))
    monkeypatch.setattr("tillwise.operators.sampling._USUAL_COPIES", 10**6)
    assert sampled_ids == Counter(rows(stratified_sample(sales), "id"))


def test_sample_fills_quotas_when_too_few_candidates_are_ranked(spark):
    sales = create_df(spark, [{"id": i, "category": f"c{i % 10}"} for i in range(3000)])
    assert Counter(rows(stratified_sample(sales, margin=0), "id")) == Counter(
        rows(stratified_sample(sales), "id")
    )
