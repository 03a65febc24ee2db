"""Tests for the physical plan properties that determine query performance on large tables."""

import re

import pytest

from tests.support import get_physical_plan
from tillwise.queries import discover_queries
from tillwise.session import session_options

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, data_dirs):
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: get_physical_plan(QUERIES[name](spark, data_dirs["sample"]))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("weekday_sales", {"sale_date", "total_sale"}),
        ("gender_breakdown", {"gender", "age", "total_sale"}),
        ("category_price_distribution", {"category", "price_per_unit"}),
        ("category_cross_sell", {"customer_id", "category"}),
        ("rfm_segments", {"customer_id", "sale_date", "total_sale"}),
        ("overall_profit", {"quantity", "cogs", "total_sale"}),
        ("approx_price_quartiles", {"category", "price_per_unit"}),
        ("geographic_sales", {"customer_id", "total_sale", "city"}),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, columns):
    read_schemas = ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan_of(name)))
    assert set(re.findall(r"(\w+):", read_schemas)) == columns


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("filter_transactions", "LessThanOrEqual(total_sale,10000.0)"),
        ("profit_bridge", "GreaterThanOrEqual(sale_date,2023-01-01)"),
        ("rfm_segment_migration", "LessThanOrEqual(sale_date,2024-12-31)"),
        ("cohort_retention", "IsNotNull(customer_id)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, condition):
    assert condition in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "category_detail",
        "dataset_profile",
        "demographic_segments",
        "sales_by_period",
        "sales_cube",
        "value_counts",
        "rfm_category_profit",
        "rfm_segment_migration",
        "price_elasticity",
        "cohort_retention",
        "customer_growth_accounting",
        "second_purchase_curve",
    ],
)
def test_single_scan_is_partially_aggregated_before_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert "partial_" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("sales_quality_audit", 2),
        ("rolling_active_customers", 1),
        ("category_daily_trend", 0),
    ],
)
def test_aggregates_are_reused_instead_of_rescanning_sales(plan_of, name, scans):
    assert plan_of(name).count("retail_sales.parquet") == scans
