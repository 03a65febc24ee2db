"""Check the standard analyses against hand-computed results for ten sales."""

from datetime import date

import pytest
from pytest import approx

from tests.support import create_df, rows
from tillwise.operators import categories, customers, overview, profitability
from tillwise.plans.analyses import analyse
from tillwise.schema import SALE_COLUMNS
from tillwise.settings import Settings

AS_OF = date(2024, 3, 31)
SALES = [
    (1, date(2024, 1, 7), "08:00:00", 1, "Female", 24, "Books", 2, 10.0, 8.0, 20.0),
    (2, date(2024, 1, 8), "09:15:00", 1, "Female", 24, "Books", 1, 10.0, 8.0, 10.0),
    (3, date(2024, 1, 10), "09:45:00", 1, "Female", 25, "Toys", 1, 70.0, 35.0, 70.0),
    (4, date(2024, 1, 31), "12:00:00", 2, "Male", 65, "Books", 3, 10.0, 8.0, 30.0),
    (5, date(2024, 1, 31), "21:59:59", 2, "Male", 65, "Books", 1, 10.0, 8.0, 10.0),
    (
        6,
        date(2024, 2, 29),
        "10:00:00",
        3,
        "Male",
        None,
        "Audio",
        1,
        990.0,
        740.0,
        990.0,
    ),
    (7, date(2024, 3, 1), "10:30:00", 3, "Male", None, "Books", 1, 10.0, 8.0, 10.0),
    (8, date(2024, 3, 2), "15:00:00", 4, "Female", 17, "Toys", 2, 40.0, 45.0, 80.0),
    (9, date(2024, 3, 20), "15:30:00", 4, "Female", 17, "Books", 4, 30.0, 24.0, 120.0),
    (10, date(2024, 3, 30), "18:00:00", 5, "Male", 40, "Toys", 1, 20.0, 11.0, 20.0),
]

# Expected values for a subset of each analysis's columns, in result row order.
EXPECTED = {
    "basic_stats": {
        "total_records": [10],
        "unique_customers": [5],
        "unique_categories": [3],
        "date_range": ["2024-01-07 - 2024-03-30"],
        "total_revenue": [1360],
        "avg_transaction": [136],
        "total_items_sold": [17],
    },
    "category_overview": {
        "category": ["Audio", "Books", "Toys"],
        "revenue": [990, 200, 170],
        "transactions": [1, 6, 3],
    },
    "top_customers": {
        "customer_id": [3, 4, 1, 2, 5],
        "total_spent": [1000, 200, 100, 40, 20],
        "categories_bought": [
            "Audio, Books",
            "Books, Toys",
            "Books, Toys",
            "Books",
            "Toys",
        ],
    },
    "monthly_sales": {
        "month": ["2024-01", "2024-02", "2024-03"],
        "revenue": [140, 990, 230],
    },
    "weekday_sales": {
        "weekday_num": ["0", "1", "3", "4", "5", "6"],
        "weekday_name": [
            "Niedziela",
            "Poniedziałek",
            "Środa",
            "Czwartek",
            "Piątek",
            "Sobota",
        ],
        "transactions": [1, 1, 4, 1, 1, 2],
    },
    "hourly_sales": {
        "hour": ["08", "09", "10", "12", "15", "18", "21"],
        "transactions": [1, 2, 2, 1, 2, 1, 1],
    },
    "daily_growth": {
        "revenue_7day_avg": [
            total / 7 for total in (20, 30, 100, 140, 1130, 1140, 1220, 1320, 1330)
        ],
        "revenue_week_ago": [None] * 7 + [20, 10],
    },
    "category_detail": {
        "unique_customers": [1, 4, 3],
        "avg_price_per_unit": [990, 80 / 6, 130 / 3],
    },
    "category_price_distribution": {
        "category": ["Audio", "Toys", "Books"],
        "min_price": [990, 20, 10],
        "price_p25": [990, 30, 10],
        "price_median": [990, 40, 10],
        "price_p75": [990, 55, 10],
        "max_price": [990, 70, 30],
    },
    "category_cross_sell": {
        "categories_bought": ["Books, Toys", "Audio, Books"],
        "customer_count": [2, 1],
    },
    # Customer 1 has two ages and is counted twice. Customer 3's null age falls into the oldest group.
    "demographic_segments": {
        "age_group": ["18-24", "25-34", "35-44", "65+"],
        "customer_count": [2, 1, 1, 2],
    },
    "rfm_segments": {
        "customer_segment": [
            "Loyal Customers",
            "Potential Loyalists",
            "New Customers",
            "Lost Customers",
        ],
        "customer_count": [1, 1, 2, 1],
        "avg_monetary": [1000, 200, 60, 40],
    },
    "customer_lifetime_value": {
        "customer_lifespan_days": [1, 18, 3, 0, 0],
        "purchase_frequency_per_day": [1, 2 / 19, 0.75, 2, 1],
        "estimated_annual_value": [182500, 73000 / 19, 9125, 14600, 7300],
    },
    "value_segment_summary": {
        "value_segment": ["High Value", "Low Value", "Very Low Value"],
        "customer_count": [1, 1, 3],
        "segment_revenue": [1000, 200, 160],
    },
    "overall_profit": {
        "total_cogs": [1036],
        "total_profit": [324],
        "overall_margin_pct": [32400 / 1360],
        "avg_profit_per_transaction": [32.4],
    },
    "category_profit": {
        "category": ["Audio", "Books", "Toys"],
        "profit": [250, 40, 34],
    },
    "monthly_profit": {"profit": [49, 250, 25]},
    "top_profitable_products": {
        "category": ["Books"],
        "unit_profit": [2],
        "unit_margin_pct": [20],
        "total_quantity_sold": [8],
        "total_profit_contribution": [16],
    },
    "segment_profit": {
        "age_group": ["65+", "25-34", "18-24", "35-44"],
        "avg_profit_per_customer": [130, 35, 10, 9],
        "avg_profit_per_transaction": [65, 35, 5, 9],
    },
}


@pytest.fixture(scope="module")
def sales(spark):
    return create_df(spark, [dict(zip(SALE_COLUMNS, sale)) for sale in SALES]).select(
        *SALE_COLUMNS
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_analysis_matches_expected_values(sales, name):
    result = analyse(sales, [name], Settings(as_of=AS_OF))[name].collect()
    for column, values in EXPECTED[name].items():
        assert [row[column] for row in result] == approx(values), column


def test_mean_age_ignores_sales_with_null_age(sales):
    assert sorted(rows(overview.gender_breakdown(sales))) == [
        ("Female", 5, 300, 21.4),
        ("Male", 5, 1060, 170 / 3),
    ]


def test_rfm_scores(sales):
    result = customers.rfm_scores(sales, AS_OF)
    scores = rows(
        result, "customer_id", "recency_score", "frequency_score", "monetary_score"
    )
    assert sorted(scores) == [
        (1, 3, 2, 2),
        (2, 4, 1, 1),
        (3, 5, 1, 5),
        (4, 5, 1, 3),
        (5, 5, 1, 1),
    ]


def test_recency_as_of_date_defaults_to_today(sales):
    (days,) = min(rows(customers.rfm_scores(sales), "days_since_last_purchase"))
    assert days == approx((date.today() - date(2024, 3, 30)).days, abs=1)


def test_segment_averages_weight_customers_equally(spark):
    totals = [(1, 10.0), (1, 10.0), (2, 40.0)]
    sales = create_df(
        spark,
        [
            {"customer_id": c, "total_sale": total, "cogs": 0.0, "quantity": 1}
            for c, total in totals
        ],
    )
    assert rows(customers.demographic_segments(sales), "avg_transaction_value") == [
        (25,)
    ]
    assert rows(profitability.segment_profit(sales), "avg_profit_per_transaction") == [
        (25,)
    ]


def test_top_customers_breaks_ties_by_lowest_id(spark):
    sales = create_df(
        spark,
        [{"customer_id": customer, "total_sale": 5.0} for customer in (None, 3, 1, 2)],
    )
    assert rows(
        overview.top_customers(sales, k=2), "customer_id", "categories_bought"
    ) == [(1, None), (2, None)]


def test_sale_with_null_cogs_counts_toward_revenue_but_not_profit(spark):
    sales = create_df(
        spark,
        [{"total_sale": 10.0, "quantity": 1, "cogs": cogs} for cogs in (6.0, None)],
    )
    assert rows(profitability.overall_profit(sales)) == [(20, 6, 4, 20, 4, 2)]


def test_top_products_require_five_sales_and_zero_price_has_null_margin(spark):
    sales = create_df(
        spark,
        [{"price_per_unit": 0.0, "cogs": 1.0}] * 5
        + [{"price_per_unit": 2.0, "cogs": 1.0}] * 4,
    )
    assert rows(
        profitability.top_profitable_products(sales), "unit_profit", "unit_margin_pct"
    ) == [(-1, None)]


def test_cross_sell_counts_full_category_sets_not_pairs(spark):
    sales = create_df(
        spark, [{"customer_id": 1, "category": category} for category in "CBA"]
    )
    assert rows(categories.category_cross_sell(sales)) == [("A, B, C", 1, 3)]


def test_itemset_at_exact_min_support_is_frequent(spark):
    # In double precision, 0.01 * 700 is slightly greater than 7.
    customer_counts = {"A": 700, "B": 7, "C": 6}
    sales = create_df(
        spark,
        [
            {"customer_id": c, "category": name}
            for name, n in customer_counts.items()
            for c in range(n)
        ],
    )
    assert rows(categories.frequent_category_sets(sales)) == [(["A", "B"], 2, 7, 0.01)]


def test_monetary_sums_are_exact_regardless_of_partitioning(spark):
    sales = create_df(
        spark, [{"id": i, "customer_id": 1, "total_sale": 0.1} for i in range(1000)]
    )
    for df in (sales, sales.repartition(7, "id")):
        assert rows(
            customers.rfm_scores(df, AS_OF), "monetary_value", "monetary_score"
        ) == [(100.0, 2)]
