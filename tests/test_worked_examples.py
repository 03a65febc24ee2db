"""Test the named queries on small datasets against hand-calculated results.

Each example lists its input tables followed by the expected ``result``. A table consists of its name, a header
line and its rows; empty fields and omitted columns are null. The rows cover boundary values, ties and nulls.
Row order is checked only when the heading is ``ordered result``.
"""

from datetime import date, datetime
from fractions import Fraction

import pytest

from tests import shops
from tests.support import assert_same_rows, rows
from tillwise.queries import discover_queries

EXAMPLES = {
    "rfm_quintile_scores": """
        retail_sales
        customer_id, sale_date, total_sale
        1, 2024-12-31, 10
        1, 2024-01-01, 10
        2, 2024-12-30, 20
        3, 2024-12-30, 5
        4, 2024-12-01, -5
        5, , 99
        , 2024-12-31, 99

        result
        customer_id, recency_days, frequency, monetary, recency_score, frequency_score, monetary_score
        1, 0, 2, 20, 4, 4, 3
        2, 1, 1, 20, 2, 1, 3
        3, 1, 1, 5, 2, 1, 2
        4, 30, 1, -5, 1, 1, 1
    """,
    "rfm_category_profit": """
        retail_sales
        customer_id, sale_date, category, quantity, cogs, total_sale
        1, 2024-12-01, Tea, 2, 100, 600
        1, 2023-01-01, , 1, , 400
        2, 2024-11-30, Tea, 1, 300, 1000
        , , Tea, 1, 1, 3
        3, 2023-01-01, Tea, 1, 1, 4

        result
        customer_segment, category, customers, transactions, revenue, profit
        Loyal Customers, Tea, 1, 1, 600, 400
        Loyal Customers, , 1, 1, 400,
        Potential Loyalists, Tea, 1, 1, 1000, 700
        Lost Customers, Tea, 2, 2, 7, 5
    """,
    "rfm_segment_migration": """
        retail_sales
        customer_id, sale_date, total_sale
        1, 2024-06-30, 1000
        2, 2024-10-01, 1
        2, 2025-01-01, 5000
        , 2024-06-30, 1

        result
        as_of, from_segment, to_segment, customer_count
        2024-06-30, , Loyal Customers, 1
        2024-09-30, Loyal Customers, New Customers, 1
        2024-12-31, New Customers, New Customers, 1
        2024-12-31, , Lost Customers, 1
    """,
    "customer_revenue_concentration": """
        retail_sales
        customer_id, total_sale
        3, 25
        2, 25
        1, 60
        1, -10
        4, 0
        , 500

        result
        customer_id, total_spent, spend_rank, cumulative_spent, revenue_share_pct, customer_share_pct
        1, 50, 1, 50, 50, 100/3
        2, 25, 2, 75, 75, 200/3
        3, 25, 3, 100, 100, 100
    """,
    "customer_profiles": """
        retail_sales
        customer_id, sale_date, category, quantity, cogs, total_sale
        1, 2024-12-01, tea, 1, 50, 150
        1, 2024-01-01, Tea, 1, , 50
        3, , , , ,
        , 2024-01-01, Tea, 1, 1, 1

        retail_customers
        customer_id, city
        1, Hel
        2, Ełk

        result
        customer_id, registered, city, transactions, total_profit, favourite_category, customer_segment, value_segment
        1, true, Hel, 2, 100, Tea, Potential Loyalists, Low Value
        2, true, Ełk, 0, , , ,
        3, false, , 1, , , Lost Customers, Very Low Value
    """,
    "cohort_retention": """
        retail_sales
        customer_id, sale_date, total_sale
        1, 2023-12-31, 10
        2, 2023-12-01,
        1, 2024-02-01, 30
        3, 2024-01-15, 7
        , 2024-09-01, 99

        result
        cohort_month, months_since, cohort_size, active_customers, retention_pct, cumulative_revenue_per_customer
        2023-12, 0, 2, 2, 100, 5
        2023-12, 1, 2, 0, 0, 5
        2023-12, 2, 2, 1, 50, 20
        2024-01, 0, 1, 1, 100, 7
        2024-01, 1, 1, 0, 0, 7
    """,
    "rolling_active_customers": """
        retail_sales
        customer_id, sale_date
        1, 2024-01-01
        1, 2024-01-01
        2, 2024-01-01
        2, 2024-01-30
        3, 2024-03-31
        , 2024-04-01

        result where day(calendar_date) IN (1, 30, 31) AND month(calendar_date) != 2
        calendar_date, active_1d, active_30d, active_90d
        2024-01-01, 2, 2, 2
        2024-01-30, 1, 2, 2
        2024-01-31, 0, 1, 2
        2024-03-01, 0, 0, 2
        2024-03-30, 0, 0, 2
        2024-03-31, 1, 1, 2
    """,
    "repurchase_intervals": """
        retail_sales
        customer_id, category, sale_date, total_sale, is_refund
        1, Tea, 2024-01-01, 1,
        1, Tea, 2024-01-01, 1,
        1, Tea, 2024-01-02, -1, false
        1, Tea, 2024-01-03, -1,
        1, Tea, 2024-01-05, 1,
        2, Tea, 2024-01-01, 1,
        2, Tea, 2024-01-14, 1,
        2, Ink, 2024-01-01, 1,
        2, Ink, 2024-01-09, 1, true

        result
        category, repeat_customers, intervals, avg_days, median_days, p90_days
        Tea, 2, 3, 17/3, 3, 11
    """,
    "margin_against_target": """
        retail_sales
        product_id, category, quantity, price_per_unit, cogs, total_sale
        1, Ink, 2, 10, 6, 20
        1, Ink, 1, 5, 6, 5
        1, Ink, 1, 1, , 1
        2, Tea, 1, , 2, 0

        retail_products
        product_id, category, list_price
        1, Tea, 10

        category_margins
        category, margin
        Tea, 0.5

        result
        product_id, category, target_margin, revenue, profit, margin_pct, profit_gap, below_list_rows, below_cost_rows
        1, Tea, 0.5, 25, 7, 28, -5.5, 1, 1
        2, , 0.35, 0, -2, , -2, 0, 0
    """,
    "profit_bridge": """
        retail_sales
        product_id, sale_date, quantity, cogs, total_sale, is_refund
        1, 2023-12-31, 10, 3, 50,
        1, 2024-01-01, 20, 4.5, 120,
        2, 2023-01-01, 1, 1, 8,
        3, 2024-12-31, 1, 1, 4,
        3, 2025-01-01, 1, 1, 99,
        3, 2024-05-05, 1, 1, 99, true
        3, 2024-05-05, 0, 1, 99,

        result
        category, profit_2023, profit_2024, volume_effect, price_effect, cost_effect, range_effect
        , 27, 33, 20, 20, -30, -4
    """,
    "top_products_by_city": """
        retail_sales
        customer_id, product_id, sale_date, total_sale
        1, 6, 2024-01-01, 50
        1, 5, 2024-03-31, 10
        1, 4, 2024-03-31, 10
        1, 3, 2024-03-31, 10
        1, 2, 2024-03-31, 10
        1, 1, 2024-03-31, 10
        2, 1, 2024-04-01, 5
        , 1, 2024-04-01, -5

        retail_customers
        customer_id, city
        1, Hel

        retail_products
        product_id, product_name
        6, Mug

        result
        city, quarter_start, revenue_rank, product_id, product_name, revenue, transactions, revenue_share_pct
        Hel, 2024-01-01, 1, 6, Mug, 50, 1, 50
        Hel, 2024-01-01, 2, 1, , 10, 1, 10
        Hel, 2024-01-01, 3, 2, , 10, 1, 10
        Hel, 2024-01-01, 4, 3, , 10, 1, 10
        Hel, 2024-01-01, 5, 4, , 10, 1, 10
        , 2024-04-01, 1, 1, , 0, 2,
    """,
    "geographic_sales": """
        retail_sales
        customer_id, total_sale
        1,
        1,
        2, 1
        3, 2
        , 4

        retail_customers
        customer_id, city
        1, Hel
        2,
        4, Ełk

        result
        city, transactions, revenue, unique_customers
        Hel, 2, , 1
        , 3, 7, 2
    """,
    "product_popularity": """
        retail_sales
        product_id, quantity, total_sale
        3, 5, 50
        3, -2, -20
        2, 3, 3
        1, , 9
        4, -1,
        , 99, 99

        retail_products
        product_id, product_name, category
        3, Mug, Tea

        ordered result
        product_id, product_name, category, units_sold, revenue, transactions
        2, , , 3, 3, 1
        3, Mug, Tea, 3, 30, 2
        4, , , -1, , 1
        1, , , , 9, 1
    """,
    "product_abc_classes": """
        retail_sales
        product_id, total_sale
        2, 40
        1, 40
        3, 15
        4, 5
        5, 0

        result
        product_id, revenue_rank, cumulative_share_pct, abc_class
        1, 1, 40, A
        2, 2, 80, A
        3, 3, 95, B
        4, 4, 100, C
    """,
    "price_outliers": """
        retail_sales
        id, product_id, price_per_unit
        1, 1, 4.99
        2, 1, 5
        3, 1, 9
        4, 1, 11
        5, 1, 20
        6, 1, 20.01
        7, 2, 1
        7, 2, 1
        7, 2, 1
        8, 2, 99
        9, 2,

        result
        id, median_price, direction
        1, 10, low
        6, 10, high
    """,
    "price_elasticity": """
        retail_sales
        category, product_id, price_per_unit, quantity, is_refund
        Tea, 1, 1, 4,
        Tea, 1, 2, 1,
        Tea, 1, 2, 9, true
        Tea, 1, 0, 9,
        Tea, 2, 50, 70,
        Ink, 3, 5, 1,
        Ink, 3, 5, 2,

        result
        category, observations, products, elasticity
        Tea, 3, 2, -2
        Ink, 2, 1,
    """,
    "product_price_history": """
        retail_sales
        product_id, sale_date, price_per_unit, quantity
        1, 2024-05-06, 10, 1
        1, 2024-05-13, 100, 1
        1, 2024-05-26, 10, 2
        1, 2024-05-27, 30, 1
        2, 2024-05-06, 4, 1
        2, 2024-05-13, 40, 1

        result
        product_id, first_week, last_week, shelf_price, change_pct, transactions, units_sold
        1, 2024-05-06, 2024-05-20, 10, , 2, 3
        1, 2024-05-27, 2024-05-27, 30, 200, 1, 1
        2, 2024-05-06, 2024-05-06, 4, , 1, 1
    """,
    "sales_by_period": """
        retail_sales
        sale_date, quantity, total_sale
        2024-03-31, 1, 10
        2024-04-01, 2,
        , , 5

        result where period_start IS NOT NULL OR period = 'yearly'
        period, period_start, transactions, revenue, avg_transaction, items_sold
        daily, 2024-03-31, 1, 10, 10, 1
        daily, 2024-04-01, 1, , , 2
        weekly, 2024-03-25, 1, 10, 10, 1
        weekly, 2024-04-01, 1, , , 2
        monthly, 2024-03-01, 1, 10, 10, 1
        monthly, 2024-04-01, 1, , , 2
        quarterly, 2024-01-01, 1, 10, 10, 1
        quarterly, 2024-04-01, 1, , , 2
        yearly, 2024-01-01, 2, 10, 10, 3
        yearly, , 1, 5, 5,
    """,
    "seasonal_trends": """
        retail_sales
        sale_date, total_sale
        2023-12-01, 10
        2024-12-31, 20
        2024-01-01, 10
        2024-02-01,
        , 99

        result
        month_of_year, revenue, seasonal_index
        1, 10, 0.5
        2, ,
        12, 30, 1.5
    """,
    "sales_cube": """
        retail_sales
        customer_id, sale_date, category, gender, quantity, cogs, total_sale
        1, 2024-05-01, Tea, Male, 1, 4, 10
        1, 2024-05-31, , Male, 1, , 5

        result
        total_level, month, category, gender, transactions, revenue, profit, unique_customers
        0, 2024-05, Tea, Male, 1, 10, 6, 1
        0, 2024-05, , Male, 1, 5, , 1
        1, 2024-05, Tea, , 1, 10, 6, 1
        1, 2024-05, , , 1, 5, , 1
        2, 2024-05, , Male, 2, 15, 6, 1
        3, 2024-05, , , 2, 15, 6, 1
        4, , Tea, Male, 1, 10, 6, 1
        4, , , Male, 1, 5, , 1
        5, , Tea, , 1, 10, 6, 1
        5, , , , 1, 5, , 1
        6, , , Male, 2, 15, 6, 1
        7, , , , 2, 15, 6, 1
    """,
    "monthly_order_values": """
        retail_sales
        customer_id, sale_date, sale_time, total_sale
        1, 2024-05-01, 10:00:00, 4
        1, 2024-05-01, 10:00:00, 6
        1, 2024-05-01, 10:00:00, -6
        1, 2024-05-01, 10:00:01, 20
        2, 2024-05-31, 10:00:00, 60
        , 2024-05-31, 10:00:00, 99

        result
        month, orders, avg_lines, avg_order_value, median_order_value, p90_order_value
        2024-05, 3, 4/3, 30, 20, 52
    """,
    "category_year_over_year": """
        retail_sales
        sale_date, total_sale
        2023-01-31, 10
        2023-12-01, -5
        2024-01-01, 15
        2024-02-29, 3
        2024-03-01,

        result
        month, revenue, revenue_prev_month, revenue_prev_year, mom_pct, yoy_pct, revenue_ytd
        2023-01, 10, , , , , 10
        2023-12, -5, , , , , 5
        2024-01, 15, -5, 10, , 50, 15
        2024-02, 3, 15, , -80, , 18
    """,
    "category_daily_trend": """
        retail_sales
        category, sale_date, total_sale
        Tea, 2024-05-01, 14
        Tea, 2024-05-07,
        , 2024-05-08, 7

        result where calendar_date >= '2024-05-06'
        category, calendar_date, transactions, revenue, revenue_7day_avg, revenue_week_ago
        Tea, 2024-05-06, 0, 0, ,
        Tea, 2024-05-07, 1, 0, 2,
        Tea, 2024-05-08, 0, 0, 0, 14
        , 2024-05-06, 0, 0, ,
        , 2024-05-07, 0, 0, 0,
        , 2024-05-08, 1, 7, 1, 0
    """,
    "daily_revenue_alerts": """
        retail_sales
        category, sale_date, total_sale
        Tea, 2024-01-01, 9
        Tea, 2024-01-08, 9
        Tea, 2024-01-15, 9
        Tea, 2024-01-22, 9
        Tea, 2024-01-29, 11
        Tea, 2024-02-05, 11
        Tea, 2024-02-12, 11
        Tea, 2024-02-19, 11
        Tea, 2024-02-26, 15
        Tea, 2024-03-04, 16.01
        Ink, 2024-03-11, 500
        , 2024-12-30, 1

        result
        category, calendar_date, revenue, expected_revenue, usual_deviation, direction
        Tea, 2024-03-04, 16.01, 11, 1, high
        Tea, 2024-03-11, 0, 11, 1, low
    """,
    "category_pair_affinity": """
        retail_sales
        customer_id, category
        1, ink
        1, Tea
        1, Tea
        2, Tea
        3, Jam
        4,
        , ink

        result
        category_a, category_b, customers_a, customers_b, customers_both, confidence_a_to_b, confidence_b_to_a, lift
        Tea, ink, 2, 1, 1, 0.5, 1, 1.5
    """,
    "describe_sales_table": """
        retail_sales
        id, gender
        1, Male
        1, male
        2,

        result where column_position IN (1, 5, 11)
        column_name, column_position, nullable, null_count, distinct_count
        id, 1, true, 0, 2
        gender, 5, true, 1, 2
        total_sale, 11, true, 3, 0
    """,
    "preview_sales": """
        retail_sales
        id, age, received_at
        9, 60, 2024-01-01
        2, 20, 2024-01-03
        2, 30, 2024-01-02
        3, 50, 2024-01-01
        1, 40, 2024-01-09
        1, 40, 2024-01-09

        ordered result
        id, age
        1, 40
        1, 40
        2, 30
        2, 20
        3, 50
    """,
    "sales_quality_audit": """
        retail_sales
        id, sale_date, sale_time, customer_id, gender, age, category, quantity, price_per_unit, cogs, total_sale
        1, 2024-05-06, 9:05:07, 1, Male, 18, Tea, 3, 0.1, 1, 0.3
        2, 2024-05-06, 24:00:00, 1, male, 80, Tea, 1, 1, 1, 1.01
        3, 2024-05-06, 23:59:59, 2, Female, 81, tea, 1, 1, 1, 1
        3, , , , , , , , , ,

        retail_customers
        customer_id
        1

        category_margins
        category, margin
        Tea, 0.5

        result
        rule, failed_rows, failed_pct, first_id
        missing_value, 1, 25, 3
        repeated_id, 2, 50, 3
        bad_time, 1, 25, 2
        age_out_of_range, 1, 25, 3
        unknown_gender, 1, 25, 2
        total_mismatch, 1, 25, 2
        unlisted_category, 1, 25, 3
        unknown_customer, 1, 25, 3
        unknown_product, 0, 0,
    """,
    "reconcile_ledger": """
        retail_sales
        customer_id, sale_date, total_sale
        , , 0.1
        , , 0.2
        1, 2024-05-06, 10
        2, 2024-05-06,

        transaction_ledger
        customer_id, transaction_date, total_amount
        , , 0.3
        1, 2024-05-06, 9.99
        1, 2024-05-07, 4

        result
        customer_id, business_date, sales_rows, ledger_rows, sales_amount, ledger_amount, difference, status
        1, 2024-05-06, 1, 1, 10, 9.99, 0.01, amount_differs
        2, 2024-05-06, 1, 0, 0, 0, 0, sales_only
        1, 2024-05-07, 0, 1, 0, 4, -4, ledger_only
    """,
    "refund_matching": """
        retail_sales
        id, customer_id, product_id, sale_date, total_sale, is_refund, received_at
        1, 1, 1, 2024-05-01, 10, , 2024-06-01
        2, 1, 1, 2024-05-01, -11, , 2024-06-01
        2, 1, 1, 2024-05-01, 12, , 2024-06-02
        3, 1, 1, 2024-05-01, -5, , 2024-06-01
        4, 1, 1, 2024-05-04, 6, true, 2024-06-01
        5, 1, 1, 2024-05-05, 13, , 2024-06-01
        6, , 1, 2024-05-01, 14, , 2024-06-01
        7, , 1, 2024-05-09, -7, , 2024-06-01

        result
        refund_id, refund_amount, purchase_id, purchase_amount, days_to_refund
        3, 5, 2, 12, 0
        4, 6, 2, 12, 3
        7, 7, , ,
    """,
    "clean_sales": """
        retail_sales
        id, sale_time, gender, age, category, quantity, price_per_unit, total_sale, received_at
        1, 9:05:07, male, 18, Tea, 3, 0.1, , 2024-06-01
        2, 25:00:00, F, 999, TEA, 1, 5, 5, 2024-06-01
        3, 10:00:00, Male, 80, Tea, 1, 5, 5, 2024-06-01
        3, 10:00:00, Male, 80, Tea, -1, 5, -5, 2024-06-02

        result
        id, sale_time, gender, age, category, total_sale, is_refund
        1, 09:05:07, Male, 18, Tea, 0.3, false
        2, , Female, , Tea, 5, false
        3, 10:00:00, Male, 80, Tea, -5, true
    """,
    "saved_top_customers": """
        transaction_ledger
        customer_id, total_amount
        , 0.1
        , 0.2
        3, 0.3
        2, 0.3
        1,
        4, -1

        ordered result
        customer_id, total_spent
        2, 0.3
        3, 0.3
        , 0.3
        4, -1
        1,
    """,
    "saved_monthly_sales": """
        transaction_ledger
        transaction_date, total_amount
        , 7
        2024-03-01,
        2024-02-29, 5
        2024-02-01, -2

        ordered result
        month, monthly_revenue
        2024-02-01, 3
        2024-03-01,
        , 7
    """,
    "custom_query": """
        retail_sales
        category, customer_id, total_sale
        Tea, 1, 1
        Tea, 2, 2
        Tea, 3, 3
        Tea, , 99
        , 1, 0.1
        , 1, 0.2
        , 2, 0.3

        result
        category, customers, avg_spend, above_average, above_average_revenue
        Tea, 3, 2, 1, 3
        , 2, 0.3, 0, 0
    """,
    "chart_series": """
        retail_sales
        customer_id, sale_date, quantity, cogs, total_sale
        1, 2024-12-31, 2, 3, 10
        2, , 1, , 30

        result
        chart, series, label, value
        categories_analysis, revenue, , 40
        categories_analysis, transactions, , 2
        sales_trends, revenue, 2024-12, 10
        sales_trends, revenue, , 30
        sales_trends, transactions, 2024-12, 1
        sales_trends, transactions, , 1
        customer_segments, customer_count, New Customers, 1
        customer_segments, customer_count, Lost Customers, 1
        customer_segments, customer_share_pct, New Customers, 50
        customer_segments, customer_share_pct, Lost Customers, 50
        profitability_analysis, revenue, , 40
        profitability_analysis, total_cogs, , 6
        profitability_analysis, margin_pct, , 10
    """,
    "sub_cent_costing": """
        till_sales
        category, quantity, price_per_unit
        Pins, 1000, 0.01
        , 10, 0.1
        , , 5
        Gifts, 1, 0

        category_margins
        category, margin
        Pins, 0.6

        result
        category, revenue, total_cogs, profit, margin_pct, rounding_gap
        Pins, 10, 4, 6, 60, 4
        , 1, 0.65, 0.35, 35, -0.05
        Gifts, 0, 0, 0, , 0
    """,
    "stream_sliding_revenue": """
        till_sales
        id, sale_date, sale_time, quantity, price_per_unit
        1, 2024-05-06, 0:14:59, 2, 5
        1, 2024-05-06, 0:14:59, 2, 5
        2, 2024-05-06, 00:15:00, , 5
        3, 2024-05-06, 24:00:00, 1, 99

        result
        window_start, city, transactions, revenue
        2024-05-05 23:15, , 1, 10
        2024-05-05 23:30, , 2, 10
        2024-05-05 23:45, , 2, 10
        2024-05-06 00:00, , 2, 10
        2024-05-06 00:15, , 1,
    """,
    "stream_daily_category_sales": """
        retail_sales
        sale_date, quantity, cogs, total_sale, received_at
        2024-05-06, 2, 1, 10, 2024-05-06 23:59:59.999999
        2024-05-06, 1, , 5, 2024-05-07
        , , , , 2024-05-07

        result
        sale_date, transactions, revenue, items_sold, profit, late_rows
        2024-05-06, 2, 15, 3, 8, 1
        , 1, , , , 0
    """,
    "stream_corrected_revenue": """
        retail_sales
        id, sale_date, quantity, cogs, total_sale, received_at
        1, 2024-05-01, 1, 1, 10, 2024-06-01
        2, 2024-05-01, 1, 1, 20, 2024-06-01
        3, 2024-05-02, 1, 1, 30, 2024-06-03

        sale_corrections
        correction_id, change_kind, corrected_at, id, sale_date, total_sale
        1, delete, 2024-06-01, 1, ,
        2, upsert, 2024-06-01, 1, 2024-05-02, 11
        3, delete, 2024-06-01, 2, ,
        4, delete, 2024-06-02, 3, ,
        5, DELETE, 2024-06-09, 3, ,

        result
        sale_date, transactions, revenue, profit, corrected_sales
        2024-05-02, 2, 41, 29, 1
    """,
}

# Field parsers, keyed by Arrow or Spark type name prefix.
TYPE_PARSERS = {
    ("int", "bigint"): int,
    ("double",): lambda text: float(Fraction(text)),
    ("date",): date.fromisoformat,
    ("timestamp",): datetime.fromisoformat,
    ("bool",): "true".__eq__,
    ("string",): str,
}


def parse_records(lines: list[str], types: dict[str, str]) -> list[dict]:
    def parse_field(name: str, text: str) -> object:
        return (
            next(
                parse(text)
                for prefixes, parse in TYPE_PARSERS.items()
                if types[name].startswith(prefixes)
            )
            if text
            else None
        )

    columns, *records = ([field.strip() for field in line.split(",")] for line in lines)
    return [
        {
            name: parse_field(name, text)
            for name, text in zip(columns, record, strict=True)
        }
        for record in records
    ]


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_matches_expected_result(spark, tmp_path, query):
    *tables, (heading, *expected_lines) = (
        block.strip().splitlines() for block in EXAMPLES[query].split("\n\n")
    )
    inputs = {
        name: parse_records(
            lines, {field.name: str(field.type) for field in shops.SCHEMAS[name]}
        )
        for name, *lines in tables
    }
    result = discover_queries()[query](spark, shops.write_tables(tmp_path, inputs))
    expected = parse_records(expected_lines, dict(result.dtypes))
    actual = rows(
        result.filter(heading.partition(" where ")[2] or "true"), *expected[0]
    )
    assert_same_rows(
        actual,
        [tuple(record.values()) for record in expected],
        ordered=heading.startswith("ordered"),
    )


def write_basket_tables(data_dir, baskets: list[list[int]]) -> str:
    time_fields = {"sale_date": date(2024, 5, 6), "sale_time": "10:00:00"}
    sales = [
        {"customer_id": i, "product_id": p, **time_fields}
        for i, basket in enumerate(baskets)
        for p in basket
    ]
    return shops.write_tables(data_dir, {"retail_sales": sales})


def test_product_groups_require_three_shared_baskets_and_five_percent_overlap(
    spark, tmp_path
):
    # Products 1 and 2 share 3 of 60 baskets, as do 2 and 3. Products 4 and 5 share 3 of 61, and 6 and 7 only two.
    baskets = [[1, 2], [2, 3], [4, 5]] * 3 + [[2]] * 54 + [[4]] * 58 + [[6, 7, 7]] * 2
    actual = rows(
        discover_queries()["product_groups"](
            spark, write_basket_tables(tmp_path, baskets)
        )
    )
    assert sorted(actual) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
        (7, 7, 1),
    ]


def test_product_centrality_on_star_graph(spark, tmp_path):
    # Each iteration updates the hub's rank h to 0.9 - 0.85 h, so it oscillates from 1/3 and converges to 18/37.
    prev_rank, hub_rank = (
        18 / 37 + (1 / 3 - 18 / 37) * (-0.85) ** iterations for iterations in (19, 20)
    )
    data_dir = write_basket_tables(tmp_path, [[1, 2]] * 3 + [[1, 3], [4]])
    actual = rows(discover_queries()["product_centrality"](spark, data_dir))
    assert_same_rows(
        actual,
        [
            (1, 2, hub_rank),
            (2, 1, 0.05 + 0.85 * prev_rank * 3 / 4),
            (3, 1, 0.05 + 0.85 * prev_rank / 4),
        ],
    )
