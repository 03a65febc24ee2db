"""Check the bookkeeping, pricing and retention analyses against hand-computed cases."""

from datetime import date, datetime, timedelta

from tests.support import assert_same_rows, create_df, rows
from tillwise.operators import audit, bookkeeping, pricing, retention

MONDAY = date(2024, 5, 6)
TUESDAY = MONDAY + timedelta(days=1)


def test_classifies_every_ledger_difference_cause(spark):
    # Customer ID -> (Monday's sales as (id, total) pairs, Monday's payments, expected cause).
    cases = {
        None: ([(0, 5.0)], [4.0], "unassigned"),
        1: ([(1, 5.0), (1, 5.0)], [5.0], "resent_sales"),
        2: ([(2, 5.0)], [5.0, 5.0], "booked_twice"),
        3: ([(3, 5.0)], [], "booked_on_other_day"),
        4: ([(4, 5.0)], [], "payment_missing"),
        5: ([], [5.0], "sale_missing"),
        6: ([(6, None)], [5.0], "amount_missing"),
        7: ([(7, 5.0)], [6.0], "small_difference"),
        8: ([(8, 5.0)], [6.01], "unexplained"),
        9: ([(9, 5.0)], [2.5, 2.5], None),
    }
    sales = []
    ledger = [{"customer_id": 3, "transaction_date": TUESDAY, "total_amount": 5.0}]
    for customer, (purchases, payments, _) in cases.items():
        sales += [
            {"id": n, "customer_id": customer, "sale_date": MONDAY, "total_sale": total}
            for n, total in purchases
        ]
        ledger += [
            {"customer_id": customer, "transaction_date": MONDAY, "total_amount": total}
            for total in payments
        ]
    actual = bookkeeping.ledger_difference_causes(
        create_df(spark, sales), create_df(spark, ledger, "transaction_ledger")
    )
    expected = [
        (customer, MONDAY, cause) for customer, (_, _, cause) in cases.items() if cause
    ]
    expected.append((3, TUESDAY, "booked_on_other_day"))
    assert_same_rows(rows(actual, "customer_id", "business_date", "cause"), expected)


def test_only_changes_after_month_close_restate_revenue(spark):
    before_close = datetime(2024, 6, 3, 23, 59, 59)
    after_close = datetime(2024, 6, 4)
    arrivals = {1: before_close, 10: before_close, 100: before_close, 1000: after_close}
    sales = [
        {"id": n, "sale_date": MONDAY, "total_sale": n, "received_at": ts}
        for n, ts in arrivals.items()
    ]
    corrections = [
        {
            "id": 1,
            "change_kind": "upsert",
            "corrected_at": before_close,
            "sale_date": MONDAY,
            "total_sale": 2,
        },
        {"id": 10, "change_kind": "delete", "corrected_at": after_close},
        {
            "id": 100,
            "change_kind": "upsert",
            "corrected_at": after_close,
            "sale_date": date(2024, 6, 1),
            "total_sale": 99,
        },
    ]
    corrections_df = create_df(
        spark,
        [{"correction_id": n, **c} for n, c in enumerate(corrections)],
        "sale_corrections",
    )
    assert_same_rows(
        rows(bookkeeping.revenue_restatements(create_df(spark, sales), corrections_df)),
        [
            ("2024-05", 112.0, 1000.0, 110.0, 1002.0, 100 * 890 / 112),
            ("2024-06", 99.0, 0.0, 0.0, 99.0, 0.0),
        ],
    )


def test_delivery_is_late_when_received_after_sale_date(spark):
    arrivals = [
        ("23:59:00", datetime(2024, 5, 6, 23, 59, 10)),
        ("23:59:00", datetime(2024, 5, 7)),
        ("n/a", None),
    ]
    sales = create_df(
        spark,
        [
            {"sale_date": MONDAY, "sale_time": time, "received_at": ts}
            for time, ts in arrivals
        ],
    )
    delays = rows(
        audit.delivery_delays(sales),
        "deliveries",
        "late_pct",
        "median_seconds",
        "max_seconds",
    )
    assert delays == [(2, 50, 35, 60)]


def test_growth_is_split_among_new_retained_reactivated_and_lapsed_customers(spark):
    spend = [(1, 1, 10), (2, 1, 20), (1, 2, 15), (3, 2, 7), (2, 4, 1)]
    sales = create_df(
        spark,
        [
            {"customer_id": c, "sale_date": date(2024, m, 9), "total_sale": x}
            for c, m, x in spend
        ],
    )
    assert sorted(rows(retention.customer_growth_accounting(sales))) == [
        ("2024-01", 2, 2, 0, 0, 0, 30, 30, 0, 0, 0),
        ("2024-02", 2, 1, 1, 0, 1, -8, 7, 5, 0, -20),
        ("2024-03", 0, 0, 0, 0, 2, -22, 0, 0, 0, -22),
        ("2024-04", 1, 0, 0, 1, 0, 1, 0, 0, 1, 0),
    ]


def test_second_purchase_curve_censors_customers_at_end_of_observation(spark):
    purchase_days = {1: [0, 0, 2, 10], 2: [0, 6], 3: [0], 4: [7]}
    sales = [
        {"customer_id": c, "sale_date": MONDAY + timedelta(day)}
        for c, days in purchase_days.items()
        for day in days
    ]
    sales.append({"customer_id": 3, "sale_date": TUESDAY, "is_refund": True})
    assert rows(retention.second_purchase_curve(create_df(spark, sales))) == [
        (2, 4, 1, 0, 25),
        (3, 3, 0, 1, 25),
        (6, 2, 1, 0, 62.5),
        (10, 1, 0, 1, 62.5),
    ]


def make_weekly_sales(spark, prices_by_week):
    """Create one single-unit sale per price, all for the same product with a unit cost of 6."""
    base_sale = {"product_id": 1, "quantity": 1, "cogs": 6.0}
    records = [
        {
            **base_sale,
            "sale_date": TUESDAY + timedelta(weeks=week),
            "price_per_unit": price,
            "total_sale": price,
        }
        for week, prices in enumerate(prices_by_week)
        for price in prices
    ]
    return create_df(spark, records)


def test_price_history_ignores_typos_zero_prices_and_weeks_without_sales(spark):
    history = pricing.product_price_history(
        make_weekly_sales(spark, [[10, 100], [], [0, 0, 10], [8], [10]])
    )
    weeks = [MONDAY + timedelta(weeks=week) for week in range(5)]
    assert sorted(
        rows(
            history,
            "first_week",
            "last_week",
            "shelf_price",
            "change_pct",
            "transactions",
        )
    ) == [
        (weeks[0], weeks[2], 10, None, 2),
        (weeks[3], weeks[3], 8, -20, 1),
        (weeks[4], weeks[4], 10, 25, 1),
    ]


def test_promotion_can_increase_units_and_reduce_profit(spark):
    sales = make_weekly_sales(spark, [[10], [8, 8, 8], [10, 10, 10], [9.6]])
    catalogue = create_df(
        spark, [{"product_id": 1, "category": "Tea"}], "retail_products"
    )
    assert rows(pricing.promotion_effects(sales, catalogue)) == [
        ("Tea", 1, 20, 3, 50, 6, -2)
    ]


def test_price_waterfall_reconciles_list_value_to_profit(spark):
    line_items = [
        (1, 3, 9.0, 25.0),
        (1, -1, 9.0, -9.0),
        (2, 1, 4.0, 4.0),
        (1, 1, 9.0, None),
    ]
    columns = ("product_id", "quantity", "price_per_unit", "total_sale")
    sales = create_df(
        spark, [{"cogs": 5.0, **dict(zip(columns, item))} for item in line_items]
    )
    catalogue = create_df(
        spark, [{"product_id": 1, "list_price": 10.0}], "retail_products"
    )
    assert rows(pricing.price_waterfall(sales, catalogue)) == [
        (None, None, 34, -3, -2, -9, 20, 5, 25)
    ]
