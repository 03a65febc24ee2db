from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, create_df, get_physical_plan, rows
from tillwise.plans import expiry, mart
from tillwise.plans.outputs import Outputs
from tillwise.session import session_options


def test_dimension_members_are_complete_and_unique_after_rerun(spark, outputs):
    sales = [
        {"id": 1, "sale_date": date(2023, 12, 31), "customer_id": 30, "product_id": 5},
        {"id": 2, "sale_date": date(2024, 1, 2), "customer_id": 20},
        {"id": 3},
    ]
    tables = [
        create_df(
            spark, [sale | {"received_at": datetime(2024, 2, 1)} for sale in sales]
        ),
        create_df(spark, [], "sale_corrections"),
        create_df(
            spark,
            [{"customer_id": 10, "city": "Ełk"}, {"customer_id": 30, "city": "Hel"}],
            "retail_customers",
        ),
        create_df(spark, [], "retail_products"),
    ]
    for _ in range(2):
        mart.build_sales_mart(*tables, outputs)
    customers = outputs.table("dim_customer").read()
    assert sorted(
        rows(customers, "customer_key", "customer_id", "city", "inferred")
    ) == [
        (0, None, None, False),
        (1, 10, "Ełk", False),
        (2, 20, None, True),
        (3, 30, "Hel", False),
    ]
    assert sorted(
        rows(
            outputs.table("dim_date").read(),
            "date_key",
            "iso_week",
            "month",
            "quarter",
            "year",
        )
    ) == [
        (0, None, None, None, None),
        (20231231, 52, "2023-12", 4, 2023),
        (20240101, 1, "2024-01", 1, 2024),
        (20240102, 1, "2024-01", 1, 2024),
    ]
    facts = rows(
        mart.read_mart(outputs),
        "id",
        "date_key",
        "customer_key",
        "product_key",
        "product_inferred",
    )
    assert sorted(facts) == [
        (1, 20231231, 3, 1, True),
        (2, 20240102, 2, 0, False),
        (3, 0, 0, 0, False),
    ]

    outputs.table("dim_customer").append(customers.filter("customer_key = 3"))
    with pytest.raises(mart.MartIntegrityError, match="customer_key 3 find 2 members"):
        mart.validate_mart(outputs)


def build_mart_from_sales_only(outputs, sales):
    empty_tables = (
        create_df(outputs.spark, [], name)
        for name in ("sale_corrections", "retail_customers", "retail_products")
    )
    mart.build_sales_mart(create_df(outputs.spark, sales), *empty_tables, outputs)


def test_second_large_dimension_does_not_double_fact_table_scans(spark, outputs):
    sale_keys = [(1, 30, 5), (1, 30, 5), (2, 30, None), (3, None, 5), (None, 20, 4)]
    sales = [dict(zip(("id", "customer_id", "product_id"), keys)) for keys in sale_keys]
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with session_options(spark, options):
        build_mart_from_sales_only(outputs, sales)
        joined_df = mart.read_mart(outputs)
        assert (
            sum(
                "FileScan" in line and mart.FACT_TABLE in line
                for line in get_physical_plan(joined_df).splitlines()
            )
            == 2
        )
        actual = rows(
            joined_df, "id", "customer_key", "product_key", "product_inferred"
        )
    assert_same_rows(
        actual, [(1, 2, 2, True), (2, 2, 0, False), (3, 0, 2, True), (None, 1, 1, True)]
    )


@pytest.mark.parametrize(
    ("days", "keys"),
    [
        ([], [0]),
        ([None], [0]),
        (
            [date(1970, 1, 1), None, date(1969, 12, 30)],
            [0, 19691230, 19691231, 19700101],
        ),
    ],
)
def test_date_dimension_spans_only_non_null_fact_dates(spark, outputs, days, keys):
    build_mart_from_sales_only(
        outputs, [{"id": sale_id, "sale_date": day} for sale_id, day in enumerate(days)]
    )
    assert (
        sorted(key for (key,) in rows(outputs.table("dim_date").read(), "date_key"))
        == keys
    )


def test_expiry_anonymises_only_customers_past_retention_and_is_idempotent(
    spark, outputs, tmp_path
):
    demographics = {"gender": "Male", "age": 40}
    # Customer 1 was last active 366 days before the reporting date; customer 2 has a ledger entry 365 days before it.
    customer_dates = [
        (1, date(2023, 12, 31)),
        (1, None),
        (2, date(2020, 1, 1)),
        (3, None),
        (None, date(2020, 1, 1)),
    ]
    records = {
        "retail_sales": [
            {"customer_id": c, "sale_date": day, "total_sale": 2.5, **demographics}
            for c, day in customer_dates
        ],
        "transaction_ledger": [
            {"customer_id": 2, "transaction_date": date(2024, 1, 1)},
            {"customer_id": 1},
        ],
        "retail_customers": [
            {"customer_id": customer_id} for customer_id in (1, 2, 3, 4)
        ],
    }
    input_tables = {
        name: create_df(spark, records.get(name, []), name) for name in expiry.TABLES
    }
    summary = expiry.expire_customer_data(input_tables, outputs, date(2024, 12, 31))
    affected_counts = {
        name: count
        for name, count in rows(summary, "table_name", "affected_rows")
        if count
    }
    assert affected_counts == {
        "retail_sales": 2,
        "transaction_ledger": 1,
        "retail_customers": 1,
    }
    retained = {
        name: outputs.table(f"retained_{name}").read() for name in expiry.TABLES
    }
    expected = [
        (None, None, 2.5),
        (None, None, 2.5),
        (2, 40, 2.5),
        (3, 40, 2.5),
        (None, 40, 2.5),
    ]
    assert_same_rows(
        rows(retained["retail_sales"], "customer_id", "age", "total_sale"), expected
    )
    assert sorted(rows(retained["retail_customers"], "customer_id")) == [
        (2,),
        (3,),
        (4,),
    ]

    rerun_outputs = Outputs(spark, str(tmp_path / "again"))
    expiry.expire_customer_data(retained, rerun_outputs, date(2024, 12, 31))
    for name in records:
        assert_same_rows(
            rows(rerun_outputs.table(f"retained_{name}").read()), rows(retained[name])
        )
