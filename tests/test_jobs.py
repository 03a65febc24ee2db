"""Tests for batch job outputs, reruns and failure handling."""

import logging
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import raise_error, udf

from tests.support import assert_same_rows, get_expected_rows, create_df, reported, rows
from tillwise.operators import versions
from tillwise.operators.filters import TransactionFilter
from tillwise.operators.reporting import CHARTS
from tillwise.plans import adhoc_sql, analyses, current_sales, publishing, reports
from tillwise.plans.outputs import Outputs
from tillwise.queries import reports as report_queries
from tillwise.queries import sales as sales_queries
from tillwise.schema import MissingColumnsError
from tillwise.settings import Settings
from tillwise.sources.stored import StoredTable
from tillwise.sources.tables import read_sales


def make_sale(sale_id, sale_date, total, received=1, **extra_fields):
    received_at = datetime(2024, 12, received)
    return {
        "id": sale_id,
        "sale_date": sale_date,
        "total_sale": total,
        "received_at": received_at,
        **extra_fields,
    }


def test_stored_analyses_match_standalone_results(spark, data_dirs, outputs):
    manifest = analyses.run_all_analyses(
        read_sales(spark, data_dirs["awkward"]), outputs
    )
    assert_same_rows(rows(outputs.result("manifest").read()), rows(manifest))
    for (name,) in rows(manifest, "result"):
        assert_same_rows(
            rows(outputs.result(name).read()),
            get_expected_rows(name, data_dirs["awkward"]),
        )


def test_run_all_analyses_scans_sales_five_times(spark, outputs):
    scan_count = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_scan(_):
        scan_count.add(1)
        return True

    analyses.run_all_analyses(
        create_df(spark, [make_sale(1, date(2024, 5, 6), 2.5)]).filter(
            count_scan("id")
        ),
        outputs,
    )
    assert scan_count.value == 5


@pytest.mark.parametrize(
    ("copies", "price", "decimals"),
    [(0, 2.5, 2), (5, 2.5, 2), (5, 2.5025, 4), (5, 2.0**70, 2)],
)
def test_shared_rollups_match_direct_analyses_on_edge_cases(
    spark, outputs, copies, price, decimals
):
    buyers = [
        (1, None, 30),
        (1, None, 31),
        (1, "Tea", 30),
        (2, None, None),
        (None, None, 30),
        (None, "Ink", None),
    ]
    base_sale = {
        "id": 1,
        "price_per_unit": price,
        "cogs": price / 2,
        "total_sale": price,
        "quantity": 1,
    }
    records = [
        dict(zip(("customer_id", "category", "age"), buyer), **base_sale)
        for buyer in buyers
    ]
    sales = create_df(
        spark,
        [*records, {"customer_id": 65, "category": ""}, {"category": "Tea"}, {}]
        * copies,
    )
    selected = ["categories", "profitability"]
    settings = Settings(money_decimals=decimals)
    analyses.run_all_analyses(sales, outputs, settings, selected)
    for name, expected_df in analyses.analyse(sales, selected, settings).items():
        stored_df = outputs.result(name).read()
        assert stored_df.dtypes == expected_df.dtypes
        assert_same_rows(rows(stored_df), rows(expected_df))


def test_rollup_failure_affects_only_dependent_analyses(spark, outputs):
    sales = outputs.store(
        "sales", create_df(spark, [make_sale(1, date(2024, 5, 6), 2.5)])
    )
    sales = sales.withColumn("customer_id", raise_error("unreadable").cast("long"))
    with pytest.raises(
        analyses.AnalysisFailedError, match="analyses: basic_stats, top_customers$"
    ):
        analyses.run_all_analyses(sales, outputs, wanted=["overview"])
    assert sorted(rows(outputs.result("manifest").read(), "result")) == [
        ("category_overview",),
        ("gender_breakdown",),
    ]


def test_failed_analysis_is_logged_and_rerun_completes_results(
    spark, outputs, monkeypatch, caplog
):
    sales = create_df(spark, [make_sale(1, date(2024, 5, 6), 2.5)])
    standard = analyses.standard_analyses()
    broken = [
        (
            replace(a, compute=lambda df: df.select("absent"))
            if a.name == "hourly_sales"
            else a
        )
        for a in standard
    ]
    with monkeypatch.context() as patch, pytest.raises(
        analyses.AnalysisFailedError, match="hourly_sales"
    ):
        patch.setattr(analyses, "standard_analyses", lambda settings: broken)
        analyses.run_all_analyses(
            sales, outputs, wanted=["time_analysis", "overall_profit"]
        )
    assert "analysis hourly_sales failed" in caplog.text
    assert outputs.result("manifest").read().count() == 4

    analyses.run_all_analyses(sales, outputs, wanted=["time_analysis"])
    assert rows(outputs.result("manifest").read(), "row_count") == [(1,)] * 5
    assert rows(outputs.result("monthly_sales").read(), "month", "revenue") == [
        ("2024-05", 2.5)
    ]


def test_analyses_reject_missing_columns_and_unknown_names(spark, outputs):
    with pytest.raises(MissingColumnsError, match="cogs"):
        analyses.run_all_analyses(create_df(spark, []).drop("cogs"), outputs)
    with pytest.raises(ValueError, match="gossip"):
        analyses.analyse(create_df(spark, []), ["gossip"])


def test_full_sales_run_is_idempotent(spark, data_dirs, outputs):
    settings = Settings(output_dir=outputs.root)
    first = sorted(
        rows(report_queries.full_sales_run(spark, data_dirs["awkward"], settings))
    )
    second = sorted(
        rows(report_queries.full_sales_run(spark, data_dirs["awkward"], settings))
    )
    assert first == second and len(first) == 22
    counts = {result: row_count for _, result, row_count, _ in second}
    assert (
        outputs.table("processed_sales").read().count()
        == counts["processed"]
        < counts["loaded"]
    )
    assert outputs.result("manifest").read().count() == 20
    chart_files = Path(outputs.folder("figures")).glob("*/current/*.csv")
    assert sorted(path.parents[1].name for path in chart_files) == sorted(
        f"{chart}_20241231" for chart in CHARTS
    )


def test_sales_report_includes_source_table_and_timestamp(spark, outputs):
    sales = create_df(
        spark,
        [
            make_sale(n, date(2024, 12, 30), 1234.5, customer_id=1, category="Tea")
            for n in range(10)
        ],
    )
    reports.write_sales_report(sales, "shop_sales", outputs)
    (path,) = Path(outputs.folder("reports")).glob("sales_report_20??????_*.txt")
    text = " ".join(path.read_text(encoding="utf-8").split())
    for snippet in (
        "Source table: shop_sales",
        "Created: 20",
        "Tea Revenue 12,345.00",
        "Champions Customers 1",
    ):
        assert snippet in text
    assert "Gross profit n/a" in text


def test_value_counts_report_is_not_truncated(spark, outputs):
    till_sales = create_df(
        spark,
        [
            {"category": f"c{n}", "gender": ["Male", "Female"][n % 2]}
            for n in range(120)
        ],
        "till_sales",
    )
    publishing.prepare_sales_dataset(
        till_sales, create_df(spark, [], "category_margins"), outputs
    )
    columns = [
        entry["column_name"]
        for entry in reported(outputs, "prepared_sales_value_counts")
    ]
    assert sorted(columns) == ["category"] * 120 + ["gender"] * 2


def test_weekly_report_rerun_overwrites_only_selected_weeks(spark, outputs):
    mondays = [date(2024, 5, day) for day in (6, 13, 20)]
    reports.store_weekly_report(
        create_df(spark, [make_sale(1, day, 10.0, customer_id=1) for day in mondays]),
        outputs,
    )
    revised_df = create_df(
        spark,
        [
            make_sale(1, mondays[0], 20.0, customer_id=1),
            make_sale(2, date(2024, 5, 19), 30.0, customer_id=1),
        ],
    )
    stored_df = reports.store_weekly_report(
        revised_df, outputs, weeks=[date(2024, 5, 15), mondays[2]]
    )
    assert sorted(
        rows(
            stored_df,
            "week_start",
            "total_revenue",
            "new_customers",
            "revenue_change_pct",
        )
    ) == [
        (mondays[0], 10.0, 1, None),
        (mondays[1], 30.0, 0, 50.0),
    ]


def test_custom_query_preserves_order_and_logs_row_count(spark, caplog):
    caplog.set_level(logging.INFO, "tillwise")
    statement = "SELECT id, id FROM range(500) WHERE id >= :low ORDER BY 1 DESC"
    result = adhoc_sql.custom_query(spark, statement, {"low": 100})
    assert rows(result) == [(n, n) for n in range(499, 99, -1)]
    assert "returned 400 rows" in caplog.text


def test_invalid_sql_error_is_logged_and_reraised(spark, caplog):
    with pytest.raises(AnalysisException):
        adhoc_sql.custom_query(spark, "SELECT * FROM no_such_table")
    assert "the statement failed" in caplog.text


def test_saved_queries_and_filters_are_read_from_settings(spark, data_dirs):
    data_dir = data_dirs["awkward"]
    settings = Settings(
        saved_queries={"payments": "SELECT count(*) > 0 FROM transactions"},
        filters=TransactionFilter(-10, -10, exclude_refunds=False),
    )
    assert rows(adhoc_sql.run_saved_query(spark, "payments", data_dir, settings)) == [
        (True,)
    ]
    with pytest.raises(ValueError, match="payments"):
        adhoc_sql.run_saved_query(spark, "other", data_dir, settings)
    filtered_rows = set(
        rows(
            sales_queries.filter_transactions(spark, data_dir, settings),
            "total_sale",
            "is_refund",
        )
    )
    assert filtered_rows == {(-10, True), (-10, False), (-10, None)}


def test_corrections_apply_by_timestamp_regardless_of_merge_order(spark, outputs):
    may, june = date(2024, 5, 6), date(2024, 6, 6)

    def make_correction(correction_id, change_kind, sale_id, day, **values):
        corrected_at = datetime(2024, 12, day)
        return {
            "correction_id": correction_id,
            "change_kind": change_kind,
            "id": sale_id,
            "corrected_at": corrected_at,
            **values,
        }

    def merge(sales, corrections):
        inputs = create_df(spark, sales), create_df(
            spark, corrections, "sale_corrections"
        )
        return sorted(
            rows(
                current_sales.merge_sale_corrections(*inputs, outputs),
                "id",
                "sale_date",
                "total_sale",
            )
        )

    corrections = [
        make_correction(1, "upsert", 1, 1, sale_date=june, total_sale=11.0),
        make_correction(2, "delete", 2, 5),
        make_correction(3, "delete", 3, 5),
        make_correction(4, "DELETE", 1, 9),
    ]
    assert merge([make_sale(1, may, 1.0), make_sale(2, may, 2.0)], corrections) == [
        (1, june, 11.0)
    ]
    late_sales = [
        make_sale(1, may, 1.0),
        make_sale(2, may, 22.0, received=6),
        make_sale(3, may, 3.0, received=5),
    ]
    assert merge(late_sales, corrections) == [(1, june, 11.0), (2, may, 22.0)]
    assert rows(outputs.table("unknown_corrections").read(), "correction_id") == [(4,)]


def make_corrections(spark, *changes):
    """Build a corrections DataFrame from (correction ID, change kind, sale ID, day in December) tuples."""
    records = [
        {
            "correction_id": correction_id,
            "change_kind": change_kind,
            "id": sale_id,
            "corrected_at": day and datetime(2024, 12, day),
        }
        for correction_id, change_kind, sale_id, day in changes
    ]
    return create_df(spark, records, "sale_corrections")


def test_corrections_in_same_batch_as_sales_do_not_rewrite_partitions(spark, outputs):
    sales = create_df(
        spark,
        [
            make_sale(sale_id, date(2024, 5 + sale_id % 2, 6), 1.0)
            for sale_id in range(4)
        ],
    )
    corrections = make_corrections(spark, (1, "upsert", 0, 2), (2, "delete", 1, 2))
    merged_df = current_sales.merge_sale_corrections(sales, corrections, outputs)
    assert sorted(rows(merged_df, "id", "total_sale")) == [
        (0, None),
        (2, 1.0),
        (3, 1.0),
    ]
    table = outputs.table("current_sales")
    assert table.commit(1).folders() <= table.commit().folders()

    merged_df = current_sales.merge_sale_corrections(
        sales, make_corrections(spark, (3, "delete", 2, 3)), outputs
    )
    assert sorted(rows(merged_df, "id", "total_sale")) == [(0, None), (3, 1.0)]
    assert table.partitions_changed_since(2) == {"2024-05", "undated"}


def test_combined_merge_matches_sequential_merges_on_edge_cases(spark, outputs):
    timestamped_sales = [
        make_sale(sale_id, date(2024, 5, 6), 1.0, received=5)
        for sale_id in (None, 1, 1, 2, 3, 4, 5)
    ]
    sales = create_df(spark, [*timestamped_sales, {"id": 6}, {"id": 7}])
    corrections = make_corrections(
        spark,
        *[
            (1, "upsert", None, 9),
            (2, "upsert", 1, 5),
            (2, "upsert", 1, 5),
            (3, "delete", 2, 4),
        ],
        *[
            (None, "delete", 3, 5),
            (None, "delete", 4, 6),
            (4, "delete", 5, None),
            (5, "upsert", 6, None),
        ],
        *[(6, None, 7, 9), (7, "delete", 8, 9)],
    )
    sequential = current_sales.CurrentSales(outputs, "in_turn")
    for _ in range(2):
        sequential.merge(versions.deliveries_to_versions(sales))
        sequential.merge(versions.corrections_to_versions(corrections))
        merged_df = current_sales.merge_sale_corrections(sales, corrections, outputs)
        assert_same_rows(
            rows(outputs.table("current_sales").read()), rows(sequential.table.read())
        )
        assert {sale_id for (sale_id,) in rows(merged_df, "id")} == {
            None,
            1,
            2,
            3,
            5,
            6,
            7,
        }


class TestRefreshingMonthlyProfit:
    FIRST = [
        make_sale(1, date(2024, 4, 1), 1.0),
        make_sale(2, date(2024, 5, 1), 2.0),
        make_sale(3, None, 3.0, received=5),
    ]
    # Sale 2 moves out of the May partition, a stale version of sale 3 arrives late, and sale 4 is new.
    LATER = [
        make_sale(2, date(2024, 6, 1), 20.0, received=2),
        make_sale(3, None, 30.0, received=2),
        make_sale(4, None, 4.0),
    ]
    FINAL = [("2024-04", 1.0), ("2024-06", 20.0), (None, 7.0)]

    def refresh(self, outputs: Outputs, batch: list[dict]) -> list[tuple]:
        return rows(
            current_sales.refresh_monthly_profit(
                create_df(outputs.spark, batch), outputs
            ),
            "month",
            "revenue",
        )

    def test_updates_only_affected_partitions_and_is_idempotent(self, outputs):
        summary = outputs.table("monthly_category_profit")
        self.refresh(outputs, self.FIRST)
        assert_same_rows(self.refresh(outputs, self.LATER), self.FINAL)
        assert summary.partitions_changed_since(1) == {"2024-05", "2024-06", "undated"}
        assert_same_rows(self.refresh(outputs, self.LATER), self.FINAL)
        assert summary.partitions_changed_since(2) == set()

    def test_recovers_from_interrupted_run(self, outputs, monkeypatch):
        self.refresh(outputs, self.FIRST)

        def interrupt(*_):
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(StoredTable, "partitions_changed_since", interrupt)
            self.refresh(outputs, self.LATER)
        assert_same_rows(self.refresh(outputs, []), self.FINAL)
