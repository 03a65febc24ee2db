"""Tests that all commands share one sales table. Each step uses a new session so stale views cannot mask bugs."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import rows
from tillwise.cli import Commands
from tillwise.plans.loading import NothingToLoadError
from tillwise.schema import SALE_COLUMNS
from tillwise.settings import Settings

HEADER = ",".join(SALE_COLUMNS)


class Shop:
    def __init__(self, spark, base_dir: Path, **settings):
        self.spark = spark
        self.raw = base_dir / "raw files"
        self.raw.mkdir()
        self.settings = Settings(
            str(base_dir / "absent"),
            str(self.raw),
            str(base_dir / "output"),
            **settings,
        )

    def deliver(self, file_name: str, *records: str) -> None:
        (self.raw / file_name).write_text(
            "\n".join([HEADER, *records]) if records else ""
        )

    def later(self) -> Commands:
        return Commands(self.spark.newSession(), self.settings)


@pytest.mark.parametrize(
    "first_step",
    [Commands.load, lambda commands: commands.watch(None)],
    ids=["load", "watch"],
)
def test_commands_read_sales_ingested_by_load_and_watch(spark, tmp_path, first_step):
    shop = Shop(spark, tmp_path, sales_table="shop_sales")
    with pytest.raises(FileNotFoundError, match="no sales have been loaded"):
        shop.later().analyse(None)
    shop.deliver("a.csv", "1,2024-05-06,9:00:00,7,,,Tea,1,2,1,2")
    shop.deliver("empty.csv")
    first_step(shop.later())
    assert rows(shop.later().query("cohort_retention"), "cohort_month", "revenue") == [
        ("2024-05", 2)
    ]

    shop.deliver("b.csv", "2,2024-05-07,9:00:00,8,,,Tea,1,4,1,4")
    load_log = {
        (Path(name).name, status)
        for name, status in rows(shop.later().watch(None), "file_name", "status")
    }
    assert load_log == {
        ("a.csv", "loaded"),
        ("b.csv", "loaded"),
        ("empty.csv", "refused"),
    }
    shop.later().analyse(["time_analysis"])
    statement = "SELECT revenue, (SELECT count(*) FROM shop_sales), (SELECT count(*) FROM shop_sales_load_log)"
    assert rows(shop.later().sql(f"{statement} FROM monthly_sales")) == [(6, 2, 3)]
    assert rows(shop.later().query("custom_query")) == [("Tea", 2, 3, 1, 4)]
    assert ("total_revenue", 6) in rows(shop.later().report(), "metric", "value")


@pytest.mark.parametrize("command", [Commands.load, Commands.run])
def test_load_fails_and_preserves_table_when_all_files_are_rejected(
    spark, tmp_path, command
):
    shop = Shop(spark, tmp_path)
    shop.deliver("a.csv", "1,,,,,,,,,,2.50")
    shop.later().load()
    # This malformed record is synthetic.
    shop.deliver("a.csv", "one,,,,,,,,,,2.50")
    with pytest.raises(NothingToLoadError):
        command(shop.later())
    store = shop.later().store
    assert rows(store.read(), "id") == [(1,)] and rows(
        store.load_log.read(), "status"
    ) == [("loaded",)]


def test_extra_columns_support_type_inference_and_export(spark, tmp_path):
    shop = Shop(spark, tmp_path)
    (shop.raw / "a.csv").write_text(f"{HEADER},lane\n1,,,,,,,,,,2.50,3")
    assert rows(shop.later().types(), "column_name", "column_type")[-1] == (
        "lane",
        "BIGINT",
    )
    shop.later().load()
    assert rows(shop.later().extras(["lane"]), "lane") == [(3,)]
    assert rows(shop.later().export("csv"), "extras") == [('{"lane":"3"}',)]


def test_watch_fails_until_interrupted_load_is_rerun(spark, tmp_path):
    shop = Shop(spark, tmp_path)
    shop.deliver("a.csv", "1,,,,,,,,,,2.50")
    shop.later().load()
    # Simulate a second load that overwrote the table but was interrupted before overwriting the load log.
    store = shop.later().store
    store.sales.replace(store.read(), source_version=1)
    with pytest.raises(StreamingQueryException, match="run it again"):
        shop.later().watch(None)
    shop.later().load()
    shop.later().watch(None)
    assert store.read().count() == 1


def test_full_run_handles_largest_loadable_values(spark, tmp_path):
    shop = Shop(spark, tmp_path)
    extreme_record = "1,2024-05-06,,7,,,Ink,9000000000000000000,1,1,5"
    shop.deliver(
        "a.csv",
        extreme_record,
        extreme_record,
        "2,2024-05-06,,8,,,Tea,3,0.5,0.1,1.5",
        f"3,,,,,,,,,,{10**40}",
    )
    assert shop.later().run().count() == 22
    statement = "SELECT category, profit, items_sold FROM category_profit JOIN category_overview USING (category)"
    assert sorted(rows(shop.later().sql(statement))) == [
        ("Ink", -1.8e19, None),
        ("Tea", 1.2, 3),
    ]
