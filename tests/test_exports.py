"""Check exports with non-Spark readers and exact round trips."""

import csv
import json
import logging
from datetime import date, datetime
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from tests.support import create_df, get_physical_plan, rows
from tillwise.plans import publishing
from tillwise.sources import exports, files

# Synthetic text: all short strings of CSV and JSON special characters, plus a few other edge cases.
TEXTS = [
    "".join(chars)
    for length in (1, 2, 3)
    for chars in product('a,"\\\n\r \t#', repeat=length)
]
TEXTS += [
    None,
    "",
    "null",
    "\\N",
    "Café",
    "Café",
    "\U0001f375",
    " ",
    "﻿a",
    "\x00",
    "a\x00b",
    "x" * 70_000,
]
SALES = [
    {
        "id": 2**63 - 1 - i,
        "sale_date": [date(2024, 2, 29), date(2023, 12, 1), None][i % 3],
        "sale_time": "25:10:00",
        "category": text,
        "total_sale": [0.07, -12345678901.23, 1e7, None][i % 4],
        "is_refund": [True, None][i % 2],
        "received_at": datetime(2024, 3, 31, 2, 30, 0, i),
    }
    for i, text in enumerate(TEXTS)
]


def list_exported_files(outputs, name, suffix):
    return sorted(
        Path(
            exports.get_current_export_path(
                outputs.spark, outputs.folder("exports", name)
            )
        ).rglob(f"*.{suffix}")
    )


def read_csv_records(paths):
    records = []
    for path in paths:
        with path.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file, strict=True)
    return records


def read_json_records(paths):
    return [
        json.loads(line) for path in paths for line in path.read_bytes().splitlines()
    ]


def test_csv_round_trip_is_lossless_except_for_empty_strings(spark, outputs):
    publishing.export_sales_csv(create_df(spark, [{"id": 0}]), outputs)
    actual = publishing.export_sales_csv(create_df(spark, SALES), outputs)
    expected = create_df(
        spark, [sale | {"category": sale["category"] or None} for sale in SALES]
    )
    assert sorted(rows(actual)) == sorted(rows(expected))
    records = read_csv_records(list_exported_files(outputs, "sales_csv", "csv"))
    assert {int(r["id"]): r["category"] for r in records} == {
        s["id"]: s["category"] or "" for s in SALES
    }
    assert {r["total_sale"] for r in records} == {
        "0.07",
        "-12345678901.23",
        "10000000.00",
        "",
    }


def test_json_round_trip_is_lossless_and_writes_explicit_nulls(spark, outputs):
    sales = create_df(spark, SALES)
    publishing.export_sales_json(create_df(spark, [{"id": 0}]), outputs)
    assert sorted(rows(publishing.export_sales_json(sales, outputs))) == sorted(
        rows(sales)
    )
    records = read_json_records(list_exported_files(outputs, "sales_json", "json"))
    assert all(list(record) == sales.columns for record in records)
    assert {
        r["id"]: (r["category"], datetime.fromisoformat(r["received_at"]))
        for r in records
    } == {s["id"]: (s["category"], s["received_at"]) for s in SALES}


def test_parquet_export_is_compressed_and_partitioned_by_month(spark, outputs):
    sales = create_df(spark, SALES)
    export_dir = outputs.folder("exports", "sales_parquet")
    publishing.export_sales_parquet(
        create_df(spark, [{"sale_date": date(2020, 1, 1)}]), outputs
    )
    summary = publishing.export_sales_parquet(sales, outputs)
    assert set(rows(summary, "month")) == {("2024-02",), ("2023-12",), (None,)}
    paths = list_exported_files(outputs, "sales_parquet", "parquet")
    assert [path.parent.name for path in paths] == [
        "month=2023-12",
        "month=2024-02",
        "month=undated",
    ]
    assert pq.read_metadata(paths[0]).row_group(0).column(0).compression == "ZSTD"
    actual = exports.read_parquet(spark, export_dir, sales.schema)
    assert sorted(rows(actual.drop("month"))) == sorted(rows(sales))
    assert "PartitionFilters: []" not in get_physical_plan(
        actual.filter("month = '2024-02'")
    )


def test_failed_export_preserves_previous_export(spark, tmp_path):
    df = spark.range(3)
    exports.write_json(df, str(tmp_path))
    with pytest.raises(PySparkException):
        exports.write_json(
            df.withColumn("id", expr("if(id = 2, raise_error('stop'), 9)")),
            str(tmp_path),
        )
    assert sorted(rows(exports.read_json(spark, str(tmp_path), df.schema))) == [
        (0,),
        (1,),
        (2,),
    ]


def test_interruption_between_renames_keeps_previous_export_readable(
    spark, tmp_path, monkeypatch
):
    export_dir = str(tmp_path)
    original_rename = files.rename
    for row_count in (1, 2):
        exports.write_json(spark.range(row_count), export_dir)

    def fail_on_second_rename(session, source, target):
        if target == f"{export_dir}/current":
            raise InterruptedError
        original_rename(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "rename", fail_on_second_rename)
        exports.write_json(spark.range(3), export_dir)
    assert exports.read_json(spark, export_dir, spark.range(0).schema).count() == 2
    exports.write_json(spark.range(4), export_dir)
    assert exports.read_json(spark, export_dir, spark.range(0).schema).count() == 4


def test_prepared_dataset_is_profiled_and_exported_idempotently_as_json_and_csv(
    spark, outputs, caplog
):
    caplog.set_level(logging.INFO, "tillwise")
    margins = create_df(spark, [{"category": "Tea", "margin": 0.5}], "category_margins")
    till_sales = [
        {
            "id": 1,
            "sale_date": date(2024, 5, 6),
            "category": "Tea",
            "quantity": 3,
            "price_per_unit": 5.35,
        },
        {"id": 2, "category": "tea", "quantity": -1, "price_per_unit": 0.1},
        {"id": 3, "quantity": 1},
    ]
    for _ in range(2):
        publishing.prepare_sales_dataset(
            create_df(spark, till_sales, "till_sales"), margins, outputs
        )
    json_records = read_json_records(
        list_exported_files(outputs, "prepared_sales_json", "json")
    )
    assert sorted(
        (r["id"], r["sale_date"], r["cogs"], r["total_sale"]) for r in json_records
    ) == [
        (1, "2024-05-06", 2.68, 16.05),
        (2, None, 0.07, -0.1),
        (3, None, None, None),
    ]
    csv_records = read_csv_records(
        list_exported_files(outputs, "prepared_sales_csv", "csv")
    )
    assert sorted((r["id"], r["cogs"]) for r in csv_records) == [
        ("1", "2.68"),
        ("2", "0.07"),
        ("3", ""),
    ]
    for message in (
        "row_count=3",
        "total_sales=15.95",
        "value=Tea, frequency=1",
        "first_records: id=1",
    ):
        assert message in caplog.text
