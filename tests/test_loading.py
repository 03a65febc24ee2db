"""Tests for CSV and JSON ingestion. All sales records, including the malformed ones, are synthetic."""

import json
import logging
from datetime import date

import pytest

from tests.shops import make_csv_line_records
from tests.support import create_df, rows
from tillwise.plans import loading
from tillwise.plans.analyses import analyse
from tillwise.schema import SALE_COLUMNS
from tillwise.session import session_options
from tillwise.settings import Settings
from tillwise.sources import csv_files, files, json_files

HEADER = ",".join(SALE_COLUMNS)
RECORD = '1,2024-02-29,9:05:07,7,"",30," Łyżki, 12"" ",-2,0.50,.4,-1'
VALUES = (
    1,
    date(2024, 2, 29),
    "09:05:07",
    7,
    None,
    30,
    ' Łyżki, 12" ',
    -2,
    0.5,
    0.4,
    -1.0,
)


def lines(spark, **lines_by_file):
    return create_df(spark, make_csv_line_records(lines_by_file), "sales_csv_lines")


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name, count in (("long.csv", 2000), ("short.csv", 3)):
        (tmp_path / name).write_text(
            "".join(f"{n}\r\n" if n % 7 else "\r\n" for n in range(1, count + 1))
        )
    with session_options(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = csv_files.read_csv_lines(spark, str(tmp_path)).collect()
    assert sorted(row.line_no for row in actual) == sorted([*range(1, 2001), 1, 2, 3])
    assert all(
        row.line_text == (str(row.line_no) if row.line_no % 7 else "") for row in actual
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    note = 'a "long" note, ' * 5000
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{RECORD}\n", encoding="utf-8-sig")
    (tmp_path / "b.csv").write_text(
        f'note,{HEADER}\n"' + note.replace('"', '""') + f'",{RECORD}', encoding="utf-8"
    )
    actual = sorted(
        rows(csv_files.read_sales_csv(spark, str(tmp_path))),
        key=lambda row: len(row[-1]),
    )
    assert actual == [(*VALUES, {}), (*VALUES, {"note": note})]


def test_read_error_reports_missing_path_or_first_bad_line(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing.csv"):
        csv_files.read_sales_csv(spark, str(tmp_path / "nothing.csv"))
    (tmp_path / "a.csv").write_text(
        f"{HEADER}\n{RECORD}\n\n1,2\nx{RECORD}\n", encoding="utf-8"
    )
    with pytest.raises(ValueError, match="a.csv, line 4: malformed"):
        csv_files.read_sales_csv(spark, str(tmp_path))


def test_load_preserves_extra_columns_and_logs_file_status(spark, outputs, caplog):
    caplog.set_level(logging.INFO, "tillwise")
    lines_with_extras = [f"{HEADER},a.b,ID,a.b,", f"{RECORD},p,q,r,s"]
    lines_df = lines(
        spark, good=lines_with_extras, cut=[HEADER, RECORD, "1,2"], headed=["id"]
    )
    loading.load_sales_csv(lines_df, outputs, "delivered")
    assert spark.table("delivered").first().asDict() == {
        **dict(zip(SALE_COLUMNS, VALUES)),
        "file_name": "good",
        "extras": {"a.b": "p", "ID": "q", "a.b#14": "r", "#15": "s"},
    }
    load_log = rows(
        outputs.table("delivered_load_log").read(),
        "file_name",
        "reason",
        "first_bad_line",
    )
    assert sorted(load_log) == [
        ("cut", "malformed", 3),
        ("good", None, None),
        ("headed", "bad_header", 1),
    ]
    for message in (
        "refused: file_name=cut",
        "refused: file_name=headed",
        "rows=1",
        "sale_date: date, nullable=True",
    ):
        assert message in caplog.text


def test_extra_columns_do_not_collide_with_internal_names(spark, outputs):
    lines_df = lines(
        spark, a=[f"{HEADER},_part,categories,sale_rows", f"{RECORD},p,q,r"]
    )
    loaded_df = loading.load_sales_csv(lines_df, outputs, "delivered")
    loaded_df = csv_files.with_typed_extras(
        loaded_df, ["_part", "categories", "sale_rows"]
    ).drop("file_name", "extras")
    assert rows(loaded_df) == [(*VALUES, "p", "q", "r")]
    assert rows(
        analyse(loaded_df, ["basic_stats"])["basic_stats"],
        "total_records",
        "unique_categories",
    ) == [(1, 1)]


def test_load_overwrites_table_atomically(spark, outputs, monkeypatch):
    loading.load_sales_csv(
        lines(spark, a=[HEADER, RECORD, RECORD]), outputs, "delivered"
    )
    create_text = files.create_text

    def interrupt_before_commit(spark, path, text):
        if "/delivered/" in path:
            raise InterruptedError
        create_text(spark, path, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_text", interrupt_before_commit)
        loading.load_sales_csv(lines(spark, b=[HEADER, RECORD]), outputs, "delivered")
    assert rows(outputs.table("delivered").read(), *SALE_COLUMNS) == [VALUES, VALUES]
    reloaded_df = loading.load_sales_csv(
        lines(spark, b=[HEADER, RECORD]), outputs, "delivered"
    )
    assert rows(reloaded_df, *SALE_COLUMNS) == [VALUES]


def test_load_supports_many_distinct_extra_columns(spark, outputs):
    lines_df = lines(
        spark,
        **{f"file {n}": [f"{HEADER},extra {n}", f"{RECORD},{n}"] for n in range(1001)},
    )
    actual = rows(
        loading.load_sales_csv(lines_df, outputs, "delivered"), "file_name", "extras"
    )
    assert dict(actual) == {f"file {n}": {f"extra {n}": str(n)} for n in range(1001)}


def test_schema_inference_selects_narrowest_compatible_type(spark, outputs):
    columns = {
        "ID": ("+5", "", "BIGINT", 5),
        "weight": ("7", "9223372036854775808", "DOUBLE", 7.0),
        "due": ("2024-02-29", "0001-01-01", "DATE", date(2024, 2, 29)),
        "opens": ("8:00:00", "23:59:59", "TIME", "08:00:00"),
        "mixed": ("1", " 1", "VARCHAR", "1"),
        "unused": ('""', "", "VARCHAR", None),
    }
    first_row, second_row, expected_types, expected_values = zip(*columns.values())
    records = [[HEADER, *columns], [RECORD, *first_row], ["2", *[""] * 10, *second_row]]
    lines_df = lines(spark, a=[",".join(fields) for fields in records])
    inferred_types = dict(
        rows(csv_files.infer_column_types(lines_df), "column_name", "column_type")
    )
    assert tuple(inferred_types[name] for name in columns) == expected_types
    typed_df = csv_files.with_typed_extras(
        loading.load_sales_csv(lines_df, outputs, "delivered"), columns
    )
    assert repr(rows(typed_df.filter("id = 1"), "ID_", *list(columns)[1:])) == repr(
        [expected_values]
    )


def test_sub_cent_amounts_log_warning_and_are_preserved_at_higher_precision(
    spark, outputs, caplog
):
    loaded_df = loading.load_sales_csv(
        lines(spark, a=[HEADER, *["1,,,7,,,,1000,0.01,0.004,10.005"] * 5]),
        outputs,
        "pins",
    )
    assert "5 sales have amounts that analyses round to 2 decimals" in caplog.text
    results = analyse(loaded_df, settings=Settings(money_decimals=4))
    assert rows(results["overall_profit"], "total_cogs", "total_profit") == [
        (20, 30.025)
    ]
    assert rows(
        results["top_profitable_products"], "unit_profit", "unit_margin_pct"
    ) == [(0.006, 60)]
    assert rows(results["basic_stats"], "total_revenue", "avg_transaction") == [
        (50.025, 10.01)
    ]
    assert [df.dtypes for df in results.values()] == [
        df.dtypes for df in analyse(loaded_df).values()
    ]


def test_out_of_range_json_numbers_do_not_affect_other_records(spark, outputs):
    digits = "7" * 1200
    elements = ['{"id": 1}', f'{{"id": {digits}}}', '{"cogs": 1e999}']
    elements.append(f'{{"id": 4, "other": {digits}, "category": "{digits}"}}')
    bodies_df = create_df(
        spark,
        [{"file_name": "a", "body": f"[{', '.join(elements)}]"}],
        "sales_json_files",
    )
    assert sorted(
        rows(loading.load_sales_json(bodies_df, outputs), "id", "category")
    ) == [(1, None), (4, digits)]
    assert sorted(
        rows(outputs.table("json_quarantine").read(), "record_no", "column_name")
    ) == [(2, "id"), (3, "cogs")]


def test_every_csv_record_is_loaded_or_quarantined(spark, outputs):
    lines_df = lines(
        spark,
        mixed=[HEADER, RECORD, "", HEADER, f'"{RECORD}', RECORD],
        bare=[HEADER],
        odd=["id", "1"],
    )
    quarantined_df = loading.quarantine_csv_lines(lines_df, outputs)
    assert sorted(rows(quarantined_df)) == [
        ("mixed", 4, "bad_value", "id", HEADER),
        ("mixed", 5, "malformed", None, f'"{RECORD}'),
        ("odd", 2, "bad_header", None, "1"),
    ]
    assert set(rows(outputs.table("salvaged_sales").read())) == {
        (*VALUES, "mixed", 2),
        (*VALUES, "mixed", 6),
    }
    assert sorted(rows(outputs.table("csv_salvage_log").read())) == [
        ("bare", 0, 0),
        ("mixed", 2, 2),
        ("odd", 0, 1),
    ]


def test_invalid_json_is_quarantined_and_valid_records_are_loaded(
    spark, outputs, tmp_path
):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    elements = [
        {"id": 1, "gender": "", "category": "Café"},
        {"id": "2"},
        3,
        {"id": 2**63 - 1, "sale_time": "9:05:07"},
    ]
    (raw_dir / "a.json").write_text(json.dumps(elements, indent=2))
    (raw_dir / "b.json").write_text('[{"id": 5}], 0]')
    (raw_dir / "c.json").write_text(
        '[{"id": "first", "id": 6, "till": {"lane": 1, "lane": 2}}]'
    )
    loaded_df = loading.load_sales_json(
        json_files.read_json_bodies(spark, str(raw_dir)), outputs
    )
    assert sorted(
        rows(loaded_df, "id", "record_no", "gender", "category", "sale_time")
    ) == [
        (1, 1, "", "Café", None),
        (6, 1, None, None, None),
        (2**63 - 1, 4, None, None, "09:05:07"),
    ]
    assert {
        (name[-6:], *rest)
        for name, *rest in rows(outputs.table("json_quarantine").read())
    } == {
        ("a.json", 2, "bad_value", "id", '{"id":"2"}'),
        ("a.json", 3, "not_an_object", None, "3"),
        ("b.json", None, "unreadable_file", None, '[{"id": 5}], 0]'),
    }
