import json
import logging
from datetime import date
from pathlib import Path

import pytest

from tests.support import rows
from tillwise.cli import main
from tillwise.settings import DEFAULT_SETTINGS, load_settings

EQUIVALENT_SETTINGS = {
    "json": '{"as_of": "2024-06-30", "filters": {"exclude_refunds": false}, "saved_queries": {"one": "SELECT 1"}}',
    "toml": 'as_of = 2024-06-30\nfilters.exclude_refunds = false\nsaved_queries.one = "SELECT 1"',
    "yaml": "as_of: 2024-06-30\nfilters: {exclude_refunds: false}\nsaved_queries: {one: SELECT 1}",
}


@pytest.mark.parametrize("kind", EQUIVALENT_SETTINGS)
def test_settings_file_overrides_only_specified_keys(tmp_path, kind):
    if kind == "yaml":
        pytest.importorskip("yaml")
    path = tmp_path / f"settings.{kind}"
    path.write_text(EQUIVALENT_SETTINGS[kind])
    settings = load_settings(path)
    assert settings.as_of == date(2024, 6, 30)
    assert (
        settings.filters.exclude_refunds,
        settings.filters.max_transaction_value,
    ) == (False, 10000)
    assert set(settings.saved_queries) == {"one", "top_customers", "monthly_sales"}


def test_example_settings_match_defaults():
    example = load_settings(Path(__file__).parents[1] / "settings.example.toml")
    for name in (
        "as_of",
        "sales_table",
        "default_margin",
        "files_per_batch",
        "filters",
        "segments",
    ):
        assert getattr(example, name) == getattr(DEFAULT_SETTINGS, name)


@pytest.mark.parametrize(
    ("values", "message"),
    [
        ({"outptu_dir": "x"}, "outptu_dir"),
        ({"filters": {"minimum": 1}}, "minimum"),
        ({"filters": {"min_transaction_value": 20000}}, "must not exceed"),
        ({"filters": 3}, "expected names with values"),
        ({"default_margin": 35}, "between 0 and 1"),
        ({"files_per_batch": 0}, "at least 1"),
        ({"sales_table": "../sales"}, "letters"),
        ({"as_of": "31.12.2024"}, "31.12.2024"),
    ],
)
def test_invalid_settings_are_rejected(tmp_path, values, message):
    (tmp_path / "settings.json").write_text(json.dumps(values))
    with pytest.raises(ValueError, match=message):
        load_settings(tmp_path / "settings.json")


def test_end_to_end_from_synthetic_sales_to_report(outputs, tmp_path, capsys):
    raw_dir = outputs.folder("exports", "generated_sales_csv", "current")
    (tmp_path / "settings.json").write_text(
        json.dumps({"raw_dir": raw_dir, "output_dir": outputs.root})
    )

    def run_cli(*args):
        assert main([*args, "--settings", str(tmp_path / "settings.json")]) == 0
        return capsys.readouterr().out

    run_cli(
        "generate", "--records", "345", "--start", "2024-05-01", "--end", "2024-06-01"
    )
    assert "segment_profit" in run_cli("run", "--show", "30")
    assert "345" in run_cli("sql", "SELECT count(*) FROM retail_sales")
    assert "basic_stats" not in run_cli("analyse", "--family", "time_analysis")
    status = {
        Path(entry["table"]).name: entry for entry in json.loads(run_cli("status"))
    }
    assert [
        len(status[name]["unused_folders"]) for name in ("basic_stats", "monthly_sales")
    ] == [0, 1]
    assert "|2024-05|345|2024-05-01|2024-05-31|" in run_cli(
        "export", "parquet"
    ).replace(" ", "")
    run_cli("report")
    (report_path,) = Path(outputs.folder("reports")).glob("*.txt")
    assert outputs.table("retail_sales").folder in report_path.read_text(
        encoding="utf-8"
    )


def test_load_table_infers_schema_of_arbitrary_csv(outputs, tmp_path):
    path = tmp_path / "branches.csv"
    path.write_text(
        'branch,name,opened,opens_at,area\n1,"The ""Old"" Mill",2020-02-29,08:00:00,85.5\n2,,,,90\n'
    )
    assert (
        main(
            [
                "load-table",
                "branches",
                "--raw-dir",
                str(path),
                "--output-dir",
                outputs.root,
            ]
        )
        == 0
    )
    branches_df = outputs.table("branches").read()
    assert [dtype for _, dtype in branches_df.dtypes] == [
        "bigint",
        "string",
        "date",
        "string",
        "double",
    ]
    assert rows(branches_df) == [
        (1, 'The "Old" Mill', date(2020, 2, 29), "08:00:00", 85.5),
        (2, None, None, None, 90),
    ]


def test_query_command_supports_as_of_and_save_as(data_dirs, outputs):
    options = [
        "--data-dir",
        data_dirs["sample"],
        "--output-dir",
        outputs.root,
        "--as-of",
        "2030-01-01",
    ]
    assert main(["query", "rfm_segments", *options, "--save-as", "segments"]) == 0
    assert set(rows(outputs.table("segments").read(), "avg_recency_score")) == {(1,)}


@pytest.mark.parametrize(
    "command",
    [
        "run",
        "load",
        "salvage",
        "load-json",
        "watch",
        "analyse",
        "report",
        "charts",
        "weekly",
    ],
)
def test_missing_input_returns_nonzero_exit_code(outputs, tmp_path, caplog, command):
    missing_dir = str(tmp_path / "absent")
    assert (
        main(
            [
                command,
                "--raw-dir",
                missing_dir,
                "--data-dir",
                missing_dir,
                "--output-dir",
                outputs.root,
            ]
        )
        == 1
    )
    assert f"not found: {missing_dir}" in caplog.text


def test_failure_is_written_to_log_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(logging.getLogger("tillwise"), "handlers", [])
    log_file = tmp_path / "logs" / "nightly.log"
    (tmp_path / "settings.json").write_text(
        json.dumps({"log_file": str(log_file), "raw_dir": str(tmp_path / "raw")})
    )
    assert main(["load", "--settings", str(tmp_path / "settings.json")]) == 1
    assert "ERROR tillwise: load failed" in log_file.read_text(encoding="utf-8")


def test_list_command_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "Which categories earn the most." in capsys.readouterr().out
