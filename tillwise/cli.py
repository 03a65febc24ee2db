"""The command line: ``python -m tillwise COMMAND``. The exit status is 1 if any stage of a command fails."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.reporting import CHART_INPUTS
from tillwise.plans import adhoc_sql, analyses, full_run, loading, publishing, reports
from tillwise.plans.outputs import Outputs
from tillwise.queries import discover_queries
from tillwise.session import build_session
from tillwise.settings import DEFAULT_SETTINGS, Settings, load_settings, parse_day
from tillwise.sources import csv_files, files, json_files, synthetic, tables
from tillwise.streaming.csv_folder import CsvFolderWatcher

_EXPORTS = {
    "csv": publishing.export_sales_csv,
    "json": publishing.export_sales_json,
    "parquet": publishing.export_sales_parquet,
}
_LOG_FORMAT = "%(asctime)s %(levelname)s %(name)s: %(message)s"

_log = logging.getLogger("tillwise")


class Commands:
    """One method per command. Each returns the rows to show, if any."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.outputs = Outputs(spark, settings.output_dir)
        self.store = loading.SalesStore(self.outputs, settings.sales_table)

    def run(self) -> DataFrame:
        """Load the raw CSV files, filter them, and store all analyses and the chart data."""
        return full_run.full_sales_run(self._raw_lines(), self.outputs, self.settings)

    def load(self) -> DataFrame:
        """Replace the stored sales table with the flawless raw CSV files."""
        table = self.settings.sales_table
        decimals = self.settings.money_decimals
        return loading.load_sales_csv(self._raw_lines(), self.outputs, table, decimals)

    def types(self) -> DataFrame:
        """Find the type of every column of the raw CSV files."""
        return loading.infer_csv_types(self._raw_lines(), self.outputs).orderBy(
            "file_name", "column_position"
        )

    def extras(self, names: list[str]) -> DataFrame:
        """Show the loaded sales with some of their files' further columns, typed."""
        return csv_files.with_typed_extras(self.store.read(), names).drop("extras")

    def salvage(self) -> DataFrame:
        """Store the good records of the raw CSV files, and quarantine the bad lines."""
        return loading.quarantine_csv_lines(self._raw_lines(), self.outputs)

    def load_json(self) -> DataFrame:
        """Store the valid records of the raw JSON files, and quarantine the rest."""
        return loading.load_sales_json(
            json_files.read_json_bodies(self.spark, self.settings.raw_dir), self.outputs
        )

    def load_table(self, name: str) -> DataFrame:
        """Store raw CSV files with any columns as a table for SQL, with inferred types."""
        rows = csv_files.read_any_csv(self.spark, self.settings.raw_dir)
        return loading.register_sales_table(rows, self.outputs, name)

    def watch(self, every: str | None) -> DataFrame | None:
        """Append the CSV files that are new in the raw folder to the stored sales table."""
        job = CsvFolderWatcher(
            self.outputs, self.settings.sales_table, self.settings.raw_dir
        )
        job.start(job.arrivals(self.settings.files_per_batch), every).awaitTermination()
        return job.read() if job.store.load_log.exists() else None

    def analyse(self, family: list[str] | None) -> DataFrame:
        """Store the standard analyses of the sales table."""
        _, sales = self._sales()
        return analyses.run_all_analyses(
            sales, self.outputs, self.settings, family or analyses.FAMILIES
        )

    def report(self) -> DataFrame:
        """Write the sales report to a dated text file."""
        source, sales = self._sales()
        return reports.write_sales_report(sales, source, self.outputs, self.settings)

    def charts(self) -> DataFrame:
        """Write the data of the four standard charts."""
        _, sales = self._sales()
        results = analyses.analyse(sales, CHART_INPUTS, self.settings)
        return reports.write_chart_data(results, self.outputs, self.settings.as_of)

    def weekly(self, week: list[date] | None) -> DataFrame:
        """Store the weekly figures."""
        _, sales = self._sales()
        return reports.store_weekly_report(sales, self.outputs, week or ())

    def sql(self, statement: str) -> DataFrame:
        """Run a Spark SQL statement, or the saved one of that name, on the input tables and all that is stored."""
        text = self.settings.saved_queries.get(statement, statement)
        adhoc_sql.register_tables(
            self.spark, text, self.settings.data_dir, self.settings
        )
        return adhoc_sql.custom_query(self.spark, text)

    def query(self, name: str) -> DataFrame:
        """Run one of the named queries on the input tables, and on the stored sales table if there is one."""
        function = discover_queries()[name]
        options = (
            {"settings": self.settings}
            if "settings" in inspect.signature(function).parameters
            else {}
        )
        with (
            tables.override_input_table(self.store.sales, "retail_sales")
            if self.store.sales.exists()
            else nullcontext()
        ):
            return function(self.spark, self.settings.data_dir, **options)

    def export(self, file_format: str) -> DataFrame:
        """Export the sales table for other tools, in place of the earlier export."""
        _, sales = self._sales()
        return _EXPORTS[file_format](sales, self.outputs)

    def generate(self, records: int, start: date, end: date, seed: int) -> DataFrame:
        """Invent sales, profile them, and publish them as CSV and JSON."""
        sales = synthetic.generate_sales(self.spark, records, start, end, seed)
        return publishing.publish_dataset(sales, self.outputs, "generated_sales")

    def status(self) -> None:
        """Print each stored table's version, and the folders that it no longer uses, as JSON."""
        print(json.dumps(self.outputs.status(), indent=1))

    def _raw_lines(self) -> DataFrame:
        return csv_files.read_csv_lines(self.spark, self.settings.raw_dir)

    def _sales(self) -> tuple[str, DataFrame]:
        """The location and the rows of the loaded sales table or, if none was loaded, of the input table."""
        path = tables.get_table_path(self.settings.data_dir, "retail_sales")
        if self.store.sales.exists():
            return self.store.sales.folder, self.store.read()
        files.require_path(
            self.spark, path, "no sales have been loaded yet, and the input table was"
        )
        return path, tables.read_sales(self.spark, self.settings.data_dir)


def _table_name(text: str) -> str:
    if not text.isidentifier():
        raise argparse.ArgumentTypeError(
            "a table name must consist of letters, digits and underscores"
        )
    return text


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--settings", metavar="FILE", help="a settings file in JSON, TOML or YAML"
    )
    common.add_argument("--data-dir", help="the folder of the input tables")
    common.add_argument(
        "--raw-dir", help="the delivered files: a folder, a file or a glob pattern"
    )
    common.add_argument(
        "--output-dir", help="where tables, results, reports and exports go"
    )
    common.add_argument(
        "--as-of", type=parse_day, help="the reporting date: yyyy-MM-dd or 'today'"
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    common.add_argument(
        "--save-as",
        type=_table_name,
        metavar="TABLE",
        help="also store the whole result as this",
    )

    parser = argparse.ArgumentParser(
        prog="tillwise", description="Retail sales analytics as Spark jobs."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def add(method: Callable) -> argparse.ArgumentParser:
        name = method.__name__.replace("_", "-")
        purpose = method.__doc__
        command = commands.add_parser(
            name, parents=[common], help=purpose, description=purpose
        )
        command.set_defaults(method=method)
        return command

    for method in (
        Commands.run,
        Commands.load,
        Commands.salvage,
        Commands.load_json,
        Commands.types,
    ):
        add(method)
    add(Commands.extras).add_argument("names", nargs="+", metavar="COLUMN")
    add(Commands.load_table).add_argument("name", type=_table_name)
    add(Commands.watch).add_argument(
        "--every", help="keep watching at this interval, such as '1 minute'"
    )
    add(Commands.analyse).add_argument(
        "--family", action="append", choices=analyses.FAMILIES, help="only this one"
    )
    add(Commands.report)
    add(Commands.charts)
    add(Commands.weekly).add_argument(
        "--week", action="append", type=parse_day, help="only the week of this day"
    )
    add(Commands.sql).add_argument("statement")
    add(Commands.query).add_argument("name", choices=discover_queries(), metavar="NAME")
    add(Commands.export).add_argument("file_format", choices=_EXPORTS)
    generate = add(Commands.generate)
    generate.add_argument("--records", type=int, default=10_000)
    generate.add_argument(
        "--start", type=parse_day, default=synthetic.START, help="the first day"
    )
    generate.add_argument(
        "--end", type=parse_day, default=synthetic.END, help="the day after the last"
    )
    generate.add_argument("--seed", type=int, default=42)
    add(Commands.status)
    return parser


def _resolve_settings(arguments: argparse.Namespace) -> Settings:
    """The settings file, if there is one, overruled by the options on the command line."""
    settings = (
        load_settings(arguments.settings) if arguments.settings else DEFAULT_SETTINGS
    )
    given = {
        name: getattr(arguments, name)
        for name in ("data_dir", "raw_dir", "output_dir", "as_of")
    }
    return replace(
        settings, **{name: value for name, value in given.items() if value is not None}
    )


def _configure_logging(settings: Settings) -> None:
    _log.setLevel(settings.log_level)
    if settings.log_file:
        Path(settings.log_file).parent.mkdir(parents=True, exist_ok=True)
        to_file = logging.FileHandler(settings.log_file, encoding="utf-8")
        to_file.setFormatter(logging.Formatter(_LOG_FORMAT))
        _log.addHandler(to_file)


def _execute(arguments: argparse.Namespace) -> None:
    settings = _resolve_settings(arguments)
    _configure_logging(settings)
    commands = Commands(build_session(options=settings.spark), settings)
    _, *own_options = inspect.signature(arguments.method).parameters
    result = arguments.method(
        commands, **{name: getattr(arguments, name) for name in own_options}
    )
    if result is None:
        return
    if arguments.save_as:
        result = commands.outputs.store(arguments.save_as, result)
    result.show(arguments.show, truncate=60)


def main(argv: Sequence[str] | None = None) -> int:
    arguments = build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, function in sorted(discover_queries().items()):
            print(f"{name:<32}{function.__doc__}")
        return 0
    logging.basicConfig(format=_LOG_FORMAT)
    try:
        _execute(arguments)
    except Exception as error:
        _log.error(
            "%s failed: %s",
            arguments.command,
            error,
            exc_info=_log.isEnabledFor(logging.DEBUG),
        )
        return 1
    return 0
