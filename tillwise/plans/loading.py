"""Ingest CSV and JSON files into stored tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull, isnull, when

from tillwise.functions.money import CENT_DECIMALS
from tillwise.operators.joins import lookup_join
from tillwise.operators.totals import check_amounts
from tillwise.plans.outputs import Outputs, log_rows
from tillwise.schema import SALE_COLUMNS
from tillwise.sources import csv_files, json_files
from tillwise.sources.stored import StoredTable
from tillwise.sources.workspace import materialize

_LOAD = "load"

_log = logging.getLogger(__name__)


class NothingToLoadError(ValueError):
    """Raised when no input file passes validation."""


class SalesStore:
    """The shared sales table and its load log. Batch loads overwrite it, streams append and all commands read it.

    Each row has the sale columns, its ``file_name`` and an ``extras`` map of that file's additional columns.
    ``<name>_load_log`` records each file's validation result. Each appending stream uses a distinct ``source``.
    """

    def __init__(self, outputs: Outputs, name: str, source: str = _LOAD):
        self.name = name
        self.sales, self.load_log = (
            StoredTable(outputs.spark, outputs.table(table).folder, source=source)
            for table in (name, f"{name}_load_log")
        )

    def read(self) -> DataFrame:
        if not self.sales.exists():
            raise FileNotFoundError(
                f"no sales have been loaded into {self.sales.folder} yet"
            )
        return self.sales.read()

    def replace(self, lines: DataFrame, may_refuse_all: bool) -> None:
        """Overwrite the table with the valid files in ``lines``. Requires at least one unless ``may_refuse_all``."""
        csv_lines, file_results = _validate_files(lines)
        if not may_refuse_all and file_results.filter("accepted").isEmpty():
            raise NothingToLoadError(
                f"no file was accepted, so {self.name} stays as it was"
            )
        version = self.sales.commit().version
        self.sales.replace(
            csv_lines.accepted_records(file_results), source_version=version
        )
        self.load_log.replace(_build_log_entries(file_results), source_version=version)

    def append(self, lines: DataFrame, batch_id: int) -> None:
        """Append the valid files in ``lines`` that are not yet in the load log. Idempotent per ``batch_id``."""
        if self.load_log.has_applied(batch_id):
            return
        if self.sales.commit().source_versions.get(
            _LOAD
        ) != self.load_log.commit().source_versions.get(_LOAD):
            raise RuntimeError(
                f"the last load of {self.name} was stopped before it wrote its log; run it again"
            )
        if self.load_log.exists():
            lines = materialize(lines)
            seen_files = self.load_log.read().join(
                lines.select("file_name").distinct(), "file_name", "semi"
            )
            lines = lookup_join(
                lines,
                materialize(seen_files.select("file_name")),
                "file_name",
                how="anti",
            )
        csv_lines, file_results = _validate_files(lines)
        if not self.sales.has_applied(batch_id):
            self.sales.append(csv_lines.accepted_records(file_results), batch_id)
        self.load_log.append(_build_log_entries(file_results), batch_id)


def _validate_files(lines: DataFrame) -> tuple[csv_files.DeliveredLines, DataFrame]:
    csv_lines = csv_files.DeliveredLines(lines)
    file_results = materialize(csv_files.summarise_file_validation(csv_lines.checked()))
    log_rows(
        "refused",
        file_results.filter(~col("accepted")).drop("accepted", "revenue"),
        logging.WARNING,
    )
    return csv_lines, file_results


def _build_log_entries(file_results: DataFrame) -> DataFrame:
    is_accepted = col("accepted")
    return file_results.select(
        "file_name",
        when(is_accepted, "loaded").otherwise("refused").alias("status"),
        "record_count",
        when(is_accepted, col("record_count")).otherwise(0).alias("loaded_rows"),
        when(is_accepted, col("revenue")).alias("revenue"),
        "reason",
        "first_bad_line",
    )


def _log_table_summary(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    _log.info("loaded %s: rows=%d", name, df.count())
    for field in df.schema:
        _log.info(
            "column %s: %s, nullable=%s",
            field.name,
            field.dataType.simpleString(),
            field.nullable,
        )
    return df


def register_sales_table(sales: DataFrame, outputs: Outputs, name: str) -> DataFrame:
    """Create or replace the table ``name``, register it as a temp view, and log its row count and schema."""
    return _log_table_summary(outputs.store(name, sales), name)


def load_sales_csv(
    lines: DataFrame,
    outputs: Outputs,
    name: str,
    decimals: int = CENT_DECIMALS,
    may_refuse_all: bool = False,
) -> DataFrame:
    """Overwrite the :class:`SalesStore` ``name`` with records from all valid files, and log its row count and schema.

    Empty files and files with any validation error are rejected in full with a warning. If none remain, the load
    fails and keeps the existing table, unless ``may_refuse_all`` is set. Also warns about amounts with more than
    ``decimals`` decimal places.
    """
    store = SalesStore(outputs, name)
    store.replace(lines, may_refuse_all)
    check_amounts(store.read(), decimals)
    return _log_table_summary(store.read(), name)


def infer_csv_types(lines: DataFrame, outputs: Outputs) -> DataFrame:
    """Infer each input file's column types, store them in ``csv_column_types`` and log them."""
    column_types = outputs.store(
        "csv_column_types", csv_files.infer_column_types(lines)
    )
    log_rows("column", column_types.orderBy("file_name", "column_position"))
    return column_types


def quarantine_csv_lines(lines: DataFrame, outputs: Outputs) -> DataFrame:
    """Validate CSV files line by line, and return the invalid lines with their rejection reasons.

    Valid records are written to ``salvaged_sales`` and invalid ones to ``csv_quarantine``.
    ``csv_salvage_log`` holds both counts per file.
    """
    validated = materialize(csv_files.DeliveredLines(lines).checked())
    lineage_cols = ["file_name", "line_no"]
    outputs.store(
        "salvaged_sales",
        validated.filter("is_record AND reason IS NULL").select(
            *SALE_COLUMNS, *lineage_cols
        ),
    )
    quarantined = outputs.store(
        "csv_quarantine",
        validated.filter("is_record AND reason IS NOT NULL").select(
            *lineage_cols, "reason", "column_name", "line_text"
        ),
    )
    counts = csv_files.summarise_file_validation(validated).selectExpr(
        "file_name", "record_count - bad_records AS loaded", "bad_records AS rejected"
    )
    log_rows(
        "salvaged",
        outputs.store("csv_salvage_log", counts).orderBy(desc("rejected"), "file_name"),
    )
    return quarantined


def load_sales_json(raw_json: DataFrame, outputs: Outputs) -> DataFrame:
    """Load the valid records of JSON exports into ``json_sales``, and the rest into ``json_quarantine``."""
    records = json_files.check_json_records(raw_json)
    lineage_cols = ["file_name", "record_no"]
    quarantined = outputs.store(
        "json_quarantine",
        records.filter(isnotnull("reason")).select(
            *lineage_cols, "reason", "column_name", "content"
        ),
    )
    log_rows("quarantined", quarantined.groupBy("reason").count())
    return outputs.store(
        "json_sales",
        records.filter(isnull("reason")).select(*lineage_cols, *SALE_COLUMNS),
    )
