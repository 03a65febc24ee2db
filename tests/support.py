"""Test helpers for building small DataFrames and comparing results."""

import io
import json
import math
import threading
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tests.shops import SCHEMAS
from tillwise.plans.outputs import Outputs
from tillwise.queries import load_sql_definitions

_STDOUT_LOCK = threading.Lock()


def create_df(
    spark: SparkSession, records: Iterable[dict], table_name: str = "retail_sales"
) -> DataFrame:
    """Create a DataFrame with the schema of an input table. Missing fields default to null."""
    schema = from_arrow_schema(SCHEMAS[table_name], prefer_timestamp_ntz=True)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), SCHEMAS[table_name]), schema
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as tuples of the given columns (all by default), preserving row order."""
    return [
        tuple(row[name] for name in columns) if columns else tuple(row)
        for row in df.collect()
    ]


def reported(outputs: Outputs, report_name: str) -> list[dict]:
    """Read the findings from all saved reports with the given name."""
    part_files = Path(outputs.folder("reports")).glob(f"{report_name}_20*/*.json")
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_text(encoding="utf-8").splitlines()
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def get_expected_rows(query_name: str, data_dir: str) -> list[tuple]:
    """Run the query's SQL definition in DuckDB and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(load_sql_definitions()[query_name]).fetchall()


def assert_same_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], ordered: bool = False
) -> None:
    """Assert that the rows are equal, within floating-point tolerance."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (actual_row, expected_row) in enumerate(zip(actual, expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"row {i}: {actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [round(value, 5) for value in row if isinstance(value, float)],
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return found == wanted


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``df.explain()``."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
