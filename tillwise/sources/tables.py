"""Readers for input tables, each stored in the data directory as a Parquet file or folder named ``NAME.parquet``."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillwise.schema import SALE_COLUMNS, TILL_COLUMNS, require_columns
from tillwise.session import session_options
from tillwise.sources import files
from tillwise.sources.stored import StoredTable

# Required columns for each table. Extra columns are passed through.
REQUIRED_COLUMNS = {
    "retail_sales": SALE_COLUMNS,
    "till_sales": TILL_COLUMNS,
    "sale_corrections": ("correction_id", "change_kind", "corrected_at", *SALE_COLUMNS),
    "sales_csv_lines": ("file_name", "line_no", "line_text"),
    "sales_json_files": ("file_name", "body"),
    "transaction_ledger": ("customer_id", "total_amount", "transaction_date"),
    "retail_customers": ("customer_id", "gender", "age", "city"),
    "retail_products": ("product_id", "product_name", "category", "list_price"),
    "category_margins": ("category", "margin"),
}

# Session config key for the path of a stored table that overrides an input table.
_TABLE_OVERRIDE_KEY = "spark.tillwise.standIn.{}"


def override_input_table(table: StoredTable, name: str) -> AbstractContextManager[None]:
    """Return a context manager that redirects batch reads of input table ``name`` to ``table`` in its session."""
    return session_options(
        table.spark, {_TABLE_OVERRIDE_KEY.format(name): table.folder}
    )


def get_table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def resolve_table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path that :func:`read_table` reads from, taking any override into account."""
    return spark.conf.get(_TABLE_OVERRIDE_KEY.format(name), None) or get_table_path(
        data_dir, name
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, raising a descriptive error if the table or a required column is missing.

    Spark lists the files eagerly, so every DataFrame derived from the result sees the same snapshot.
    """
    if override_path := spark.conf.get(_TABLE_OVERRIDE_KEY.format(name), None):
        return StoredTable(spark, override_path).read()
    return _read_parquet_table(spark, data_dir, name)


def _read_parquet_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = get_table_path(data_dir, name)
    files.require_path(spark, path, f"table {name}")
    return require_columns(
        spark.read.parquet(path), REQUIRED_COLUMNS.get(name, ()), name
    )


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_sales")


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that, unlike Spark's default, includes files with old modification times."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added Parquet files."""
    schema = _read_parquet_table(spark, data_dir, name).schema
    # The file source requires a non-glob path to be a directory. A glob pattern also matches a single file.
    glob_pattern = files.join(data_dir, f"{{{name}.parquet}}")
    return (
        create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(glob_pattern)
    )
