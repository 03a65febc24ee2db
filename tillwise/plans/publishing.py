"""Prepare and publish datasets for downstream tools."""

from functools import partial

from pyspark.sql import DataFrame

from tillwise.operators import profiling
from tillwise.operators.costing import DEFAULT_MARGIN, complete_till_sales
from tillwise.operators.sampling import stratified_sample
from tillwise.operators.totals import revenue, row_count, totals_by
from tillwise.plans.outputs import Outputs
from tillwise.session import run_concurrently
from tillwise.sources import exports


def publish_dataset(sales: DataFrame, outputs: Outputs, name: str) -> DataFrame:
    """Store the sales as the table ``name``, write profiling reports, and export the table as CSV and JSON.

    Both exports read from the stored table, so they contain the same rows.
    """
    stored = outputs.store(name, sales)
    tasks = [
        partial(outputs.report, f"{name}_profile", profiling.dataset_profile(stored)),
        partial(outputs.report, f"{name}_value_counts", profiling.value_counts(stored)),
        partial(outputs.report, f"{name}_first_records", profiling.preview(stored)),
        partial(exports.write_csv, stored, outputs.folder("exports", f"{name}_csv")),
        partial(exports.write_json, stored, outputs.folder("exports", f"{name}_json")),
    ]
    run_concurrently(outputs.spark, tasks)
    return stored


def prepare_sales_dataset(
    till_sales: DataFrame,
    margins: DataFrame,
    outputs: Outputs,
    default_margin: float = DEFAULT_MARGIN,
) -> DataFrame:
    """Add unit cost and line total to the till records, and publish them as ``prepared_sales``."""
    return publish_dataset(
        complete_till_sales(till_sales, margins, default_margin),
        outputs,
        "prepared_sales",
    )


def export_sales_csv(sales: DataFrame, outputs: Outputs) -> DataFrame:
    """Export the sales as CSV, overwriting the previous export, and read them back."""
    folder = outputs.folder("exports", "sales_csv")
    sales = exports.nested_columns_to_json(sales)
    exports.write_csv(sales, folder)
    return exports.read_csv(outputs.spark, folder, sales.schema)


def export_sales_json(sales: DataFrame, outputs: Outputs) -> DataFrame:
    """Export the sales as JSON Lines, overwriting the previous export, and read them back."""
    folder = outputs.folder("exports", "sales_json")
    exports.write_json(sales, folder)
    return exports.read_json(outputs.spark, folder, sales.schema)


def export_sales_parquet(sales: DataFrame, outputs: Outputs) -> DataFrame:
    """Overwrite the Parquet sales export, partitioned by month, and return a summary of each partition."""
    folder = outputs.folder("exports", "sales_parquet")
    exports.write_parquet(sales, folder)
    return totals_by(
        exports.read_parquet(outputs.spark, folder, sales.schema), "month"
    ).select(
        "month",
        row_count().alias("row_count"),
        "first_date",
        "last_date",
        revenue().alias("revenue"),
    )


def publish_sample(
    sales: DataFrame, outputs: Outputs, one_in_n: int = 100, seed: int = 42
) -> DataFrame:
    """Write a stratified sample covering every category to the ``sample`` folder, and read it back."""
    sample = stratified_sample(sales, one_in_n, seed)
    path = exports.write_parquet(sample, outputs.folder("sample"), by_months=False)
    return outputs.spark.read.schema(sample.schema).parquet(path)
