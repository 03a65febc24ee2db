"""Jobs that ingest sales from input files and export them to downstream tools."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans import loading, publishing
from tillwise.plans.outputs import Outputs
from tillwise.schema import SALE_COLUMNS
from tillwise.settings import DEFAULT_SETTINGS, Settings
from tillwise.sources.tables import read_sales, read_table


def load_sales_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Overwrite the stored sales table with the CSV files that pass validation."""
    lines = read_table(spark, data_dir, "sales_csv_lines")
    outputs = Outputs(spark, settings.output_dir)
    loaded = loading.load_sales_csv(
        lines,
        outputs,
        settings.sales_table,
        settings.money_decimals,
        may_refuse_all=True,
    )
    return loaded.select(*SALE_COLUMNS)


def infer_csv_types(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Infer each CSV file's column types from all of its values, and store them."""
    return loading.infer_csv_types(
        read_table(spark, data_dir, "sales_csv_lines"),
        Outputs(spark, settings.output_dir),
    )


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the valid CSV records, and return the invalid lines with their rejection reasons."""
    lines = read_table(spark, data_dir, "sales_csv_lines")
    return loading.quarantine_csv_lines(lines, Outputs(spark, settings.output_dir))


def load_sales_json(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the valid records from the JSON files, and quarantine the rest."""
    raw_json = read_table(spark, data_dir, "sales_json_files")
    return loading.load_sales_json(raw_json, Outputs(spark, settings.output_dir))


def prepare_sales_dataset(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add cost and total to the till records, profile them, and publish them as CSV and JSON."""
    till_sales = read_table(spark, data_dir, "till_sales")
    margins = read_table(spark, data_dir, "category_margins")
    outputs = Outputs(spark, settings.output_dir)
    return publishing.prepare_sales_dataset(
        till_sales, margins, outputs, settings.default_margin
    )


def export_sales_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the sales as CSV files, and read them back."""
    return publishing.export_sales_csv(
        read_sales(spark, data_dir), Outputs(spark, settings.output_dir)
    )


def export_sales_json(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the sales as JSON Lines, and read them back."""
    return publishing.export_sales_json(
        read_sales(spark, data_dir), Outputs(spark, settings.output_dir)
    )


def export_sales_parquet(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the sales as compressed Parquet partitioned by month, and summarise each partition."""
    return publishing.export_sales_parquet(
        read_sales(spark, data_dir), Outputs(spark, settings.output_dir)
    )
