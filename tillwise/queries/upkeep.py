"""Data quality checks, reconciliation and maintenance of derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwise.operators import audit, bookkeeping, cleaning
from tillwise.plans import current_sales, expiry, mart
from tillwise.plans.outputs import Outputs
from tillwise.settings import DEFAULT_SETTINGS, Settings
from tillwise.sources.tables import read_sales, read_table


def sales_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales that violate each data quality rule the analyses rely on."""
    return audit.sales_quality_audit(
        read_sales(spark, data_dir),
        read_table(spark, data_dir, "retail_customers"),
        read_table(spark, data_dir, "retail_products"),
        read_table(spark, data_dir, "category_margins"),
    )


def clean_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate sales, normalise spellings, remove invalid values and write the result."""
    return Outputs(spark, settings.output_dir).store(
        "clean_sales", cleaning.clean_sales(read_sales(spark, data_dir))
    )


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discrepancies between sales and the payment ledger by customer and date."""
    ledger_df = read_table(spark, data_dir, "transaction_ledger")
    return bookkeeping.reconcile_ledger(read_sales(spark, data_dir), ledger_df)


def ledger_difference_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the likely cause of each discrepancy between sales and the payment ledger."""
    ledger_df = read_table(spark, data_dir, "transaction_ledger")
    return bookkeeping.ledger_difference_causes(read_sales(spark, data_dir), ledger_df)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how late-arriving sales and corrections changed each month's revenue after month-end close."""
    corrections_df = read_table(spark, data_dir, "sale_corrections")
    return bookkeeping.revenue_restatements(read_sales(spark, data_dir), corrections_df)


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the ingestion latency of each month's sales."""
    return audit.delivery_delays(read_sales(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its most likely original purchase."""
    return audit.refund_matching(read_sales(spark, data_dir))


def merge_sale_corrections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate sales, apply upserts and deletes, and write the current version of each sale."""
    sales_df = read_sales(spark, data_dir)
    corrections_df = read_table(spark, data_dir, "sale_corrections")
    return current_sales.merge_sale_corrections(
        sales_df, corrections_df, Outputs(spark, settings.output_dir)
    )


def refresh_monthly_profit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write profit by month and category, then refresh it with sales received in or after the reporting month."""
    sales_df = read_sales(spark, data_dir)
    outputs = Outputs(spark, settings.output_dir)
    received_before_cutoff = col("received_at") < lit(
        settings.as_of.replace(day=1)
    ).cast("timestamp_ntz")
    current_sales.refresh_monthly_profit(
        sales_df.filter(received_before_cutoff), outputs
    )
    return current_sales.refresh_monthly_profit(
        sales_df.filter(~received_before_cutoff), outputs
    )


def build_sales_mart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write a fact table of current sales with customer, product and date dimensions, and return them joined."""
    table_names = (
        "retail_sales",
        "sale_corrections",
        "retail_customers",
        "retail_products",
    )
    outputs = Outputs(spark, settings.output_dir)
    mart.build_sales_mart(
        *(read_table(spark, data_dir, name) for name in table_names), outputs
    )
    return mart.read_mart(outputs)


def expire_customer_data(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Copy the tables without the personal data of customers past the retention period, and summarise each copy."""
    tables = {name: read_table(spark, data_dir, name) for name in expiry.TABLES}
    outputs = Outputs(spark, settings.output_dir)
    return expiry.expire_customer_data(
        tables, outputs, settings.as_of, settings.retention_days
    )
