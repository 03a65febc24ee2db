"""Multi-output jobs, reports and ad hoc SQL queries."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tillwise.operators.reporting import CHART_INPUTS
from tillwise.plans import adhoc_sql, analyses, full_run, loading, reports
from tillwise.plans.outputs import Outputs
from tillwise.settings import DEFAULT_SETTINGS, Settings
from tillwise.sources.tables import (
    read_sales,
    read_table,
    stream_table,
    resolve_table_location,
)
from tillwise.streaming.csv_folder import CsvFileIngestor

# Count the customers with above-average spend in each category. Customers are grouped by spend,
# and the comparison multiplies instead of dividing so that it stays exact.
ABOVE_AVERAGE_CUSTOMERS_STATEMENT = """
WITH spends AS (
    SELECT category, spend, count(*) AS customers
    FROM (
        SELECT category, sum(CAST(rint(total_sale * 100) AS BIGINT)) AS spend
        FROM retail_sales
        WHERE customer_id IS NOT NULL AND total_sale IS NOT NULL
        GROUP BY category, customer_id
    )
    GROUP BY category, spend
),
categories AS (
    SELECT category, sum(customers) AS all_customers, sum(spend * customers) AS all_spend
    FROM spends
    GROUP BY category
),
compared AS (
    SELECT s.*, if(CAST(s.spend AS DECIMAL(19, 0)) * c.all_customers > c.all_spend, s.customers, 0) AS above
    FROM spends AS s
    JOIN categories AS c ON s.category <=> c.category
)
SELECT category,
       sum(customers) AS customers,
       sum(spend * customers) / (100 * sum(customers)) AS avg_spend,
       sum(above) AS above_average,
       sum(spend * above) / 100 AS above_average_revenue
FROM compared
GROUP BY category
"""

# Sales by month and stored value segment. Pre-aggregate per customer so that large accounts do not skew the join.
SALES_BY_VALUE_SEGMENT_STATEMENT = """
WITH customer_months AS (
    SELECT customer_id, trunc(sale_date, 'month') AS month_start,
           count(*) AS sales, sum(CAST(rint(total_sale * 100) AS BIGINT)) AS cents
    FROM retail_sales
    GROUP BY ALL
)
SELECT value_segment, date_format(month_start, 'yyyy-MM') AS month,
       sum(sales) AS transactions, count(*) AS customers, sum(cents) / 100 AS revenue
FROM customer_months AS m
JOIN customer_lifetime_value AS v ON m.customer_id <=> v.customer_id
GROUP BY value_segment, month_start
"""


def run_all_analyses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the 20 standard analyses, write their results and list the outputs."""
    return analyses.run_all_analyses(
        read_sales(spark, data_dir), Outputs(spark, settings.output_dir), settings
    )


def full_sales_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load and filter the input CSV files, then write all analysis results and chart data."""
    lines_df = read_table(spark, data_dir, "sales_csv_lines")
    return full_run.full_sales_run(
        lines_df, Outputs(spark, settings.output_dir), settings, may_refuse_all=True
    )


def report_highlights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the sales report and return its metrics."""
    source = resolve_table_location(spark, data_dir, "retail_sales")
    outputs = Outputs(spark, settings.output_dir)
    return reports.write_sales_report(
        read_sales(spark, data_dir), source, outputs, settings
    )


def chart_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write and return the data points for the four standard charts."""
    results = analyses.analyse(read_sales(spark, data_dir), CHART_INPUTS, settings)
    return reports.write_chart_data(
        results, Outputs(spark, settings.output_dir), settings.as_of
    )


def weekly_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write revenue, order value, profit, customers and the top category for each week."""
    return reports.store_weekly_report(
        read_sales(spark, data_dir), Outputs(spark, settings.output_dir)
    )


def custom_query(
    spark: SparkSession,
    data_dir: str,
    statement: str = ABOVE_AVERAGE_CUSTOMERS_STATEMENT,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run ad hoc Spark SQL on the tables. By default, count customers with above-average spend per category."""
    adhoc_sql.register_tables(spark, statement, data_dir, settings)
    return adhoc_sql.custom_query(spark, statement)


def query_sales_store(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Batch-load some CSV files, stream the rest, then query the sales by month and stored value segment."""
    outputs = Outputs(spark, settings.output_dir)
    table_name = settings.sales_table
    initial_lines_df = read_table(spark, data_dir, "sales_csv_lines").filter(
        xxhash64("file_name") < 0
    )
    loading.load_sales_csv(
        initial_lines_df,
        outputs,
        table_name,
        settings.money_decimals,
        may_refuse_all=True,
    )
    # The batch load overwrote the rows appended by earlier runs, so the stream must not resume from their checkpoints.
    ingestor = CsvFileIngestor(
        outputs, table_name, f"after_load_{outputs.table(table_name).commit().version}"
    )
    ingestor.catch_up(stream_table(spark, data_dir, "sales_csv_lines"))
    analyses.run_all_analyses(
        ingestor.store.read(), outputs, settings, ["customer_lifetime_value"]
    )
    return custom_query(
        spark,
        data_dir,
        SALES_BY_VALUE_SEGMENT_STATEMENT,
        replace(settings, output_dir=outputs.root),
    )


def saved_top_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the saved query for the top 10 customers by total ledger payments."""
    return adhoc_sql.run_saved_query(spark, "top_customers", data_dir, settings)


def saved_monthly_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the saved query for total ledger payments per calendar month."""
    return adhoc_sql.run_saved_query(spark, "monthly_sales", data_dir, settings)
