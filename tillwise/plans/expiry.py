"""Apply a retention period to personal data (PII) without changing any sale or payment amounts."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillwise.functions.bit_sets import bitset_block, bitset_agg
from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import Lookup, fits_broadcast, union_all
from tillwise.plans.outputs import Outputs
from tillwise.session import run_concurrently
from tillwise.sources.workspace import materialize

RETENTION_DAYS = 365

# Maps each customer activity table to its date column.
ACTIVITY_DATES = {
    "retail_sales": "sale_date",
    "till_sales": "sale_date",
    "sale_corrections": "sale_date",
    "transaction_ledger": "transaction_date",
}
CUSTOMER_TABLE = "retail_customers"
TABLES = (*ACTIVITY_DATES, CUSTOMER_TABLE)

_PII_COUNT_COLUMNS = {
    "customer_id": "rows_with_customer",
    "gender": "rows_with_gender",
    "age": "rows_with_age",
}


class ExpiryFailedError(RuntimeError):
    """Raised when a written table still contains an expired customer id."""


def find_expired_customers(
    tables: Mapping[str, DataFrame], as_of: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return the customer ids whose latest activity across all tables is over ``retention_days`` before ``as_of``."""
    activity = union_all(
        tables[name].selectExpr("customer_id", f"{date_column} AS day")
        for name, date_column in ACTIVITY_DATES.items()
    )
    latest_activity = (
        filter_not_null(activity, "customer_id")
        .groupBy("customer_id")
        .agg(F.max("day").alias("day"))
    )
    return latest_activity.filter(
        col("day") < as_of - timedelta(days=retention_days)
    ).select("customer_id")


def expire_customer_data(
    tables: Mapping[str, DataFrame],
    outputs: Outputs,
    as_of: date,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Write each of ``TABLES`` as ``retained_<name>`` without expired customers' PII, and return a summary per table.

    Their rows are dropped from the customer table. Other tables keep the rows, with customer id, gender and age nulled.
    Customers without dated activity never expire, the inputs are not modified, and the job is idempotent.
    Each copy is overwritten atomically and then validated, so an interrupted job is safe to rerun.
    """
    expired = materialize(
        find_expired_customers(tables, as_of, retention_days).withColumn(
            "is_expired", lit(True)
        )
    )
    store_table = partial(
        _store_retained, expired=expired, few=fits_broadcast(expired), outputs=outputs
    )
    return union_all(
        run_concurrently(
            outputs.spark, [partial(store_table, name, tables[name]) for name in TABLES]
        )
    )


def _store_retained(
    name: str, table: DataFrame, expired: DataFrame, few: bool, outputs: Outputs
) -> DataFrame:
    pii_columns = [column for column in _PII_COUNT_COLUMNS if column in table.columns]
    flagged_df = Lookup(
        table.select("customer_id", struct("*").alias("row")), ["customer_id"], few
    ).join(expired)
    is_retained = isnull("is_expired")
    row = col("row")
    masked_columns = [
        (
            when(is_retained, row[column]) if column in pii_columns else row[column]
        ).alias(column)
        for column in table.columns
    ]
    retained_df = (
        flagged_df.filter(is_retained) if name == CUSTOMER_TABLE else flagged_df
    )
    written_df = outputs.store(f"retained_{name}", retained_df.select(*masked_columns))
    if (
        expired_customer := written_df.select("customer_id")
        .distinct()
        .join(expired, "customer_id", "semi")
        .first()
    ):
        raise ExpiryFailedError(
            f"retained_{name} still has the customer {expired_customer.customer_id}"
        )

    count_aggs = {
        "row_count": count("*"),
        **{
            metric: count(column) if column in pii_columns else lit(0)
            for column, metric in _PII_COUNT_COLUMNS.items()
        },
        "customers": bit_count(bitset_agg("customer_id")),
    }
    affected_rows = table.agg(count("customer_id")).scalar() - col("rows_with_customer")
    return (
        written_df.groupBy(bitset_block("customer_id"))
        .agg(*(aggregate.alias(metric) for metric, aggregate in count_aggs.items()))
        .agg(*(zeroifnull(F.sum(metric)).alias(metric) for metric in count_aggs))
        .select(
            lit(name).alias("table_name"), "*", affected_rows.alias("affected_rows")
        )
    )
