"""Sales audits: data quality checks, ingestion latency and refund matching."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnull,
    last,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tillwise.functions.money import cents, percent
from tillwise.functions.refunds import is_refund
from tillwise.functions.times import (
    epoch_second_to_timestamp,
    days_between,
    epoch_second,
    is_time_of_day,
    month_label,
    period_start,
)
from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import lookup_join, union_all
from tillwise.operators.ranking import exact_percentiles
from tillwise.operators.versions import get_latest_deliveries
from tillwise.schema import SALE_COLUMNS
from tillwise.sources.workspace import materialize

EXPECTED_AGES = (18, 80)
EXPECTED_GENDERS = ("Male", "Female")


def sales_quality_audit(
    sales: DataFrame, customers: DataFrame, products: DataFrame, margins: DataFrame
) -> DataFrame:
    """Return the failed row count and lowest failing ID for each of nine data quality rules.

    Only ``missing_value`` fails on nulls. Reference tables are checked once per distinct key, not once per sale.
    Sales are scanned twice: once for row-level rules and once for key-level rules.
    """
    row_rules = {
        "missing_value": greatest(*map(isnull, SALE_COLUMNS)),
        "bad_time": ~is_time_of_day(col("sale_time")),
        "age_out_of_range": ~col("age").between(*EXPECTED_AGES),
        "unknown_gender": ~col("gender").isin(*EXPECTED_GENDERS),
        "total_mismatch": cents("total_sale")
        != col("quantity") * cents("price_per_unit"),
    }
    key_rules = {
        "unlisted_category": ("category", margins),
        "unknown_customer": ("customer_id", customers),
        "unknown_product": ("product_id", products),
    }

    def build_key(rule: str, column: str) -> Column:
        number_expr, text_expr = (
            ("NULL", column) if column == "category" else (column, "NULL")
        )
        return expr(
            f"struct('{rule}' AS rule, bigint({number_expr}) AS number, string({text_expr}) AS text)"
        )

    keys = [
        build_key("repeated_id", "id"),
        *(build_key(rule, column) for rule, (column, _) in key_rules.items()),
    ]
    sales_keys = sales.select(inline(array(*keys)), "id", lit(1).alias("rows"))
    reference_keys = (
        table.select(inline(array(build_key(rule, column))))
        for rule, (column, table) in key_rules.items()
    )
    key_stats = (
        union_all([sales_keys, *reference_keys])
        .filter("number IS NOT NULL OR text IS NOT NULL")
        .groupBy("rule", "number", "text")
        .agg(
            count("rows").alias("rows"),
            F.min("id").alias("first_id"),
            expr("any(rows IS NULL) AS is_known"),
        )
    )
    failure_conditions = {"repeated_id": col("rows") > 1} | dict.fromkeys(
        key_rules, ~col("is_known")
    )
    key_checks = {
        rule: (col("rule") == rule) & is_failure
        for rule, is_failure in failure_conditions.items()
    }
    rule_results = [
        _count_failures(
            sales.withColumns({"rows": lit(1), "first_id": col("id")}),
            row_rules,
            count("*"),
        ),
        _count_failures(key_stats, key_checks, lit(None)),
    ]
    failed_pct = percent("failed_rows", F.max("all_rows").over(Window.partitionBy()))
    return union_all(rule_results).select(
        "rule", "failed_rows", failed_pct.alias("failed_pct"), "first_id"
    )


def _count_failures(
    groups: DataFrame, rules: Mapping[str, Column], total_rows: Column
) -> DataFrame:
    """Count failures per rule, given groups of sales with a row count (``rows``) and a ``first_id``."""
    rule_results = [
        struct(
            lit(rule).alias("rule"),
            zeroifnull(F.sum(when(is_failure, col("rows")))).alias("failed_rows"),
            F.min(when(is_failure, col("first_id"))).alias("first_id"),
        )
        for rule, is_failure in rules.items()
    ]
    summary = groups.agg(
        array(*rule_results).alias("findings"), total_rows.alias("all_rows")
    )
    return summary.select(inline("findings"), "all_rows")


def delivery_delays(sales: DataFrame) -> DataFrame:
    """Compute monthly ingestion latency percentiles in seconds, to show how long reports should wait for late data.

    Includes every delivery with a valid date and time. A delivery is late if received after the sale date.
    """
    sold_at = epoch_second_to_timestamp(epoch_second("sale_date", col("sale_time")))
    is_late = col("received_at").cast("date") > col("sale_date")
    latency_counts = sales.groupBy(
        period_start("sale_date", "monthly").alias("month_start"),
        (col("received_at") - sold_at).cast("long").alias("value"),
    ).agg(count("*").alias("weight"), count_if(is_late).alias("late"))
    percentiles = {
        "median_seconds": 0.5,
        "p95_seconds": 0.95,
        "p99_seconds": 0.99,
        "max_seconds": 1,
    }
    return (
        exact_percentiles(
            filter_not_null(materialize(latency_counts), "value"),
            ["month_start"],
            percentiles,
        )
        .select(
            month_label("month_start").alias("month"),
            col("weight").alias("deliveries"),
            percent("late", "weight").alias("late_pct"),
            *percentiles,
        )
        .orderBy("month")
    )


def refund_matching(sales: DataFrame) -> DataFrame:
    """Match each refund to the customer's latest purchase of that product on or before the refund date.

    Only customer-product pairs with a refund are considered. Their sales are aggregated to one row per day and
    the latest purchase is forward-filled, which avoids joining each refund to an unbounded number of earlier
    purchases.
    """
    join_keys = ["customer_id", "product_id", "sale_date"]
    latest_sales = materialize(
        get_latest_deliveries(sales).select(
            "id", *join_keys, "total_sale", is_refund(sales).alias("refunded")
        )
    )
    refunded = col("refunded")
    purchase_id = when(~refunded, col("id"))
    purchase = struct(
        "purchase_id", "purchase_amount", col("sale_date").alias("purchase_date")
    )
    history_window = Window.partitionBy("customer_id", "product_id").orderBy(
        "sale_date"
    )
    last_purchase = last(
        when(col("purchase_id").isNotNull(), purchase), ignorenulls=True
    ).over(history_window)
    valid_sales = filter_not_null(latest_sales, *join_keys)
    refunded_pairs = (
        valid_sales.filter(refunded).select("customer_id", "product_id").distinct()
    )
    matches = materialize(
        lookup_join(
            valid_sales, refunded_pairs, "customer_id", "product_id", how="semi"
        )
        .groupBy(*join_keys)
        .agg(
            F.max(purchase_id).alias("purchase_id"),
            max_by("total_sale", purchase_id).alias("purchase_amount"),
            bool_or(refunded).alias("refunded"),
        )
        .withColumn("match", last_purchase)
        .filter(refunded)
        .select(*join_keys, "match.*")
    )
    return lookup_join(latest_sales.filter(refunded), matches, *join_keys).select(
        col("id").alias("refund_id"),
        "customer_id",
        "product_id",
        col("sale_date").alias("refund_date"),
        F.abs("total_sale").alias("refund_amount"),
        "purchase_id",
        "purchase_amount",
        days_between("purchase_date", "sale_date").alias("days_to_refund"),
    )
