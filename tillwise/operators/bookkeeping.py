"""Sales-to-ledger reconciliation and revenue restatements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    when,
    zeroifnull,
)

from tillwise.functions.money import amount, cents, percent
from tillwise.functions.times import month_label, period_start
from tillwise.operators import versions
from tillwise.operators.joins import union_all
from tillwise.session import estimate_num_partitions

_CUSTOMER_DAY_KEYS = ("customer_id", "business_date")


def reconcile_ledger(sales: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return mismatches between sales and the payment ledger by customer and day."""
    return _find_mismatches(
        _to_sales_entries(sales), _to_ledger_entries(ledger)
    ).select(
        *_CUSTOMER_DAY_KEYS,
        "sales_rows",
        "ledger_rows",
        amount("sales_cents").alias("sales_amount"),
        amount("ledger_cents").alias("ledger_amount"),
        "difference",
        "status",
    )


def ledger_difference_causes(
    sales: DataFrame, ledger: DataFrame, tolerance: float = 1.0
) -> DataFrame:
    """Classify each mismatch from :func:`reconcile_ledger` by its likely ``cause``.

    ``open_difference`` is the ``difference`` remaining after deduplicating sales to their latest delivery.
    The first matching cause is assigned:

    * ``unassigned``: the customer or date is null.
    * ``resent_sales``: deduplicating sales resolves the difference.
    * ``booked_twice``: also deduplicating identical payments resolves it.
    * ``booked_on_other_day``: the previous or next day has an offsetting difference.
    * ``payment_missing`` or ``sale_missing``: one side has no rows.
    * ``amount_missing``: a row has a null amount.
    * ``small_difference``: the remaining difference is within ``tolerance``.
    * ``unexplained``: requires manual review.
    """
    sales_entries = _to_sales_entries(sales)
    ledger_entries = _to_ledger_entries(ledger)
    latest_sales_entries = _to_sales_entries(
        versions.get_latest_deliveries(_repartition_for_dedup(sales, "id"))
    )
    payments = ledger_entries.select(
        *_CUSTOMER_DAY_KEYS, col("ledger_cents").alias("distinct_cents")
    )
    mismatches = _find_mismatches(
        sales_entries.withColumn("blanks", isnull("sales_cents").cast("int")),
        ledger_entries.withColumn("blanks", isnull("ledger_cents").cast("int")),
        latest_sales_entries.select(
            *_CUSTOMER_DAY_KEYS, col("sales_cents").alias("due_cents")
        ),
        _repartition_for_dedup(payments, *payments.columns).distinct(),
    ).withColumn("open_cents", col("due_cents") - col("ledger_cents"))

    open_cents = col("open_cents")
    day = col("business_date")
    customer_window = Window.partitionBy("customer_id").orderBy(day)
    offsets_previous_day, offsets_next_day = (
        (lag(day, step).over(customer_window) == day - step)
        & (lag(open_cents, step).over(customer_window) == -open_cents)
        for step in (1, -1)
    )
    cause = (
        when(isnull("customer_id") | isnull(day), "unassigned")
        .when((open_cents == 0) & (col("difference") != 0), "resent_sales")
        .when(
            (open_cents != 0) & (col("due_cents") == col("distinct_cents")),
            "booked_twice",
        )
        .when(
            (open_cents != 0) & (offsets_previous_day | offsets_next_day),
            "booked_on_other_day",
        )
        .when(col("status") == "sales_only", "payment_missing")
        .when(col("status") == "ledger_only", "sale_missing")
        .when(col("blanks") > 0, "amount_missing")
        .when(F.abs(open_cents) <= round(tolerance * 100), "small_difference")
        .otherwise("unexplained")
    )
    return mismatches.select(
        *_CUSTOMER_DAY_KEYS,
        "difference",
        amount(open_cents).alias("open_difference"),
        cause.alias("cause"),
    )


def _repartition_for_dedup(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` to bound partition size. Duplicates are rare, so a deduplication task holds all its rows."""
    return df.repartition(estimate_num_partitions(df.sparkSession, df.count()), *keys)


def _to_sales_entries(sales: DataFrame) -> DataFrame:
    entries = sales.select("customer_id", "sale_date", lit(1), cents("total_sale"))
    return entries.toDF(*_CUSTOMER_DAY_KEYS, "sales_rows", "sales_cents")


def _to_ledger_entries(ledger: DataFrame) -> DataFrame:
    entries = ledger.select(
        "customer_id", "transaction_date", lit(1), cents("total_amount")
    )
    return entries.toDF(*_CUSTOMER_DAY_KEYS, "ledger_rows", "ledger_cents")


def _find_mismatches(*entries: DataFrame) -> DataFrame:
    """Sum all value columns of ``entries`` by customer and day, and return rows where sales and ledger differ.

    A union needs one shuffle and no join, and the grouping matches null customers and dates across both sides.
    """
    all_entries = union_all(entries)
    sums = [
        zeroifnull(F.sum(name)).alias(name)
        for name in all_entries.columns
        if name not in _CUSTOMER_DAY_KEYS
    ]
    difference = col("sales_cents") - col("ledger_cents")
    status = (
        when(col("ledger_rows") == 0, "sales_only")
        .when(col("sales_rows") == 0, "ledger_only")
        .when(difference != 0, "amount_differs")
    )
    daily_totals = all_entries.groupBy(*_CUSTOMER_DAY_KEYS).agg(*sums)
    return daily_totals.withColumns(
        {"difference": amount(difference), "status": status}
    ).filter(isnotnull("status"))


def revenue_restatements(
    sales: DataFrame, corrections: DataFrame, closing_days: int = 3
) -> DataFrame:
    """Return monthly revenue as reported at close, along with subsequent additions and reversals.

    Books close ``closing_days`` after month end. Late-arriving sales add revenue and deletes reverse it. A resent
    or corrected sale reverses its old total and adds its new one, possibly in a different month.

    Only the latest version between two closes is kept, so each sale has at most one version per month.
    """
    history = versions.build_version_history(sales, corrections).select(
        "id",
        "updated_at",
        "correction_id",
        period_start(col("updated_at").cast("date") - closing_days, "monthly").alias(
            "first_close"
        ),
        when(~col("is_deleted"), period_start("sale_date", "monthly")).alias(
            "month_start"
        ),
        zeroifnull(cents("total_sale")).alias("cents"),
    )
    month = col("month_start")
    replaced_at = col("replaced_at")
    is_current = replaced_at.isNull()
    was_reported = (col("first_close") <= month) & (is_current | (month < replaced_at))
    revenue_conditions = {
        "reported": was_reported,
        "added": is_current & ~was_reported,
        "withdrawn": was_reported & ~is_current,
        "current": is_current,
    }
    return (
        versions.get_latest_versions(history, per="first_close")
        .withColumn(
            "replaced_at",
            lead("first_close").over(Window.partitionBy("id").orderBy("first_close")),
        )
        .filter(month.isNotNull() & (was_reported | is_current))
        .groupBy(month)
        .agg(
            *(
                F.sum(when(condition, col("cents")).otherwise(0)).alias(name)
                for name, condition in revenue_conditions.items()
            )
        )
        .select(
            month_label(month).alias("month"),
            *(amount(name).alias(f"{name}_revenue") for name in revenue_conditions),
            percent(col("current") - col("reported"), "reported").alias(
                "restatement_pct"
            ),
        )
        .orderBy("month")
    )
