"""Customer segmentation by demographics, RFM (recency, frequency, monetary) and value.

Unless documented otherwise, sales with a null customer id are grouped as a single customer. ``as_of`` is the
reference date for recency and defaults to the current date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    ceil,
    col,
    count,
    current_date,
    desc,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from tillwise.functions.money import amount, mean_amount, percent, deterministic_mean
from tillwise.functions.segments import DEFAULT_RULES, SegmentRules
from tillwise.functions.times import days_between
from tillwise.operators.filters import filter_not_null
from tillwise.operators.ranking import order_statistics, with_running_totals
from tillwise.operators.totals import (
    category_set,
    mean_sale,
    profit,
    revenue,
    rollup_by,
    row_count,
    totals_by,
)
from tillwise.sources.workspace import materialize


def _mean_spend() -> Column:
    """Return the mean spend per customer in a group, ignoring customers with null spend."""
    return mean_amount(F.sum("revenue_cents"), count("revenue_cents"))


def demographic_segments(
    sales: DataFrame, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Compute spend and category counts per age group and gender, as unweighted means over customers.

    Gender and age are recorded per sale, so a customer is counted once for each distinct combination.
    """
    return (
        rollup_by(sales, "customer_id", "gender", "age", categories=category_set(sales))
        .groupBy(rules.age_group(col("age")).alias("age_group"), "gender")
        .agg(
            count("*").alias("customer_count"),
            _mean_spend().alias("avg_total_spent"),
            avg("sale_rows").alias("avg_transactions"),
            deterministic_mean(mean_sale()).alias("avg_transaction_value"),
            avg(size("categories")).alias("avg_categories_per_customer"),
        )
        .orderBy("age_group", asc_nulls_last("gender"))
    )


def with_rfm(
    customers: DataFrame, as_of: date | Column | None, rules: SegmentRules
) -> DataFrame:
    """Add recency, the three RFM scores, their sum and the segment to per-customer totals."""
    recency, frequency, monetary = (
        col(f"{name}_score") for name in ("recency", "frequency", "monetary")
    )
    return (
        customers.withColumn(
            "recency_days", days_between("last_date", _date_or_today(as_of))
        )
        .withColumns(
            {
                "recency_score": rules.recency_score(col("recency_days")),
                "frequency_score": rules.frequency_score(col("sale_rows")),
                "monetary_score": rules.monetary_score(col("revenue_cents")),
            }
        )
        .withColumn("rfm_total", recency + frequency + monetary)
        .withColumn(
            "customer_segment", rules.rfm_segment(col("rfm_total"), recency, monetary)
        )
    )


def _date_or_today(as_of: date | Column | None) -> Column:
    return current_date() if as_of is None else lit(as_of)


def rfm_scores(
    sales: DataFrame, as_of: date | None = None, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's RFM metrics, scores (1 to 5) and segment."""
    return with_rfm(totals_by(sales, "customer_id"), as_of, rules).select(
        "customer_id",
        col("recency_days").alias("days_since_last_purchase"),
        row_count().alias("transaction_frequency"),
        revenue().alias("monetary_value"),
        "recency_score",
        "frequency_score",
        "monetary_score",
        "rfm_total",
        "customer_segment",
    )


def rfm_segments(
    sales: DataFrame, as_of: date | None = None, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Return the customer count and mean metrics per RFM segment, ordered by mean spend descending."""
    return (
        with_rfm(totals_by(sales, "customer_id"), as_of, rules)
        .groupBy("customer_segment")
        .agg(
            count("*").alias("customer_count"),
            avg("recency_days").alias("avg_recency"),
            avg("sale_rows").alias("avg_frequency"),
            _mean_spend().alias("avg_monetary"),
            avg("recency_score").alias("avg_recency_score"),
            avg("frequency_score").alias("avg_frequency_score"),
            avg("monetary_score").alias("avg_monetary_score"),
        )
        .orderBy(desc("avg_monetary"), "customer_segment")
    )


def customer_lifetime_value(
    sales: DataFrame, rules: SegmentRules = DEFAULT_RULES, ordered: bool = True
) -> DataFrame:
    """Estimate each customer's annual value from their purchase frequency and assign a value tier.

    Frequency is measured over the days from the first to the last purchase, so a one-time customer is
    projected to purchase daily. ``ordered=False`` skips the global sort by revenue.
    """
    lifespan = days_between("first_date", "last_date")
    daily_rate = col("sale_rows") / (zeroifnull(lifespan) + 1)
    clv = totals_by(sales, "customer_id").select(
        "customer_id",
        revenue().alias("total_revenue"),
        mean_sale().alias("avg_transaction_value"),
        row_count().alias("total_transactions"),
        lifespan.alias("customer_lifespan_days"),
        daily_rate.alias("purchase_frequency_per_day"),
        (mean_sale() * daily_rate * 365).alias("estimated_annual_value"),
        rules.value_tier(col("revenue_cents")).alias("value_segment"),
    )
    return (
        clv.orderBy(desc("total_revenue"), asc_nulls_last("customer_id"))
        if ordered
        else clv
    )


def value_segment_summary(
    sales: DataFrame, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate customers and revenue by value tier, highest tier first."""
    return (
        totals_by(sales, "customer_id")
        .groupBy(rules.value_tier(col("revenue_cents")).alias("value_segment"))
        .agg(
            count("*").alias("customer_count"),
            amount(F.sum("revenue_cents")).alias("segment_revenue"),
            _mean_spend().alias("avg_customer_value"),
            avg("sale_rows").alias("avg_transactions_per_customer"),
        )
        .orderBy(desc("avg_customer_value"))
    )


def rfm_category_profit(
    sales: DataFrame, as_of: date | None = None, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate customers, transactions, revenue and profit by RFM segment and category.

    Segments are computed with a window over each customer's few category totals, so sales are read and shuffled once.
    """
    customer_window = Window.partitionBy("customer_id")
    category_totals = totals_by(sales, "customer_id", "category").select(
        "category",
        struct("sale_rows", "revenue_cents", "profit_cents").alias("in_category"),
        F.max("last_date").over(customer_window).alias("last_date"),
        F.sum("sale_rows").over(customer_window).alias("sale_rows"),
        F.sum("revenue_cents").over(customer_window).alias("revenue_cents"),
    )
    return (
        with_rfm(category_totals, as_of, rules)
        .groupBy("customer_segment", "category")
        .agg(
            count("*").alias("customers"),
            F.sum("in_category.sale_rows").alias("transactions"),
            amount(F.sum("in_category.revenue_cents")).alias("revenue"),
            amount(F.sum("in_category.profit_cents")).alias("profit"),
        )
    )


def rfm_quintile_scores(sales: DataFrame, as_of: date | None = None) -> DataFrame:
    """Assign quintile-based RFM scores (1 to 5) to customers with a non-null id.

    A score increases by one for each of the four quintile boundaries that the customer strictly outperforms. Only
    those twelve boundaries are computed, which avoids a global ranking and gives tied values the same score.
    """
    customers = materialize(
        totals_by(
            filter_not_null(sales, "customer_id", "sale_date", "total_sale"),
            "customer_id",
        ).select(
            "customer_id",
            days_between("last_date", _date_or_today(as_of)).alias("recency_days"),
            row_count().alias("frequency"),
            "revenue_cents",
        )
    )
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("frequency"),
        "monetary_score": col("revenue_cents"),
    }
    counts = (
        customers.unpivot(
            [],
            [metric.alias(name) for name, metric in metrics.items()],
            "score",
            "value",
        )
        .groupBy("score", "value")
        .agg(count("*").alias("weight"))
    )
    quintiles = {f"fifth_{k}": ceil(col("weight") * k / 5) - 1 for k in range(1, 5)}
    boundary_rows = order_statistics(counts, ["score"], quintiles).collect()

    def compute_score(name: str) -> Column:
        bounds = [
            row[quintile]
            for row in boundary_rows
            if row.score == name
            for quintile in quintiles
        ]
        return sum(
            ((metrics[name] > bound).cast("long") for bound in bounds),
            lit(1).cast("long"),
        )

    scores = [compute_score(name).alias(name) for name in metrics]
    return customers.select(
        "customer_id", "recency_days", "frequency", revenue().alias("monetary"), *scores
    )


def customer_revenue_concentration(sales: DataFrame) -> DataFrame:
    """Rank customers with a non-null id and positive spend, and compute the cumulative revenue share at each rank."""
    customer_spend = (
        totals_by(filter_not_null(sales, "customer_id"), "customer_id")
        .select("customer_id", "revenue_cents")
        .filter(col("revenue_cents") > 0)
    )
    sort_order = [desc("revenue_cents"), asc("customer_id")]
    ranked = with_running_totals(
        customer_spend, sort_order, {"rank": lit(1), "spent": col("revenue_cents")}
    )
    return ranked.select(
        "customer_id",
        revenue().alias("total_spent"),
        col("rank").alias("spend_rank"),
        amount("spent").alias("cumulative_spent"),
        percent("spent", "spent_overall").alias("revenue_share_pct"),
        percent("rank", "rank_overall").alias("customer_share_pct"),
    )


def customer_profiles(
    sales: DataFrame,
    customers: DataFrame,
    as_of: date | None = None,
    rules: SegmentRules = DEFAULT_RULES,
) -> DataFrame:
    """Build one profile row for each customer id found in ``customers`` or ``sales``."""
    sort_key = when(
        col("category").isNotNull(),
        struct((-col("sale_rows")).alias("lag"), "category"),
    )
    per_category = totals_by(
        filter_not_null(sales, "customer_id"), "customer_id", "category"
    )
    buyers = with_rfm(
        totals_by(per_category, "customer_id", favourite=F.min(sort_key)), as_of, rules
    )
    registered = customers.select(
        "customer_id", lit(True).alias("registered"), "gender", "age", "city"
    )
    return (
        buyers.withColumn("value_segment", rules.value_tier(col("revenue_cents")))
        .join(registered, "customer_id", "full")
        .select(
            "customer_id",
            col("registered").isNotNull().alias("registered"),
            "gender",
            "age",
            "city",
            row_count().alias("transactions"),
            revenue().alias("total_spent"),
            profit().alias("total_profit"),
            col("first_date").alias("first_purchase"),
            col("last_date").alias("last_purchase"),
            col("favourite.category").alias("favourite_category"),
            "customer_segment",
            "value_segment",
        )
    )
