"""Customer retention and repeat purchase analyses. Sales with a null customer id or date are excluded.

Each analysis first aggregates to one row per customer and day, month or quarter. Window partitions are
therefore bounded by the number of calendar periods, even when sales are heavily skewed towards one customer.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    product,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillwise.functions.money import amount, mean_amount, percent
from tillwise.functions.refunds import is_refund
from tillwise.functions.segments import DEFAULT_RULES, SegmentRules
from tillwise.functions.times import (
    days_between,
    month_label,
    month_number,
    month_number_to_date,
    period_start,
)
from tillwise.operators.customers import with_rfm
from tillwise.operators.filters import filter_not_null
from tillwise.operators.ranking import exact_percentiles
from tillwise.operators.series import fill_gaps
from tillwise.operators.totals import revenue, totals_by
from tillwise.sources.workspace import materialize


def _filter_identified_sales(sales: DataFrame) -> DataFrame:
    return filter_not_null(sales, "customer_id", "sale_date")


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Return monthly retention and revenue for each monthly acquisition cohort."""
    identified_sales = _filter_identified_sales(sales)

    def months_since_cohort(day: Column | str) -> Column:
        return (month_number(day) - month_number("cohort")).cast("long")

    cohort_activity = (
        totals_by(
            identified_sales,
            "customer_id",
            period_start("sale_date", "monthly").alias("month"),
        )
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", months_since_cohort("month").alias("months_since"))
        .agg(
            count("*").alias("active_customers"),
            zeroifnull(F.sum("revenue_cents")).alias("revenue_cents"),
        )
        .withColumn(
            "last_month",
            F.max(month_number("cohort") + col("months_since")).over(
                Window.partitionBy()
            ),
        )
    )
    months_observed = col("last_month") - month_number("cohort")
    cohort_window = Window.partitionBy("cohort").orderBy("months_since")
    return (
        fill_gaps(cohort_activity, ["cohort"], "months_since", lit(0), months_observed)
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .select(
            month_label("cohort").alias("cohort_month"),
            "months_since",
            "cohort_size",
            "active_customers",
            percent("active_customers", "cohort_size").alias("retention_pct"),
            revenue().alias("revenue"),
            mean_amount(
                F.sum("revenue_cents").over(cohort_window), "cohort_size"
            ).alias("cumulative_revenue_per_customer"),
        )
    )


def customer_growth_accounting(sales: DataFrame) -> DataFrame:
    """Break down monthly customer and revenue changes by new, retained, reactivated and lapsed customers.

    Retained and lapsed customers were active in the previous month; reactivated customers were last active before
    that. The four revenue effects sum to ``revenue_change``. Months without sales are included.
    """
    identified_sales = _filter_identified_sales(sales)
    customer_window = Window.partitionBy("customer_id").orderBy("number")
    spend = zeroifnull("revenue_cents")
    month_gap = col("pause")
    statuses = {
        "new": month_gap.isNull(),
        "retained": month_gap == 1,
        "reactivated": month_gap > 1,
    }
    monthly_activity = (
        totals_by(
            identified_sales, "customer_id", month_number("sale_date").alias("number")
        )
        .withColumn("pause", col("number") - lag("number").over(customer_window))
        .withColumn(
            "spent_before",
            when(statuses["retained"], lag(spend).over(customer_window)).otherwise(0),
        )
        .groupBy("number")
        .agg(
            count("*").alias("active_customers"),
            F.sum(spend).alias("cents"),
            F.sum("spent_before").alias("retained_cents_before"),
            *(
                count_if(cond).alias(f"{status}_customers")
                for status, cond in statuses.items()
            ),
            *(
                F.sum(when(cond, spend).otherwise(0)).alias(f"{status}_cents")
                for status, cond in statuses.items()
            ),
        )
    )

    def lag_one_month(name: str) -> Column:
        return lag(name, 1, 0).over(Window.orderBy("number"))

    return fill_gaps(
        monthly_activity, [], "number", col("number"), col("number")
    ).select(
        month_label(month_number_to_date(col("number"))).alias("month"),
        "active_customers",
        *(f"{status}_customers" for status in statuses),
        (lag_one_month("active_customers") - col("retained_customers")).alias(
            "lapsed_customers"
        ),
        amount(col("cents") - lag_one_month("cents")).alias("revenue_change"),
        amount("new_cents").alias("new_effect"),
        amount(col("retained_cents") - col("retained_cents_before")).alias(
            "retained_effect"
        ),
        amount("reactivated_cents").alias("reactivated_effect"),
        amount(col("retained_cents_before") - lag_one_month("cents")).alias(
            "lapsed_effect"
        ),
    )


def second_purchase_curve(sales: DataFrame) -> DataFrame:
    """Estimate the cumulative percentage of customers who purchase again within ``days`` of their first purchase.

    Excluding customers with no repeat purchase yet would bias the rate up; treating them as churned would bias it
    down. They are right-censored instead, and count as at risk (``waiting``) only while observed (Kaplan and Meier,
    1958, "Nonparametric Estimation from Incomplete Observations"). Refunds are excluded.
    """
    purchases = _filter_identified_sales(sales).filter(~is_refund(sales))
    visits = purchases.groupBy("customer_id").agg(
        sort_array(collect_set("sale_date")).alias("visits")
    )
    first = get("visits", 0)
    second = get("visits", 1)
    is_repeat = col("gap").isNotNull()
    observation_end = F.max("latest").over(Window.partitionBy())

    def count_customers(condition: Column) -> Column:
        return F.sum(when(condition, col("customers")).otherwise(0))

    event_count = col("returned")
    exit_count = col("returned") + col("not_observed_longer")
    days_window = Window.orderBy("days")
    survival_prob = product(1 - event_count / col("waiting")).over(days_window)
    return (
        visits.groupBy(
            days_between(first, second).alias("gap"),
            when(second.isNull(), first).alias("away_since"),
        )
        .agg(
            count("*").alias("customers"),
            F.max(element_at("visits", -1)).alias("latest"),
        )
        .withColumn(
            "days", coalesce("gap", days_between("away_since", observation_end))
        )
        .groupBy("days")
        .agg(
            count_customers(is_repeat).alias("returned"),
            count_customers(~is_repeat).alias("not_observed_longer"),
        )
        .withColumn("waiting", F.sum(exit_count).over(Window.orderBy(desc("days"))))
        .select(
            "days",
            "waiting",
            "returned",
            "not_observed_longer",
            (100 * (1 - survival_prob)).alias("returned_pct"),
        )
        .orderBy("days")
    )


def rolling_active_customers(
    sales: DataFrame, spans: tuple[int, ...] = (1, 30, 90)
) -> DataFrame:
    """Return exact active customer counts per calendar day, for each trailing window of ``spans`` days.

    Each purchase date opens an active interval that ends when the span expires or at the customer's next purchase.
    The count is a running sum of interval starts and ends, which avoids exploding each sale into all its windows.
    """
    identified_sales = _filter_identified_sales(sales)
    next_visit = lead("sale_date").over(
        Window.partitionBy("customer_id").orderBy("sale_date")
    )
    visit_counts = (
        identified_sales.select("customer_id", "sale_date")
        .distinct()
        .withColumn("gap", least(datediff(next_visit, "sale_date"), lit(max(spans))))
        .groupBy("sale_date", "gap")
        .count()
    )
    delta_structs = [
        struct(
            lit(span).alias("span"), day.alias("calendar_date"), delta.alias("change")
        )
        for span in spans
        for day, delta in (
            (col("sale_date"), col("count")),
            (date_add("sale_date", least("gap", lit(span))), -col("count")),
        )
    ]
    output_cols = {span: f"active_{span}d" for span in spans}
    daily_deltas = (
        visit_counts.withColumn(
            "last_day", F.max("sale_date").over(Window.partitionBy())
        )
        .select("last_day", inline(array(*delta_structs)))
        .filter(col("calendar_date") <= col("last_day"))
        .groupBy("calendar_date")
        .agg(
            *(
                F.sum(when(col("span") == span, col("change"))).alias(output_cols[span])
                for span in spans
            )
        )
    )
    running_window = Window.orderBy("calendar_date")
    return fill_gaps(
        daily_deltas, [], "calendar_date", col("calendar_date"), col("calendar_date")
    ).select(
        "calendar_date",
        *(
            F.sum(name).over(running_window).alias(name)
            for name in output_cols.values()
        ),
    )


def repurchase_intervals(sales: DataFrame) -> DataFrame:
    """Summarize the days between a customer's consecutive purchases in each category. Refunds are excluded."""
    purchases = filter_not_null(_filter_identified_sales(sales), "category").filter(
        ~is_refund(sales)
    )
    purchase_window = Window.partitionBy("customer_id", "category").orderBy("sale_date")
    interval_counts = materialize(
        purchases.select("customer_id", "category", "sale_date")
        .distinct()
        .select(
            "category",
            days_between(lag("sale_date").over(purchase_window), "sale_date").alias(
                "value"
            ),
            row_number().over(purchase_window).alias("visit"),
        )
        .filter(col("visit") > 1)
        .groupBy("category", "value")
        .agg(
            count("*").alias("weight"),
            F.sum("value").alias("days"),
            count_if(col("visit") == 2).alias("repeat_customers"),
        )
    )
    return exact_percentiles(
        interval_counts, ["category"], {"median_days": 0.5, "p90_days": 0.9}
    ).select(
        "category",
        "repeat_customers",
        col("weight").alias("intervals"),
        (col("days") / col("weight")).alias("avg_days"),
        "median_days",
        "p90_days",
    )


def rfm_segment_migration(
    sales: DataFrame,
    as_of: date,
    quarters: int = 8,
    rules: SegmentRules = DEFAULT_RULES,
) -> DataFrame:
    """Count quarter-end RFM segment transitions for the last ``quarters``, through the quarter of ``as_of``.

    At each quarter end, customers are scored on their sales to date. Customers with no sales as of the previous
    quarter end have a null ``from_segment``.
    """
    # Reported quarters are indexed from 1; all earlier sales fall into quarter 0.
    origin = add_months(period_start(lit(as_of), "quarterly"), -3 * quarters)
    quarter_index = greatest(
        floor((month_number("sale_date") - month_number(origin)) / 3), lit(0)
    ).cast("int")

    def quarter_end(index: Column) -> Column:
        return add_months(origin, 3 * (index + 1)) - 1

    history = _filter_identified_sales(sales).filter(
        col("sale_date") <= quarter_end(lit(quarters))
    )
    customer_window = Window.partitionBy("customer_id")
    running_window = customer_window.orderBy("quarter")
    quarterly_snapshots = (
        totals_by(history, "customer_id", quarter_index.alias("quarter"))
        .select(
            "customer_id",
            "last_date",
            F.sum("sale_rows").over(running_window).alias("sale_rows"),
            F.sum("revenue_cents").over(running_window).alias("revenue_cents"),
            sequence(
                "quarter", lead("quarter", 1, quarters + 1).over(running_window) - 1
            ).alias("unchanged_in"),
        )
        .withColumn("quarter", explode("unchanged_in"))
        .withColumn("as_of", quarter_end(col("quarter")))
    )
    return (
        with_rfm(quarterly_snapshots, col("as_of"), rules)
        .withColumn("from_segment", lag("customer_segment").over(running_window))
        .filter(col("quarter") > 0)
        .groupBy("as_of", "from_segment", col("customer_segment").alias("to_segment"))
        .agg(count("*").alias("customer_count"))
    )
