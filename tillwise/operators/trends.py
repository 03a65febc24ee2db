"""Time-series analyses of sales.

Windows here run over daily or monthly totals, so their size depends on the date range and not on sales volume.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    avg,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    count,
    dayofweek,
    get,
    lag,
    lit,
    month,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from tillwise.functions.money import amount, mean_amount, percent
from tillwise.functions.refunds import is_refund
from tillwise.functions.times import (
    PERIODS,
    explode_periods,
    hour_of_day,
    month_label,
    month_number,
    period_start,
)
from tillwise.operators.filters import filter_not_null
from tillwise.operators.ranking import exact_percentiles
from tillwise.operators.series import fill_gaps
from tillwise.operators.totals import (
    mean_sale,
    profit,
    revenue,
    row_count,
    sales_metrics,
    totals_by,
    totals_by_block,
    units_sold,
)
from tillwise.sources.workspace import materialize

# The Polish names of the weekdays, from Sunday to Saturday.
WEEKDAY_NAMES = (
    "Niedziela",
    "Poniedziałek",
    "Wtorek",
    "Środa",
    "Czwartek",
    "Piątek",
    "Sobota",
)


def monthly_totals(sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by ``keys`` and calendar month, returned both as ``month_start`` and as the label ``month``."""
    totals = totals_by(
        sales, period_start("sale_date", "monthly").alias("month_start"), *keys
    )
    return totals.withColumn("month", month_label("month_start"))


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Return transactions, revenue and units per calendar month, with undated sales last."""
    return (
        monthly_totals(sales)
        .select("month", *sales_metrics(), units_sold().alias("items_sold"))
        .orderBy(asc_nulls_last("month"))
    )


def monthly_order_values(sales: DataFrame) -> DataFrame:
    """Return each month's order count, lines per order, and mean, median and 90th percentile order value.

    An order groups a known customer's sales with the same date and time, excluding refunds. Other analyses
    average over individual sales, of which an order may have several.
    """
    order_keys = ("customer_id", "sale_date", "sale_time")
    value_counts = (
        totals_by(
            filter_not_null(sales, *order_keys, "total_sale").filter(~is_refund(sales)),
            *order_keys,
        )
        .groupBy(
            period_start("sale_date", "monthly").alias("month_start"),
            col("revenue_cents").alias("value"),
        )
        .agg(
            count("*").alias("weight"),
            F.sum("sale_rows").alias("lines"),
            F.sum("revenue_cents").alias("cents"),
        )
    )
    percentiles = {"median_order_value": 0.5, "p90_order_value": 0.9}
    return (
        exact_percentiles(materialize(value_counts), ["month_start"], percentiles)
        .select(
            month_label("month_start").alias("month"),
            col("weight").alias("orders"),
            (col("lines") / col("weight")).alias("avg_lines"),
            mean_amount("cents", "weight").alias("avg_order_value"),
            *(amount(name).alias(name) for name in percentiles),
        )
        .orderBy("month")
    )


def weekday_sales(
    sales: DataFrame, names: tuple[str, ...] = WEEKDAY_NAMES
) -> DataFrame:
    """Return sales metrics per day of the week, numbered from '0' for Sunday."""
    return (
        totals_by(sales, dayofweek("sale_date").alias("day"))
        .select(
            (col("day") - 1).cast("string").alias("weekday_num"),
            get(lit(list(names)), col("day") - 1).alias("weekday_name"),
            *sales_metrics(),
        )
        .orderBy(asc_nulls_last("weekday_num"))
    )


def hourly_sales(sales: DataFrame) -> DataFrame:
    """Return sales metrics per hour of the day, with missing or invalid times grouped in the last row."""
    # Pre-aggregate by time so that validation runs once per distinct value instead of once per sale.
    return (
        totals_by(
            totals_by(sales, "sale_time"), hour_of_day(col("sale_time")).alias("hour")
        )
        .select("hour", *sales_metrics())
        .orderBy(asc_nulls_last("hour"))
    )


def daily_growth(sales: DataFrame) -> DataFrame:
    """Return daily revenue with its moving average and its value seven trading days earlier.

    Both count only days with sales, and the average always divides by seven, even for the initial partial
    windows. For calendar weeks see :func:`category_daily_trend`.
    """
    daily_window = Window.orderBy(asc_nulls_last("sale_date"))
    return (
        totals_by(sales, "sale_date")
        .select(
            "sale_date",
            revenue().alias("daily_revenue"),
            row_count().alias("daily_transactions"),
            (
                amount(F.sum("revenue_cents").over(daily_window.rowsBetween(-6, 0))) / 7
            ).alias("revenue_7day_avg"),
            amount(lag("revenue_cents", 7).over(daily_window)).alias(
                "revenue_week_ago"
            ),
        )
        .orderBy(asc_nulls_last("sale_date"))
    )


def sales_by_period(sales: DataFrame, periods: tuple[str, ...] = PERIODS) -> DataFrame:
    """Return sales metrics per day, week, month, quarter and year, rolled up from a single daily aggregation."""
    daily_totals = totals_by(sales, "sale_date").select(
        "*", explode_periods("sale_date", periods)
    )
    return totals_by(daily_totals, "period", "period_start").select(
        "period", "period_start", *sales_metrics(), units_sold().alias("items_sold")
    )


def seasonal_trends(sales: DataFrame) -> DataFrame:
    """Return revenue per month of the year, summed across years, and its ratio to the monthly average."""
    dated_sales = filter_not_null(sales, "sale_date")
    avg_monthly_cents = avg("revenue_cents").over(Window.partitionBy())
    return (
        totals_by(dated_sales, month("sale_date").cast("long").alias("month_of_year"))
        .select(
            "month_of_year",
            revenue().alias("revenue"),
            try_divide("revenue_cents", avg_monthly_cents).alias("seasonal_index"),
        )
        .orderBy("month_of_year")
    )


def category_year_over_year(sales: DataFrame) -> DataFrame:
    """Return each category's monthly revenue with month-over-month and year-over-year comparisons."""
    monthly_window = Window.partitionBy("category").orderBy("month_number")
    ytd_window = Window.partitionBy("category", year("month_start")).orderBy(
        "month_number"
    )

    def lag_revenue(months: int) -> Column:
        return F.sum("revenue_cents").over(
            monthly_window.rangeBetween(-months, -months)
        )

    def growth_pct(baseline: Column) -> Column:
        return when(baseline > 0, percent(col("revenue_cents") - baseline, baseline))

    return (
        monthly_totals(filter_not_null(sales, "sale_date", "total_sale"), "category")
        .withColumn("month_number", month_number("month_start"))
        .withColumns({"month_before": lag_revenue(1), "year_before": lag_revenue(12)})
        .select(
            "category",
            "month",
            revenue().alias("revenue"),
            amount("month_before").alias("revenue_prev_month"),
            amount("year_before").alias("revenue_prev_year"),
            growth_pct(col("month_before")).alias("mom_pct"),
            growth_pct(col("year_before")).alias("yoy_pct"),
            amount(F.sum("revenue_cents").over(ytd_window)).alias("revenue_ytd"),
        )
    )


def _daily_category_totals(sales: DataFrame) -> DataFrame:
    """Return daily ``sale_rows`` and ``revenue_cents`` per category, gap-filled over the date range of all sales."""
    daily_totals = materialize(
        totals_by(filter_not_null(sales, "sale_date"), "category", "sale_date").select(
            "category",
            "sale_date",
            "sale_rows",
            zeroifnull("revenue_cents").alias("revenue_cents"),
        )
    )
    date_range = daily_totals.agg(
        struct(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
    ).scalar()
    return fill_gaps(
        daily_totals, ["category"], "sale_date", date_range["first"], date_range["last"]
    )


def category_daily_trend(sales: DataFrame) -> DataFrame:
    """Return revenue per category and calendar day, with its seven-day moving average and seven-day lag."""
    daily_window = Window.partitionBy("category").orderBy("sale_date")
    moving_avg = (
        amount(F.sum("revenue_cents").over(daily_window.rowsBetween(-6, 0))) / 7
    )
    return _daily_category_totals(sales).select(
        "category",
        col("sale_date").alias("calendar_date"),
        row_count().alias("transactions"),
        revenue().alias("revenue"),
        when(row_number().over(daily_window) >= 7, moving_avg).alias(
            "revenue_7day_avg"
        ),
        amount(lag("revenue_cents", 7).over(daily_window)).alias("revenue_week_ago"),
    )


def daily_revenue_alerts(
    sales: DataFrame, mad_threshold: float = 5, lookback_weeks: int = 8
) -> DataFrame:
    """Detect outliers in each category's daily revenue against the same weekday in the previous ``lookback_weeks``.

    The expected revenue is the median of those days, and the usual deviation is their median absolute deviation
    (MAD), so both are robust to past outliers. A day is flagged if it deviates by more than ``mad_threshold`` times
    a non-zero MAD, or has zero revenue although all those days had positive revenue, as when a delivery is missing.
    """

    def doubled_median(values: Column) -> Column:
        sorted_values = sort_array(values)
        return get(sorted_values, (lookback_weeks - 1) // 2) + get(
            sorted_values, lookback_weeks // 2
        )

    actual = col("revenue_cents")
    history = col("earlier")
    # The median is scaled by 2, and hence the MAD by 4, so that every comparison uses integers.
    median_x2 = col("doubled_expectation")
    mad_x4 = col("fourfold_deviation")
    numerator, denominator = Fraction(str(mad_threshold)).as_integer_ratio()
    is_outlier = (mad_x4 > 0) & (
        2 * denominator * F.abs(2 * actual - median_x2) > numerator * mad_x4
    )
    weekday_window = Window.partitionBy("category", dayofweek("sale_date")).orderBy(
        "sale_date"
    )
    lookback_window = weekday_window.rowsBetween(-lookback_weeks, -1)
    return (
        _daily_category_totals(filter_not_null(sales, "category"))
        .withColumn("earlier", collect_list(actual).over(lookback_window))
        .filter(size(history) == lookback_weeks)
        .withColumn("doubled_expectation", doubled_median(history))
        .withColumn(
            "fourfold_deviation",
            doubled_median(
                transform(history, lambda cents: F.abs(2 * cents - median_x2))
            ),
        )
        .filter(is_outlier | ((actual == 0) & (array_min(history) > 0)))
        .select(
            "category",
            col("sale_date").alias("calendar_date"),
            revenue().alias("revenue"),
            amount(median_x2 / 2).alias("expected_revenue"),
            amount(mad_x4 / 4).alias("usual_deviation"),
            when(2 * actual > median_x2, "high").otherwise("low").alias("direction"),
        )
    )


def compute_weekly_metrics(sales: DataFrame) -> DataFrame:
    """Compute revenue, order value, profit, customer counts and the top category per Monday-to-Sunday week."""
    dated_sales = filter_not_null(sales, "sale_date").withColumn(
        "week_start", period_start("sale_date", "weekly")
    )
    category_sort_key = when(
        col("category").isNotNull() & col("revenue_cents").isNotNull(),
        struct((-col("revenue_cents")).alias("shortfall"), "category"),
    )
    weekly_totals = totals_by(
        totals_by(dated_sales, "week_start", "category"),
        "week_start",
        leader=F.min(category_sort_key),
    )
    prev_week_cents = F.sum("revenue_cents").over(
        Window.orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    )
    return weekly_totals.join(
        _count_weekly_customers(dated_sales), "week_start", "left"
    ).select(
        "week_start",
        row_count().alias("transactions"),
        revenue().alias("total_revenue"),
        mean_sale().alias("average_order_value"),
        profit().alias("profit"),
        zeroifnull("active").alias("unique_customers"),
        zeroifnull("new").alias("new_customers"),
        col("leader.category").alias("top_category"),
        percent(col("revenue_cents") - prev_week_cents, prev_week_cents).alias(
            "revenue_change_pct"
        ),
    )


def _count_weekly_customers(sales: DataFrame) -> DataFrame:
    """Count the ``active`` and ``new`` customers per ``week_start``."""
    prior_weeks_window = (
        Window.partitionBy("block")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seen_bitset = zeroifnull(bit_or("members").over(prior_weeks_window))
    return (
        totals_by_block(sales, "week_start")
        .withColumn("newcomers", col("members").bitwiseAND(bitwise_not(seen_bitset)))
        .groupBy("week_start")
        .agg(
            F.sum(bit_count("members")).alias("active"),
            F.sum(bit_count("newcomers")).alias("new"),
        )
    )
