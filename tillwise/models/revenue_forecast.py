"""Daily revenue forecasts by category.

Daily revenue for a single category is too noisy to estimate seasonality, so the forecast is top-down. A Poisson
regression on weekday, month and trend predicts total revenue, which is then allocated to categories by their
historical share at the same time of year.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    datediff,
    dayofmonth,
    dayofweek,
    exp,
    explode,
    greatest,
    least,
    lit,
    percentile,
    rint,
    row_number,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tillwise.functions.money import amount, deterministic_sum
from tillwise.models.glm import fit_linear_predictor
from tillwise.models.notes import get_model_metadata, with_model_metadata
from tillwise.operators.filters import filter_not_null
from tillwise.operators.series import fill_gaps
from tillwise.operators.totals import totals_by
from tillwise.sources.workspace import materialize

HORIZON_DAYS = 28

_DAYS_PER_YEAR = 365.25
# Predictions are rescaled to match actual revenue over this many days up to the cutoff.
_ANCHOR_DAYS = 84
# Bandwidth of the Gaussian kernel that weights days by time of year when estimating category shares.
_SEASON_WIDTH_DAYS = 30
# Longer gaps without sales are treated as closures rather than zero demand. This way a misdated sale adds one
# trading day instead of years of zero-revenue days.
_MAX_GAP_DAYS = 28


def forecast_category_revenue(
    sales: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return predicted and actual revenue for the ``horizon`` days after ``cutoff``, per category sold by then.

    The model is fitted on all trading days up to the cutoff; later sales only populate ``actual_revenue``. If the
    training data has no variation, the forecast is flat, which :func:`forecast_quality` reports.
    """
    first_day = cutoff + timedelta(days=1)
    last_day = cutoff + timedelta(days=horizon)
    valid_sales = filter_not_null(sales, "category", "total_sale").filter(
        col("sale_date") <= last_day
    )
    daily_revenue = materialize(
        totals_by(valid_sales, "category", "sale_date").select(
            "category", "sale_date", "revenue_cents"
        )
    )
    history = materialize(
        _cap_daily_outliers(daily_revenue.filter(col("sale_date") <= cutoff))
    )
    total_forecast, model_name = _forecast_total_revenue(history, cutoff, last_day)
    forecasts = (
        _compute_seasonal_shares(history, around=cutoff + timedelta(days=horizon // 2))
        .withColumn("sale_date", explode(sequence(lit(first_day), lit(last_day))))
        .join(total_forecast, "sale_date", "left")
        .join(daily_revenue, ["category", "sale_date"], "left")
        .select(
            "category",
            col("sale_date").alias("forecast_date"),
            amount(zeroifnull("revenue_cents")).alias("actual_revenue"),
            amount(rint(zeroifnull(col("share") * col("chain_cents")))).alias(
                "predicted_revenue"
            ),
        )
    )
    return with_model_metadata(forecasts, model=model_name)


def _cap_daily_outliers(daily_revenue: DataFrame) -> DataFrame:
    """Cap daily revenue at twice the category's 98th percentile, so a bulk order is not mistaken for seasonality.

    That percentile is unreliable for sparse categories, so 1.5 times the 98th percentile of daily totals is a second cap.
    """
    p98_revenue = percentile("revenue_cents", 0.98)
    daily_totals = daily_revenue.groupBy("sale_date").agg(
        F.sum("revenue_cents").alias("revenue_cents")
    )
    upper_bound = least(
        2 * p98_revenue.over(Window.partitionBy("category")),
        daily_totals.agg(1.5 * p98_revenue).scalar(),
    )
    return daily_revenue.withColumn(
        "revenue_cents", greatest(least("revenue_cents", ceil(upper_bound)), lit(0))
    )


def _forecast_total_revenue(
    history: DataFrame, cutoff: date, last_day: date
) -> tuple[DataFrame, str]:
    """Return predicted total revenue (``chain_cents``) for each day through ``last_day``, and the model name."""
    day = col("sale_date")
    actual = col("revenue_cents")
    is_past = day <= cutoff
    daily_totals = history.groupBy(day).agg(
        F.sum(actual).alias("revenue_cents"), count("*").alias("categories")
    )
    trading_day = when(col("categories") > 0, day)
    gap_days = (
        datediff(
            F.min(trading_day).over(Window.orderBy(day.desc())),
            F.max(trading_day).over(Window.orderBy(day)),
        )
        - 1
    )
    # Treat a calendar date with no sales in any year as a holiday.
    max_date_revenue = F.max(when(is_past, actual)).over(
        Window.partitionBy(F.month(day), dayofmonth(day))
    )
    global_window = Window.partitionBy()
    calendar = materialize(
        fill_gaps(daily_totals, [], "sale_date", day, lit(last_day))
        .withColumn("lull", gap_days)
        .filter(
            (col("lull") <= _MAX_GAP_DAYS)
            | (day > cutoff - timedelta(days=_ANCHOR_DAYS))
        )
        .withColumns(
            {
                "is_open": ~max_date_revenue.eqNullSafe(0),
                "history_days": count_if(is_past).over(global_window),
            }
        )
        .withColumn(
            "days_on",
            row_number().over(global_window.orderBy(day)) - col("history_days"),
        )
    )
    # Separating trend from seasonality requires more than a year of history.
    trend = when(
        col("history_days") > 1.1 * _DAYS_PER_YEAR, col("days_on") / _DAYS_PER_YEAR
    )
    features = [
        zeroifnull(trend),
        *(dayofweek(day) == weekday for weekday in range(1, 8)),
        *(F.month(day) == month for month in range(1, 13)),
    ]
    training_data = calendar.filter(is_past & col("is_open")).withColumn(
        "level", avg(actual).over(global_window)
    )
    linear_predictor = fit_linear_predictor(
        training_data, "poisson", actual / col("level"), features
    )
    raw_prediction = when(
        col("is_open"), 1.0 if linear_predictor is None else exp(linear_predictor)
    ).otherwise(0.0)

    def sum_recent_days(value: Column) -> Column:
        return F.sum(
            when(day.between(cutoff - timedelta(days=_ANCHOR_DAYS - 1), cutoff), value)
        ).over(
            global_window.orderBy(day).rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )

    scaled_prediction = col("pattern") * try_divide(
        sum_recent_days(actual), sum_recent_days(col("pattern"))
    )
    total_forecast = calendar.withColumn("pattern", raw_prediction).select(
        "sale_date", scaled_prediction.alias("chain_cents")
    )
    return total_forecast, (
        "flat, as the history shows no pattern"
        if linear_predictor is None
        else "Poisson regression"
    )


def _compute_seasonal_shares(history: DataFrame, around: date) -> DataFrame:
    """Compute each category's revenue ``share``, weighting days by proximity to ``around``, ignoring the year."""
    years_apart = datediff("sale_date", lit(around)) / _DAYS_PER_YEAR
    days_apart = (years_apart - rint(years_apart)) * _DAYS_PER_YEAR
    kernel_weight = exp(-((days_apart / _SEASON_WIDTH_DAYS) ** 2) / 2)
    weighted_revenue = history.groupBy("category").agg(
        deterministic_sum(kernel_weight * col("revenue_cents")).alias("weighted")
    )
    weighted_total = weighted_revenue.agg(deterministic_sum(col("weighted"))).scalar()
    return weighted_revenue.select(
        "category", try_divide("weighted", weighted_total).alias("share")
    )


def forecast_quality(
    forecasts: DataFrame, sales: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Compare total absolute forecast error with a baseline: each category's mean over the last ``horizon`` days."""
    recent_sales = sales.filter(
        col("sale_date").between(cutoff - timedelta(days=horizon - 1), cutoff)
    )
    baseline = totals_by(recent_sales, "category").select(
        "category", (amount("revenue_cents") / horizon).alias("recent_mean")
    )
    actual = col("actual_revenue")
    absolute_error = F.sum(F.abs(col("predicted_revenue") - actual))
    metrics = forecasts.join(baseline, "category", "left").agg(
        absolute_error.alias("absolute_error"),
        F.sum(F.abs(zeroifnull("recent_mean") - actual)).alias(
            "absolute_error_of_recent_mean"
        ),
        try_divide(100 * absolute_error, F.sum(actual)).alias("error_pct"),
        try_divide(F.sum("predicted_revenue"), F.sum(actual)).alias(
            "predicted_to_actual"
        ),
    )
    return metrics.withColumns(get_model_metadata(forecasts))
