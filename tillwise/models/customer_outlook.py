"""Customer churn and spend predictions for the period after a cutoff date.

Both models train only on historical data to avoid leakage. Training features are computed as of one horizon
before the cutoff, labels cover the period from then to the cutoff, and the fitted model scores features as of
the cutoff. Later sales only populate the actual outcome columns used for evaluation.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count_if,
    covar_pop,
    datediff,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tillwise.functions.money import amount
from tillwise.models.glm import fit_linear_predictor
from tillwise.models.notes import get_model_metadata, with_model_metadata
from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import lookup_join
from tillwise.operators.ranking import with_running_totals
from tillwise.operators.totals import totals_by
from tillwise.sources.workspace import materialize

HORIZON_DAYS = 90

# Exponential decay: spend from this many days ago has half the weight of spend today.
_HALF_LIFE_DAYS = 180
# Cap spend at these multiples of a customer's typical visit and baseline rate to limit the effect of outlier orders.
_OUTLIER_VISIT_FACTOR = 4
_OUTLIER_RATE_FACTOR = 30
# Exactly 52 weeks, so weekdays align in year-over-year comparisons.
_YEAR_DAYS = 364
# Pseudocount added to each period's visits, which keeps a small shop's seasonal factor close to 1.
_PRIOR_VISITS = 50
# Above this year-over-year growth factor in visits, last year is not a reliable guide to seasonality.
_STARTUP_GROWTH = 3


def _fixed_point_sum(value: Column) -> Column:
    """Sum to three decimal places using integers, so the result is independent of row order."""
    return zeroifnull(F.sum(ceil(value * 1000))) / 1000


def _build_customer_snapshots(
    sales: DataFrame, cutoff: date, horizon: int
) -> tuple[DataFrame, DataFrame]:
    """Build snapshots of known customers as of ``horizon`` days before the cutoff and as of the cutoff, in one pass."""
    daily_spend = totals_by(
        filter_not_null(sales, "customer_id", "sale_date"), "customer_id", "sale_date"
    ).select(
        "customer_id",
        datediff(lit(cutoff), "sale_date").alias("age"),
        zeroifnull("revenue_cents").alias("spent"),
    )

    def build_snapshot(offset_days: int) -> Column:
        age = col("age") - offset_days
        spent = col("spent")
        is_past = age >= 0
        in_horizon = age.between(-horizon, -1)
        decay_weight = when(is_past, F.pow(0.5, age / _HALF_LIFE_DAYS))
        log_spend = when(is_past, log(spent))
        return struct(
            F.min(when(is_past, age)).cast("long").alias("recency_days"),
            F.max(age).alias("tenure_days"),
            count_if(is_past).alias("visits"),
            count_if(age.between(0, 2 * horizon - 1)).alias("recent_visits"),
            F.sum(when(is_past, spent)).alias("past_cents"),
            F.sum(floor(decay_weight * greatest(spent, lit(0)))).alias("faded_cents"),
            _fixed_point_sum(decay_weight).alias("faded_visits"),
            _fixed_point_sum(log_spend).alias("log_values"),
            F.count(log_spend).alias("paid_visits"),
            F.sum(when(age.between(0, horizon - 1), spent).otherwise(0)).alias(
                "recent_cents"
            ),
            F.sum(when(in_horizon, spent).otherwise(0)).alias("next_cents"),
            (count_if(in_horizon) == 0).alias("churned"),
            count_if(age.between(0, horizon - 1)).alias("visits_lately"),
            count_if((age - _YEAR_DAYS).between(0, horizon - 1)).alias(
                "visits_lately_last_year"
            ),
            count_if(is_past & (age - _YEAR_DAYS).between(-horizon, -1)).alias(
                "visits_next_last_year"
            ),
        )

    snapshots = materialize(
        daily_spend.groupBy("customer_id").agg(
            build_snapshot(horizon).alias("then"), build_snapshot(0).alias("now")
        )
    )
    training, current = (
        snapshots.select("customer_id", f"{name}.*").filter(col("visits") > 0)
        for name in ("then", "now")
    )
    return training, current


def _recency_features() -> list[Column]:
    """Build features for recency, in days and in the customer's typical visit intervals, and inverse visit count."""
    recency = col("recency_days")
    visits = col("visits")
    missed_visits = recency * visits / (col("tenure_days") - recency + 30)
    return [log1p(recency / 30), log1p(recency / 365), log1p(missed_visits), 1 / visits]


def predict_churn(
    sales: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Each known customer's probability of buying nothing within ``horizon`` days, by logistic regression.

    If the history is too short to learn from, the probability simply rises with the time since the last visit.
    :func:`churn_quality` names the model that was used.
    """
    training, current = _build_customer_snapshots(sales, cutoff, horizon)
    features = [*_recency_features(), log("visits"), log1p("recent_visits")]
    log_odds = fit_linear_predictor(training, "binomial", col("churned"), features)
    model = "logistic regression"
    if log_odds is None:
        log_odds = log1p(col("recency_days") / horizon)
        model = "recency alone, as there is nothing to learn from"
    probability = 1 / (1 + exp(-log_odds))
    predictions = current.select(
        "customer_id", "recency_days", "churned", probability.alias("churn_probability")
    )
    return with_model_metadata(predictions, model=model)


def churn_quality(predictions: DataFrame) -> DataFrame:
    """Area under the ROC curve and mean squared error, beside those of recency alone and of the best constant."""
    label = col("churned").cast("double")
    return predictions.agg(
        F.count("*").alias("customers"),
        avg((col("churn_probability") - label) ** 2).alias("squared_error"),
        var_pop(label).alias("squared_error_of_constant"),
    ).withColumns(
        {
            "auc": _roc_auc(predictions, F.round("churn_probability", 4)),
            "auc_of_recency": _roc_auc(predictions, col("recency_days")),
            **get_model_metadata(predictions),
        }
    )


def _roc_auc(predictions: DataFrame, score: Column) -> Column:
    """Return the probability that a churned customer outscores a retained one. Expects a low-cardinality ``score``."""
    churned = col("left").cast("double")
    retained = col("stayed")
    return (
        predictions.groupBy(score.alias("score"))
        .agg(
            count_if("churned").alias("left"), count_if(~col("churned")).alias("stayed")
        )
        .withColumn(
            "outscored", F.sum(retained).over(Window.orderBy("score")) - retained / 2
        )
        .agg(
            try_divide(
                F.sum(churned * col("outscored")), F.sum(churned) * F.sum(retained)
            )
        )
        .scalar()
    )


def predict_spend(
    sales: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each known customer's spend within ``horizon`` days.

    The baseline is the customer's spend rate while active. A Poisson regression estimates the fraction retained
    after a given period of inactivity. Predictions are therefore proportional to the customer's own spend, even
    for an account far larger than any other. Finally, they are scaled by a seasonal factor for the horizon.
    :func:`spend_quality` reports whether the history was too short for the regression or the seasonal adjustment.
    """
    training, current = _build_customer_snapshots(sales, cutoff, horizon)
    baseline_cents = horizon * _estimate_active_daily_spend(current)
    spend_ratio = least(
        greatest("next_cents", lit(0)) / baseline_cents, lit(_OUTLIER_RATE_FACTOR)
    )
    log_ratio = fit_linear_predictor(
        training,
        "poisson",
        spend_ratio,
        _recency_features(),
        baseline_cents,
        extrapolate=False,
    )
    predicted = (
        baseline_cents
        if log_ratio is None
        else baseline_cents * least(exp(log_ratio), lit(_OUTLIER_RATE_FACTOR))
    )
    seasonal_factor, season_note = _estimate_seasonal_factor(current, horizon)
    predictions = current.select(
        "customer_id",
        amount("past_cents").alias("past_spend"),
        amount("recent_cents").alias("recent_spend"),
        amount("next_cents").alias("actual_spend"),
        amount(predicted * seasonal_factor).alias("predicted_spend"),
    )
    model = (
        "usual rate alone, as there is nothing to learn from"
        if log_ratio is None
        else "Poisson regression"
    )
    return with_model_metadata(predictions, model=model, season=season_note)


def _estimate_active_daily_spend(customers: DataFrame) -> Column:
    """Estimate time-decayed spend in cents per day between a customer's first and last visit. Never zero.

    Typical spend per visit is a geometric mean. Sparse histories are smoothed by adding one visit at the typical
    spend of all ``customers``, plus extra days that decrease as the customer's visit count grows.
    """
    (global_log_mean,) = customers.agg(
        try_divide(_fixed_point_sum(col("log_values")), F.sum("paid_visits"))
    ).first()
    global_log_mean = global_log_mean or 0.0
    typical_visit_cents = exp(
        (col("log_values") + global_log_mean) / (col("paid_visits") + 1)
    )
    capped_cents = least(
        "faded_cents", _OUTLIER_VISIT_FACTOR * typical_visit_cents * col("faded_visits")
    )
    decay = math.log(2) / _HALF_LIFE_DAYS
    weighted_days = (
        exp(-decay * col("recency_days")) - exp(-decay * (col("tenure_days") + 1))
    ) / decay
    return (capped_cents + math.exp(global_log_mean)) / (
        weighted_days + HORIZON_DAYS / sqrt("visits")
    )


def _estimate_seasonal_factor(customers: DataFrame, horizon: int) -> tuple[float, str]:
    """Estimate seasonality as last year's ratio of the upcoming period to the preceding one, adjusted for growth.

    Uses visit counts, which outlier orders cannot distort. The factor is 1 if the history is too short or growth
    is too fast. Returns the factor and a note describing which case applied.
    """
    periods = ("visits_lately", "visits_lately_last_year", "visits_next_last_year")
    history_days, *visits = customers.agg(
        F.max("tenure_days"), *map(F.sum, periods)
    ).first()
    if history_days is None or history_days < _YEAR_DAYS + horizon - 1:
        return 1.0, "none, as the history is too short"
    recent, recent_last_year, upcoming_last_year = (
        count + _PRIOR_VISITS for count in visits
    )
    growth = recent / recent_last_year
    if growth > _STARTUP_GROWTH:
        return 1.0, "none, as the shop has grown too fast"
    return (
        upcoming_last_year / recent_last_year / growth ** (horizon / _YEAR_DAYS),
        "as last year",
    )


def spend_quality(predictions: DataFrame) -> DataFrame:
    """Report mean absolute error and Spearman correlation, with recent and past spend as their respective baselines."""
    actual = col("actual_spend")
    ranks = _compute_average_ranks(
        predictions, ["actual_spend", "predicted_spend", "past_spend"]
    )

    def rank_correlation(name: str) -> Column:
        return try_divide(
            covar_pop(name, actual), stddev_pop(name) * stddev_pop(actual)
        )

    correlations = ranks.agg(
        array(rank_correlation("predicted_spend"), rank_correlation("past_spend"))
    ).scalar()
    errors = predictions.agg(
        F.count("*").alias("customers"),
        avg(F.abs(col("predicted_spend") - actual)).alias("absolute_error"),
        avg(F.abs(col("recent_spend") - actual)).alias("absolute_error_of_repeating"),
        try_divide(F.sum("predicted_spend"), F.sum(actual)).alias(
            "predicted_to_actual"
        ),
    )
    correlation_columns = {
        "rank_correlation": correlations[0],
        "rank_correlation_of_past_spend": correlations[1],
    }
    return errors.withColumns(correlation_columns | get_model_metadata(predictions))


def _compute_average_ranks(customers: DataFrame, measures: list[str]) -> DataFrame:
    """Rank customers by each of the ``measures``, assigning ties their average rank."""
    values = customers.unpivot("customer_id", measures, "measure", "value")
    counts = values.groupBy("measure", "value").count()
    cumulative_counts = with_running_totals(
        counts, [col("value")], {"last": col("count")}, ["measure"]
    )
    ranks = materialize(
        cumulative_counts.selectExpr(
            "measure", "value", "last - (count - 1) / 2 AS rank"
        )
    )
    return (
        lookup_join(values, ranks, "measure", "value")
        .groupBy("customer_id")
        .pivot("measure", measures)
        .max("rank")
    )
