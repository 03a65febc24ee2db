"""Anomaly scores for sales, based on product, customer and hour-of-day baselines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    rint,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tillwise.functions.times import hour_of_day
from tillwise.operators.joins import lookup_join
from tillwise.sources.workspace import materialize

# Values are compared on a log scale. Assume at least 5% variation, even when the observed values are constant.
_MIN_VARIANCE = 0.05**2
# Each group's variance is shrunk toward the pooled variance, which is weighted as this many extra sales.
_VARIANCE_PRIOR_WEIGHT = 5

_OUTPUT_COLUMNS = (
    "id",
    "sale_date",
    "sale_time",
    "customer_id",
    "product_id",
    "quantity",
    "price_per_unit",
    "total_sale",
)

# Maps each grouping key to its score components and the column that each compares within the group.
_SCORE_COMPONENTS_BY_GROUP = {
    "product_id": {"price": "price_per_unit", "quantity": "quantity"},
    "customer_id": {"amount": "total_sale"},
}


def unusual_sale_scores(sales: DataFrame) -> DataFrame:
    """Return each sale with an ``unusual_score`` for review, its four components and the largest as ``main_reason``.

    Components are in standard deviations: price and quantity against the product's other sales, amount against
    the customer's other sales, and hour by its rarity relative to the peak hour. A component is null when its
    input is missing. The overall score is the Euclidean norm of the components.
    """
    scored, component_names = sales.select(*_OUTPUT_COLUMNS), ["hour"]
    for group_key, columns in _SCORE_COMPONENTS_BY_GROUP.items():
        scored = _with_z_scores(scored, sales, group_key, columns)
        component_names += columns
    scored = scored.withColumn("hour_score", _hour_rarity_score(sales))
    scores = {name: col(f"{name}_score") for name in component_names}
    max_score = greatest(*scores.values())
    return scored.withColumns(
        {
            "unusual_score": _round_score(
                sqrt(sum(zeroifnull(score * score) for score in scores.values()))
            ),
            "main_reason": coalesce(
                *(when(score == max_score, name) for name, score in scores.items())
            ),
        }
    )


def _with_z_scores(
    df: DataFrame, sales: DataFrame, group_key: str, columns: dict[str, str]
) -> DataFrame:
    """Add a z-score per component to ``df``, using the count, mean and variance of ``sales`` by ``group_key``."""
    log_columns = {
        f"{part}_log": log(F.abs(column) + 0.1) for part, column in columns.items()
    }
    moments = [
        aggregate(f"{part}_log").alias(f"{part}_{name}")
        for part in columns
        for name, aggregate in (
            ("count", F.count),
            ("mean", avg),
            ("variance", var_pop),
        )
    ]
    stats = materialize(sales.withColumns(log_columns).groupBy(group_key).agg(*moments))
    priors = stats.agg(*map(_estimate_prior, columns)).first()
    scores = {
        f"{part}_score": _leave_one_out_z_score(part, *prior)
        for part, prior in zip(columns, priors)
    }
    return (
        lookup_join(df, stats, group_key)
        .withColumns(log_columns)
        .withColumns(scores)
        .select(*df.columns, *scores)
    )


def _moment_columns(part: str) -> list[Column]:
    return [col(f"{part}_{name}") for name in ("count", "mean", "variance")]


def _estimate_prior(part: str) -> Column:
    """Return the mean of group means, the between-group variance and the pooled within-group variance."""
    count, mean, variance = _moment_columns(part)
    within_var = try_divide(F.sum(count * variance), F.sum(greatest(count - 1, lit(0))))
    min_var = lit(_MIN_VARIANCE)
    return array(
        zeroifnull(avg(mean)),
        greatest(var_pop(mean), min_var),
        greatest(within_var, min_var),
    )


def _leave_one_out_z_score(
    part: str, overall_mean: float, between_var: float, within_var: float
) -> Column:
    """Return the absolute z-score of a sale relative to the other sales in its group.

    The sale is excluded from the group's moments, so an outlier cannot mask itself by inflating them. Small
    groups are shrunk toward the global prior, and a sale without a group is compared with the prior alone.
    """
    value = col(f"{part}_log")
    count, mean, variance = _moment_columns(part)
    n_others = greatest(count - 1, lit(0))
    prior_weight = within_var / between_var
    expected = (zeroifnull(count * mean - value) + prior_weight * overall_mean) / (
        n_others + prior_weight
    )
    sum_squares = greatest(
        count * (variance - try_divide((value - mean) * (value - mean), n_others)),
        lit(0.0),
    )
    shrunk_var = (sum_squares + _VARIANCE_PRIOR_WEIGHT * within_var) / (
        greatest(n_others - 1, lit(0)) + _VARIANCE_PRIOR_WEIGHT
    )
    return _round_score(
        F.abs(value - expected)
        / sqrt(shrunk_var + within_var / (n_others + prior_weight))
    )


def _hour_rarity_score(sales: DataFrame) -> Column:
    """Convert each hour's frequency relative to the peak hour into the z-score with the same normal density ratio."""
    hour = coalesce(
        hour_of_day(col("sale_time")).cast("int"), when(isnotnull("sale_time"), 24)
    )
    counts = dict(sales.groupBy(hour.alias("hour")).count().dropna().collect())
    peak_count = max(counts.values(), default=1)
    # Invalid times go into an extra bucket, hour 24.
    rarity_ratios = lit([peak_count / counts.get(bucket, 1) for bucket in range(25)])
    return _round_score(sqrt(2 * log(get(rarity_ratios, hour))))


def _round_score(score: Column) -> Column:
    return rint(score * 1000) / 1000
