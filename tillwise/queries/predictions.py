"""Machine learning queries. Segments, forecasts and recommendations are stored with an evaluation report.

Forecasts use a cutoff one horizon before the end of the reporting period, leaving later sales as a holdout
set for evaluation. To forecast from today, call :mod:`tillwise.models` directly.
"""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.models import (
    anomalies,
    clusters,
    customer_outlook,
    recommendations,
    revenue_forecast,
)
from tillwise.operators.filters import filter_transactions
from tillwise.plans.outputs import Outputs
from tillwise.settings import DEFAULT_SETTINGS, Settings
from tillwise.sources.tables import read_sales


def _get_cutoff_date(settings: Settings, horizon_days: int) -> date:
    """Return the cutoff date that leaves ``horizon_days`` full days before the reporting date."""
    return settings.as_of - timedelta(days=horizon_days + 1)


def _store_and_evaluate(
    name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    settings: Settings,
) -> DataFrame:
    outputs = Outputs(predictions.sparkSession, settings.output_dir)
    stored = outputs.store(name, predictions)
    outputs.report(name, evaluate(stored))
    return stored


def customer_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    assignments = clusters.cluster_customers(
        read_sales(spark, data_dir), settings.as_of
    )
    return _store_and_evaluate(
        "customer_clusters", assignments, clusters.describe_clusters, settings
    )


def churn_prediction(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict customer churn, defined as no purchases for 90 days."""
    cutoff = _get_cutoff_date(settings, customer_outlook.HORIZON_DAYS)
    predictions = customer_outlook.predict_churn(read_sales(spark, data_dir), cutoff)
    return _store_and_evaluate(
        "churn_prediction", predictions, customer_outlook.churn_quality, settings
    )


def customer_spend_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each customer's spend over a 90-day horizon."""
    cutoff = _get_cutoff_date(settings, customer_outlook.HORIZON_DAYS)
    predictions = customer_outlook.predict_spend(read_sales(spark, data_dir), cutoff)
    return _store_and_evaluate(
        "customer_spend_forecast", predictions, customer_outlook.spend_quality, settings
    )


def category_revenue_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each category's daily revenue four weeks ahead, using sales that pass the transaction filters."""
    filtered_sales = filter_transactions(read_sales(spark, data_dir), settings.filters)
    cutoff = _get_cutoff_date(settings, revenue_forecast.HORIZON_DAYS)
    forecasts = revenue_forecast.forecast_category_revenue(filtered_sales, cutoff)
    evaluate = partial(
        revenue_forecast.forecast_quality, sales=filtered_sales, cutoff=cutoff
    )
    return _store_and_evaluate(
        "category_revenue_forecast", forecasts, evaluate, settings
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend five products to each customer that they have not bought before."""
    sales = read_sales(spark, data_dir)
    cutoff = _get_cutoff_date(settings, customer_outlook.HORIZON_DAYS)
    predictions = recommendations.recommend_products(sales, cutoff)
    evaluate = partial(
        recommendations.recommendation_quality, sales=sales, cutoff=cutoff
    )
    return _store_and_evaluate(
        "product_recommendations", predictions, evaluate, settings
    )


def unusual_sale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sale an anomaly score for review, relative to its product, customer and hour."""
    return anomalies.unusual_sale_scores(read_sales(spark, data_dir))
