"""Tests that the models beat simple baselines on held-out sales, avoid data leakage and handle edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice, permutations, product

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc

from tests.support import assert_same_rows, create_df, reported, rows
from tillwise.models import (
    anomalies,
    clusters,
    customer_outlook,
    recommendations,
    revenue_forecast,
)
from tillwise.queries import predictions
from tillwise.settings import Settings
from tillwise.sources.tables import read_sales

CUTOFF = date(2024, 10, 1)
FORECAST_CUTOFF = date(2024, 12, 2)


def read_records(data_dir, *required_columns) -> list[dict]:
    sales = (
        pq.read_table(f"{data_dir}/retail_sales.parquet")
        .drop_columns("received_at")
        .to_pylist()
    )
    return [
        sale
        for sale in sales
        if all(sale[name] is not None for name in required_columns)
    ]


def build_timelines(sales, key, cutoff) -> dict[object, list[tuple[int, int]]]:
    """Group sales by ``key`` into lists of (days after the cutoff, amount in cents) tuples."""
    timelines = defaultdict(list)
    for sale in sales:
        timelines[sale[key]].append(
            ((sale["sale_date"] - cutoff).days, round((sale["total_sale"] or 0) * 100))
        )
    return timelines


def sum_spend(timeline, first_day=-math.inf, last_day=math.inf) -> float:
    return sum(cents for day, cents in timeline if first_day <= day <= last_day) / 100


def get_known_customer_timelines(data_dir):
    timelines = build_timelines(
        read_records(data_dir, "customer_id", "sale_date"), "customer_id", CUTOFF
    )
    return [
        (customer, timeline)
        for customer, timeline in timelines.items()
        if min(timeline)[0] <= 0
    ]


def get_regular_sales_timelines(data_dir):
    sales = read_records(data_dir, "category", "sale_date", "total_sale")
    regular_sales = [
        sale
        for sale in sales
        if 1 <= sale["total_sale"] <= 10000 and not sale["is_refund"]
    ]
    return [
        (category, timeline)
        for category, timeline in build_timelines(
            regular_sales, "category", FORECAST_CUTOFF
        ).items()
        if min(timeline)[0] <= 0
    ]


def churn_facts(data_dir):
    return [
        (
            customer,
            min(-day for day, _ in timeline if day <= 0),
            not any(1 <= day <= 90 for day, _ in timeline),
        )
        for customer, timeline in get_known_customer_timelines(data_dir)
    ]


def spend_facts(data_dir):
    return [
        (
            customer,
            sum_spend(timeline, last_day=0),
            sum_spend(timeline, -89, 0),
            sum_spend(timeline, 1, 90),
        )
        for customer, timeline in get_known_customer_timelines(data_dir)
    ]


def cluster_facts(data_dir):
    timelines = build_timelines(
        read_records(data_dir, "customer_id", "sale_date"),
        "customer_id",
        date(2024, 12, 31),
    )
    return [
        (customer, -max(timeline)[0], len(timeline), sum_spend(timeline))
        for customer, timeline in timelines.items()
    ]


def forecast_facts(data_dir):
    return [
        (category, FORECAST_CUTOFF + timedelta(day), sum_spend(timeline, day, day))
        for category, timeline in get_regular_sales_timelines(data_dir)
        for day in range(1, 29)
    ]


# Query name -> (upper bound of the last column, function returning the expected values of the other columns).
FACTS = {
    "churn_prediction": (1, churn_facts),
    "customer_spend_forecast": (1e12, spend_facts),
    "customer_clusters": (4, cluster_facts),
    "category_revenue_forecast": (1e12, forecast_facts),
}


def predict_and_validate(spark, query_name, data_dir, output_dir=None) -> pd.DataFrame:
    """Run a prediction query, validate its observed values and prediction range, and return the result."""
    upper_bound, get_expected = FACTS[query_name]
    result = getattr(predictions, query_name)(
        spark, str(data_dir), Settings(output_dir=output_dir)
    )
    actual = rows(result)
    assert_same_rows([row[:-1] for row in actual], get_expected(data_dir))
    assert all(0 <= row[-1] <= upper_bound for row in actual)
    return pd.DataFrame(actual, columns=result.columns)


def get_products_by_customer(data_dir):
    """Return the product IDs each customer bought on or before the cutoff, and those bought after it."""
    before, after = defaultdict(set), defaultdict(set)
    for sale in read_records(data_dir, "customer_id", "product_id", "sale_date"):
        (before if sale["sale_date"] <= CUTOFF else after)[sale["customer_id"]].add(
            sale["product_id"]
        )
    return before, after


def recommend_and_validate(spark, data_dir, purchased, output_dir=None):
    """Return the recommended product IDs per customer, after validating ranks, scores and eligibility."""
    catalogue = set().union(*purchased.values())
    offers_by_customer = {customer: [] for customer in purchased}
    result = predictions.product_recommendations(
        spark, str(data_dir), Settings(output_dir=output_dir)
    )
    for customer, *offer in sorted(rows(result)):
        offers_by_customer[customer].append(offer)
    recommended = {
        customer: {product_id for _, product_id, _ in offers}
        for customer, offers in offers_by_customer.items()
    }
    for customer, offers in offers_by_customer.items():
        expected_count = min(5, len(catalogue) - len(purchased[customer]))
        scores = [score for _, _, score in offers]
        assert [rank for rank, _, _ in offers] == list(range(1, expected_count + 1))
        assert (
            len(recommended[customer] - purchased[customer]) == expected_count
            and recommended[customer] <= catalogue
        )
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
    return recommended


@pytest.mark.parametrize("shop", ["awkward", "empty"])
@pytest.mark.parametrize("name", FACTS)
def test_predictions_are_complete_on_edge_case_datasets(spark, data_dirs, name, shop):
    predict_and_validate(spark, name, data_dirs[shop])


@pytest.mark.parametrize("shop", ["awkward", "empty"])
def test_recommendations_are_complete_on_edge_case_datasets(spark, data_dirs, shop):
    purchased, _ = get_products_by_customer(data_dirs[shop])
    recommend_and_validate(spark, data_dirs[shop], purchased)


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (customer_outlook.predict_churn, ["customer_id", "churn_probability"]),
        (customer_outlook.predict_spend, ["customer_id", "predicted_spend"]),
        (
            revenue_forecast.forecast_category_revenue,
            ["category", "forecast_date", "predicted_revenue"],
        ),
        (
            recommendations.recommend_products,
            ["customer_id", "offer_rank", "product_id", "score"],
        ),
    ],
)
def test_predictions_are_independent_of_post_cutoff_sales_and_partitioning(
    spark, data_root, model, columns
):
    sales = read_sales(spark, str(data_root / "sf0.001"))
    history = sales.where(col("sale_date") <= CUTOFF).repartition(3)
    assert sorted(rows(model(sales, CUTOFF), *columns)) == sorted(
        rows(model(history, CUTOFF), *columns)
    )


@pytest.mark.parametrize(
    "model",
    [
        customer_outlook.predict_churn,
        customer_outlook.predict_spend,
        revenue_forecast.forecast_category_revenue,
    ],
)
@pytest.mark.parametrize(
    "visits", [[(1, 0)], [(1, 100), (1, 5), (2, 400)]], ids=["one sale", "separable"]
)
def test_predictions_are_finite_with_minimal_history(spark, model, visits):
    purchase = {"category": "Tea", "total_sale": 5.0}
    sales = [
        {"customer_id": c, "sale_date": CUTOFF - timedelta(days_ago), **purchase}
        for c, days_ago in visits
    ]
    actual = rows(model(create_df(spark, sales), CUTOFF))
    assert actual and all(0 <= row[-1] < 1000 for row in actual)


def test_churn_model_beats_recency_and_constant_baselines(spark, data_dirs, outputs):
    result = predict_and_validate(
        spark, "churn_prediction", data_dirs["sample"], outputs.root
    )
    churned = result.churned

    def compute_auc(score):
        return (score.rank()[churned].mean() - (churned.sum() + 1) / 2) / (
            ~churned
        ).sum()

    assert compute_auc(result.churn_probability) > compute_auc(result.recency_days)
    assert ((result.churn_probability - churned) ** 2).mean() < 0.8 * churned.var(
        ddof=0
    )
    (report,) = reported(outputs, "churn_prediction")
    assert report["model"] == "logistic regression"
    assert report["auc"] == pytest.approx(
        compute_auc(result.churn_probability), abs=1e-3
    )


def test_spend_forecast_beats_past_and_recent_spend(spark, data_dirs, outputs):
    result = predict_and_validate(
        spark, "customer_spend_forecast", data_dirs["sample"], outputs.root
    )
    rank_correlation = result.rank().corr().actual_spend
    mae = result.sub(result.actual_spend, axis=0).abs().mean()
    assert rank_correlation.predicted_spend > rank_correlation.past_spend + 0.1
    assert mae.predicted_spend < mae.recent_spend
    (report,) = reported(outputs, "customer_spend_forecast")
    assert (report["model"], report["season"]) == ("Poisson regression", "as last year")
    assert report["rank_correlation"] == pytest.approx(rank_correlation.predicted_spend)
    assert report["rank_correlation_of_past_spend"] == pytest.approx(
        rank_correlation.past_spend
    )


def test_reports_identify_fallback_models_for_short_history(spark):
    sales = create_df(
        spark,
        [{"customer_id": 1, "sale_date": CUTOFF, "category": "Tea", "total_sale": 5.0}],
    )
    churn = customer_outlook.churn_quality(
        customer_outlook.predict_churn(sales, CUTOFF)
    ).first()
    spend = customer_outlook.spend_quality(
        customer_outlook.predict_spend(sales, CUTOFF)
    ).first()
    forecasts = revenue_forecast.forecast_category_revenue(sales, CUTOFF)
    revenue = revenue_forecast.forecast_quality(forecasts, sales, CUTOFF)
    notes = [churn.model, spend.model, spend.season, revenue.first().model]
    assert [note.partition(",")[0] for note in notes] == [
        "recency alone",
        "usual rate alone",
        "none",
        "flat",
    ]


def test_revenue_forecast_beats_recent_mean_baseline(spark, data_root, outputs):
    result = predict_and_validate(
        spark, "category_revenue_forecast", data_root / "sf0.1", outputs.root
    )
    baseline = result.category.map(
        {
            category: sum_spend(timeline, -27, 0) / 28
            for category, timeline in get_regular_sales_timelines(data_root / "sf0.1")
        }
    )
    actual = result.actual_revenue
    assert (result.predicted_revenue - actual).abs().sum() < 0.85 * (
        baseline - actual
    ).abs().sum()
    (report,) = reported(outputs, "category_revenue_forecast")
    assert report["absolute_error_of_recent_mean"] == pytest.approx(
        (baseline - actual).abs().sum()
    )


def test_revenue_forecast_uses_first_trading_day(spark):
    def forecast(first_day_revenue):
        days = enumerate(pd.date_range("2024-01-01", FORECAST_CUTOFF).date)
        daily_revenue = {
            day: 100.0 + index % 7 if index else first_day_revenue
            for index, day in days
        }
        sales = [
            {"category": "Tea", "sale_date": day, "total_sale": total}
            for day, total in daily_revenue.items()
        ]
        return sorted(
            rows(
                revenue_forecast.forecast_category_revenue(
                    create_df(spark, sales), FORECAST_CUTOFF
                )
            )
        )

    assert forecast(100.0) != forecast(10.0)


def test_revenue_forecast_captures_seasonality_trend_and_holidays_despite_outliers(
    spark,
):
    def compute_revenue(day):
        saturday_factor = 1.5 if day.weekday() == 5 else 1
        december_factor = 1.4 if day.month == 12 else 1
        growth = 1.1 ** ((day - CUTOFF).days / 365)
        return (
            0
            if (day.month, day.day) == (12, 25)
            else round(100 * saturday_factor * december_factor * growth, 2)
        )

    days = [
        day
        for day in pd.date_range("2023-01-01", "2024-12-30").date
        if compute_revenue(day)
    ]
    sales = [
        {"category": category, "sale_date": day, "total_sale": compute_revenue(day)}
        for day in days
        for category in "AAB"
    ]
    sales.append({"category": "B", "sale_date": date(2024, 6, 4), "total_sale": 1e6})
    sales.append({"category": "A", "sale_date": date(1970, 1, 1), "total_sale": 100.0})
    result = revenue_forecast.forecast_category_revenue(
        create_df(spark, sales), FORECAST_CUTOFF
    ).toPandas()
    assert list(result.predicted_revenue) == pytest.approx(
        list(result.actual_revenue), rel=0.04
    )


def test_single_day_outlier_category_does_not_distort_other_forecasts(spark):
    days = pd.date_range("2024-01-01", "2024-12-30").date
    sales = [{"category": "Tea", "sale_date": day, "total_sale": 100.0} for day in days]
    sales.append(
        {"category": "Yachts", "sale_date": date(2024, 11, 5), "total_sale": 1e6}
    )
    result = revenue_forecast.forecast_category_revenue(
        create_df(spark, sales), FORECAST_CUTOFF
    )
    means = dict(rows(result.groupBy("category").avg("predicted_revenue")))
    assert means == pytest.approx({"Tea": 100, "Yachts": 0}, abs=5)


def test_spend_forecast_applies_prior_year_seasonality(spark):
    # Every customer spends 10 once a week, and twice a week in Q4 of each year.
    days = pd.date_range("2023-01-01", "2024-12-30")
    sale_dates = days[
        (days.weekday == 0) | ((days.weekday == 3) & (days.quarter == 4))
    ].date
    sales = [
        {"customer_id": customer, "sale_date": day, "total_sale": 10.0}
        for customer in range(60)
        for day in sale_dates
    ]
    quality = customer_outlook.spend_quality(
        customer_outlook.predict_spend(create_df(spark, sales), CUTOFF)
    )
    assert quality.first().predicted_to_actual == pytest.approx(1, abs=0.15)


def test_models_separate_active_from_churned_customers_despite_outlier_order(spark):
    # Every customer spends 10 a week. The first 30 stay active, and the rest each churn in a different week.
    weeks_ago = {customer: range(max(0, customer - 29), 100) for customer in range(90)}
    sales = [
        {
            "customer_id": customer,
            "sale_date": CUTOFF - timedelta(weeks=week),
            "total_sale": 10.0,
        }
        for customer, weeks in weeks_ago.items()
        for week in weeks
    ]
    sales += [
        {"customer_id": 1, "sale_date": CUTOFF - timedelta(weeks=5), "total_sale": 1e7},
        {"customer_id": 2},
        {},
    ]
    churn_risk = dict(
        rows(
            customer_outlook.predict_churn(create_df(spark, sales), CUTOFF),
            "customer_id",
            "churn_probability",
        )
    )
    assert churn_risk[0] < 0.1 and churn_risk[50] > 0.9
    predicted_spend = dict(
        rows(
            customer_outlook.predict_spend(create_df(spark, sales), CUTOFF),
            "customer_id",
            "predicted_spend",
        )
    )
    assert (
        predicted_spend[0] == pytest.approx(130, rel=1)
        and predicted_spend[50] < 5
        and predicted_spend[1] < 10 * predicted_spend[0]
    )


def test_recommendations_match_brute_force_top_scores(spark):
    rng = np.random.default_rng(9)
    categories = dict(enumerate(rng.choice(np.array(["Tea", "Ink", "all", None]), 60)))
    # Each customer has one basket. Products 40 to 59 tend to co-occur with the product whose ID is 40 lower.
    base_baskets = [
        {int(60 * x**3) for x in rng.random(rng.integers(1, 7))} for _ in range(150)
    ]
    baskets = [
        basket | {p + 40 for p in basket if p < 20 and rng.random() < 0.5}
        for basket in base_baskets
    ]
    visit = {"sale_date": CUTOFF, "sale_time": "10:00:00"}
    sales = [
        {"customer_id": customer, "product_id": p, "category": categories[p], **visit}
        for customer, basket in enumerate(baskets)
        for p in basket
    ]
    buyer_counts = Counter(s["product_id"] for s in sales)
    category_counts = Counter(s["category"] for s in sales)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    frequent_pairs = {pair: count for pair, count in pair_counts.items() if count >= 3}

    def compute_association(a, b):
        denominator = (
            max(
                buyer_counts[a],
                sum(count for pair, count in frequent_pairs.items() if pair[0] == a),
            )
            + 10
        )
        return (
            strength
            if (strength := round(frequent_pairs.get((a, b), 0) / denominator, 6))
            >= 0.02
            else 0
        )

    def compute_score(basket, p):
        category_affinity = (
            sum(categories[other] == categories[p] for other in basket)
            * buyer_counts[p]
            / category_counts[categories[p]]
        )
        return 15 * buyer_counts[p] / len(sales) + max(
            category_affinity, sum(compute_association(other, p) for other in basket)
        )

    expected = [
        (customer, rank, score)
        for customer, basket in enumerate(baskets)
        for rank, score in enumerate(
            sorted(
                (compute_score(basket, p) for p in set(buyer_counts) - basket),
                reverse=True,
            )[:5],
            start=1,
        )
    ]
    result = recommendations.recommend_products(create_df(spark, sales), CUTOFF)
    assert_same_rows(rows(result, "customer_id", "offer_rank", "score"), expected)


def test_recommendations_beat_bestseller_baseline(spark, data_root, outputs):
    purchased, held_out = get_products_by_customer(data_root / "sf0.1")
    recommended = recommend_and_validate(
        spark, data_root / "sf0.1", purchased, outputs.root
    )
    buyer_counts = Counter(
        product_id for products in purchased.values() for product_id in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    bestsellers = {
        c: set(islice((p for p in ranking if p not in products), 5))
        for c, products in purchased.items()
    }

    def count_hits(offers):
        return sum(
            len(products & held_out[customer]) for customer, products in offers.items()
        )

    assert count_hits(recommended) > 1.05 * count_hits(bestsellers)
    (report,) = reported(outputs, "product_recommendations")
    assert (report["hits"], report["hits_of_bestsellers"]) == (
        count_hits(recommended),
        count_hits(bestsellers),
    )


def recommend_for_first_customer(spark, baskets) -> list[tuple[int, float]]:
    """Return ranked (product ID, score) recommendations for customer 0, given one basket per customer."""
    visit = {"sale_date": CUTOFF, "sale_time": "10:00:00"}
    sales = [
        {"customer_id": c, "product_id": p, **visit}
        for c, basket in enumerate(baskets)
        for p in basket
    ]
    result = recommendations.recommend_products(create_df(spark, sales), CUTOFF)
    return rows(
        result.where("customer_id = 0").orderBy("offer_rank"), "product_id", "score"
    )


@pytest.mark.parametrize("size", [100, 200, 1200])
def test_cooccurrence_is_counted_regardless_of_basket_size(spark, size):
    baskets = [[0], *([0, 1, *range(n * size, (n + 1) * size - 2)] for n in (1, 2, 3))]
    expected_score = 15 * 3 / (3 * size + 1) + 3 / (4 + 10)
    assert recommend_for_first_customer(spark, baskets)[0] == (
        1,
        pytest.approx(expected_score, abs=1e-6),
    )


def test_products_in_identical_bulk_baskets_score_equally(spark):
    actual = recommend_for_first_customer(spark, [[0], *[range(200)] * 3])
    assert actual == [(p, pytest.approx(16 * 3 / 601)) for p in range(1, 6)]


def test_recommends_all_remaining_products_when_few_are_unpurchased(spark):
    purchased = {1: range(30), 2: range(28), 3: range(2)}
    sales = create_df(
        spark,
        [
            {"customer_id": c, "product_id": p, "sale_date": CUTOFF}
            for c in purchased
            for p in purchased[c]
        ],
    )
    actual = rows(
        recommendations.recommend_products(sales, CUTOFF), "customer_id", "product_id"
    )
    assert sorted(actual) == [(2, 28), (2, 29), *((3, p) for p in range(2, 7))]


def standardise_features(customers: pd.DataFrame) -> np.ndarray:
    raw = np.c_[
        customers.recency_days,
        np.log(customers.frequency),
        np.log1p(customers.monetary.clip(0)),
    ]
    return (raw - raw.mean(axis=0)) / np.where(
        raw.std(axis=0) > 1e-9, raw.std(axis=0), np.inf
    )


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def test_clustering_converges_and_is_deterministic(spark, data_root):
    result = predict_and_validate(spark, "customer_clusters", data_root / "sf0.1")
    points = standardise_features(result)
    labels = result.cluster.to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() > 0.98
    rerun_df = clusters.cluster_customers(
        read_sales(spark, str(data_root / "sf0.1")).repartition(5), date(2024, 12, 31)
    )
    assert dict(rows(rerun_df, "customer_id", "cluster")) == dict(
        zip(result.customer_id, result.cluster)
    )


def test_clustering_inertia_is_close_to_best_random_restart(spark, data_dirs, outputs):
    result = predict_and_validate(
        spark, "customer_clusters", data_dirs["sample"], outputs.root
    )
    points = standardise_features(result)
    rng = np.random.default_rng(3)

    def compute_restart_inertia():
        centroids = rng.choice(np.unique(points, axis=0), 5, replace=False)
        for _ in range(40):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        return within_cluster_sum_of_squares(points, labels)

    assert within_cluster_sum_of_squares(
        points, result.cluster.to_numpy()
    ) < 1.05 * min(compute_restart_inertia() for _ in range(30))
    report = reported(outputs, "customer_clusters")
    assert {entry["cluster"]: entry["customers"] for entry in report} == Counter(
        result.cluster
    )
    assert all(entry["settled"] for entry in report)


def test_clustering_reports_non_convergence(spark, data_root):
    clustered_df = clusters.cluster_customers(
        read_sales(spark, str(data_root / "sf0.001")), CUTOFF, max_rounds=1
    )
    assert set(rows(clusters.describe_clusters(clustered_df), "rounds", "settled")) == {
        (1, False)
    }


@pytest.mark.parametrize(
    "spends",
    [[5], [5, 5, 9, 9], [-3, 1, 2, 2, 2, 700, 701], [1, 3, 9, 20, 70, 200, 900]],
)
def test_clustering_is_optimal_for_small_inputs(spark, spends):
    sales = create_df(
        spark,
        [
            {"customer_id": c, "sale_date": CUTOFF, "total_sale": x}
            for c, x in enumerate(spends)
        ],
    )
    result = clusters.cluster_customers(sales, CUTOFF).toPandas()
    points = standardise_features(result)
    assert result.cluster.nunique() == min(5, len(set(spends)))
    all_assignments = product(
        *(range(min(index + 1, 5)) for index in range(len(spends)))
    )
    min_inertia = min(
        within_cluster_sum_of_squares(points, np.array(labels))
        for labels in all_assignments
    )
    assert (
        within_cluster_sum_of_squares(points, result.cluster.to_numpy())
        <= min_inertia + 1e-9
    )


def test_injected_anomalies_score_highest_with_correct_reason(spark):
    rng = np.random.default_rng(8)
    sales = [
        {
            "id": sale_id,
            "product_id": sale_id % 20,
            "customer_id": sale_id % 53,
            "sale_time": f"{rng.integers(9, 12)}:30:00",
            "quantity": int(rng.integers(1, 4)),
            "price_per_unit": round((1 + sale_id % 20) ** 2 * rng.uniform(0.9, 1.1), 2),
            "total_sale": round(rng.uniform(10, 30), 2),
        }
        for sale_id in range(3000)
    ]
    injected_anomalies = {
        "price": {"price_per_unit": 10.0},
        "quantity": {"quantity": 150},
        "amount": {"total_sale": 5000.0},
        "hour": {"sale_time": "3:30:00"},
    }
    for sale, anomaly in zip(sales, injected_anomalies.values()):
        sale |= anomaly
    top_anomalies = (
        anomalies.unusual_sale_scores(create_df(spark, sales))
        .orderBy(desc("unusual_score"))
        .limit(4)
    )
    assert sorted(rows(top_anomalies, "id", "main_reason")) == list(
        enumerate(injected_anomalies)
    )


@pytest.mark.parametrize("shop", ["awkward", "blank", "empty"])
def test_every_sale_has_finite_anomaly_score(spark, data_dirs, shop):
    scored = rows(
        predictions.unusual_sale_scores(spark, data_dirs[shop]), "id", "unusual_score"
    )
    assert Counter(sale_id for sale_id, _ in scored) == Counter(
        sale["id"] for sale in read_records(data_dirs[shop])
    )
    assert all(0 <= score < float("inf") for _, score in scored)
