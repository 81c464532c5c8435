"""Tests for model accuracy on the largest sample's holdout period, and for data leakage from that period."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice

import pandas as pd
import pytest
from pyspark.sql.functions import collect_set

from ordermart import schemas
from ordermart.models import customers, forecast, jobs, recommendations
from ordermart.sources.inputs import read_inputs
from ordermart.transforms.orders import get_purchases
from tests import shops
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return f"{data_dir}/sf0.1"


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    assert scores.between(0, 1).all()
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_churn_model_auc_and_calibration(spark, sample):
    scored = jobs.churn_model(spark, sample).toPandas()
    assert area_under_roc(scored.churned, scored.churn_probability) >= 0.78
    assert abs(scored.churn_probability.mean() - scored.churned.mean()) <= 0.1


def test_lifetime_value_model_identifies_top_customers(spark, sample):
    scored = (
        jobs.lifetime_value_model(spark, sample)
        .toPandas()
        .astype({"actual_value": float})
    )
    top_quintile = scored.nlargest(len(scored) // 5, "predicted_value")
    assert top_quintile.actual_value.sum() >= 0.55 * scored.actual_value.sum()
    assert 0.5 <= scored.predicted_value.sum() / scored.actual_value.sum() <= 2
    assert (scored.predicted_value >= 0).all()


def test_segments_have_low_within_cluster_variance(spark, sample):
    scored = jobs.customer_segments(spark, sample).toPandas()
    features = scored[list(customers.SEGMENT_FEATURES)]
    assert list(features.mean()) == pytest.approx([0, 0, 0], abs=1e-9)
    assert list(features.std(ddof=0)) == pytest.approx([1, 1, 1])
    assert set(scored.segment) == set(range(5))
    residuals = features - features.groupby(scored.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.35 * (features**2).sum().sum()


def test_late_delivery_model_auc(spark, sample):
    scored = jobs.late_delivery_model(spark, sample).toPandas()
    assert scored.order_id.is_unique
    assert area_under_roc(scored.was_late, scored.late_probability) >= 0.65


def test_unhappy_review_model_auc(spark, sample):
    scored = jobs.unhappy_review_model(spark, sample).toPandas()
    assert area_under_roc(scored.is_low, scored.low_probability) >= 0.8


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    inputs = read_inputs(spark, sample, schemas.ITEMS, schemas.ORDERS, schemas.PRODUCTS)
    sales = {
        (category, day): amount
        for category, day, amount in forecast.daily_category_sales(*inputs).collect()
    }
    model_error = baseline_error = 0
    for category, day, actual, predicted in jobs.category_sales_forecast(
        spark, sample
    ).collect():
        assert actual == sales.get((category, day), 0) and predicted >= 0
        baseline_day = day - timedelta(weeks=(day - jobs.FORECAST_CUTOFF).days // 7 + 1)
        baseline_error += abs(actual - sales.get((category, baseline_day), 0))
        model_error += abs(float(actual) - predicted)
    assert model_error <= 0.9 * float(baseline_error)


def test_recommendations_beat_popularity_baseline(spark, sample):
    orders, items = read_inputs(spark, sample, schemas.ORDERS, schemas.ITEMS)
    purchases = items.join(get_purchases(orders), "order_id").select(
        "customer_id", "product_id", "purchase_day"
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, day in purchases.collect():
        (train if day < jobs.CUTOFF else holdout)[customer].add(product)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    per_customer = jobs.product_recommendations(spark, sample).groupBy("customer_id")
    recs = per_customer.agg(collect_set("product_id")).collect()
    assert len(recs) == len(train)
    hits = baseline_hits = 0
    for customer, recommended in recs:
        assert len(recommended) == 10 and train[customer].isdisjoint(recommended)
        hits += not holdout[customer].isdisjoint(recommended)
        baseline_hits += not holdout[customer].isdisjoint(
            islice((p for p in popular if p not in train[customer]), 10)
        )
    assert hits > baseline_hits


def get_recommendations(
    spark, purchases: dict[str, list[str]], **options
) -> dict[str, list[tuple]]:
    """Return ranked (product, score) recommendations per customer, given their purchases in chronological order."""
    rows = [
        (customer, product, n)
        for customer, products in purchases.items()
        for n, product in enumerate(products)
    ]
    history = spark.createDataFrame(
        rows, "customer_id string, product_id string, first_bought int"
    )
    recs = defaultdict(list)
    for customer, position, product, score in rows_of(
        recommendations.recommend(history, **options)
    ):
        recs[customer].append((product, score))
        assert position == len(recs[customer])
    return recs


def test_recommendations_match_brute_force_top_k(spark):
    rng = random.Random(9)
    sizes = [1, 2, 4, 9] * 20 + [97, 100]
    purchases = {
        f"c{n}": [f"p{p}" for p in rng.sample(range(100), size)]
        for n, size in enumerate(sizes)
    }
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    pair_counts = Counter(
        frozenset(pair)
        for seq in purchases.values()
        for lag in (1, 2, 3)
        for pair in zip(seq, seq[lag:])
    )

    def compute_score(products: list[str], candidate: str) -> float:
        confidences = (
            pair_counts[frozenset({p, candidate})]
            / (buyer_counts[p] + recommendations.DAMPING)
            for p in products
        )
        rule_score = sum(max(confidence - 0.07, 0) for confidence in confidences)
        return (
            buyer_counts[candidate] / buyer_counts.total()
            + recommendations.RULE_WEIGHT * rule_score
        )

    recs = get_recommendations(spark, purchases, k=5, reach=3, min_confidence=0.07)
    for customer, products in purchases.items():
        expected = {
            candidate: compute_score(products, candidate)
            for candidate in buyer_counts.keys() - set(products)
        }
        assert [score for _, score in recs[customer]] == pytest.approx(
            sorted(expected.values(), reverse=True)[:5]
        )
        assert all(
            score == pytest.approx(expected[product])
            for product, score in recs[customer]
        )


def test_least_popular_product_is_recommended_only_to_relevant_customer(spark):
    purchases = {f"c{n}": [f"p{n % 500}"] for n in range(5000)}
    purchases |= {f"angler{n}": ["rod", "reel"] for n in range(6)} | {
        "beginner": ["rod"]
    }
    recs = get_recommendations(spark, purchases)
    assert recs["beginner"][0][0] == "reel"
    assert [
        customer
        for customer, recommended in recs.items()
        if "reel" in dict(recommended)
    ] == ["beginner"]


def test_late_delivery_model_considers_sellers_on_all_order_lines(spark, tmp_path):
    sellers = shops.parse_csv_rows(schemas.SELLERS, "near,,,AA\nfast,,,BB\nslow,,,CC")
    orders = []
    items = []
    for n in range(40):
        seller, delivery_day = ("slow", 20) if n % 2 else ("fast", 5)
        purchase, delivery, estimate = (
            f"2024-0{3 if n > 1 else 8}-{day:02} 10:00:00"
            for day in (1, delivery_day, 10)
        )
        orders.append(
            (f"o{n}", "c", "delivered", purchase, None, None, delivery, estimate)
        )
        items += [(f"o{n}", 1, "p", "near"), (f"o{n}", 2, "p", seller)]
    shop = {schemas.SELLERS: sellers, schemas.ORDERS: orders, schemas.ITEMS: items}
    (_, _, fast_score), (_, _, slow_score) = rows_of(
        jobs.late_delivery_model(spark, shops.write(shop, tmp_path))
    )
    assert fast_score < 0.1 < 0.9 < slow_score


def test_forecast_is_positive_for_sparse_categories_with_only_old_sales(spark):
    cutoff = jobs.FORECAST_CUTOFF
    sales = [("steady", days_ago, 100) for days_ago in range(1, 701)]
    sales += [("once", 690, 50), ("twice", 690, 50), ("twice", 400, 50)]
    rows = [
        (category, cutoff - timedelta(days_ago), amount)
        for category, days_ago, amount in sales
    ]
    daily = spark.createDataFrame(rows, "category_name string, day date, sales int")
    min_forecast = dict(
        forecast.forecast_sales(daily, cutoff)
        .groupBy("category_name")
        .min("forecast_sales")
        .collect()
    )
    assert 0 < min_forecast["once"] < min_forecast["twice"] < 1
    assert min_forecast["steady"] == pytest.approx(100, rel=0.01)


def test_holdout_labels_do_not_leak_into_probabilities(spark, source_dirs, tmp_path):
    shop = shops.generate_edge_case_shop()
    cutoff = str(jobs.CUTOFF)
    future_ts = "2030-01-01 00:00:00"
    shop[schemas.ORDERS] = [
        (
            (
                *order[:2],
                "canceled",
                order[3],
                future_ts,
                future_ts,
                future_ts,
                order[7],
            )
            if order[3] >= cutoff
            else order
        )
        for order in shop[schemas.ORDERS]
    ]
    shop[schemas.REVIEWS] = [
        (*review[:2], 6 - review[2], *review[3:]) if review[5] >= cutoff else review
        for review in shop[schemas.REVIEWS]
    ]
    modified_dir = shops.write(shop, tmp_path)
    for job, outcome in (
        (jobs.late_delivery_model, "was_late"),
        (jobs.unhappy_review_model, "is_low"),
    ):
        results = (
            sorted(job(spark, source).drop(outcome).collect())
            for source in (source_dirs["odd"], modified_dir)
        )
        before, after = ({row[:-1]: row[-1] for row in rows} for rows in results)
        assert before and before == pytest.approx(
            {key: after[key] for key in before}, abs=1e-4
        )


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (jobs.churn_model, "churned"),
        (jobs.lifetime_value_model, "actual_value"),
        (jobs.category_sales_forecast, "actual_sales"),
        (jobs.product_recommendations, None),
    ],
)
def test_holdout_orders_do_not_leak_into_predictions(
    spark, source_dirs, tmp_path, job, outcome
):
    shop = shops.generate_edge_case_shop()
    shop[schemas.ORDERS] = [
        order for order in shop[schemas.ORDERS] if order[3] < str(jobs.CUTOFF)
    ]
    results = [
        job(spark, source, cutoff=jobs.CUTOFF)
        for source in (source_dirs["odd"], shops.write(shop, tmp_path))
    ]
    with_holdout, without_holdout = (
        rows_of(result.drop(outcome) if outcome else result) for result in results
    )
    assert [row[:-1] for row in with_holdout] == [row[:-1] for row in without_holdout]
    assert [row[-1] for row in with_holdout] == pytest.approx(
        [row[-1] for row in without_holdout], rel=1e-5
    )


def test_identical_customers_share_one_segment(spark, tmp_path):
    orders = [(f"o{n}", f"c{n}", "delivered", "2024-01-01 10:00:00") for n in range(7)]
    segments = jobs.customer_segments(
        spark, shops.write({schemas.ORDERS: orders}, tmp_path)
    )
    assert rows_of(segments.drop("customer_id")) == [(0.0, 0.0, 0.0, 0)] * 7
