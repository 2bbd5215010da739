"""Test estimates and ML models against brute-force results, holdout data and degenerate input."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.rows import make_bronze_row, df_from_rows, df_from_columns
from tests.support import run_sql, same_value, collect_tuples
from tillhouse.analytics.estimates import QUANTILES, order_value_quantiles
from tillhouse.jobs import expand_sql, get_sql
from tillhouse.models.demand import demand_forecast, forecast_demand
from tillhouse.models.fits import fit_huber_regression, robust_revenue_fit
from tillhouse.models.recommendations import product_recommendations, recommend
from tillhouse.models.returns import return_risk_model, predict_return_risk
from tillhouse.models.segments import FEATURES, customer_segmentation, segment_customers
from tillhouse.sources.inputs import read_bronze_history

FORECAST_FROM = date(2021, 12, 4)
SPLIT_DAY = date(2021, 7, 1)


def collect_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return [
        tuple(row.values()) for row in run_sql(expand_sql(sql), data_dir).to_pylist()
    ]


@pytest.mark.parametrize(
    "job",
    [
        order_value_quantiles,
        demand_forecast,
        customer_segmentation,
        return_risk_model,
        product_recommendations,
    ],
)
def test_empty_history_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("data", ["odd_dir", "large_sample_dir"])
def test_quantiles_are_observed_values_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = "SELECT category, country, list(total_amount) FROM ${history_sales} GROUP BY ALL"
    groups = {
        (category, country): sorted(v)
        for category, country, v in collect_sql_rows(sql, data_dir)
    }
    for row in order_value_quantiles(spark, data_dir).collect():
        amounts = groups.pop((row.category, row.country))
        n = len(amounts)
        assert (row.sale_count, row.min_amount, row.max_amount) == (
            n,
            amounts[0],
            amounts[-1],
        )
        for name, probability in QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert (
                max(min_rank - probability * n, probability * n - max_rank)
                <= 0.002 * n + 1
            )
    assert not groups


def huber_loss(x, y, slope, intercept) -> float:
    r = np.abs(y - intercept - slope * x)
    return np.where(r <= 100, r * r / 2, 100 * (r - 50)).mean()


def find_min_huber_loss(x, y) -> float:
    """Find the minimum Huber loss by nested ternary search, which works because the loss is convex."""

    def minimize(loss_fn, low=-1e7, high=1e7):
        for _ in range(75):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            low, high = (low, right) if loss_fn(left) < loss_fn(right) else (left, high)
        return loss_fn(low)

    return minimize(
        lambda slope: minimize(lambda intercept: huber_loss(x, y, slope, intercept))
    )


def assert_optimal_fit(fit, x, y):
    x, y = np.array(x, float), np.array(y)
    assert fit.point_count == len(x)
    assert same_value(fit.mean_loss, huber_loss(x, y, fit.slope, fit.intercept))
    assert fit.mean_loss <= find_min_huber_loss(x, y) * 1.0001 + 1e-9


@pytest.mark.parametrize("noise", [0, 30, 50_000])
def test_huber_regression_minimizes_loss(spark, noise):
    rng = random.Random(noise)
    x = [int(rng.paretovariate(0.8)) for _ in range(200)]
    y = [80.0 * n + 500 + noise * (rng.paretovariate(1) - 2) for n in x]
    assert_optimal_fit(
        fit_huber_regression(df_from_columns(spark, x=x, y=y)).first(), x, y
    )


def test_robust_revenue_fit_is_optimal_on_edge_case_data(spark, odd_dir):
    sql = "SELECT total_orders, total_revenue FROM ${gold_rebuild} WHERE isfinite(total_revenue)"
    assert_optimal_fit(
        robust_revenue_fit(spark, odd_dir).first(),
        *zip(*collect_sql_rows(sql, odd_dir)),
    )


def test_huber_regression_returns_nulls_without_two_distinct_x_values(spark, empty_dir):
    assert collect_tuples(
        fit_huber_regression(df_from_columns(spark, x=[3, 3], y=[1.0, 9.0]))
    ) == [(2, None, None, None)]
    assert collect_tuples(robust_revenue_fit(spark, empty_dir)) == [
        (0, None, None, None)
    ]


def test_forecasts_beat_flat_baseline_on_holdout_weeks(spark, large_sample_dir):
    forecasts = demand_forecast(spark, large_sample_dir).toPandas()
    errors = (
        forecasts[["forecast_units", "baseline_units"]]
        .sub(forecasts.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units <= 0.9 * errors.baseline_units


def test_forecasts_include_correct_actuals_and_baselines(spark, odd_dir):
    sql = """SELECT category, order_date, sum(quantity)::BIGINT FROM ${history_sales}
        WHERE category IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL"""
    units_sold = Counter(
        {
            (c, (day - FORECAST_FROM).days): n
            for c, day, n in collect_sql_rows(sql, odd_dir)
        }
    )
    expected = [
        (
            c,
            FORECAST_FROM + timedelta(n),
            units_sold[c, n],
            sum(units_sold[c, -k - 1] for k in range(28)) / 28,
        )
        for c in sorted({category for category, day in units_sold if day < 0})
        for n in range(28)
    ]
    actual = collect_tuples(demand_forecast(spark, odd_dir))
    assert [row[:4] for row in actual] == expected
    assert all(0 <= row[4] < math.inf for row in actual)


def test_holdout_sales_do_not_leak_into_forecasts(spark, odd_dir):
    history_df = read_bronze_history(spark, odd_dir)
    train_df = history_df.where(F.col("order_date") < str(FORECAST_FROM))
    with_holdout, without_holdout = (
        collect_tuples(forecast_demand(df, FORECAST_FROM))
        for df in (history_df, train_df)
    )
    assert [row[4] for row in with_holdout] == pytest.approx(
        [row[4] for row in without_holdout]
    )


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_segments_are_compact_and_deterministic(spark, request, data):
    data_dir = request.getfixturevalue(data)
    segments_df = customer_segmentation(spark, data_dir)
    scores = run_sql(get_sql("customer_rfm_scores"), data_dir).to_pandas()
    customers = segments_df.toPandas().merge(
        scores, how="outer", on=["customer_id", *FEATURES]
    )
    assert len(customers) == len(scores)
    assert set(customers.segment_no) == {1, 2, 3, 4, 5}

    log_features = np.log1p(customers[list(FEATURES)])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(customers.segment_no).mean()
    distances = pd.DataFrame(
        {n: ((points - c) ** 2).sum(axis=1) for n, c in centroids.iterrows()}
    )
    assert (distances.idxmin(axis=1) == customers.segment_no).mean() >= 0.95

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(customers.segment_no) <= 0.8 * compute_inertia(
        customers.m_score
    )
    assert collect_tuples(customer_segmentation(spark, data_dir)) == collect_tuples(
        segments_df
    )


@pytest.mark.parametrize(
    ("spend", "expected"), [([7, 7], [1, 1]), ([7, 7, 900], [1, 1, 2])]
)
def test_segmentation_handles_fewer_distinct_points_than_segments(
    spark, spend, expected
):
    ones = [1] * len(spend)
    customers_df = df_from_columns(
        spark, spend_cents=spend, sale_count=ones, recency_days=ones
    )
    assert [
        row[-1] for row in collect_tuples(segment_customers(customers_df))
    ] == expected


def read_settled_orders(data_dir: str) -> pd.DataFrame:
    sql = """SELECT order_id, category, order_date >= DATE '2021-07-01' AS is_later,
            lower(order_status) = 'returned' AS was_returned
        FROM ${dated_history} WHERE order_id <> ''
        QUALIFY row_number() OVER (PARTITION BY order_id
                ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC) = 1
            AND lower(order_status) IN ('delivered', 'returned') AND order_date IS NOT NULL"""
    return run_sql(expand_sql(sql), data_dir).to_pandas()


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_return_risk_is_calibrated_and_matches_category_baseline_auc(
    spark, large_sample_dir
):
    orders = read_settled_orders(large_sample_dir).fillna({"category": "none"})
    train = orders[~orders.is_later]
    holdout = orders.merge(return_risk_model(spark, large_sample_dir).toPandas())
    assert len(holdout) == orders.is_later.sum() >= 5000
    assert holdout.return_probability.mean() == pytest.approx(
        holdout.was_returned.mean(), abs=0.02
    )
    category_rates = holdout.category.map(train.groupby("category").was_returned.mean())
    baseline_auc = roc_auc(
        category_rates.fillna(train.was_returned.mean()), holdout.was_returned
    )
    assert (
        roc_auc(holdout.return_probability, holdout.was_returned) >= baseline_auc - 0.01
    )


def test_return_risk_scores_all_edge_case_holdout_orders_after_observing_metrics(
    spark, odd_dir
):
    # A newly fitted model references its session, which is no longer serializable after this call.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    expected = read_settled_orders(odd_dir).query("is_later")
    actual = collect_tuples(return_risk_model(spark, odd_dir))
    assert [row[:2] for row in actual] == sorted(
        zip(expected.order_id, expected.was_returned)
    )
    assert all(0 <= row[2] <= 1 for row in actual)


@pytest.mark.parametrize(
    "learned_from", [[], ["Delivered"], ["Delivered", "Returned", "Returned"]]
)
def test_return_risk_has_no_target_leakage(spark, learned_from):
    train_rows = [
        make_bronze_row(order_id=str(n), order_status=s)
        for n, s in enumerate(learned_from)
    ]

    def predict_risk(status):
        holdout_row = make_bronze_row(order_date=str(SPLIT_DAY), order_status=status)
        return (
            predict_return_risk(
                df_from_rows(spark, [*train_rows, holdout_row]), SPLIT_DAY
            )
            .first()
            .return_probability
        )

    base_rate = (
        learned_from.count("Returned") / len(learned_from) if learned_from else 0.5
    )
    assert (
        predict_risk("Returned")
        == predict_risk("Delivered")
        == pytest.approx(base_rate, abs=0.01)
    )


def get_recommendations_and_purchases(spark, data_dir: str) -> tuple[dict, dict, dict]:
    """Return recommendations, training purchases and holdout purchases, each keyed by customer."""
    sql = """SELECT customer_id, product_id, order_date FROM ${history_sales}
        WHERE customer_id <> '' AND product_id IS NOT NULL AND order_date IS NOT NULL"""
    recommended = defaultdict(list)
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for customer, product, day in collect_sql_rows(sql, data_dir):
        (train_purchases if day < SPLIT_DAY else holdout_purchases)[customer].add(
            product
        )
    for customer, rank_no, product in collect_tuples(
        product_recommendations(spark, data_dir)
    ):
        recommended[customer].append(product)
        assert rank_no == len(recommended[customer])
    return recommended, train_purchases, holdout_purchases


def test_recommends_up_to_five_unpurchased_products_per_customer(
    spark, odd_dir, as_if_large
):
    recommended, train_purchases, _ = get_recommendations_and_purchases(spark, odd_dir)
    all_products = set().union(*train_purchases.values())
    assert recommended.keys() <= train_purchases.keys()
    for customer, purchased in train_purchases.items():
        new_products = set(recommended[customer]) & (all_products - purchased)
        assert (
            len(new_products)
            == len(recommended[customer])
            == min(5, len(all_products - purchased))
        )


def test_recommendation_hit_rate_is_comparable_to_popularity_baseline(
    spark, large_sample_dir
):
    recommended, train_purchases, holdout_purchases = get_recommendations_and_purchases(
        spark, large_sample_dir
    )
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer, purchased in train_purchases.items():
        top_products = islice(
            (product for product in ranked_products if product not in purchased), 5
        )
        hits += not holdout_purchases[customer].isdisjoint(recommended[customer])
        baseline_hits += not holdout_purchases[customer].isdisjoint(top_products)
    assert hits >= 0.9 * baseline_hits > 0


def test_recommendations_prefer_previously_purchased_categories(spark):
    baskets = {
        "reader": "B1",
        "player": "T1",
        "crowd": "B1 B2 T1 T2",
        "most": "B1 B2 T2 T1 G1",
    }
    pairs = [
        (customer, product)
        for customer, basket in baskets.items()
        for product in basket.split()
    ]
    customers, products = zip(*pairs)
    categories = [product[0] for product in products]
    recommendations_df = recommend(
        df_from_columns(
            spark, customer_id=customers, product_id=products, category=categories
        )
    )
    top_ranked = collect_tuples(
        recommendations_df.where("rank_no = 1"), "customer_id", "product_id"
    )
    assert top_ranked == [("crowd", "G1"), ("player", "T2"), ("reader", "B2")]
