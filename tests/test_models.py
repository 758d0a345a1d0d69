"""Validate the models against brute-force reference implementations or held-out data."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean

import numpy as np
import pandas as pd
import pytest

from ladlehouse.models import (
    TRAINING_CUTOFF,
    forecast,
    order_outcomes,
    ratings,
    recommendations,
    segments,
)
from ladlehouse.plans.core import StagedCore
from ladlehouse.sources.staged import read_staged_orders
from ladlehouse.sources.tables import InputTables
from ladlehouse.statements import prepend_ctes
from tests.support import (
    assert_same_rows,
    make_dataframe,
    run_sql,
    run_named_sql,
    values,
)

FINISHED_ORDERS = """-- uses: latest_orders
SELECT order_key, (order_status = 'CANCELLED')::INTEGER AS label
FROM latest_orders JOIN (SELECT order_key, min(update_ts) AS placed_ts FROM order_rows GROUP BY ALL) USING (order_key)
WHERE order_status IN ('CLOSED', 'CANCELLED') AND placed_ts >= DATE '2023-02-01'"""

TIMED_DELIVERIES = """-- uses: latest_deliveries, order_rows
SELECT delivery_id, (epoch_us(update_ts) - epoch_us(placed_ts)) / 6e7 AS actual_minutes
FROM latest_deliveries
JOIN (SELECT order_key, min(update_ts) AS placed_ts FROM order_rows GROUP BY ALL) USING (order_key)
WHERE actual_minutes BETWEEN 0 AND 240 AND placed_ts {} DATE '2023-02-01'"""


@pytest.fixture(params=["awkward_folder", "large_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_adjusted_ratings_match_reference_after_ten_iterations(spark, awkward_folder):
    restaurant_by_order = {
        row["order_key"]: row["restaurant_id"]
        for row in run_named_sql("latest_orders", awkward_folder)
    }
    samples = [
        (row["courier_id"], restaurant_by_order[row["order_key"]], float(row["rate"]))
        for row in run_named_sql("latest_deliveries", awkward_folder)
        if row["courier_id"] is not None
        and restaurant_by_order.get(row["order_key"]) is not None
        and 1 <= (row["rate"] or 0) <= 5
    ]
    mean = fmean(rate for *_, rate in samples)
    effects = [defaultdict(float), defaultdict(float)]
    for factor in [0, 1] * 10:
        for entity_id in {row[factor] for row in samples}:
            residuals = [
                row[2] - mean - effects[1 - factor][row[1 - factor]]
                for row in samples
                if row[factor] == entity_id
            ]
            effects[factor][entity_id] = sum(residuals) / (len(residuals) + 5)

    expected = [
        dict(
            courier_id=courier,
            deliveries=len(rates),
            raw_rating=fmean(rates),
            adjusted_rating=mean + effect,
        )
        for courier, effect in effects[0].items()
        if (
            rates := [
                rate for sample_courier, _, rate in samples if sample_courier == courier
            ]
        )
    ]
    assert_same_rows(
        ratings.adjusted_courier_ratings(spark, awkward_folder).collect(), expected
    )


def test_cancellation_model_auc_beats_random_baseline(spark, folder, large_folder):
    scored_pdf = order_outcomes.predict_order_cancellation(spark, folder).toPandas()
    assert_same_rows(
        scored_pdf.to_dict("records"), run_sql(prepend_ctes(FINISHED_ORDERS), folder)
    )
    assert scored_pdf.cancel_probability.between(0, 1).all()
    if folder == large_folder:
        positive_ranks = scored_pdf.cancel_probability.rank()[scored_pdf.label == 1]
        auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
            len(scored_pdf) - len(positive_ranks)
        )
        assert auc >= 0.62


def test_holdout_labels_do_not_leak_into_cancellation_scores(
    spark, awkward_folder, tmp_path
):
    orders_df = read_staged_orders(spark, awkward_folder)
    is_holdout = f"min(if(readable, update_ts, NULL)) OVER (PARTITION BY order_key) >= DATE '{TRAINING_CUTOFF}'"
    relabeled_df = orders_df.selectExpr(
        "* EXCEPT (order_status)",
        f"if({is_holdout} AND order_status = 'CLOSED', 'CANCELLED', order_status) AS order_status",
    )
    original_scores, relabeled_scores = (
        order_outcomes.score_cancellation_risk(df, f"{tmp_path}/{name}")
        .drop("label")
        .collect()
        for name, df in (("true", orders_df), ("altered", relabeled_df))
    )
    assert dict(relabeled_scores) == pytest.approx(dict(original_scores))


def test_delivery_time_model_beats_mean_baseline(spark, folder, large_folder):
    train_rows, holdout_rows = (
        run_sql(prepend_ctes(TIMED_DELIVERIES.format(op)), folder) for op in ("<", ">=")
    )
    scored_pdf = order_outcomes.predict_delivery_minutes(spark, folder).toPandas()
    assert_same_rows(scored_pdf.to_dict("records"), holdout_rows)
    assert scored_pdf.predicted_minutes.between(0, 1000).all()
    if folder == large_folder:
        baseline_mae = (
            (
                scored_pdf.actual_minutes
                - fmean(row["actual_minutes"] for row in train_rows)
            )
            .abs()
            .mean()
        )
        assert (
            scored_pdf.actual_minutes - scored_pdf.predicted_minutes
        ).abs().mean() <= 0.8 * baseline_mae


def test_segments_explain_most_of_the_variance(spark, folder):
    orders_pdf = pd.DataFrame(run_named_sql("closed_order_values", folder)).dropna(
        subset="user_id"
    )
    expected = [
        dict(
            user_id=user,
            orders_count=len(user_orders),
            spend=user_orders.unrounded_value.sum().quantize(
                Decimal("0.01"), ROUND_HALF_UP
            ),
            recency_days=(
                orders_pdf.update_ts.max().date() - user_orders.update_ts.max().date()
            ).days,
        )
        for user, user_orders in orders_pdf.groupby("user_id")
    ]
    users_pdf = segments.segment_customers(spark, folder).toPandas()
    assert_same_rows(users_pdf.to_dict("records"), expected)
    assert set(users_pdf.segment) == set(range(5))

    log_features = np.log1p(
        users_pdf[["orders_count", "spend", "recency_days"]].astype(float).clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std()
    residuals = scaled_features - scaled_features.groupby(users_pdf.segment).transform(
        "mean"
    )
    assert (residuals**2).to_numpy().sum() <= 0.4 * (
        scaled_features**2
    ).to_numpy().sum()


def test_recommendations_exclude_seen_restaurants_and_beat_popularity_baseline(
    spark, folder, large_folder
):
    seen_by_user = defaultdict(set)
    popularity = Counter()
    holdout_pairs = set()
    for row in run_named_sql("closed_order_values", folder):
        user, restaurant = row["user_id"], row["restaurant_id"]
        if row["update_ts"].date() >= TRAINING_CUTOFF:
            holdout_pairs.add((user, restaurant))
        elif user is not None and restaurant is not None:
            seen_by_user[user].add(restaurant)
            popularity[restaurant] += 1

    recs_by_user = defaultdict(list)
    for user, *rec in values(recommendations.recommend_restaurants(spark, folder)):
        recs_by_user[user].append(rec)
    by_popularity = sorted(
        popularity, key=lambda restaurant: (-popularity[restaurant], restaurant)
    )
    hits = baseline_hits = 0
    for user, seen in seen_by_user.items():
        unseen = [restaurant for restaurant in by_popularity if restaurant not in seen]
        ranks, restaurants, scores = (
            [rec[i] for rec in recs_by_user[user]] for i in range(3)
        )
        assert ranks == list(range(1, min(5, len(unseen)) + 1))
        assert len(set(restaurants) & set(unseen)) == len(ranks)
        assert scores == sorted(scores, reverse=True)
        hits += sum((user, restaurant) in holdout_pairs for restaurant in restaurants)
        baseline_hits += sum(
            (user, restaurant) in holdout_pairs for restaurant in unseen[:5]
        )
    assert recs_by_user.keys() == seen_by_user.keys()
    assert folder != large_folder or hits >= 1.5 * baseline_hits


def test_constant_payouts_produce_constant_forecast(spark):
    days = [date(2023, 1, 2) + timedelta(i) for i in range(56)]
    ddl = "restaurant_id string, settlement_date date, restaurant_reward_sum int"
    forecast_df = forecast.forecast_payouts(
        make_dataframe(spark, ddl, [("r1", day, 100) for day in days])
    )
    assert values(forecast_df) == [
        ("r1", days[-1] + timedelta(horizon), 100, 0) for horizon in range(1, 15)
    ]


def test_forecast_ignores_settlement_with_outlier_date(spark, caplog):
    rows = [("r1", date(2023, 1, 2) + timedelta(i), 100) for i in range(56)] + [
        ("r2", date(2032, 1, 5), 9)
    ]
    ddl = "restaurant_id string, settlement_date date, restaurant_reward_sum int"
    forecast_df = forecast.forecast_payouts(make_dataframe(spark, ddl, rows))
    assert values(forecast_df, "min(forecast_date)", "sum(expected_reward)") == [
        (date(2023, 2, 27), 1400)
    ]
    assert "1 settlements dated after 2023-02-26" in caplog.text


def test_forecast_covers_14_days_per_restaurant(spark, sample_folder):
    counts_df = (
        forecast.forecast_restaurant_payouts(spark, sample_folder)
        .groupBy("restaurant_id")
        .count()
    )
    assert {days for _, days in counts_df.collect()} == {14}


def test_forecast_beats_seasonal_naive_baseline(spark, large_folder):
    settlements_df = StagedCore(
        InputTables(spark, large_folder).read
    ).settlements.cache()
    cutoff = date(2023, 2, 19)

    def sum_by_restaurant(df, amount_col):
        return pd.Series(
            dict(df.groupBy("restaurant_id").sum(amount_col).collect()), dtype=float
        )

    def sum_two_week_rewards(start_date):
        df = settlements_df.where(
            settlements_df.settlement_date.between(
                start_date, start_date + timedelta(13)
            )
        )
        return sum_by_restaurant(df, "restaurant_reward_sum")

    actual = sum_two_week_rewards(cutoff + timedelta(1))
    baseline = sum_two_week_rewards(cutoff - timedelta(13))
    predicted = sum_by_restaurant(
        forecast.forecast_payouts(settlements_df, after=cutoff), "expected_reward"
    )
    assert (
        actual.sub(predicted, fill_value=0).abs().sum()
        < actual.sub(baseline, fill_value=0).abs().sum()
    )
