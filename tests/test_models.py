"""Test that models outperform simple baselines on held-out data without data leakage."""

import datetime
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mealmart.models import (
    churn,
    demand,
    diet_flags,
    menu_prices,
    queries,
    ratings,
    recommendations,
    segments,
    spend_effects,
)
from mealmart.models.queries import LAST_FOUR_WEEKS_START, LAST_QUARTER_START
from mealmart.operators import masters
from mealmart.operators.frames import create_local_df
from mealmart.sources.snapshot import Snapshot
from tests.support.comparison import assert_same_rows


@pytest.fixture
def data(spark, data_dir):
    return Snapshot(spark, data_dir)


@pytest.fixture
def awkward(spark, awkward_dir):
    return Snapshot(spark, awkward_dir)


@pytest.fixture
def has_signal(data_dir, sample_dir):
    """Return whether the data has predictive signal; non-sample snapshots are random or empty."""
    return data_dir == sample_dir


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_recommendations(spark, data, has_signal):
    matched_orders = data.dated_orders.join(
        masters.rename_restaurant_key(data.restaurants), "r_id", "semi"
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in matched_orders.where("user_id is not null").collect():
        (train if row.order_date < LAST_QUARTER_START else holdout)[row.user_id].add(
            row.r_id
        )
    popularity = Counter(r_id for visited in train.values() for r_id in visited)

    recs_by_user = defaultdict(list)
    for row in sorted(queries.recommend_restaurants(spark, data.folder).collect()):
        recs_by_user[row.user_id].append(row)
    assert recs_by_user.keys() <= train.keys()
    for user_id, visited in train.items():
        rows, candidates = recs_by_user[user_id], popularity.keys() - visited
        assert [row.rec_rank for row in rows] == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert len({row.r_id for row in rows} & candidates) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )

    if has_signal:
        ranked = sorted(popularity, key=lambda r_id: (-popularity[r_id], r_id))
        hits = sum(
            any(row.r_id in holdout[user] for row in recs_by_user[user])
            for user in train
        )
        baseline = {
            user: [r for r in ranked if r not in visited][:5]
            for user, visited in train.items()
        }
        assert hits >= 2 * sum(
            not holdout[user].isdisjoint(baseline[user]) for user in train
        )


@pytest.mark.usefixtures("as_if_large")
def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(1)
    market = {r_id: rng.choice([0, 0, 1, 2, 3, 4]) for r_id in range(60)}
    degrees = [60, 58, 30, *rng.choices(range(1, 9), k=80)]
    visited_by_user = {
        user_id: rng.sample(range(60), degree) for user_id, degree in enumerate(degrees)
    }
    popularity = Counter(
        r_id for visited in visited_by_user.values() for r_id in visited
    )
    market_visits = Counter(market[r_id] for r_id in popularity.elements())

    def score(visited, r_id):
        local_weight = (
            0.9 * sum(market[other] == market[r_id] for other in visited) / len(visited)
        )
        shares = (
            popularity[r_id] / total
            for total in (market_visits[market[r_id]], market_visits.total())
        )
        return local_weight * next(shares) + 0.1 * next(shares)

    expected = []
    for user_id, visited in visited_by_user.items():
        top_k = sorted(
            (-score(visited, r_id), r_id) for r_id in market.keys() - visited
        )[:5]
        expected += [
            (user_id, n, r_id, -value) for n, (value, r_id) in enumerate(top_k, 1)
        ]
    pairs = [
        (user_id, r_id)
        for user_id, visited in visited_by_user.items()
        for r_id in visited
    ]
    visits = create_local_df(spark, pairs, "user_id bigint, r_id bigint")
    markets = create_local_df(spark, market.items(), "r_id bigint, market_id bigint")
    assert_same_rows(recommendations.recommend_unvisited(visits, markets, 5), expected)


def test_segments(spark, data_dir, has_signal):
    result = to_pandas(queries.customer_segments(spark, data_dir))
    assert result.segment.isin(range(5)).all()
    if has_signal:
        log_features = np.log1p(result[["recency_days", "n_orders", "inr_spent"]])
        scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
        centroids = scaled.groupby(result.segment).mean()
        distances = ((scaled.values[:, None] - centroids.values) ** 2).sum(axis=2)
        assert len(centroids) == 5 and centroids.inr_spent.is_monotonic_increasing
        assert (distances.argmin(axis=1) == result.segment).mean() >= 0.98
        assert (
            distances[result.index, result.segment].sum()
            <= 0.35 * (scaled.values**2).sum()
        )


def test_customers_with_identical_features_share_segment(spark):
    schema = "user_id bigint, recency_days int, n_orders bigint, inr_spent bigint"
    features_df = create_local_df(
        spark, [(user_id, 3, 1, 0) for user_id in range(4)], schema
    )
    assert {
        row.segment for row in segments.customer_segments(features_df).collect()
    } == {0}


def test_churn(spark, data, has_signal):
    dates_by_user = defaultdict(list)
    for row in data.dated_orders.where("user_id is not null").collect():
        dates_by_user[row.user_id].append(row.order_date)
    expected = []
    for user_id, dates in dates_by_user.items():
        if history := [day for day in dates if day < LAST_QUARTER_START]:
            retained = any(
                LAST_QUARTER_START <= day <= datetime.date(2024, 9, 30) for day in dates
            )
            recency = (LAST_QUARTER_START - max(history)).days
            expected.append((user_id, len(history), recency, not retained))

    result = to_pandas(queries.churn_scores(spark, data.folder))
    assert_same_rows(result.iloc[:, :4].itertuples(index=False), expected)
    assert result.churn_probability.between(0, 1).all()
    if has_signal:
        baseline = roc_auc(result.recency_days, result.churned)
        assert roc_auc(result.churn_probability, result.churned) >= baseline
        assert abs(result.churn_probability.mean() - result.churned.mean()) <= 0.05


@pytest.mark.parametrize("history_days", [85, 400])
def test_churn_is_calibrated_on_short_and_long_histories(spark, history_days):
    rng, orders = random.Random(2), []
    for user_id in range(1000):
        end = 92 if user_id < 300 else -rng.randrange(1, history_days - 5)
        days = range(-history_days + rng.randrange(5), end, rng.randrange(3, 15))
        orders += [
            (user_id, LAST_QUARTER_START + datetime.timedelta(day)) for day in days
        ]
    dated_orders = create_local_df(spark, orders, "user_id bigint, order_date date")
    result = to_pandas(churn.churn_scores(dated_orders, LAST_QUARTER_START))
    assert result.churned.mean() == 0.7
    assert abs(result.churn_probability.mean() - 0.7) <= 0.1


def test_demand_forecast(spark, data, has_signal):
    city_orders = masters.with_restaurant(data.dated_orders, data.restaurants, "city")
    counts = Counter(map(tuple, city_orders.select("city", "order_date").collect()))
    cities = {city for city, day in counts if day < LAST_FOUR_WEEKS_START}
    days = [LAST_FOUR_WEEKS_START + datetime.timedelta(n) for n in range(28)]

    rows = queries.city_demand_forecast(spark, data.folder).collect()
    expected = [(city, day, counts[city, day]) for city in cities for day in days]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.forecast_orders < math.inf for row in rows)
    if has_signal:
        last_week = {
            day: days[n % 7] - datetime.timedelta(7) for n, day in enumerate(days)
        }
        baseline = sum(
            abs(actual - counts[city, last_week[day]]) for city, day, actual in expected
        )
        assert (
            sum(abs(row.actual_orders - row.forecast_orders) for row in rows)
            < 0.9 * baseline
        )


def test_demand_forecast_captures_yearly_seasonality(spark):
    day = F.col("id") % 700 - 700
    has_order = (F.col("id") < 700 * 1000) | day.between(-364, -337)
    order_date = F.date_add(F.lit(LAST_FOUR_WEEKS_START), day.cast("int")).alias(
        "order_date"
    )
    orders = (
        spark.range(700 * 1200)
        .where(has_order)
        .select(F.lit(1).alias("r_id"), order_date)
    )
    listings = create_local_df(spark, [(1, "Oak")], "id bigint, city string")
    rows = demand.forecast_city_demand(
        orders, listings, LAST_FOUR_WEEKS_START
    ).collect()
    assert [row.forecast_orders for row in rows] == pytest.approx([1200] * 28, rel=0.03)


def test_diet_flags(spark, data, has_signal):
    result = to_pandas(queries.diet_flag_prediction(spark, data.folder))
    assert len(result) == result.f_id.nunique() == data.food.count()
    assert result.veg_probability.between(0, 1).all()
    assert ((result.veg_probability >= 0.5) == (result.predicted_flag == "VEG")).all()
    if has_signal:
        labelled = result.dropna()
        errors = (labelled.known_flag != labelled.predicted_flag).sum()
        assert errors <= labelled.known_flag.value_counts().min() / 4


def test_menu_prices(spark, data, has_signal):
    result = to_pandas(queries.menu_price_estimate(spark, data.folder))
    assert len(result) == result.menu_id.nunique() == data.menu_master.count()
    assert result.estimated_price.between(0, math.inf, inclusive="neither").all()
    if has_signal:
        labelled = result.dropna()
        baseline = (
            (labelled.known_price.median() / labelled.known_price - 1).abs().median()
        )
        assert (
            labelled.estimated_price / labelled.known_price - 1
        ).abs().median() <= baseline / 3


def test_ratings(spark, data, has_signal):
    result = to_pandas(queries.rating_estimate(spark, data.folder))
    assert len(result) == result.id.nunique() == data.restaurants.count()
    assert result.estimated_rating.between(1, 5).all()
    if has_signal:
        labelled = result.dropna()
        rmse = math.sqrt(
            ((labelled.estimated_rating - labelled.known_rating) ** 2).mean()
        )
        assert rmse <= 0.8 * labelled.known_rating.std(ddof=0)


def test_spend_effects_match_numpy_least_squares(spark, data):
    predicate = "currency = 'INR' and sales_amount > 0 and age between 18 and 100"
    orders = (
        data.orders.join(data.users, "user_id")
        .where(predicate)
        .dropna(subset="family_size")
    )
    rows = orders.collect()
    expected = [None] * 6
    if rows:
        features = [
            (1, row.age, row.family_size, row.gender == "FEMALE")
            + (row.marital_status == "Married", row.occupation == "Student")
            for row in rows
        ]
        coefs = np.linalg.lstsq(
            np.array(features), np.log([row.sales_amount for row in rows])
        )[0]
        expected = pytest.approx(list(coefs), rel=1e-7)
    result = queries.demographic_spend_model(spark, data.folder).collect()
    assert [row.coefficient for row in result] == expected
    assert {row.n_orders for row in result} == {len(rows)}


def test_spend_effects_are_null_for_collinear_features(awkward):
    users = awkward.users.withColumn("family_size", F.try_add(F.lit(-3), "age"))
    result = spend_effects.fit_spend_effects(awkward.orders, users).collect()
    assert all(row.coefficient is None and row.n_orders > 0 for row in result)


def test_orders_after_cutoff_do_not_leak_into_predictions(awkward):
    def predict(orders):
        cutoff = LAST_QUARTER_START
        return (
            recommendations.recommend_restaurants(orders, awkward.restaurants, cutoff),
            churn.churn_scores(orders, cutoff).drop("churned"),
            demand.forecast_city_demand(orders, awkward.restaurants, cutoff).drop(
                "actual_orders"
            ),
        )

    history = awkward.dated_orders.where(F.col("order_date") < LAST_QUARTER_START)
    for actual, expected in zip(
        predict(awkward.dated_orders), predict(history), strict=True
    ):
        assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("table", "column", "values", "estimate"),
    [
        (
            "food",
            "veg_or_non_veg",
            ["VEG", "NON-VEG", None],
            diet_flags.predict_diet_flags,
        ),
        ("menu_master", "price", [1.0, 1e6], menu_prices.estimate_prices),
        ("restaurants", "rating", [1.0, 5.0], ratings.estimate_ratings),
    ],
    ids=["diet flag", "price", "rating"],
)
def test_row_label_does_not_leak_into_its_estimate(
    awkward, table, column, values, estimate
):
    df = getattr(awkward, table)
    extra_args = (awkward.menu, awkward.orders) if table == "restaurants" else ()
    is_test_row = F.col(df.columns[0]) == df.agg(F.max(df.columns[0])).first()[0]
    estimates = []
    for value in values:
        modified_df = df.withColumn(
            column, F.when(is_test_row, value).otherwise(F.col(column))
        )
        estimates.append(
            estimate(modified_df, *extra_args).where(is_test_row).first()[2]
        )
    assert estimates == pytest.approx([estimates[0]] * len(values), rel=1e-9)
