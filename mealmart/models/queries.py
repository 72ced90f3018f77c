"""Entry points that train and apply each model on a Parquet snapshot in `data_dir`.

Default cutoff dates precede the end of the export, so predictions can be backtested.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession

from mealmart.analytics.customers import compute_rfm_metrics
from mealmart.models import (
    churn,
    demand,
    diet_flags,
    menu_prices,
    ratings,
    recommendations,
    segments,
    spend_effects,
)
from mealmart.sources.snapshot import EXPORT_END, Snapshot

LAST_QUARTER_START = datetime.date(2024, 7, 1)
LAST_FOUR_WEEKS_START = datetime.date(2024, 9, 2)


def recommend_restaurants(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = LAST_QUARTER_START
) -> DataFrame:
    """Recommend five unvisited restaurants per customer, based on orders before `cutoff`."""
    snapshot = Snapshot(spark, data_dir)
    return recommendations.recommend_restaurants(
        snapshot.dated_orders, snapshot.restaurants, cutoff
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: datetime.date = EXPORT_END
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend at the `as_of` date."""
    return segments.customer_segments(
        compute_rfm_metrics(Snapshot(spark, data_dir).dated_orders, as_of)
    )


def churn_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = LAST_QUARTER_START
) -> DataFrame:
    """Predict each customer's probability of not ordering in the quarter starting on `cutoff`."""
    return churn.churn_scores(Snapshot(spark, data_dir).dated_orders, cutoff)


def city_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = LAST_FOUR_WEEKS_START
) -> DataFrame:
    """Return forecast and actual orders per city for the four weeks starting on `cutoff`."""
    snapshot = Snapshot(spark, data_dir)
    return demand.forecast_city_demand(
        snapshot.dated_orders, snapshot.restaurants, cutoff
    )


def diet_flag_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each dish's diet flag from its name."""
    return diet_flags.predict_diet_flags(Snapshot(spark, data_dir).food)


def menu_price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a price for every menu entry, including those with a known price."""
    return menu_prices.estimate_prices(Snapshot(spark, data_dir).menu_master)


def rating_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a rating for every restaurant, including those already rated."""
    snapshot = Snapshot(spark, data_dir)
    return ratings.estimate_ratings(
        snapshot.restaurants, snapshot.menu, snapshot.orders
    )


def demographic_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log order value on age, family size, gender, marital status and student status."""
    snapshot = Snapshot(spark, data_dir)
    return spend_effects.fit_spend_effects(snapshot.orders, snapshot.users)
