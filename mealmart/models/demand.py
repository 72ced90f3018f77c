"""Daily order demand forecasting by city."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmart.functions.measures import fill_null, sum_or_zero
from mealmart.models.fitting import clamp
from mealmart.operators import masters
from mealmart.runtime.scratch import materialize

# Exponential decay factor per week when estimating a city's demand level.
_WEEKLY_DECAY = 0.85
# Order count above which a city's own weekday pattern outweighs the global pattern.
_PATTERN_SMOOTHING = 3000.0
# Weekly order count at which last year's seasonal change gets half weight.
_SEASON_SMOOTHING = 1000.0
_YEAR_IN_WHOLE_WEEKS = 364


def forecast_city_demand(
    dated_orders: DataFrame,
    restaurants: DataFrame,
    start: datetime.date,
    horizon_days: int = 28,
    seasonal_bounds: tuple[float, float] = (0.8, 1.25),
) -> DataFrame:
    """Return daily forecast and actual orders for each city with orders before `start`.

    The forecast is the city's recent weekly level, scaled by last year's seasonal factor across all
    cities and distributed over the days by its weekday pattern. Small cities' patterns are shrunk
    towards the global pattern.

    Args:
        seasonal_bounds: Range to clamp the seasonal factor to. Any change beyond it is attributed
            to a launch or an outage rather than seasonality.
    """
    daily_orders = materialize(
        _count_daily_orders(dated_orders, restaurants, start, horizon_days), "daily"
    )
    history = daily_orders.where(F.col("day") < 0)
    weekday_counts = [
        sum_or_zero(F.when(_weekday() == weekday, F.col("n_orders")))
        for weekday in range(7)
    ]
    clamped_factor = clamp(_seasonal_factor(horizon_days), *seasonal_bounds)
    seasonal_factor, *global_counts = history.agg(
        clamped_factor, *(count + 1 for count in weekday_counts)
    ).first()
    smoothed_total = F.sum("n_orders") + _PATTERN_SMOOTHING
    weekday_shares = [
        (city_count + _PATTERN_SMOOTHING * global_count / sum(global_counts))
        / smoothed_total
        for city_count, global_count in zip(weekday_counts, global_counts, strict=True)
    ]
    city_profiles = history.groupBy("city").agg(
        (_weighted_weekly_level(before=0) * seasonal_factor).alias("weekly_level"),
        F.array(*weekday_shares).alias("pattern"),
    )
    return (
        city_profiles.withColumn(
            "day", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
        )
        .join(daily_orders.where(F.col("day") >= 0), ["city", "day"], "left")
        .select(
            "city",
            F.date_add(F.lit(start), F.col("day")).alias("order_date"),
            fill_null("n_orders", 0).alias("actual_orders"),
            (F.col("weekly_level") * F.get("pattern", _weekday())).alias(
                "forecast_orders"
            ),
        )
    )


def _weighted_weekly_level(before: int) -> Column:
    """Return an aggregate for exponentially weighted mean weekly orders prior to day `before`."""
    weeks_ago = F.when(F.col("day") < before, F.floor((before - 1 - F.col("day")) / 7))
    # Weeks without orders count as zero, but only after the first week that has orders.
    total_weight = (1 - F.pow(_WEEKLY_DECAY, F.max(weeks_ago) + 1)) / (
        1 - _WEEKLY_DECAY
    )
    return F.sum(F.col("n_orders") * F.pow(_WEEKLY_DECAY, weeks_ago)) / total_weight


def _seasonal_factor(horizon_days: int) -> Column:
    """Return an aggregate for the ratio of last year's same-period demand to the level before it.

    The ratio is smoothed towards 1, and defaults to 1 when there is not enough history.
    """
    start = -_YEAR_IN_WHOLE_WEEKS
    prior_year_orders = F.when(
        F.col("day").between(start, start + horizon_days - 1), F.col("n_orders")
    )
    actual = sum_or_zero(prior_year_orders) * 7 / horizon_days
    baseline = _weighted_weekly_level(before=start)
    factor = (actual + _SEASON_SMOOTHING) / (baseline + _SEASON_SMOOTHING)
    return fill_null(factor, 1.0)


def _count_daily_orders(
    dated_orders: DataFrame,
    restaurants: DataFrame,
    start: datetime.date,
    horizon_days: int,
) -> DataFrame:
    """Count orders per city and `day` (offset from `start`) through the forecast horizon."""
    restaurant_counts = (
        dated_orders.select("r_id", F.datediff("order_date", F.lit(start)).alias("day"))
        .where(F.col("day") < horizon_days)
        .groupBy("r_id", "day")
        .agg(F.count("*").alias("n_orders"))
    )
    with_city = masters.with_restaurant(restaurant_counts, restaurants, "city")
    return with_city.groupBy("city", "day").agg(F.sum("n_orders").alias("n_orders"))


def _weekday() -> Column:
    return F.pmod("day", F.lit(7))
