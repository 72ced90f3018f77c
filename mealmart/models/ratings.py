"""Estimate a rating for every restaurant, so missing ratings need not be treated as zero."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmart.functions.measures import fill_null
from mealmart.models import fitting
from mealmart.operators import masters
from mealmart.runtime.scratch import materialize

LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0

# Numeric features and their linear spline knots. The knots give misparsed values a separate
# slope: cleaning turns '1K+ votes' into 1 and '300 for 2' into 3002.
_FEATURE_KNOTS = {
    "cost": (100, 1_000, 2_000),
    "rating_count": (10, 1_000),
    "n_orders": (),
    "n_customers": (),
    "n_items": (),
    "typical_price": (50, 2_000),
}
_RIDGE_PENALTY = 0.01
_GROUP_SHRINKAGE = {"cuisine": 20.0, "chain": 2.0}


def estimate_ratings(
    restaurants: DataFrame,
    menu: DataFrame,
    orders: DataFrame,
    max_residual: float = 1.0,
) -> DataFrame:
    """Return each restaurant's known rating (null outside 1 to 5) and an out-of-fold estimate.

    A ridge regression on cost, vote, sales and menu features gives a baseline, which is then
    adjusted using the residuals of other restaurants in the same cuisine and in the same chain.

    Args:
        max_residual: Clipping threshold, in stars, for the residuals used in those adjustments.
    """
    profiles = fitting.with_fold(
        _build_restaurant_profiles(restaurants, menu, orders), "id"
    )
    profiles = materialize(profiles, "profiles")
    fitted = profiles.withColumns(
        _fit_ridge_per_fold(profiles, _build_features())
    ).drop(*_FEATURE_KNOTS)
    for group_col, shrinkage in _GROUP_SHRINKAGE.items():
        materialized = materialize(fitted, "fit")
        fitted = fitting.add_group_effect(
            materialized, "known_rating", group_col, shrinkage, max_residual
        )
    estimate = fitting.clamp(
        fitting.out_of_fold_prediction(), LOWEST_RATING, HIGHEST_RATING
    )
    return fitted.select("id", "known_rating", estimate.alias("estimated_rating"))


def _build_restaurant_profiles(
    restaurants: DataFrame, menu: DataFrame, orders: DataFrame
) -> DataFrame:
    order_stats = orders.groupBy("r_id").agg(
        F.count("*").alias("n_orders"), F.count_distinct("user_id").alias("n_customers")
    )
    menu_stats = menu.groupBy("r_id").agg(
        F.count("*").alias("n_items"),
        F.exp(F.avg(F.log("price"))).alias("typical_price"),
    )
    rating = F.col("rating")
    return (
        masters.rename_restaurant_key(restaurants)
        .join(order_stats, "r_id", "left")
        .join(menu_stats, "r_id", "left")
        .select(
            F.col("r_id").alias("id"),
            F.when(rating.between(LOWEST_RATING, HIGHEST_RATING), rating).alias(
                "known_rating"
            ),
            F.nullif(F.lower("name"), F.lit("")).alias("chain"),
            F.lower("cuisine").alias("cuisine"),
            *_FEATURE_KNOTS,
        )
    )


def _build_features() -> list[Column]:
    """Build non-null indicators and spline terms, applying log1p twice to dampen outliers."""
    features = []
    for name, knots in _FEATURE_KNOTS.items():
        scaled = fill_null(F.log1p(F.log1p(name)), 0.0)
        hinges = [
            F.greatest(scaled - np.log1p(np.log1p(knot)), F.lit(0.0)) for knot in knots
        ]
        features += [F.isnotnull(name).cast("double"), scaled, *hinges]
    return features


def _fit_ridge_per_fold(
    profiles: DataFrame, features: list[Column]
) -> dict[str, Column]:
    """Fit every fold's ridge regression in one pass by summing per-fold Gram matrices."""
    midpoint = (LOWEST_RATING + HIGHEST_RATING) / 2
    values = F.array(F.lit(1.0), *features, F.col("known_rating") - midpoint)
    n_cols = len(features) + 2
    cross_products = (
        profiles.where(F.col("known_rating").isNotNull())
        .select("fold", values.alias("values"))
        .select("*", F.posexplode("values").alias("row", "value"))
        .groupBy("fold", "row")
        .agg(
            F.array(
                *(F.sum(F.col("value") * F.col("values")[i]) for i in range(n_cols))
            )
        )
    )
    gram_by_fold = np.zeros((len(fitting.FOLDS), n_cols, n_cols))
    for fold, row, totals in cross_products.collect():
        gram_by_fold[fold, row] = totals

    predictions = {}
    for fold in fitting.FOLDS:
        train_gram = np.delete(gram_by_fold, fold, axis=0).sum(axis=0)
        penalised = train_gram[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(features) + 1)
        intercept, *weights = np.linalg.solve(penalised, train_gram[:-1, -1])
        predictions[fitting.fit_column(fold)] = fitting.weighted_sum(
            features, weights, midpoint + intercept
        )
    return predictions
