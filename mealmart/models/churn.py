"""Customer churn prediction."""

import datetime
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmart.functions.measures import sum_or_zero
from mealmart.models.fitting import weighted_sum
from mealmart.operators.frames import create_local_df, union_all
from mealmart.runtime.scratch import materialize

_RECENT_PERIODS_DAYS = (30, 90, 365)
_RECENT_ORDER_COLUMNS = [f"orders_{days}d" for days in _RECENT_PERIODS_DAYS]
# Training horizons, as fractions of the full prediction horizon.
_TRAINING_HORIZON_FRACTIONS = (1, 1 / 2, 1 / 4, 1 / 8)


def churn_scores(
    dated_orders: DataFrame, cutoff: datetime.date, horizon_days: int = 92
) -> DataFrame:
    """Predict churn (no order within the horizon) for each customer who ordered before `cutoff`.

    The model is trained on earlier snapshots whose horizons end at the cutoff, so all labels are
    fully observed. Shorter horizons provide training data when the history is too short for the
    full one. No feature grows with history length alone, so the model generalizes to later dates.
    The output column `churned` is the actual outcome; it is reported but never used by the model.
    """
    horizons = {
        math.ceil(horizon_days * fraction) for fraction in _TRAINING_HORIZON_FRACTIONS
    }
    order_counts = dated_orders.groupBy("user_id", "order_date").agg(
        F.count("*").alias("n")
    )
    daily_orders = materialize(order_counts.where(F.col("user_id").isNotNull()), "days")
    examples = union_all(
        _build_features_and_labels(
            daily_orders, cutoff - datetime.timedelta(horizon), horizon
        )
        for horizon in horizons
    )
    return _build_features_and_labels(daily_orders, cutoff, horizon_days).select(
        "user_id",
        "n_orders",
        "recency_days",
        "churned",
        _fit_churn_model(examples, horizon_days).alias("churn_probability"),
    )


def _build_features_and_labels(
    daily_orders: DataFrame, cutoff: datetime.date, horizon_days: int
) -> DataFrame:
    """Build customer features from orders before `cutoff`, and churn labels for the horizon."""
    days_ago = F.datediff(F.lit(cutoff), "order_date")
    past_order_age = F.when(days_ago > 0, days_ago)
    lookbacks = zip(_RECENT_ORDER_COLUMNS, _RECENT_PERIODS_DAYS, strict=True)
    return (
        daily_orders.where(days_ago > -horizon_days)
        .groupBy("user_id")
        .agg(
            sum_or_zero(F.when(days_ago > 0, F.col("n"))).alias("n_orders"),
            F.min(past_order_age).alias("recency_days"),
            F.max(past_order_age).alias("tenure_days"),
            *(
                sum_or_zero(F.when(past_order_age <= days, F.col("n"))).alias(name)
                for name, days in lookbacks
            ),
            F.lit(horizon_days).alias("horizon_days"),
            (F.min(days_ago) > 0).alias("churned"),
        )
        .where(F.col("n_orders") > 0)
    )


def _expected_missed_orders() -> Column:
    """Estimate the orders missed since a customer's last order, at their historical order rate."""
    active_days = F.col("tenure_days") - F.col("recency_days") + _RECENT_PERIODS_DAYS[0]
    return F.col("recency_days") * F.col("n_orders") / active_days


def _fit_churn_model(examples: DataFrame, horizon_days: int) -> Column:
    """Fit a logistic regression and return the churn probability as a column expression.

    Each example is weighted by its squared horizon fraction. Two synthetic customers are added:
    one recently active and retained, the other long inactive and churned. They keep the fit well
    defined when the training data has only one class or is empty.
    """
    synthetic_examples = create_local_df(
        examples.sparkSession,
        [
            (1, 1, horizon_days, False),
            (2 * horizon_days, 2 * horizon_days, horizon_days, True),
        ],
        "recency_days int, tenure_days int, horizon_days int, churned boolean",
    )
    raw_features = [
        "n_orders",
        "recency_days",
        *_RECENT_ORDER_COLUMNS,
        _expected_missed_orders(),
    ]
    features = [F.log1p(feature) for feature in raw_features]
    training = examples.unionByName(
        synthetic_examples, allowMissingColumns=True
    ).fillna(0)
    training = training.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("churned").cast("double").alias("label"),
        F.pow(F.col("horizon_days") / horizon_days, 2).alias("weight"),
    )
    estimator = LogisticRegression(
        regParam=1e-3, tol=1e-4, maxIter=50, weightCol="weight"
    )
    model = estimator.fit(materialize(training, "examples"))
    return 1 / (1 + F.exp(-weighted_sum(features, model.coefficients, model.intercept)))
