"""Helpers for out-of-fold prediction, which keeps a row's own target out of its estimate.

Rows are assigned to folds by a hash of their key. There is one model per fold, trained on all other
folds, and each row is scored by the model that held it out. The models are fitted together in
`fit_<fold>` columns, so five models need no more passes over the data than one.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmart.functions.measures import fill_null, sum_or_zero
from mealmart.operators.joins import lookup

FOLDS = range(5)


def with_fold(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn("fold", F.pmod(F.xxhash64(key), F.lit(len(FOLDS))).cast("int"))


def fit_column(fold: int) -> str:
    return f"fit_{fold}"


def mask_held_out(value: Column, fold: int) -> Column:
    """Return `value` for the fold's training rows and null for its held-out rows."""
    return F.when(F.col("fold") != fold, value)


def out_of_fold_prediction() -> Column:
    """Return the prediction of the model that was not trained on the row."""
    return F.get(F.array(*map(fit_column, FOLDS)), F.col("fold"))


def add_group_effect(
    df: DataFrame,
    target_col: str,
    group_col: str,
    shrinkage: float,
    max_residual: float,
) -> DataFrame:
    """Add the shrunken mean residual of the row's group to each fold's prediction.

    `df` is read twice and should be materialized. Rows with a null group are not adjusted.

    Args:
        shrinkage: Pseudo-count of zero-residual rows, which regularises small groups.
        max_residual: Residuals are clipped to this magnitude to limit the influence of outliers.
    """
    effects = []
    for fold in FOLDS:
        residual = clamp(
            F.col(target_col) - F.col(fit_column(fold)), -max_residual, max_residual
        )
        train_residual = mask_held_out(residual, fold)
        effects.append(
            (sum_or_zero(train_residual) / (F.count(train_residual) + shrinkage)).alias(
                f"effect_{fold}"
            )
        )
    updated_predictions = {
        fit_column(fold): F.col(fit_column(fold)) + fill_null(f"effect_{fold}", 0.0)
        for fold in FOLDS
    }
    group_effects = df.groupBy(group_col).agg(*effects)
    return (
        lookup(df, group_effects, group_col)
        .withColumns(updated_predictions)
        .select(*df.columns)
    )


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp `value` to the range [lower, upper], preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def weighted_sum(
    features: Sequence[Column], weights: Iterable[float], intercept: float
) -> Column:
    """Express a fitted linear model as a Column, so scoring needs no feature vectors."""
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, weights, strict=True)
    )
    return sum(terms, F.lit(float(intercept)))
