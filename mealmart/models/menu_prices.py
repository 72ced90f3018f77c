"""Estimate a price for every menu entry, to impute missing prices (stored as 0.0)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.functions.measures import fill_null
from mealmart.models import fitting
from mealmart.runtime.scratch import materialize

# Coarse groups are fitted first, as a fallback when a dish or restaurant has no other price. The
# dish effect is fitted twice because the first pass is confounded with restaurant price levels.
_EFFECT_COLUMNS = ("cost_class", "f_id", "r_id", "f_id")
_COST_CLASSES_PER_LOG_UNIT = 4
_SHRINKAGE = 0.3
# Keeps the estimate positive and finite regardless of the known prices.
_LOG_PRICE_LIMIT = 700.0


def estimate_prices(menu_master: DataFrame, max_residual: float = 1.0) -> DataFrame:
    """Return each entry's known price (null unless positive) and an out-of-fold estimate.

    Price is modelled as a global baseline multiplied by effects for the restaurant's cost class,
    the dish and the restaurant itself.

    Args:
        max_residual: Clipping threshold for log-price residuals when fitting each effect.
    """
    known_price = F.when(F.col("price") > 0, F.col("price"))
    entries = menu_master.select(
        "menu_id",
        "f_id",
        "r_id",
        F.round(F.log1p("restaurant_avg_cost") * _COST_CLASSES_PER_LOG_UNIT).alias(
            "cost_class"
        ),
        known_price.alias("known_price"),
        F.log(known_price).alias("log_price"),
    )
    entries = materialize(fitting.with_fold(entries, "menu_id"), "entries")
    baselines = entries.agg(
        *(
            fill_null(F.avg(fitting.mask_held_out(F.col("log_price"), fold)), 0.0)
            for fold in fitting.FOLDS
        )
    ).first()

    fitted = entries.withColumns(
        {fitting.fit_column(f): F.lit(baselines[f]) for f in fitting.FOLDS}
    )
    for step, group_col in enumerate(_EFFECT_COLUMNS):
        materialized = materialize(fitted, "fit") if step else fitted
        fitted = fitting.add_group_effect(
            materialized, "log_price", group_col, _SHRINKAGE, max_residual
        )
    log_estimate = fitting.clamp(
        fitting.out_of_fold_prediction(), -_LOG_PRICE_LIMIT, _LOG_PRICE_LIMIT
    )
    return fitted.select(
        "menu_id", "known_price", F.exp(log_estimate).alias("estimated_price")
    )
