"""Duplicate and outlier detection for orders. Flagged orders remain in the master tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.operators import ranking
from mealmart.operators.joins import lookup
from mealmart.runtime.scratch import materialize
from mealmart.schemas import ORDERS


def repeated_orders(dated_orders: DataFrame) -> DataFrame:
    """Find groups of exact duplicate orders and the excess revenue from the extra copies."""
    return (
        dated_orders.where(F.col("user_id").isNotNull() & F.col("r_id").isNotNull())
        .groupBy(*ORDERS.fields)
        .agg(
            F.min("serial_no").alias("first_serial_no"), F.count("*").alias("n_copies")
        )
        .where(F.col("n_copies") > 1)
        .select(
            "first_serial_no",
            *ORDERS.fields,
            "n_copies",
            (F.col("sales_amount") * (F.col("n_copies") - 1)).alias("excess_amount"),
        )
    )


def find_amount_outliers(
    numbered_orders: DataFrame, iqr_multiplier: float = 3, min_orders: int = 20
) -> DataFrame:
    """Find orders whose amount exceeds the upper Tukey fence, Q3 + `iqr_multiplier` * IQR.

    Exact quartiles are computed per restaurant and currency, for groups with at least `min_orders`
    paid orders.
    """
    group_cols = ["r_id", "currency"]
    paid_orders = numbered_orders.where(
        F.col("r_id").isNotNull() & (F.col("sales_amount") > 0)
    )
    probabilities = {"lower": 0.25, "upper": 0.75, "top": 1.0}
    upper_fence = F.col("upper") + iqr_multiplier * (F.col("upper") - F.col("lower"))
    groups_with_outliers = (
        ranking.quantiles(
            paid_orders, group_cols, "sales_amount", probabilities, min_orders
        )
        .where(F.col("top") > upper_fence)
        .select(*group_cols, upper_fence.alias("upper_fence"))
    )
    return (
        lookup(
            paid_orders,
            materialize(groups_with_outliers, "fences"),
            group_cols,
            "inner",
        )
        .where(F.col("sales_amount") > F.col("upper_fence"))
        .select("serial_no", *group_cols, "sales_amount", "upper_fence")
    )
