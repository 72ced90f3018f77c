"""Customer value and retention reports. Excludes guest orders and orders without a valid date."""

import datetime
import math
import operator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealmart.functions.dates import truncate_to_month
from mealmart.functions.measures import sum_base_currency_amounts, fill_null
from mealmart.operators import ranking
from mealmart.operators.joins import get_shuffle_partitions
from mealmart.operators.partitioning import split_hot_keys
from mealmart.runtime.scratch import materialize

MAX_RFM_SCORE = 5
_ORDERS_PER_TASK = 500_000


def compute_rfm_metrics(dated_orders: DataFrame, as_of: datetime.date) -> DataFrame:
    """Compute each customer's days since last order, order count and INR spend at `as_of`."""
    return (
        dated_orders.where(
            F.col("user_id").isNotNull() & (F.col("order_date") <= as_of)
        )
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("n_orders"),
            sum_base_currency_amounts().alias("inr_spent"),
        )
    )


def compute_rfm_scores(dated_orders: DataFrame, as_of: datetime.date) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the share of customers with a strictly worse value.

    Exact quintile thresholds are first derived from `compute_rfm_metrics`. There are at most
    twelve, so they are applied as literals without sorting or joining the customer rows.
    """
    metrics = materialize(compute_rfm_metrics(dated_orders, as_of), "rfm")
    rank_exprs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("n_orders"),
        "m_score": F.col("inr_spent"),
    }
    unpivoted = metrics.withColumns(rank_exprs).unpivot(
        [], list(rank_exprs), "score", "merit"
    )
    threshold_exprs = [
        F.min(
            F.when(
                F.col("n_below") * MAX_RFM_SCORE >= F.col("n_values") * quintile,
                F.col("merit"),
            )
        )
        for quintile in range(1, MAX_RFM_SCORE)
    ]
    per_score = ranking.distribution(unpivoted, ["score"], "merit").groupBy("score")
    thresholds = dict(
        per_score.agg(F.array_compact(F.array(*threshold_exprs))).collect()
    )
    return metrics.withColumns(
        {
            score: sum(
                ((expr >= cutoff).cast("int") for cutoff in thresholds.get(score, [])),
                F.lit(1),
            )
            for score, expr in rank_exprs.items()
        }
    )


def cohort_retention(dated_orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    first_month = F.min("order_month").over(Window.partitionBy("user_id"))
    active_months = _get_active_months(dated_orders).withColumn(
        "cohort_month", first_month
    )
    months_since = F.months_between("order_month", "cohort_month").cast("int")
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def customer_growth(dated_orders: DataFrame) -> DataFrame:
    """Count new, retained and returning customers for each month with orders.

    Retained customers also ordered in the previous month; returning customers last ordered before
    that. `n_lapsed` counts the previous month's customers with no order in the current month.
    """
    user_window = Window.partitionBy("user_id").orderBy("order_month")
    gap_months = F.months_between("order_month", "last_seen")
    monthly_counts = (
        _get_active_months(dated_orders)
        .withColumn("last_seen", F.lag("order_month").over(user_window))
        .groupBy("order_month")
        .agg(
            F.count("*").alias("n_active"),
            F.count_if(gap_months.isNull()).alias("n_new"),
            F.count_if(gap_months == 1).alias("n_retained"),
            F.count_if(gap_months > 1).alias("n_returning"),
        )
    )
    monthly_counts = materialize(monthly_counts, "months")
    prev_month_counts = monthly_counts.select(
        F.add_months("order_month", 1).alias("order_month"),
        F.col("n_active").alias("n_before"),
    )
    n_lapsed = fill_null("n_before", 0) - F.col("n_retained")
    joined = monthly_counts.join(prev_month_counts, "order_month", "left")
    return joined.select(*monthly_counts.columns, n_lapsed.alias("n_lapsed"))


def compute_reorder_metrics(dated_orders: DataFrame) -> DataFrame:
    """Compute each customer's gaps between order dates, reorder rate and favourite restaurant.

    The key (customer, restaurant, date) is nearly unique, so an aggregation task holds almost all
    of its input in memory. Orders are therefore repartitioned by customer first, with a partition
    count that scales with the row count. Hot keys too large for one task skip the repartition and
    use multi-stage aggregation instead.
    """
    orders = dated_orders.select("user_id", "r_id", "order_date").dropna(
        subset=["user_id", "r_id"]
    )
    orders = materialize(orders, "orders")
    non_skewed, skewed = split_hot_keys(orders, ["user_id"])
    n_partitions = max(
        get_shuffle_partitions(orders), math.ceil(orders.count() / _ORDERS_PER_TASK)
    )
    metrics = _aggregate_reorder_metrics(
        non_skewed.repartition(n_partitions, "user_id")
    )
    return (
        metrics if skewed is None else metrics.union(_aggregate_reorder_metrics(skewed))
    )


def _aggregate_reorder_metrics(orders: DataFrame) -> DataFrame:
    return (
        _compute_loyalty_metrics(orders)
        .join(_compute_order_gaps(orders), "user_id")
        .select(
            "user_id",
            "n_orders",
            "n_order_days",
            "median_gap_days",
            "longest_gap_days",
            "reorder_share",
            "favourite_r_id",
        )
    )


def _compute_loyalty_metrics(orders: DataFrame) -> DataFrame:
    """Compute each customer's order count, reorder rate and favourite restaurant.

    A reorder is any order placed after the customer's first order date at that restaurant.
    """
    daily_counts = orders.groupBy("user_id", "r_id", "order_date").agg(
        F.count("*").alias("n_orders")
    )
    per_restaurant = daily_counts.groupBy("user_id", "r_id").agg(
        F.sum("n_orders").alias("n_there"),
        F.min_by("n_orders", "order_date").alias("n_on_first_day"),
        F.unix_date(F.max("order_date")).alias("last_day"),
    )
    favourite_sort_key = F.struct(-F.col("n_there"), -F.col("last_day"), "r_id")
    n_reorders = F.sum(F.col("n_there") - F.col("n_on_first_day"))
    return per_restaurant.groupBy("user_id").agg(
        F.sum("n_there").alias("n_orders"),
        (n_reorders / F.sum("n_there")).alias("reorder_share"),
        F.min(favourite_sort_key)["r_id"].alias("favourite_r_id"),
    )


def _compute_order_gaps(orders: DataFrame) -> DataFrame:
    """Compute each customer's number of order dates and the median and longest gap between them.

    The collected set has at most one entry per calendar day, regardless of order volume.
    """
    n_gaps = F.array_size("days") - 1
    gaps = F.zip_with(
        F.slice("days", 2, n_gaps), F.slice("days", 1, n_gaps), operator.sub
    )
    median_low, median_high = (
        F.get("gaps", F.shiftright(n, 1)) for n in (n_gaps - 1, n_gaps)
    )
    return (
        orders.groupBy("user_id")
        .agg(F.sort_array(F.collect_set(F.unix_date("order_date"))).alias("days"))
        .withColumn("gaps", F.sort_array(gaps))
        .select(
            "user_id",
            F.array_size("days").cast("bigint").alias("n_order_days"),
            ((median_low + median_high) / 2).alias("median_gap_days"),
            F.array_max("gaps").alias("longest_gap_days"),
        )
    )


def _get_active_months(dated_orders: DataFrame) -> DataFrame:
    customer_orders = dated_orders.where(F.col("user_id").isNotNull())
    return customer_orders.select(
        "user_id", truncate_to_month("order_date").alias("order_month")
    ).distinct()
