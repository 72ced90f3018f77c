"""Revenue reports: currency conversion and year-over-year like-for-like sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealmart.functions.dates import truncate_to_month
from mealmart.functions.measures import is_base_currency, sum_or_zero
from mealmart.operators import cleaning, masters
from mealmart.operators.dedup import top_per_key
from mealmart.operators.joins import equi_join, lookup
from mealmart.runtime.scratch import materialize
from mealmart.schemas import ORDERS


def revenue_in_rupees(orders: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Compute order counts and INR revenue per restaurant and month.

    Foreign-currency orders use the latest quote as of the end of the order date, with no staleness
    limit. Those without a date or a matching quote are counted as unconverted and add no revenue.
    """
    foreign_orders = orders.where(~is_base_currency())
    rates = materialize(
        _get_daily_exchange_rates(foreign_orders, exchange_rates), "rates"
    )
    # Most orders are already in the base currency, so they bypass the join.
    orders_with_rates = lookup(
        foreign_orders, rates, ["currency", "order_date"]
    ).unionByName(orders.where(is_base_currency()).withColumn("rate", F.lit(1.0)))
    return orders_with_rates.groupBy(
        "r_id", truncate_to_month("order_date").alias("order_month")
    ).agg(
        F.count("*").alias("n_orders"),
        F.count_if(~is_base_currency() & F.isnotnull("rate")).alias("n_converted"),
        F.count_if(F.isnull("rate")).alias("n_unconverted"),
        sum_or_zero(F.col("sales_amount") * F.col("rate")).alias("revenue_inr"),
    )


def like_for_like_sales(dated_orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Compare INR revenue per city and month with the same month of the prior year.

    `growth_ratio` covers only comparable restaurants, meaning those with sales in both months.
    Revenue from other restaurants is reported as gained or lost. A month is included only if both
    it and the prior-year month have orders in any city.
    """
    monthly_revenue = (
        dated_orders.where(F.col("r_id").isNotNull() & is_base_currency())
        .groupBy("r_id", truncate_to_month("order_date").alias("month"))
        .agg(F.sum("sales_amount").alias("revenue"))
    )
    # Emit each row twice: for its own month, and as the prior-year value 12 months later.
    yoy_revenue = (
        monthly_revenue.withColumn("age", F.explode(F.lit([0, 12])))
        .groupBy("r_id", F.add_months("month", F.col("age")).alias("order_month"))
        .agg(
            _sum_revenue_at_cohort_age(0).alias("now"),
            _sum_revenue_at_cohort_age(12).alias("prior"),
        )
    )
    current, prior = F.col("now"), F.col("prior")
    is_comparable = current.isNotNull() & prior.isNotNull()
    month_window = Window.partitionBy("order_month")
    return (
        masters.with_restaurant(yoy_revenue, restaurants, "city", join=equi_join)
        .groupBy("city", "order_month")
        .agg(
            F.count_if(is_comparable).alias("n_comparable"),
            sum_or_zero(F.when(is_comparable, current)).alias("comparable_revenue"),
            sum_or_zero(F.when(is_comparable, prior)).alias("comparable_prior_revenue"),
            sum_or_zero(F.when(~is_comparable, current)).alias("gained_revenue"),
            sum_or_zero(F.when(~is_comparable, prior)).alias("lost_revenue"),
            F.least(
                *(F.sum(F.count(col)).over(month_window) for col in (current, prior))
            ).alias("both"),
        )
        .where(F.col("both") > 0)
        .withColumn(
            "growth_ratio",
            F.try_divide("comparable_revenue", "comparable_prior_revenue"),
        )
        .drop("both")
    )


def _get_daily_exchange_rates(
    orders: DataFrame, exchange_rates: DataFrame
) -> DataFrame:
    """Return the forward-filled closing `rate` for each currency and order date.

    Quotes and orders are each deduplicated to one row per currency and day first, so window
    partition size is bounded by the date range.
    """
    quoted_rate = F.col("inr_per_unit")
    quotes = exchange_rates.where(
        (quoted_rate > 0) & (quoted_rate < float("inf"))
    ).withColumns(
        {
            "currency": cleaning.clean_column(ORDERS, "currency"),
            "order_date": F.to_date("quoted_at"),
        }
    )
    key_cols = ["currency", "order_date"]
    order_by = [F.desc("quoted_at"), F.desc("serial_no")]
    closing_rates = top_per_key(quotes, key_cols, order_by, 1, "rank").select(
        *key_cols, quoted_rate
    )
    timeline = closing_rates.unionByName(
        orders.select(*key_cols).distinct(), allowMissingColumns=True
    )
    currency_window = Window.partitionBy("currency").orderBy("order_date")
    forward_filled = timeline.withColumn(
        "rate", F.last(quoted_rate, ignorenulls=True).over(currency_window)
    )
    return forward_filled.where(quoted_rate.isNull()).select(*key_cols, "rate")


def _sum_revenue_at_cohort_age(month_offset: int) -> Column:
    return F.sum(F.when(F.col("age") == month_offset, F.col("revenue")))
