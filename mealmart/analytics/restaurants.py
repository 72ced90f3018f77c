"""Restaurant and chain performance reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealmart.functions.measures import (
    NON_VEG,
    VEG,
    sum_base_currency_amounts,
    is_base_currency,
)
from mealmart.operators import masters, ranking
from mealmart.operators.dedup import top_per_key
from mealmart.operators.joins import lookup
from mealmart.runtime.scratch import materialize

ROLLING_WINDOW_DAYS = (7, 28)


def top_restaurants_by_city(performance: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` restaurants by revenue in each city, from `restaurant_performance`."""
    order_by = [F.desc("total_revenue"), F.asc_nulls_last("r_id")]
    top_restaurants = top_per_key(performance, ["city"], order_by, top_n, "city_rank")
    return top_restaurants.select(
        "city", "city_rank", "r_id", "restaurant_name", "total_revenue"
    )


def chain_performance(restaurants: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute outlet and city counts, rating, sales and the top outlet for each chain.

    A chain is two or more restaurants with the same name, ignoring case.
    """
    revenue_sort_key = F.struct((-F.col("inr_revenue")).alias("shortfall"), "r_id")
    return (
        _with_sales_totals(restaurants, orders)
        .where(F.col("name") != "")
        .groupBy(F.lower("name").alias("chain_name"))
        .agg(
            F.count("*").alias("n_outlets"),
            F.count_distinct("city").alias("n_cities"),
            F.avg("rating").alias("avg_rating"),
            F.sum("n_orders").alias("n_orders"),
            F.sum("inr_revenue").alias("inr_revenue"),
            F.min(revenue_sort_key)["r_id"].alias("best_r_id"),
        )
        .where(F.col("n_outlets") >= 2)
    )


def compute_rolling_revenue(dated_orders: DataFrame) -> DataFrame:
    """Compute daily INR revenue per restaurant, with rolling calendar-day and running totals."""
    daily_revenue = (
        dated_orders.where(F.col("r_id").isNotNull() & is_base_currency())
        .groupBy("r_id", "order_date")
        .agg(F.count("*").alias("n_orders"), F.sum("sales_amount").alias("revenue"))
    )
    base_window = Window.partitionBy("r_id").orderBy("day_no")
    windows = {
        f"revenue_{days}d": base_window.rangeBetween(1 - days, 0)
        for days in ROLLING_WINDOW_DAYS
    }
    windows["revenue_to_date"] = base_window
    return (
        daily_revenue.withColumn("day_no", F.unix_date("order_date"))
        .withColumns(
            {name: F.sum("revenue").over(window) for name, window in windows.items()}
        )
        .drop("day_no")
    )


def scorecard(
    restaurants: DataFrame, menu_items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute menu statistics, sales, and city revenue share and rank per listed restaurant.

    `menu_items` comes from `masters.menu_with_dishes`.
    """
    veg_flag = F.col("veg_or_non_veg")
    veg_share = F.try_divide(
        F.count_if(veg_flag == VEG), F.count_if(veg_flag.isin(VEG, NON_VEG))
    )
    menu_stats = menu_items.groupBy("r_id").agg(
        F.count("*").alias("n_items"),
        veg_share.alias("veg_share"),
        F.avg(F.when(F.col("price") > 0, F.col("price"))).alias("avg_price"),
    )
    sales = _with_sales_totals(restaurants.select("id", "name", "city"), orders)
    metrics = materialize(
        sales.join(menu_stats, "r_id", "left").fillna({"n_items": 0}), "scorecard"
    )
    city_ranks = ranking.distribution(metrics, ["city"], "inr_revenue").select(
        "city", "inr_revenue", (ranking.n_above() + 1).alias("city_rank")
    )
    city_totals = metrics.groupBy("city").agg(
        F.sum("inr_revenue").alias("city_revenue")
    )
    city_ranks = lookup(city_ranks, city_totals, "city", match_nulls=True)
    return lookup(
        metrics, city_ranks, ["city", "inr_revenue"], match_nulls=True
    ).select(
        F.col("r_id").alias("id"),
        *(
            "name",
            "city",
            "n_items",
            "veg_share",
            "avg_price",
            "n_orders",
            "inr_revenue",
        ),
        F.try_divide("inr_revenue", "city_revenue").alias("city_share"),
        "city_rank",
    )


def _with_sales_totals(restaurants: DataFrame, orders: DataFrame) -> DataFrame:
    """Add order count and INR revenue to every restaurant, defaulting to zero."""
    sales = orders.groupBy("r_id").agg(
        F.count("*").alias("n_orders"), sum_base_currency_amounts().alias("inr_revenue")
    )
    joined = masters.rename_restaurant_key(restaurants).join(sales, "r_id", "left")
    return joined.fillna({"n_orders": 0, "inr_revenue": 0})
