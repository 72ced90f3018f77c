"""Query-ready summary and lookup tables.

Orders are aggregated before dimension attributes are added, so the joins process one row per
customer or restaurant instead of one per order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmart.operators import masters, ranking
from mealmart.operators.buckets import split_for_bucketed_join
from mealmart.operators.frames import union_all
from mealmart.operators.joins import equi_join
from mealmart.operators.sequences import Sequences
from mealmart.schemas import FOOD

# The listing columns that are published; link, address and menu path stay in the cleaned table.
LISTING_COLUMNS = (
    "id",
    "name",
    "city",
    "rating",
    "rating_count",
    "cost",
    "cuisine",
    "lic_no",
)

SUMMARY_ATTRIBUTES = {
    "name": masters.DimensionAttribute("name", "Unknown"),
    **{
        name: masters.CUSTOMER_ATTRIBUTES[name]
        for name in ("age", "gender", "occupation")
    },
}
USER_BEHAVIOR_COLUMNS = (
    "user_id",
    *SUMMARY_ATTRIBUTES,
    "total_spent",
    "total_orders",
    "avg_order_value",
    "unique_restaurants",
    "last_order_date",
    "first_order_date",
)


def food_metadata(food: DataFrame) -> DataFrame:
    """Build the dish lookup table."""
    return food.select(*FOOD.fields)


def restaurant_metadata(restaurants: DataFrame) -> DataFrame:
    """Build the restaurant lookup table."""
    return restaurants.select(*LISTING_COLUMNS)


def restaurant_menu_summary(menu: DataFrame) -> DataFrame:
    """Return the sorted menu IDs, average price and item count for each restaurant.

    The IDs are collected into one array, so row size grows with the menu. For menus that may have
    millions of entries, `restaurant_menu_pages` returns the same IDs in rows of bounded size.
    """
    return menu.groupBy("r_id").agg(
        F.sort_array(F.collect_list("menu_id")).alias("menu_ids"),
        F.avg("price").alias("avg_menu_price"),
        F.count("*").alias("total_menu_items"),
    )


def restaurant_menu_pages(menu: DataFrame, page_size: int = 100) -> DataFrame:
    """Paginate each restaurant's sorted menu IDs into arrays of at most `page_size`."""
    sequences = Sequences.of(menu.select("r_id", "menu_id"), "r_id", ["menu_id"])
    numbered_df = sequences.with_running_total("position", F.lit(1)).rows
    return numbered_df.groupBy(
        "r_id", F.ceil(F.col("position") / page_size).alias("page_no")
    ).agg(F.sort_array(F.collect_list("menu_id")).alias("menu_ids"))


def city_restaurant_summary(restaurants: DataFrame) -> DataFrame:
    """Return the restaurant count, average rating, average cost and cuisines for each city.

    Pre-aggregating by city and cuisine distributes a large city across many tasks and
    deduplicates the cuisine values before they are collected.
    """
    cuisine_totals = restaurants.groupBy("city", "cuisine").agg(
        F.count("*").alias("n_listed"),
        *(F.sum(name).alias(f"{name}_sum") for name in ("rating", "cost")),
        *(F.count(name).alias(f"{name}_known") for name in ("rating", "cost")),
    )
    return cuisine_totals.groupBy("city").agg(
        F.sum("n_listed").alias("total_restaurants"),
        F.try_divide(F.sum("rating_sum"), F.sum("rating_known")).alias(
            "avg_city_rating"
        ),
        F.try_divide(F.sum("cost_sum"), F.sum("cost_known")).alias("avg_city_cost"),
        F.sort_array(F.collect_list("cuisine")).alias("available_cuisines"),
    )


def spending_aggregates() -> list[Column]:
    """Return aggregates over a customer's orders that can be merged across batches.

    `total_orders` is the total quantity ordered; `n_orders` is the number of orders.
    """
    return [
        F.count("sales_amount").alias("n_orders"),
        F.sum("sales_amount").alias("total_spent"),
        F.sum("sales_qty").alias("total_orders"),
        F.max("order_date").alias("last_order_date"),
        F.min("order_date").alias("first_order_date"),
    ]


def customer_totals(orders: DataFrame) -> DataFrame:
    """Compute `spending_aggregates` and distinct restaurants per user_id. Guests share one row."""
    unique_restaurants = F.count_distinct("r_id").alias("unique_restaurants")
    return orders.groupBy("user_id").agg(*spending_aggregates(), unique_restaurants)


def enrich_customer_totals(totals: DataFrame, users: DataFrame) -> DataFrame:
    """Add user attributes and average order value to `customer_totals`, retaining `n_orders`."""
    return (
        masters.with_attributes(totals, users, "user_id", SUMMARY_ATTRIBUTES, equi_join)
        .withColumn("avg_order_value", F.col("total_spent") / F.col("n_orders"))
        .select(*USER_BEHAVIOR_COLUMNS, "n_orders")
    )


def user_behavior_summary(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Summarize spend across currencies, quantity, restaurants and order dates per customer."""
    splits = split_for_bucketed_join(orders, "user_id", users) or [(orders, users)]
    enriched_dfs = (
        enrich_customer_totals(customer_totals(orders_split), users_split)
        for orders_split, users_split in splits
    )
    return union_all(enriched_dfs).select(*USER_BEHAVIOR_COLUMNS)


def restaurant_performance(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Summarize orders, quantity, revenue and customers per r_id in `orders`, listed or not."""
    totals = orders.groupBy("r_id").agg(
        F.count("*").alias("n_orders"),
        F.sum("sales_qty").alias("total_qty"),
        F.sum("sales_amount").alias("total_revenue"),
        (F.sum("sales_amount") / F.count("*")).alias("avg_order_value"),
        F.count_distinct("user_id").alias("unique_customers"),
    )
    enriched_df = masters.with_restaurant(
        totals, restaurants, "restaurant_name", "city", join=equi_join
    )
    return enriched_df.select("r_id", "restaurant_name", "city", *totals.columns[1:])


def menu_price_analysis(menu_master: DataFrame) -> DataFrame:
    """Compute price statistics, including an exact median, per cuisine and diet flag."""
    group_columns = ["menu_cuisine", "veg_or_non_veg"]
    price_total = F.sum(F.col("price") * F.col("n_equal"))
    return (
        ranking.distribution(menu_master, group_columns, "price")
        .groupBy(*group_columns)
        .agg(
            F.sum("n_equal").alias("n_items"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.try_divide(price_total, F.max("n_values")).alias("avg_price"),
            ranking.quantile("price", 0.5).alias("median_price"),
        )
    )
