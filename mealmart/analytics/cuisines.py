"""Cuisine reports: sales performance, monthly trends and frequent itemsets."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealmart.functions.dates import truncate_to_month
from mealmart.functions.measures import sum_or_zero
from mealmart.functions.text import tags
from mealmart.operators import masters
from mealmart.operators.frames import union_all
from mealmart.operators.joins import equi_join, lookup
from mealmart.runtime.scratch import materialize


def cuisine_performance(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Aggregate orders, restaurants, revenue and rating per cuisine.

    An order counts towards each of its restaurant's cuisine tags.
    """
    sales = orders.groupBy("r_id").agg(
        F.count("*").alias("n_orders"), F.sum("sales_amount").alias("revenue")
    )
    rated_orders = F.when(F.col("rating") != 0, F.col("n_orders"))
    return (
        masters.with_restaurant(
            sales, restaurants, "restaurant_cuisine", "rating", join=equi_join
        )
        .withColumn("cuisine", F.explode(_get_tags_or_unknown()))
        .groupBy("cuisine")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            F.count("r_id").alias("n_restaurants"),
            F.sum("revenue").alias("total_revenue"),
            (F.sum(F.col("rating") * rated_orders) / F.sum(rated_orders)).alias(
                "avg_rating"
            ),
        )
    )


def cuisine_trends(dated_orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Compute monthly order count, share, rank and month-over-month growth per cuisine."""
    n_orders = F.sum("n_orders").alias("n_orders")
    per_restaurant = dated_orders.groupBy(
        "r_id", truncate_to_month("order_date").alias("order_month")
    ).agg(F.count("*").alias("n_orders"))
    # Every order has exactly one first tag, so these sum to the monthly total without double counting.
    first_tag_orders = sum_or_zero(F.when(F.col("position") == 0, F.col("n_orders")))
    per_tag = (
        masters.with_restaurant(per_restaurant, restaurants, "restaurant_cuisine")
        .groupBy("order_month", "restaurant_cuisine")
        .agg(n_orders)
        .select("*", F.posexplode(_get_tags_or_unknown()).alias("position", "cuisine"))
        .groupBy("order_month", "cuisine")
        .agg(n_orders, first_tag_orders.alias("as_first_tag"))
    )
    month_window = Window.partitionBy("order_month")
    cuisine_window = Window.partitionBy("cuisine").orderBy("order_month")
    is_consecutive = F.add_months(
        F.lag("order_month").over(cuisine_window), 1
    ) == F.col("order_month")
    prev_month_orders = F.when(is_consecutive, F.lag("n_orders").over(cuisine_window))
    return per_tag.select(
        "order_month",
        "cuisine",
        "n_orders",
        (F.col("n_orders") / F.sum("as_first_tag").over(month_window)).alias(
            "order_share"
        ),
        F.rank().over(month_window.orderBy(F.desc("n_orders"))).alias("month_rank"),
        (F.col("n_orders") / prev_month_orders).alias("growth_ratio"),
    )


def frequent_cuisine_sets(
    dated_orders: DataFrame,
    restaurants: DataFrame,
    min_support: Fraction = Fraction(1, 100),
    max_size: int = 5,
) -> DataFrame:
    """Mine frequent itemsets of cuisines ordered by a customer within one calendar month.

    A basket holds the tags of one customer-month. Identical baskets are deduplicated and weighted
    by their count. Itemsets are extended one tag at a time in alphabetical order, with infrequent
    ones pruned at each level (Apriori) to avoid enumerating every subset of a basket.
    """
    baskets = materialize(_count_distinct_baskets(dated_orders, restaurants), "baskets")
    n_baskets = baskets.agg(sum_or_zero("weight")).first()[0]
    min_count = math.ceil(min_support * n_baskets)

    prefixes = _drop_infrequent_tags(baskets, min_count)
    levels = []
    for size in range(1, max_size + 1):
        is_last = size == max_size
        candidates = _extend_itemsets(prefixes, keep_rest=not is_last)
        candidates = candidates if is_last else materialize(candidates, "sets")
        frequent = _filter_frequent_itemsets(candidates, min_count)
        levels.append(
            frequent.select("cuisines", F.lit(size).alias("set_size"), "n_baskets")
        )
        prefixes = lookup(candidates, frequent, "cuisines", "left_semi")
    return union_all(levels).withColumn(
        "support", F.try_divide("n_baskets", F.lit(n_baskets))
    )


def _get_tags_or_unknown() -> Column:
    cuisine_tags = tags("restaurant_cuisine")
    unknown = masters.RESTAURANT_ATTRIBUTES["restaurant_cuisine"].placeholder
    return F.when(F.array_size(cuisine_tags) > 0, cuisine_tags).otherwise(
        F.lit([unknown])
    )


def _count_distinct_baskets(
    dated_orders: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Return each distinct basket as the sorted array `rest`, with its count as `weight`."""
    customer_orders = dated_orders.where(F.col("user_id").isNotNull()).select(
        "user_id", truncate_to_month("order_date").alias("order_month"), "r_id"
    )
    restaurant_tags = masters.rename_restaurant_key(restaurants).select(
        "r_id", tags("cuisine").alias("tags")
    )
    return (
        lookup(customer_orders, restaurant_tags, "r_id", "inner")
        .select("user_id", "order_month", F.explode("tags").alias("tag"))
        .groupBy("user_id", "order_month")
        .agg(F.sort_array(F.collect_set("tag")).alias("rest"))
        .groupBy("rest")
        .agg(F.count("*").alias("weight"))
    )


def _drop_infrequent_tags(baskets: DataFrame, min_count: int) -> DataFrame:
    """Remove infrequent tags from each basket and initialize its itemset as empty.

    The number of tags collected to the driver is bounded by mean basket size / minimum support.
    """
    singletons = baskets.select(F.explode("rest").alias("cuisines"), "weight")
    frequent_tags = sorted(
        row.cuisines
        for row in _filter_frequent_itemsets(singletons, min_count).collect()
    )
    return baskets.select(
        F.lit(None).cast("string").alias("cuisines"),
        F.array_intersect("rest", F.lit(frequent_tags).cast("array<string>")).alias(
            "rest"
        ),
        "weight",
    )


def _filter_frequent_itemsets(itemsets: DataFrame, min_count: int) -> DataFrame:
    support_counts = itemsets.groupBy("cuisines").agg(
        F.sum("weight").alias("n_baskets")
    )
    return support_counts.where(F.col("n_baskets") >= min_count)


def _extend_itemsets(itemsets: DataFrame, keep_rest: bool) -> DataFrame:
    """Extend each itemset by each tag in `rest`, keeping later tags as `rest` if `keep_rest`."""
    slice_length = F.array_size("rest") if keep_rest else F.lit(0)
    return (
        itemsets.select("*", F.posexplode("rest").alias("position", "tag"))
        .groupBy(
            F.concat_ws(",", "cuisines", "tag").alias("cuisines"),
            F.slice("rest", F.col("position") + 2, slice_length).alias("rest"),
        )
        .agg(F.sum("weight").alias("weight"))
    )
