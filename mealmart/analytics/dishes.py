"""Dish price comparisons across cities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.operators import ranking
from mealmart.operators.joins import lookup
from mealmart.runtime.scratch import materialize


def dish_city_prices(menu_master: DataFrame, min_offers: int = 2) -> DataFrame:
    """Compute the minimum price, median price and price index per city and dish.

    Each restaurant contributes one offer: its lowest positive price for the dish. The price index
    is the city median divided by the median across all cities.
    """
    offers = materialize(
        menu_master.where((F.col("price") > 0) & F.col("city").isNotNull())
        .groupBy("city", "f_id", "item", "r_id")
        .agg(F.min("price").alias("price")),
        "offers",
    )
    cheapest_offer = F.min(F.struct("price", "r_id"))
    city_stats = (
        offers.groupBy("city", "f_id")
        .agg(
            F.max("item").alias("item"),
            F.count("*").alias("n_restaurants"),
            cheapest_offer["price"].alias("min_price"),
            cheapest_offer["r_id"].alias("cheapest_r_id"),
        )
        .where(F.col("n_restaurants") >= min_offers)
    )
    city_medians = ranking.quantiles(
        offers, ["city", "f_id"], "price", {"median_price": 0.5}, min_offers
    )
    overall_medians = ranking.quantiles(
        offers, ["f_id"], "price", {"overall_median": 0.5}, min_offers
    )
    return (
        lookup(city_stats.join(city_medians, ["city", "f_id"]), overall_medians, "f_id")
        .withColumn("price_index", F.col("median_price") / F.col("overall_median"))
        .drop("overall_median")
    )
