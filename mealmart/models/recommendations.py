"""Recommend restaurants that a customer has not yet ordered from."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.graphs import network
from mealmart.graphs.markets import detect_delivery_markets
from mealmart.operators import masters
from mealmart.operators.dedup import top_per_key
from mealmart.operators.joins import lookup
from mealmart.operators.sequences import Sequences
from mealmart.runtime.scratch import materialize

# Each restaurant is ranked by popularity both within its market and globally. The global ranking
# uses this value as its `area`.
_GLOBAL_AREA = "all"


def recommend_restaurants(
    dated_orders: DataFrame,
    restaurants: DataFrame,
    cutoff: datetime.date,
    top_n: int = 5,
) -> DataFrame:
    """Recommend `top_n` unvisited restaurants to every customer who ordered before `cutoff`.

    Delivery markets are detected from the order history and used by `recommend_unvisited`.
    """
    history = dated_orders.where(F.col("order_date") < cutoff)
    restaurant_ids = masters.rename_restaurant_key(restaurants).select("r_id")
    visits = network.visits(lookup(history, restaurant_ids, "r_id", "left_semi"))
    members = detect_delivery_markets(visits).where(
        F.col("member_type") == "restaurant"
    )
    markets = members.select(F.col("member_id").alias("r_id"), "market_id")
    return recommend_unvisited(visits, markets, top_n)


def recommend_unvisited(
    visits: DataFrame, markets: DataFrame, top_n: int, explore_prob: float = 0.1
) -> DataFrame:
    """Return each customer's `top_n` unvisited restaurants, ranked by next-visit probability.

    The model assumes a customer picks a market in proportion to the restaurants they have visited
    there, or explores all markets with probability `explore_prob`, and then picks a restaurant in
    proportion to its customer count. This defines a score for every customer and restaurant.
    Within a market, and across all of a customer's unvisited markets, the score increases with
    popularity. Scoring only the top of a few rankings therefore gives the exact result without
    generating restaurant pairs.

    Args:
        markets: Mapping from r_id to market_id.
    """
    areas = F.explode(F.array(F.col("market_id").cast("string"), F.lit(_GLOBAL_AREA)))
    rankings = _rank_by_popularity(
        visits.groupBy("r_id")
        .agg(F.count("*").alias("n_customers"))
        .join(markets, "r_id")
        .select("r_id", "n_customers", areas.alias("area"))
    )
    visited = materialize(
        lookup(visits, rankings, "r_id").select("user_id", "area", "place"), "tried"
    )
    visit_counts = materialize(
        visited.groupBy("user_id", "area").agg(F.count("*").alias("n")), "habits"
    )

    user_totals = visit_counts.where(F.col("area") == _GLOBAL_AREA).selectExpr(
        "user_id", "n AS n_all"
    )
    market_weight = (1 - explore_prob) * F.col("n") / F.col("n_all")
    weight = F.when(F.col("area") == _GLOBAL_AREA, 0.0).otherwise(market_weight)
    area_weights = lookup(visit_counts, user_totals, "user_id").select(
        "user_id", "area", "n", weight.alias("pull")
    )
    start_ranks = materialize(
        _get_candidate_start_ranks(visited, area_weights, top_n),
        "starts",
        supersedes=visited,
    )

    # A top global candidate is also a top candidate in its own market. If the customer has visited
    # that market, the restaurant is generated there too, so the max picks up its full score.
    candidates = lookup(
        start_ranks, _get_next_ranked(rankings, top_n), ["area", "place"], "inner"
    )
    scored = (
        candidates.select("user_id", "pull", F.inline("followers"))
        .groupBy("user_id", "r_id")
        .agg(
            F.max(
                F.col("pull") * F.col("share") + explore_prob * F.col("share_all")
            ).alias("score")
        )
        .join(visits, ["user_id", "r_id"], "anti")
    )
    ranked = top_per_key(
        scored, ["user_id"], [F.desc("score"), "r_id"], top_n, "rec_rank"
    )
    return ranked.select("user_id", "rec_rank", "r_id", "score")


def _rank_by_popularity(customer_counts: DataFrame) -> DataFrame:
    """Compute each restaurant's customer `share` and 1-based rank (`place`) within each area."""
    keyed = customer_counts.withColumn("obscurity", -F.col("n_customers"))
    ordered = Sequences.of(keyed, "area", ["obscurity", "r_id"])
    totals = ordered.rows.groupBy("area").agg(F.sum("n_customers").alias("total"))
    ranked = lookup(ordered.with_running_total("place", F.lit(1)).rows, totals, "area")
    share = (F.col("n_customers") / F.col("total")).alias("share")
    return materialize(ranked.select("r_id", "area", "place", share), "lists")


def _get_next_ranked(rankings: DataFrame, top_n: int) -> DataFrame:
    """Collect the next `top_n` restaurants and their shares for each area and rank, from rank 0."""
    global_shares = rankings.where(F.col("area") == _GLOBAL_AREA).selectExpr(
        "r_id", "share AS share_all"
    )
    preceding_ranks = F.sequence(
        F.greatest(F.col("place") - top_n, F.lit(0)), F.col("place") - 1
    )
    return (
        rankings.join(global_shares, "r_id")
        .withColumn("place", F.explode(preceding_ranks))
        .groupBy("area", "place")
        .agg(F.collect_list(F.struct("r_id", "share", "share_all")).alias("followers"))
    )


def _get_candidate_start_ranks(
    visited: DataFrame, area_weights: DataFrame, top_n: int
) -> DataFrame:
    """Return the ranks after which to look for candidates, per customer and area.

    Each of the `top_n` most popular unvisited restaurants is at most `top_n` ranks after rank 0 or
    after a visited restaurant. This holds even if the customer has visited nearly all restaurants.
    """
    top_visited = lookup(visited, area_weights, ["user_id", "area"]).where(
        f"place < n + {top_n}"
    )
    return top_visited.unionByName(area_weights.withColumn("place", F.lit(0))).drop("n")
