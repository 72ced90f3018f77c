"""Shared helpers for the graph jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.operators.joins import tiled_join
from mealmart.runtime.scratch import materialize


def visits(orders: DataFrame) -> DataFrame:
    """Build and materialize the customer-restaurant edge list, weighted by `n_orders`."""
    orders_with_keys = orders.where(
        F.col("user_id").isNotNull() & F.col("r_id").isNotNull()
    )
    edges = orders_with_keys.groupBy("user_id", "r_id").agg(
        F.count("*").alias("n_orders")
    )
    return materialize(edges, "visits")


def sum_orders_by_key(
    edges: DataFrame, key: str, output_column: str = "n_orders"
) -> DataFrame:
    return edges.groupBy(key).agg(F.sum("n_orders").alias(output_column))


def count_shared_members(
    pairs: DataFrame, members: DataFrame, member_key: str, output_column: str
) -> DataFrame:
    """Add the shared member count to each (r_id, other_r_id) pair, dropping pairs with no overlap.

    `members` must be unique on r_id and `member_key`. Each pair is joined to all members of its
    r_id, so r_id should be the restaurant with fewer members.
    """
    members = members.select("r_id", member_key)
    left_members = tiled_join(members, materialize(pairs, "pairs"), "r_id")
    right_members = members.withColumnRenamed("r_id", "other_r_id")
    shared_members = left_members.join(
        right_members, ["other_r_id", member_key], "left_semi"
    )
    return shared_members.groupBy(*pairs.columns).agg(F.count("*").alias(output_column))
