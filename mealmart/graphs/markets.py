"""Community detection for local markets: densely connected groups of customers and restaurants.

Two operations increase bipartite modularity (Barber, 2007). Reassignment moves all customers, or
all restaurants, to their best market in parallel, which is safe because a node's gain does not
depend on other nodes of the same type. Merging combines whole markets, based on a progressively
coarsened graph of the order flows between them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.functions.measures import sum_or_zero
from mealmart.graphs.network import sum_orders_by_key
from mealmart.operators.joins import lookup
from mealmart.runtime.scratch import materialize


def detect_delivery_markets(visits: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Return the order count and market_id of each customer and restaurant in `network.visits`.

    Merging stops when a round of merges improves modularity by no more than `min_gain`.
    """
    customers = materialize(sum_orders_by_key(visits, "user_id"), "markets")
    restaurants = materialize(sum_orders_by_key(visits, "r_id"), "markets")
    total_orders = restaurants.agg(sum_or_zero("n_orders")).first()[0] or 1

    def reassign_markets(sellers: DataFrame) -> tuple[DataFrame, DataFrame]:
        buyers = _assign_markets(
            visits, customers, "user_id", sellers, "r_id", total_orders
        )
        return buyers, _assign_markets(
            visits, sellers, "r_id", buyers, "user_id", total_orders
        )

    customers, restaurants = reassign_markets(
        restaurants.withColumn("market_id", F.col("r_id"))
    )

    flows = materialize(
        _aggregate_market_flows(visits, customers, restaurants), "trade"
    )
    while True:
        merges = materialize(_select_market_merges(flows, total_orders), "merges")
        relabelled = _relabel_markets(restaurants, merges, "market_id")
        restaurants = materialize(relabelled, "markets", supersedes=restaurants)
        if merges.agg(sum_or_zero("gain")).first()[0] <= min_gain * total_orders:
            break
        merged_flows = _sum_orders_by_market_pair(
            _relabel_markets(flows, merges, "buyer", "seller")
        )
        flows = materialize(merged_flows, "trade", supersedes=flows)

    customers, restaurants = reassign_markets(restaurants)
    return _select_market_members(customers, "user", "user_id").unionByName(
        _select_market_members(restaurants, "restaurant", "r_id")
    )


def _assign_markets(
    visits: DataFrame,
    nodes: DataFrame,
    node_key: str,
    neighbours: DataFrame,
    neighbour_key: str,
    total_orders: int,
) -> DataFrame:
    """Assign each node to the market where its order count most exceeds the expected count.

    `node_key` and `neighbour_key` are the key columns of the two sides of the bipartite graph.
    """
    market_sizes = sum_orders_by_key(neighbours, "market_id", "market_orders")
    neighbour_markets = lookup(
        neighbours.select(neighbour_key, "market_id"), market_sizes, "market_id"
    )
    candidates = (
        lookup(visits, neighbour_markets, neighbour_key)
        .groupBy(node_key, "market_id", "market_orders")
        .agg(F.sum("n_orders").alias("orders_there"))
    )
    expected_orders = F.col("n_orders") * (F.col("market_orders") / total_orders)
    best_candidate = F.min(
        F.struct(expected_orders - F.col("orders_there"), "market_id")
    )
    assignments = (
        lookup(
            candidates, nodes.select(node_key, "n_orders"), node_key, keys_like=visits
        )
        .groupBy(node_key, "n_orders")
        .agg(best_candidate["market_id"].alias("market_id"))
    )
    return materialize(assignments, "markets")


def _aggregate_market_flows(
    visits: DataFrame, customers: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Sum orders by customer market (`buyer`) and restaurant market (`seller`)."""
    buyers = customers.select("user_id", F.col("market_id").alias("buyer"))
    sellers = restaurants.select("r_id", F.col("market_id").alias("seller"))
    return _sum_orders_by_market_pair(
        lookup(lookup(visits, buyers, "user_id"), sellers, "r_id", keys_like=visits)
    )


def _select_market_merges(flows: DataFrame, total_orders: int) -> DataFrame:
    """Select markets to merge into their best partner, with the modularity `gain` in orders.

    The smaller market merges into the larger, and only if the larger is not itself a merge source.
    """
    zero = F.lit(0)
    bidirectional_flows = flows.select("buyer", "seller", "n_orders", zero).union(
        flows.select("seller", "buyer", zero, "n_orders")
    )
    bidirectional_flows = bidirectional_flows.toDF(
        "market", "partner", "bought", "sold"
    )
    volumes = bidirectional_flows.groupBy("market").agg(
        *(F.sum(name).alias(name) for name in ("bought", "sold"))
    )
    edges = (
        bidirectional_flows.where(F.col("market") != F.col("partner"))
        .groupBy("market", "partner")
        .agg(F.sum(F.col("bought") + F.col("sold")).alias("between"))
    )
    volumes = materialize(volumes, "volumes")
    partners = volumes.toDF("partner", "partner_bought", "partner_sold")
    edges = lookup(edges, volumes, "market", keys_like=bidirectional_flows)
    edges = lookup(edges, partners, "partner", keys_like=bidirectional_flows)

    bought, sold = F.col("bought"), F.col("sold")
    partner_bought = F.col("partner_bought")
    partner_sold = F.col("partner_sold")
    gain = (
        F.col("between")
        - bought * (partner_sold / total_orders)
        - sold * (partner_bought / total_orders)
    )
    volume = bought + sold
    partner_volume = partner_bought + partner_sold
    is_smaller = F.array(volume, "market") < F.array(partner_volume, "partner")
    candidate = F.struct(gain.alias("gain"), "partner", is_smaller.alias("is_smaller"))
    proposed_merges = (
        edges.where(gain > 0)
        .groupBy("market")
        .agg(F.max(candidate).alias("best"))
        .where("best.is_smaller")
        .select("market", "best.partner", "best.gain")
    )
    proposed_merges = materialize(proposed_merges, "movers", supersedes=volumes)
    return lookup(
        proposed_merges,
        proposed_merges.select(F.col("market").alias("partner")),
        "partner",
        "left_anti",
    )


def _relabel_markets(df: DataFrame, merges: DataFrame, *columns: str) -> DataFrame:
    relabelled = df
    for column in columns:
        market_mapping = merges.select(F.col("market").alias(column), "partner")
        relabelled = lookup(relabelled, market_mapping, column, keys_like=df)
        relabelled = relabelled.withColumn(column, F.coalesce("partner", column)).drop(
            "partner"
        )
    return relabelled


def _sum_orders_by_market_pair(flows: DataFrame) -> DataFrame:
    return flows.groupBy("buyer", "seller").agg(F.sum("n_orders").alias("n_orders"))


def _select_market_members(
    assignments: DataFrame, member_type: str, key: str
) -> DataFrame:
    return assignments.select(
        F.lit(member_type).alias("member_type"),
        F.col(key).alias("member_id"),
        "n_orders",
        "market_id",
    )
