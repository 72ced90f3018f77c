"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The number of steps grows
with the logarithm of a component's size, not with its diameter. Each step is an aggregation and a
lookup join, so a node's adjacency list is never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.operators.joins import lookup
from mealmart.runtime.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the minimum id in its component.

    Root nodes have no row of their own in the result.
    """
    oriented = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    current_edges = materialize(
        oriented.where(F.col("high") != F.col("low")).distinct(), "links"
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(_large_star(current_edges)), "links", supersedes=current_edges
        )
    return current_edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum of the node and its neighbours."""
    joined = lookup(
        edges, _get_min_neighbours(edges).withColumnRenamed("high", "low"), "low"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum id among them."""
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup(edges, _get_min_neighbours(edges), "high")
    return joined.select(
        source_node.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower-id neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    is_unconverged = F.bool_or(F.col("end") == "high") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
