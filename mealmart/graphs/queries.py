"""Graph queries, each run against a Parquet snapshot in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from mealmart.graphs import (
    businesses,
    influence,
    markets,
    menu_pairs,
    network,
    shared_customers,
)
from mealmart.sources.snapshot import Snapshot


def also_ordered_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's five nearest neighbours by customer overlap."""
    return shared_customers.find_nearest_neighbours(
        network.visits(Snapshot(spark, data_dir).orders)
    )


def restaurant_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each restaurant's centrality in the shared-customer graph."""
    return influence.compute_restaurant_influence(
        network.visits(Snapshot(spark, data_dir).orders)
    )


def delivery_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers and restaurants into local markets with few cross-market orders."""
    return markets.detect_delivery_markets(
        network.visits(Snapshot(spark, data_dir).orders)
    )


def similar_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurant pairs with near-duplicate menus, such as outlets and copied listings."""
    return menu_pairs.find_similar_menus(Snapshot(spark, data_dir).menu)


def linked_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster restaurants into businesses by shared licences, links and addresses."""
    return businesses.cluster_linked_listings(Snapshot(spark, data_dir).restaurants)
