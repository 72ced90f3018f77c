"""Entity resolution for restaurant listings that belong to the same business."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.functions.measures import fill_null
from mealmart.graphs.components import find_component_roots
from mealmart.operators.joins import lookup
from mealmart.runtime.scratch import materialize

MATCH_KEY_COLUMNS = ("lic_no", "link", "address")


def cluster_linked_listings(restaurants: DataFrame) -> DataFrame:
    """Return each restaurant with the minimum id and the size of its cluster.

    A cluster contains listings connected directly or transitively by a shared licence, link or
    address. Licences without a digit, such as 'pending', are placeholders and are never matched.
    """
    trimmed = restaurants.select(
        "id", *(F.trim(name).alias(name) for name in MATCH_KEY_COLUMNS)
    )
    listings = materialize(trimmed, "listings")
    is_placeholder = (F.col("kind") == "lic_no") & ~F.col("value").rlike("[0-9]")
    match_keys = listings.unpivot("id", list(MATCH_KEY_COLUMNS), "kind", "value").where(
        (F.col("value") != "") & ~is_placeholder
    )
    # Link each listing to the minimum id with the same match key to avoid generating all pairs.
    hubs = (
        match_keys.groupBy("kind", "value")
        .agg(F.min("id").alias("hub"), F.count("*").alias("n_listings"))
        .where(F.col("n_listings") > 1)
    )
    roots = find_component_roots(
        lookup(match_keys, hubs, ["kind", "value"], "inner").select("id", "hub")
    )

    members = roots.toDF("id", "group_id")
    cluster_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    clustered = listings.join(members, "id", "left").select(
        "id", F.coalesce("group_id", "id").alias("group_id")
    )
    return lookup(clustered, cluster_sizes, "group_id").withColumn(
        "group_size", fill_null("group_size", 1)
    )
