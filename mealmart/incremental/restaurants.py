"""Incremental updates to restaurant listings: the current lookup table and the full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.incremental import versions
from mealmart.operators import cleaning, summaries
from mealmart.operators.dedup import top_per_key
from mealmart.operators.joins import lookup
from mealmart.operators.sequences import Sequences
from mealmart.schemas import RESTAURANT
from mealmart.sinks.keyed import KeyedTable

# A change in any of these columns creates a new version of a listing.
TRACKED_COLUMNS = ("name", "city", "rating", "cost", "cuisine")


def get_current_listings(restaurants: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the cleaned restaurants with the updates applied, without persisting anything."""
    latest = versions.latest_updates(updates, RESTAURANT).drop("version")
    return restaurants.join(latest, "id", "left_anti").unionByName(latest)


def create_listings_table(restaurants: DataFrame, path: str) -> KeyedTable:
    """Create the keyed restaurant lookup table that `upsert_listings` updates."""
    listings = versions.as_exported(summaries.restaurant_metadata(restaurants))
    return KeyedTable.create(listings, path, ["id"])


def upsert_listings(table: KeyedTable, updates: DataFrame) -> DataFrame:
    """Upsert each restaurant in a batch, unless the table already has a newer version.

    Returns the full updated table with an `outcome` of 'inserted', 'updated' or 'unchanged'.
    """
    pending = versions.pending_updates(table, updates, RESTAURANT)
    if not pending.isEmpty():
        table.merge(pending.drop("before"))
    new_values = F.struct(*summaries.LISTING_COLUMNS)
    has_changed = ~new_values.eqNullSafe(F.col("before").dropFields("version"))
    outcome = F.when(F.isnull("before"), "inserted").otherwise("updated")
    outcomes = pending.where(has_changed).select("id", outcome.alias("outcome"))
    listings = summaries.restaurant_metadata(table.read())
    return listings.join(outcomes, "id", "left").fillna({"outcome": "unchanged"})


def restaurant_history(restaurants: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: every version of each listing with its validity period.

    `valid_from` is null for the version from the full export, and `valid_to` is null for the
    current version. If a listing's updates share an export time, only the last is kept.
    """
    valid_updates = updates.where(F.col("id").isNotNull())
    deduplicated = top_per_key(
        valid_updates, ["id", "exported_at"], [F.desc("serial_no")], 1, "rank"
    )
    cleaned = cleaning.clean_values(deduplicated, RESTAURANT).withColumnRenamed(
        "exported_at", "valid_from"
    )
    states = restaurants.unionByName(cleaned, allowMissingColumns=True).select(
        "id", "valid_from", F.struct(*TRACKED_COLUMNS).alias("state")
    )
    periods = (
        Sequences.of(states, "id", ["valid_from"])
        .with_previous("previous_state", F.col("state"))
        .where(~F.col("state").eqNullSafe(F.col("previous_state")))
        .with_running_total("version_no", F.lit(1))
        .with_next("successor", F.struct("valid_from"))
    )
    return periods.rows.select(
        "id",
        F.col("version_no").cast("int"),
        "state.*",
        "valid_from",
        F.col("successor.valid_from").alias("valid_to"),
    )


def join_listings_as_of(orders: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join deduplicated feed orders to the restaurant version valid at `exported_at`.

    The listing columns are null if no version existed yet. A range join would compare every order
    of a high-volume restaurant with each of its versions. Instead, orders and versions are unioned
    into one timeline, where a running count of versions gives each order its version_no.

    Args:
        history: The materialized result of `restaurant_history`.
    """
    version_starts = history.select(
        F.col("id").alias("r_id"), F.col("valid_from").alias("exported_at")
    )
    events = orders.where(F.isnotnull("r_id")).unionByName(
        version_starts, allowMissingColumns=True
    )
    timeline = Sequences.of(events, "r_id", ["exported_at", "serial_no"])
    is_version_start = F.isnull("serial_no")
    versioned_orders = (
        timeline.with_running_total("version_no", is_version_start.cast("int"))
        .rows.where(~is_version_start)
        .withColumn("version_no", F.nullif("version_no", F.lit(0)).cast("int"))
        .unionByName(orders.where(F.isnull("r_id")), allowMissingColumns=True)
    )
    listings = history.select(F.col("id").alias("r_id"), "version_no", *TRACKED_COLUMNS)
    return lookup(versioned_orders, listings, ["r_id", "version_no"])
