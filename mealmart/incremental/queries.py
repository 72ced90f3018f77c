"""Incremental jobs, each run against a Parquet snapshot in `data_dir`.

A query bootstraps its table from the full export in a new scratch folder, then applies the
snapshot's incremental batches to it.
"""

from pyspark.sql import DataFrame, SparkSession

from mealmart.incremental import menus, restaurants
from mealmart.incremental.jobs import UPDATE_JOBS
from mealmart.operators import cleaning
from mealmart.operators.dedup import drop_redeliveries
from mealmart.plans import tables
from mealmart.plans.transform import transform_snapshot
from mealmart.runtime.scratch import new_folder
from mealmart.schemas import (
    FEEDS,
    MENU_UPDATES,
    ORDER_FEED,
    ORDERS,
    RESTAURANT_UPDATES,
    USER_UPDATES,
)
from mealmart.sinks.parquet import store_in_scratch
from mealmart.sources.snapshot import Snapshot


def incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that an overlapping batch appends to the keyless order master."""
    return _run_update_job(spark, data_dir, "append-orders")


def late_orders_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the new and late orders that the feed adds to each monthly partition of the master."""
    return _run_update_job(spark, data_dir, "backfill-months")


def unknown_restaurant_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master rows whose unknown restaurant is resolved by a late-arriving listing."""
    return _run_update_job(spark, data_dir, "repair-restaurants")


def restaurant_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurant lookup table after upserting the updates, with each row's outcome."""
    return _run_update_job(spark, data_dir, "merge-listings")


def menu_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-restaurant menu summary after applying the menu updates."""
    return _run_update_job(spark, data_dir, "merge-menus")


def user_behavior_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-customer summary after merging the feed's new orders."""
    return _run_update_job(spark, data_dir, "refresh-customers")


def restaurant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each listing with its validity period (SCD Type 2)."""
    snapshot = Snapshot(spark, data_dir)
    history = restaurants.restaurant_history(
        snapshot.restaurants, snapshot.raw(RESTAURANT_UPDATES)
    )
    return store_in_scratch(history, "restaurant_history")


def orders_as_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feed order to its restaurant's listing as of the order's export time."""
    snapshot = Snapshot(spark, data_dir)
    orders = cleaning.clean_values(
        drop_redeliveries(snapshot.raw(ORDER_FEED)), ORDERS, snapshot.run_date
    )
    return restaurants.join_listings_as_of(orders, restaurant_history(spark, data_dir))


def menu_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price change in the menu updates."""
    snapshot = Snapshot(spark, data_dir)
    return menus.detect_price_changes(snapshot.menu, snapshot.raw(MENU_UPDATES))


def _run_update_job(spark: SparkSession, data_dir: str, job_name: str) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    job = UPDATE_JOBS[job_name]
    return job.run(snapshot, snapshot.raw(job.feed), new_folder(spark, job_name))
