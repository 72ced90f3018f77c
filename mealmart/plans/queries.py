"""Run individual tables, stages and trial loads from a Parquet snapshot in `data_dir`.

Each query writes its tables to a new scratch folder, or loads them into a temporary catalog
database, then reads the result back and returns it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.incremental.restaurants import get_current_listings
from mealmart.operators import masters, summaries
from mealmart.operators.joins import lookup
from mealmart.plans import intake, tables
from mealmart.plans.transform import transform_snapshot
from mealmart.runtime import scratch
from mealmart.schemas import (
    FOOD,
    MENU,
    ORDERS,
    RESTAURANT,
    RESTAURANT_UPDATES,
    USERS,
    Entity,
)
from mealmart.sinks import declared
from mealmart.sinks.catalog import CatalogTarget
from mealmart.sinks.parquet import store_in_scratch
from mealmart.sources.snapshot import Snapshot


def clean_food(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the dish catalogue and normalize names and diet flags."""
    return _store_cleaned(spark, data_dir, FOOD)


def clean_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate restaurants and parse rating, rating count and cost as numbers."""
    return _store_cleaned(spark, data_dir, RESTAURANT)


def clean_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return menu entries with non-null restaurant and dish keys and cleaned prices."""
    return _store_cleaned(spark, data_dir, MENU)


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate users, normalize text fields and parse income as a number."""
    return _store_cleaned(spark, data_dir, USERS)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with parsed dates and defaults for missing or negative values."""
    return _store_cleaned(spark, data_dir, ORDERS)


def menu_restaurant_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich menu entries with dish and restaurant attributes."""
    return store_in_scratch(
        Snapshot(spark, data_dir).menu_master, tables.MENU_MASTER.path
    )


def orders_users_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all orders with customer attributes, using placeholders for unknown customers."""
    master_df = Snapshot(spark, data_dir).orders_users_master
    return store_in_scratch(master_df, tables.ORDERS_USERS_MASTER.path)


def complete_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all orders with customer and restaurant attributes."""
    return store_in_scratch(
        Snapshot(spark, data_dir).complete_master, tables.COMPLETE_MASTER.path
    )


def restaurant_menu_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the menu IDs, item count and average price for each restaurant."""
    return _build_and_store(
        tables.RESTAURANT_MENU_SUMMARY, Snapshot(spark, data_dir).menu
    )


def restaurant_menu_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each restaurant's menu IDs to keep row size bounded."""
    return summaries.restaurant_menu_pages(Snapshot(spark, data_dir).menu)


def food_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dish lookup table from the stored, cleaned catalogue."""
    return _build_and_store(tables.FOOD_METADATA, clean_food(spark, data_dir))


def restaurant_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the restaurant lookup table from the stored, cleaned listings."""
    return _build_and_store(
        tables.RESTAURANT_METADATA, clean_restaurant(spark, data_dir)
    )


def user_behavior_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spend, quantity, distinct restaurants and first/last order dates per customer."""
    snapshot = Snapshot(spark, data_dir)
    return _build_and_store(
        tables.USER_BEHAVIOR_SUMMARY, snapshot.orders, snapshot.users
    )


def city_restaurant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurant count, average rating, average cost and cuisines for each city."""
    return _build_and_store(
        tables.CITY_RESTAURANT_SUMMARY, Snapshot(spark, data_dir).restaurants
    )


def restaurant_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, quantity, revenue and distinct customers per restaurant."""
    snapshot = Snapshot(spark, data_dir)
    return _build_and_store(
        tables.RESTAURANT_PERFORMANCE, snapshot.orders, snapshot.restaurants
    )


def menu_price_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics per cuisine and diet flag."""
    snapshot = Snapshot(spark, data_dir)
    # The semi join only needs restaurant IDs. Cleaning keeps every ID, so the raw table suffices.
    restaurant_ids = (
        masters.rename_restaurant_key(snapshot.raw(RESTAURANT))
        .select("r_id")
        .distinct()
    )
    entries_df = masters.menu_with_dishes(
        lookup(snapshot.menu, restaurant_ids, "r_id", "left_semi"), snapshot.food
    )
    return _build_and_store(tables.MENU_PRICE_ANALYSIS, entries_df)


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid CSV records as typed tables and return rejected records with their reasons."""
    lines = Snapshot(spark, data_dir).csv_lines
    return intake.run_intake(lines, scratch.new_folder(spark, "intake")).refused


def csv_layout_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover files with mismatched headers into typed tables by matching columns by name."""
    lines = Snapshot(spark, data_dir).csv_lines
    return intake.recover_header_mismatches(lines, scratch.new_folder(spark, "intake"))


def csv_to_complete_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the complete master table from raw CSV lines, excluding invalid files and records."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = scratch.new_folder(spark, "intake")
    return intake.build_order_master(snapshot.csv_lines, output_dir, snapshot.run_date)


def _store_cleaned(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return store_in_scratch(
        Snapshot(spark, data_dir).cleaned(entity), tables.cleaned_path(entity)
    )


def _build_and_store(table: tables.DerivedTable, *inputs: DataFrame) -> DataFrame:
    return store_in_scratch(table.build(*inputs), table.path)
