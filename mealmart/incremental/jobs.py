"""Entry points for the incremental jobs.

Each job takes a snapshot of the full export, one batch from a feed, and a dedicated folder. The
first call bootstraps the target table in that folder from the export. Every call then applies the
batch to the stored table. The jobs are idempotent: reapplying a batch changes nothing.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from mealmart.incremental import menus, order_masters, restaurants
from mealmart.incremental.customers import CustomerSummaryStore
from mealmart.operators import cleaning, masters
from mealmart.operators.dedup import drop_redeliveries
from mealmart.runtime import files
from mealmart.schemas import MENU_UPDATES, ORDER_FEED, ORDERS, RESTAURANT_UPDATES, Feed
from mealmart.sinks.keyed import KeyedTable
from mealmart.sinks.partitioned import PartitionedTable
from mealmart.sources.snapshot import Snapshot


def append_orders(export: Snapshot, feed: DataFrame, folder: str) -> DataFrame:
    """Append and return the batch's rows that are missing from the keyless order master."""
    path = _get_table_path(folder)
    if not PartitionedTable.exists(export.spark, path):
        order_masters.store_by_month(export.orders_users_master, path)
    orders = cleaning.clean(drop_redeliveries(feed), ORDERS, export.run_date)
    source = masters.orders_users_master(orders, export.users)
    return order_masters.append_missing(source, PartitionedTable(export.spark, path))


def backfill_months(export: Snapshot, feed: DataFrame, folder: str) -> DataFrame:
    """Backfill new and late orders into a month-partitioned master; return a per-month report."""
    path = _get_table_path(folder)
    if not PartitionedTable.exists(export.spark, path):
        master = masters.enrich_orders(
            export.spread_orders, export.users, export.restaurants
        )
        order_masters.store_by_month(master, path)
    table = PartitionedTable(export.spark, path)
    return order_masters.backfill_orders(
        table, feed, export.users, export.restaurants, export.run_date
    )


def repair_restaurants(export: Snapshot, updates: DataFrame, folder: str) -> DataFrame:
    """Resolve the master's unknown restaurants from late-arriving listings; return those rows."""
    path = _get_table_path(folder)
    if not PartitionedTable.exists(export.spark, path):
        order_masters.store_for_repair(
            export.spread_orders, export.users, export.restaurants, path
        )
    return order_masters.repair_unknown_restaurants(
        PartitionedTable(export.spark, path), updates
    )


def merge_listings(export: Snapshot, updates: DataFrame, folder: str) -> DataFrame:
    """Upsert restaurants into the lookup table and return it with each row's outcome."""
    path = _get_table_path(folder)
    if not KeyedTable.exists(export.spark, path):
        restaurants.create_listings_table(export.restaurants, path)
    return restaurants.upsert_listings(KeyedTable(export.spark, path), updates)


def merge_menus(export: Snapshot, updates: DataFrame, folder: str) -> DataFrame:
    """Apply menu updates to the stored menu and its summary, and return the summary."""
    menu_store = menus.MenuStore.open(folder, export.menu)
    menu_store.apply(updates)
    return menu_store.summary.read()


def refresh_customers(export: Snapshot, feed: DataFrame, folder: str) -> DataFrame:
    """Merge the batch's new orders into the per-customer summary, and return the summary."""
    summary_store = CustomerSummaryStore(export.spark, folder)
    if not summary_store.exists():
        summary_store.initialize(export.numbered_orders, export.users)
    summary_store.apply(feed, export.users, export.run_date)
    return summary_store.read()


class UpdateJob(NamedTuple):
    """A job's entry point and the feed it consumes."""

    run: Callable[[Snapshot, DataFrame, str], DataFrame]
    feed: Feed


UPDATE_JOBS = {
    "append-orders": UpdateJob(append_orders, ORDER_FEED),
    "backfill-months": UpdateJob(backfill_months, ORDER_FEED),
    "refresh-customers": UpdateJob(refresh_customers, ORDER_FEED),
    "merge-listings": UpdateJob(merge_listings, RESTAURANT_UPDATES),
    "repair-restaurants": UpdateJob(repair_restaurants, RESTAURANT_UPDATES),
    "merge-menus": UpdateJob(merge_menus, MENU_UPDATES),
}


def _get_table_path(folder: str) -> str:
    return files.join(folder, "table")
