"""Data quality reports that run against the Parquet snapshot in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from mealmart.operators import summaries
from mealmart.operators.frames import union_all
from mealmart.quality import audit, constraints, feeds, keys, leftovers, preview
from mealmart.schemas import (
    ENTITIES,
    FEEDS,
    FOOD,
    MENU,
    ORDER_FEED,
    ORDERS,
    RESTAURANT,
    USERS,
)
from mealmart.sinks import declared
from mealmart.sources.snapshot import Snapshot


def profile_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and distinct counts and the maximum rows per key for every join key."""
    snapshot = Snapshot(spark, data_dir)
    return keys.profile_join_keys(
        {entity: snapshot.cleaned(entity) for entity in ENTITIES}
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find food, restaurant and user IDs in menus or orders that have no matching parent row."""
    snapshot = Snapshot(spark, data_dir)
    return keys.orphan_keys({entity: snapshot.cleaned(entity) for entity in ENTITIES})


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row that cleaning rejects and whether it conflicts with the retained row."""
    snapshot = Snapshot(spark, data_dir)
    keyed_entities = (FOOD, RESTAURANT, MENU, USERS)
    return union_all(
        audit.rejected_rows(snapshot.raw(entity), entity) for entity in keyed_entities
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each cleaning rule imputes, modifies or discards a value."""
    snapshot = Snapshot(spark, data_dir)
    audited_entities = (ORDERS, MENU, RESTAURANT, USERS)
    return audit.cleaning_audit(
        {entity: snapshot.raw(entity) for entity in audited_entities}
    )


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and untrimmed values in every string column of the cleaned tables."""
    snapshot = Snapshot(spark, data_dir)
    return leftovers.profile_text(
        {entity: snapshot.cleaned(entity) for entity in ENTITIES}
    )


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return variants that split a city in the summaries, each with the most common spelling."""
    return leftovers.city_spellings(Snapshot(spark, data_dir).restaurants)


def shared_email_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that share an email and may belong to the same customer."""
    return leftovers.shared_emails(Snapshot(spark, data_dir).users)


def feed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exported, redelivered and incomplete rows per feed and day."""
    snapshot = Snapshot(spark, data_dir)
    return feeds.daily_deliveries({feed: snapshot.raw(feed) for feed in FEEDS})


def order_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays in the order feed to help choose a cutoff for daily figures."""
    return feeds.order_lateness(Snapshot(spark, data_dir).raw(ORDER_FEED))


def order_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between export and feed orders in currency, size, weekday and customer type."""
    snapshot = Snapshot(spark, data_dir)
    return feeds.order_drift(snapshot.raw(ORDERS), snapshot.raw(ORDER_FEED))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the four keyed tables against the warehouse's primary key constraints."""
    snapshot = Snapshot(spark, data_dir)
    return constraints.check_primary_keys(
        {
            declared.FOOD_METADATA: summaries.food_metadata(snapshot.food),
            declared.RESTAURANT_METADATA: summaries.restaurant_metadata(
                snapshot.restaurants
            ),
            declared.RESTAURANT_MENU_SUMMARY: summaries.restaurant_menu_summary(
                snapshot.menu
            ),
            declared.CITY_RESTAURANT_SUMMARY: summaries.city_restaurant_summary(
                snapshot.restaurants
            ),
        }
    )


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that exceed the maximum length of their warehouse column."""
    snapshot = Snapshot(spark, data_dir)
    return constraints.check_text_lengths(
        {
            declared.COMPLETE_MASTER: snapshot.complete_master,
            declared.ORDERS_USERS_MASTER: snapshot.orders_users_master,
            declared.MENU_MASTER: snapshot.menu_master,
            declared.FOOD_METADATA: summaries.food_metadata(snapshot.food),
        }
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five cleaned menu entries and the first five cleaned orders."""
    snapshot = Snapshot(spark, data_dir)
    return preview.preview_rows(snapshot.menu, snapshot.orders)


def preview_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five cleaned menu entries."""
    return preview.preview_menu(Snapshot(spark, data_dir).menu)


def preview_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five cleaned orders."""
    return preview.preview_orders(Snapshot(spark, data_dir).orders)
