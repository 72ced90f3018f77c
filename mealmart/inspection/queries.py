"""Intermediate results of the transform, each computed from a Parquet snapshot in `data_dir`.

These queries call the same functions as the transform and follow its order: reading, filtering
and deduplicating, cleaning values, joining, aggregating and writing.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions import numbers, text
from mealmart.operators import cleaning, masters, summaries
from mealmart.plans import tables
from mealmart.plans.transform import transform_snapshot
from mealmart.schemas import FOOD, MENU, ORDERS, RESTAURANT, USERS, Entity
from mealmart.sources.snapshot import Snapshot


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders as exported."""
    return Snapshot(spark, data_dir).raw(ORDERS)


def raw_dish_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw dishes without their row numbers."""
    return cleaning.select_entity_fields(Snapshot(spark, data_dir).raw(FOOD), FOOD)


def dishes_with_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw dishes that have an f_id."""
    return cleaning.drop_incomplete_rows(Snapshot(spark, data_dir).raw(FOOD), FOOD)


def complete_menu_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw menu rows that have a key, a restaurant and a dish."""
    return cleaning.drop_incomplete_rows(Snapshot(spark, data_dir).raw(MENU), MENU)


def winning_dish_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw dishes deduplicated by key."""
    return cleaning.deduplicate_by_key(Snapshot(spark, data_dir).raw(FOOD), FOOD)


def winning_restaurant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw restaurants deduplicated by key."""
    return cleaning.deduplicate_by_key(
        Snapshot(spark, data_dir).raw(RESTAURANT), RESTAURANT
    )


def winning_menu_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw menu rows deduplicated by key, including incomplete rows."""
    return cleaning.deduplicate_by_key(Snapshot(spark, data_dir).raw(MENU), MENU)


def winning_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw users deduplicated by key, without the password column."""
    return cleaning.deduplicate_by_key(
        Snapshot(spark, data_dir).raw(USERS), USERS
    ).drop("password")


def trace_dish_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dish names before and after trimming."""
    return _trace_column_cleaning(spark, data_dir, FOOD, "item")


def trace_diet_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diet flags before and after trimming and upper-casing."""
    return _trace_column_cleaning(spark, data_dir, FOOD, "veg_or_non_veg")


def trace_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return email addresses before and after trimming and lower-casing."""
    return _trace_column_cleaning(spark, data_dir, USERS, "email")


def trace_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rating strings and their parsed numeric values."""
    return _trace_column_cleaning(spark, data_dir, RESTAURANT, "rating")


def trace_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw income strings and their parsed integer values."""
    return _trace_column_cleaning(spark, data_dir, USERS, "monthly_income")


def trace_cost_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw cost strings and the digits extracted from them before numeric parsing."""
    return _trace_column_cleaning(spark, data_dir, RESTAURANT, "cost", numbers.digits)


def trace_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return menu prices before and after cleaning."""
    return _trace_column_cleaning(spark, data_dir, MENU, "price")


def trace_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order amounts before and after defaulting missing and negative values."""
    return _trace_column_cleaning(spark, data_dir, ORDERS, "sales_amount")


def trace_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return currencies before and after normalising and defaulting."""
    return _trace_column_cleaning(spark, data_dir, ORDERS, "currency")


def trace_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw order date strings and their parsed dates."""
    return _trace_column_cleaning(spark, data_dir, ORDERS, "order_date")


def flag_defaulted_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each order's quantity is missing or negative."""
    return _trace_column_cleaning(
        spark, data_dir, ORDERS, "sales_qty", numbers.is_missing_or_negative
    )


def flag_defaulted_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each order's currency is blank."""
    return _trace_column_cleaning(spark, data_dir, ORDERS, "currency", text.is_blank)


def menu_with_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join menu entries to the dish catalogue, dropping unmatched entries."""
    snapshot = Snapshot(spark, data_dir)
    return masters.menu_with_dishes(snapshot.menu, snapshot.food)


def menu_with_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join menu entries to listings, dropping unmatched ones and using the master's column names."""
    snapshot = Snapshot(spark, data_dir)
    return masters.menu_with_restaurants(snapshot.menu, snapshot.restaurants)


def customer_of_each_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer attributes or placeholders joined to each order, by serial_no."""
    snapshot = Snapshot(spark, data_dir)
    return masters.with_customer(
        snapshot.raw(ORDERS).select("serial_no", "user_id"), snapshot.users
    )


def restaurant_of_each_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurant attributes or placeholders joined to each order, by serial_no."""
    snapshot = Snapshot(spark, data_dir)
    return masters.with_restaurant(
        snapshot.raw(ORDERS).select("serial_no", "r_id"), snapshot.restaurants
    )


def priced_menu_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries and prices that the menu summary aggregates."""
    return Snapshot(spark, data_dir).menu.select("r_id", "menu_id", "f_id", "price")


def mean_menu_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's mean price, without the cost of collecting its menu ids."""
    return _select_menu_metric(spark, data_dir, "avg_menu_price")


def menu_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's list of menu ids."""
    return _select_menu_metric(spark, data_dir, "menu_ids")


def restaurants_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count restaurants per city, treating each spelling as a separate city."""
    return _select_city_metric(spark, data_dir, "total_restaurants")


def cuisines_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's distinct cuisine strings."""
    return _select_city_metric(spark, data_dir, "available_cuisines")


def spend_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total spend and quantity, before the join with users."""
    return _select_customer_metrics(spark, data_dir, "total_spent", "total_orders")


def restaurants_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct restaurants that each customer has ordered from."""
    return _select_customer_metrics(spark, data_dir, "unique_restaurants")


def order_span_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first and last order date."""
    return _select_customer_metrics(
        spark, data_dir, "first_order_date", "last_order_date"
    )


def stored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned users written by a full run of stage one."""
    return transform_snapshot(spark, data_dir).read(tables.cleaned_path(USERS))


def stored_complete_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete master written by a full run of stage two."""
    return transform_snapshot(spark, data_dir, tables.MASTERS).read(
        tables.COMPLETE_MASTER.path
    )


def stored_menu_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the menu summary written by a full run of stage three."""
    output = transform_snapshot(spark, data_dir, tables.SUMMARIES)
    return output.read(tables.RESTAURANT_MENU_SUMMARY.path)


def _trace_column_cleaning(
    spark: SparkSession,
    data_dir: str,
    entity: Entity,
    column: str,
    step: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return each raw value of a column with its cleaned value, or the result of just `step`."""
    snapshot = Snapshot(spark, data_dir)
    result = (
        step(F.col(column))
        if step
        else cleaning.clean_column(entity, column, snapshot.run_date)
    )
    return snapshot.raw(entity).select(
        "serial_no", F.col(column).alias("raw"), result.alias("result")
    )


def _select_menu_metric(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    return summaries.restaurant_menu_summary(Snapshot(spark, data_dir).menu).select(
        "r_id", metric
    )


def _select_city_metric(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    restaurants = Snapshot(spark, data_dir).restaurants
    return summaries.city_restaurant_summary(restaurants).select("city", metric)


def _select_customer_metrics(
    spark: SparkSession, data_dir: str, *metrics: str
) -> DataFrame:
    return summaries.customer_totals(Snapshot(spark, data_dir).orders).select(
        "user_id", *metrics
    )
