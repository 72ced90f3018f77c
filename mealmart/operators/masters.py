"""Master tables: cleaned data denormalized with dimension attributes."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.functions.measures import fill_null
from mealmart.operators.buckets import split_for_bucketed_join
from mealmart.operators.frames import union_all
from mealmart.operators.joins import equi_join, lookup
from mealmart.schemas import ORDERS

# `lookup` works for any input. If the join key is unique, `equi_join` avoids hot key detection.
Join = Callable[[DataFrame, DataFrame, list[str]], DataFrame]


class DimensionAttribute(NamedTuple):
    """A dimension column and its placeholder for unmatched rows or null values."""

    source: str
    placeholder: object = None


# Customer and restaurant columns of the order master tables, with their placeholders.
CUSTOMER_ATTRIBUTES = {
    "user_name": DimensionAttribute("name", "Unknown User"),
    "email": DimensionAttribute("email", "unknown@example.com"),
    "age": DimensionAttribute("age", 0),
    "gender": DimensionAttribute("gender", "UNKNOWN"),
    "marital_status": DimensionAttribute("marital_status", "Unknown"),
    "occupation": DimensionAttribute("occupation", "Unknown"),
    "monthly_income": DimensionAttribute("monthly_income", 0),
}
RESTAURANT_ATTRIBUTES = {
    "restaurant_name": DimensionAttribute("name", "Unknown Restaurant"),
    "city": DimensionAttribute("city", "Unknown City"),
    "rating": DimensionAttribute("rating", 0.0),
    "rating_count": DimensionAttribute("rating_count", 0),
    "restaurant_avg_cost": DimensionAttribute("cost", 0),
    "restaurant_cuisine": DimensionAttribute("cuisine", "Unknown"),
    "lic_no": DimensionAttribute("lic_no"),
    "link": DimensionAttribute("link"),
}
COMPLETE_MASTER_COLUMNS = (
    *(name for name in ORDERS.fields if name != "r_id"),
    *CUSTOMER_ATTRIBUTES,
    "r_id",
    *RESTAURANT_ATTRIBUTES,
)


def with_attributes(
    df: DataFrame,
    dim_df: DataFrame,
    key: str,
    attributes: Mapping[str, DimensionAttribute],
    join: Join = lookup,
) -> DataFrame:
    """Left join `attributes` from `dim_df` on `key` and fill nulls with their placeholders."""
    return _fill_placeholders(
        join(df, _select_attributes(dim_df, key, attributes), [key]), attributes
    )


def with_customer(df: DataFrame, users: DataFrame, join: Join = lookup) -> DataFrame:
    """Join customer attributes on user_id. Guests and unknown customers get placeholders."""
    return with_attributes(df, users, "user_id", CUSTOMER_ATTRIBUTES, join)


def with_restaurant(
    df: DataFrame, restaurants: DataFrame, *columns: str, join: Join = lookup
) -> DataFrame:
    """Join restaurant `columns` (all by default) on r_id and fill nulls with placeholders."""
    attributes = {
        name: RESTAURANT_ATTRIBUTES[name] for name in columns or RESTAURANT_ATTRIBUTES
    }
    return with_attributes(
        df, rename_restaurant_key(restaurants), "r_id", attributes, join
    )


def get_restaurant_attributes(restaurants: DataFrame, *extra_columns: str) -> DataFrame:
    """Return r_id, the attributes added by `with_restaurant`, and any `extra_columns`."""
    attributes = {
        **RESTAURANT_ATTRIBUTES,
        **{name: DimensionAttribute(name) for name in extra_columns},
    }
    return _fill_placeholders(
        _select_attributes(rename_restaurant_key(restaurants), "r_id", attributes),
        attributes,
    )


def rename_restaurant_key(restaurants: DataFrame) -> DataFrame:
    """Rename id to r_id to match the foreign key in menus and orders."""
    return restaurants.withColumnRenamed("id", "r_id")


def menu_with_dishes(
    menu: DataFrame, food: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Inner join menu entries to the dish catalogue, adding the dish name and diet flag."""
    if splits := split_for_bucketed_join(menu, "f_id", food):
        return union_all(
            equi_join(_entries(menu_split), food_split, ["f_id"], "inner")
            for menu_split, food_split in splits
        )
    return lookup(
        _entries(menu),
        food,
        "f_id",
        "inner",
        spread_by=["menu_id"],
        keys_like=keys_like,
    )


def menu_with_restaurants(
    menu: DataFrame, restaurants: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Inner join menu entries to restaurant attributes without filling nulls."""
    attributes_df = _select_attributes(
        rename_restaurant_key(restaurants), "r_id", RESTAURANT_ATTRIBUTES
    )
    entries_df = _entries(menu)
    return lookup(
        entries_df,
        attributes_df,
        "r_id",
        "inner",
        spread_by=["menu_id"],
        keys_like=keys_like,
    )


def menu_restaurant_master(
    menu: DataFrame,
    food: DataFrame,
    restaurants: DataFrame,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join menu entries to dishes and restaurants, dropping entries that lack either match.

    Args:
        keys_like: A proxy for hot key detection when `menu` is costly to compute, such as raw data.
    """
    keys_like = menu if keys_like is None else keys_like
    return menu_with_restaurants(
        menu_with_dishes(menu, food, keys_like), restaurants, keys_like
    )


def orders_users_master(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Left join orders to customer attributes."""
    if splits := split_for_bucketed_join(orders, "user_id", users):
        return union_all(with_customer(*split, join=equi_join) for split in splits)
    return with_customer(orders, users)


def complete_master_table(
    orders_users: DataFrame, restaurants: DataFrame, join: Join = lookup
) -> DataFrame:
    """Left join the output of `orders_users_master` to restaurant attributes."""
    extra_columns = [
        name for name in orders_users.columns if name not in COMPLETE_MASTER_COLUMNS
    ]
    if splits := split_for_bucketed_join(orders_users, "r_id", restaurants, "id"):
        enriched_df = union_all(
            with_restaurant(*split, join=equi_join) for split in splits
        )
    else:
        enriched_df = with_restaurant(orders_users, restaurants, join=join)
    return enriched_df.select(*extra_columns, *COMPLETE_MASTER_COLUMNS)


def enrich_orders(
    orders: DataFrame, users: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Build the complete master table from cleaned orders. Extra `orders` columns come first."""
    join = partial(lookup, keys_like=orders, spread_by=orders.columns)
    return complete_master_table(orders_users_master(orders, users), restaurants, join)


def _entries(menu: DataFrame) -> DataFrame:
    return menu.withColumnRenamed("cuisine", "menu_cuisine")


def _select_attributes(
    dim_df: DataFrame, key: str, attributes: Mapping[str, DimensionAttribute]
) -> DataFrame:
    return dim_df.select(
        key, *(F.col(attr.source).alias(name) for name, attr in attributes.items())
    )


def _fill_placeholders(
    df: DataFrame, attributes: Mapping[str, DimensionAttribute]
) -> DataFrame:
    return df.withColumns(
        {
            name: fill_null(name, attr.placeholder)
            for name, attr in attributes.items()
            if attr.placeholder is not None
        }
    )
