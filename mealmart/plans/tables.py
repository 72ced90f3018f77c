"""Definitions of the transform's output tables and their dependencies."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from mealmart.operators import masters, summaries
from mealmart.operators.buckets import BucketSpec
from mealmart.schemas import FOOD, MENU, ORDERS, RESTAURANT, USERS, Entity


def cleaned_path(entity: Entity) -> str:
    """Return an entity's stage one path, relative to the output folder."""
    return f"stage1/{entity.name}"


@dataclass(frozen=True)
class DerivedTable:
    """A stage two or three table. `build` receives the stored tables listed in `inputs`."""

    path: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


_FOOD, _RESTAURANT, _MENU, _USERS, _ORDERS = map(
    cleaned_path, (FOOD, RESTAURANT, MENU, USERS, ORDERS)
)

MENU_MASTER = DerivedTable(
    "stage2/menu_restaurant_master",
    masters.menu_restaurant_master,
    (_MENU, _FOOD, _RESTAURANT),
)
ORDERS_USERS_MASTER = DerivedTable(
    "stage2/orders_users_master", masters.orders_users_master, (_ORDERS, _USERS)
)
COMPLETE_MASTER = DerivedTable(
    "stage2/complete_master_table",
    masters.complete_master_table,
    (ORDERS_USERS_MASTER.path, _RESTAURANT),
)

RESTAURANT_MENU_SUMMARY = DerivedTable(
    "stage3/restaurant_menu_summary", summaries.restaurant_menu_summary, (_MENU,)
)
FOOD_METADATA = DerivedTable("stage3/food_metadata", summaries.food_metadata, (_FOOD,))
RESTAURANT_METADATA = DerivedTable(
    "stage3/restaurant_metadata", summaries.restaurant_metadata, (_RESTAURANT,)
)
USER_BEHAVIOR_SUMMARY = DerivedTable(
    "stage3/user_behavior_summary", summaries.user_behavior_summary, (_ORDERS, _USERS)
)
CITY_RESTAURANT_SUMMARY = DerivedTable(
    "stage3/city_restaurant_summary", summaries.city_restaurant_summary, (_RESTAURANT,)
)

RESTAURANT_PERFORMANCE = DerivedTable(
    "stage3/restaurant_performance",
    summaries.restaurant_performance,
    (_ORDERS, _RESTAURANT),
)
MENU_PRICE_ANALYSIS = DerivedTable(
    "stage3/menu_price_analysis", summaries.menu_price_analysis, (MENU_MASTER.path,)
)

MASTERS = (MENU_MASTER, ORDERS_USERS_MASTER, COMPLETE_MASTER)
SUMMARIES = (
    RESTAURANT_MENU_SUMMARY,
    FOOD_METADATA,
    RESTAURANT_METADATA,
    USER_BEHAVIOR_SUMMARY,
    CITY_RESTAURANT_SUMMARY,
)
# Built on request; the warehouse has a table for each.
ANALYSES = (RESTAURANT_PERFORMANCE, MENU_PRICE_ANALYSIS)

# Each table is bucketed by its downstream join key and sorted for the best compression.
_BUCKET_AND_SORT_KEYS = {
    _FOOD: ("f_id", "f_id"),
    _MENU: ("f_id", "menu_id"),
    _USERS: ("user_id", "user_id"),
    _ORDERS: ("user_id", "user_id"),
    _RESTAURANT: ("id", "id"),
    ORDERS_USERS_MASTER.path: ("r_id", "user_id"),
}


def layout(path: str, n_buckets: int | None) -> BucketSpec | None:
    """Return the table's bucket spec for `n_buckets`, or None if it is not bucketed."""
    return (
        BucketSpec(n_buckets, *_BUCKET_AND_SORT_KEYS[path])
        if n_buckets and path in _BUCKET_AND_SORT_KEYS
        else None
    )
