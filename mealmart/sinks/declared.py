"""Definitions of the ten warehouse tables: schemas, primary keys and string length limits."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from mealmart.runtime import files

STRING_ARRAY = "array<string>"


@dataclass(frozen=True, eq=False)
class DeclaredTable:
    """Definition of a warehouse table, loaded from the `<stage>/<name>` directory.

    Attributes:
        load_mode: 'append' adds each load to the table and 'overwrite' replaces its contents.
        columns: Column names and Spark types, in order.
        max_lengths: Maximum code points per string column; unlisted columns are unbounded.
        amount_column: Monetary column used to reconcile a load.
        optional: Whether the transform builds this table only on request.
    """

    name: str
    stage: str
    load_mode: str
    columns: Mapping[str, str]
    primary_key: str | None = None
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    amount_column: str | None = None
    optional: bool = False

    @property
    def folder(self) -> str:
        return files.join(self.stage, self.name)

    def with_lists_as_text(self) -> "DeclaredTable":
        """Return a copy with array columns typed as strings, for databases with no array type."""
        columns = {
            name: "string" if t == STRING_ARRAY else t
            for name, t in self.columns.items()
        }
        return replace(self, columns=columns)


# Column groups and length limits shared by the master tables.
_SALE_COLUMNS = {
    "order_date": "date",
    "sales_qty": "int",
    "sales_amount": "int",
    "currency": "string",
    "user_id": "bigint",
}
_CUSTOMER_COLUMNS = {
    "user_name": "string",
    "email": "string",
    "age": "int",
    "gender": "string",
    "marital_status": "string",
    "occupation": "string",
    "monthly_income": "int",
}
_RESTAURANT_COLUMNS = {
    "restaurant_name": "string",
    "city": "string",
    "rating": "double",
    "rating_count": "int",
    "restaurant_avg_cost": "int",
    "restaurant_cuisine": "string",
    "lic_no": "string",
    "link": "string",
}
_DISH_COLUMNS = {
    "f_id": "string",
    "menu_cuisine": "string",
    "price": "int",
    "item": "string",
    "veg_or_non_veg": "string",
}
_ORDER_MAX_LENGTHS = {"currency": 10, "gender": 20}
_FOOD_MAX_LENGTHS = {"f_id": 50, "veg_or_non_veg": 20}
_MENU_MAX_LENGTHS = {"menu_id": 50, **_FOOD_MAX_LENGTHS}

# Orders do not reference a dish, so this table's menu and dish columns are always null.
COMPLETE_MASTER = DeclaredTable(
    name="complete_master_table",
    stage="stage2",
    load_mode="append",
    columns={
        **_SALE_COLUMNS,
        **_CUSTOMER_COLUMNS,
        "r_id": "bigint",
        **_RESTAURANT_COLUMNS,
        "menu_id": "string",
        **_DISH_COLUMNS,
    },
    max_lengths={**_ORDER_MAX_LENGTHS, **_MENU_MAX_LENGTHS},
    amount_column="sales_amount",
)
MENU_MASTER = DeclaredTable(
    name="menu_restaurant_master",
    stage="stage2",
    load_mode="append",
    columns={
        "menu_id": "string",
        "r_id": "bigint",
        **_DISH_COLUMNS,
        **_RESTAURANT_COLUMNS,
    },
    max_lengths=_MENU_MAX_LENGTHS,
)
ORDERS_USERS_MASTER = DeclaredTable(
    name="orders_users_master",
    stage="stage2",
    load_mode="append",
    columns={**_SALE_COLUMNS, "r_id": "bigint", **_CUSTOMER_COLUMNS},
    max_lengths=_ORDER_MAX_LENGTHS,
    amount_column="sales_amount",
)
FOOD_METADATA = DeclaredTable(
    name="food_metadata",
    stage="stage3",
    load_mode="overwrite",
    columns={"f_id": "string", "item": "string", "veg_or_non_veg": "string"},
    primary_key="f_id",
    max_lengths=_FOOD_MAX_LENGTHS,
)
RESTAURANT_METADATA = DeclaredTable(
    name="restaurant_metadata",
    stage="stage3",
    load_mode="overwrite",
    columns={
        "id": "bigint",
        "name": "string",
        "city": "string",
        "rating": "double",
        "rating_count": "int",
        "cost": "int",
        "cuisine": "string",
        "lic_no": "string",
    },
    primary_key="id",
)
RESTAURANT_MENU_SUMMARY = DeclaredTable(
    name="restaurant_menu_summary",
    stage="stage3",
    load_mode="overwrite",
    columns={
        "r_id": "bigint",
        "menu_ids": STRING_ARRAY,
        "avg_menu_price": "double",
        "total_menu_items": "bigint",
    },
    primary_key="r_id",
)
USER_BEHAVIOR_SUMMARY = DeclaredTable(
    name="user_behavior_summary",
    stage="stage3",
    load_mode="overwrite",
    columns={
        "user_id": "bigint",
        "name": "string",
        "age": "int",
        "gender": "string",
        "occupation": "string",
        "total_spent": "bigint",
        "total_orders": "bigint",
        "avg_order_value": "double",
        "unique_restaurants": "bigint",
        "last_order_date": "date",
        "first_order_date": "date",
    },
    amount_column="total_spent",
)
RESTAURANT_PERFORMANCE = DeclaredTable(
    name="restaurant_performance",
    stage="stage3",
    load_mode="overwrite",
    columns={
        "r_id": "bigint",
        "restaurant_name": "string",
        "city": "string",
        "n_orders": "bigint",
        "total_qty": "bigint",
        "total_revenue": "bigint",
        "avg_order_value": "double",
        "unique_customers": "bigint",
    },
    amount_column="total_revenue",
    optional=True,
)
CITY_RESTAURANT_SUMMARY = DeclaredTable(
    name="city_restaurant_summary",
    stage="stage3",
    load_mode="overwrite",
    columns={
        "city": "string",
        "total_restaurants": "bigint",
        "avg_city_rating": "double",
        "avg_city_cost": "double",
        "available_cuisines": STRING_ARRAY,
    },
    primary_key="city",
)
MENU_PRICE_ANALYSIS = DeclaredTable(
    name="menu_price_analysis",
    stage="stage3",
    load_mode="overwrite",
    columns={
        "menu_cuisine": "string",
        "veg_or_non_veg": "string",
        "n_items": "bigint",
        "min_price": "double",
        "max_price": "double",
        "avg_price": "double",
        "median_price": "double",
    },
    optional=True,
)

MASTER_TABLES = (COMPLETE_MASTER, MENU_MASTER, ORDERS_USERS_MASTER)
MANIFEST = (
    *MASTER_TABLES,
    FOOD_METADATA,
    RESTAURANT_METADATA,
    RESTAURANT_MENU_SUMMARY,
    USER_BEHAVIOR_SUMMARY,
    RESTAURANT_PERFORMANCE,
    CITY_RESTAURANT_SUMMARY,
    MENU_PRICE_ANALYSIS,
)
