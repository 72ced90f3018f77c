"""Schemas of all source datasets delivered by the ordering service.

Numeric IDs are 64-bit throughout. Ratings, costs, incomes and dates arrive as free text and are
parsed into typed values during cleaning.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field


def as_ddl(columns: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Entity:
    """One of the five tables of a full export.

    Attributes:
        name: Name of the CSV file (without extension) and of the cleaned table.
        dataset: Name of the same table in a Parquet snapshot.
        fields: Names and types of the fields that follow the row number, in file order.
        key: Primary key column. Orders have none.
        required: Additional columns that must be non-null for a row to be valid.
    """

    name: str
    dataset: str
    fields: Mapping[str, str]
    key: str | None = None
    required: tuple[str, ...] = ()

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def columns(self) -> dict[str, str]:
        return {"serial_no": "bigint", **self.fields}

    @property
    def needed(self) -> tuple[str, ...]:
        """All required columns, including the primary key if there is one."""
        return (self.key, *self.required) if self.key else self.required


@dataclass(frozen=True, eq=False)
class Feed:
    """An incremental feed for an entity. Rows with the same `serial_no` are duplicates.

    Attributes:
        extra: Feed-specific columns that precede the entity's fields.
    """

    dataset: str
    entity: Entity
    extra: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        metadata_columns = {"serial_no": "bigint", "exported_at": "timestamp_ntz"}
        return {**metadata_columns, **self.extra, **self.entity.fields}


FOOD = Entity(
    name="food",
    dataset="foods",
    key="f_id",
    fields={"f_id": "string", "item": "string", "veg_or_non_veg": "string"},
)

RESTAURANT = Entity(
    name="restaurant",
    dataset="restaurants",
    key="id",
    fields={
        "id": "bigint",
        "name": "string",
        "city": "string",
        "rating": "string",
        "rating_count": "string",
        "cost": "string",
        "cuisine": "string",
        "lic_no": "string",
        "link": "string",
        "address": "string",
        "menu": "string",
    },
)

MENU = Entity(
    name="menu",
    dataset="menus",
    key="menu_id",
    required=("r_id", "f_id"),
    fields={
        "menu_id": "string",
        "r_id": "bigint",
        "f_id": "string",
        "cuisine": "string",
        "price": "double",
    },
)

USERS = Entity(
    name="users",
    dataset="app_users",
    key="user_id",
    fields={
        "user_id": "bigint",
        "name": "string",
        "email": "string",
        "password": "string",
        "age": "int",
        "gender": "string",
        "marital_status": "string",
        "occupation": "string",
        "monthly_income": "string",
        "educational_qualifications": "string",
        "family_size": "int",
    },
)

ORDERS = Entity(
    name="orders",
    dataset="food_orders",
    fields={
        "order_date": "string",
        "sales_qty": "int",
        "sales_amount": "int",
        "currency": "string",
        "user_id": "bigint",
        "r_id": "bigint",
    },
)

ENTITIES = (FOOD, RESTAURANT, MENU, USERS, ORDERS)

ORDER_FEED = Feed("order_feed", ORDERS)
RESTAURANT_UPDATES = Feed("restaurant_updates", RESTAURANT)
MENU_UPDATES = Feed("menu_updates", MENU)
# `action` is the change type: 'upsert' for a new account version, 'delete' for an erasure request.
USER_UPDATES = Feed("user_updates", USERS, {"action": "string"})

FEEDS = (ORDER_FEED, RESTAURANT_UPDATES, MENU_UPDATES, USER_UPDATES)

# Exchange rates, in INR per unit of foreign currency.
RATE_COLUMNS = {
    "serial_no": "bigint",
    "quoted_at": "timestamp_ntz",
    "currency": "string",
    "inr_per_unit": "double",
}

# Unparsed CSV files as a table with one row per line; line 1 of a file is its header.
CSV_LINE_COLUMNS = {
    "line_id": "bigint",
    "file_path": "string",
    "line_no": "bigint",
    "line_text": "string",
}
