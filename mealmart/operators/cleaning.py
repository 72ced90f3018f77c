"""Cleaning rules for the five exported tables.

Cleaning has two steps. `get_retained_rows` deduplicates and filters raw rows. `clean_values`
normalises values and passes other columns through, so exports, feeds and streams share its rules.
"""

import datetime
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmart.functions import dates, numbers, text
from mealmart.functions.measures import BASE_CURRENCY, fill_null
from mealmart.operators.dedup import first_per_key
from mealmart.schemas import FOOD, MENU, ORDERS, RESTAURANT, USERS, Entity

# Defaults for orders with a missing or negative quantity or amount.
DEFAULT_QUANTITY = 1
DEFAULT_AMOUNT = 0

_MAX_ROW_NUMBER = 2**63 - 1

# Cleaning function for each column. Unlisted columns are left unchanged.
_CLEANING_RULES = {
    FOOD: {"item": F.trim, "veg_or_non_veg": text.upper_trimmed},
    RESTAURANT: {
        "name": F.trim,
        "city": F.trim,
        "rating": numbers.decimal_from_digits,
        "rating_count": numbers.integer_from_digits,
        "cost": numbers.integer_from_digits,
        "cuisine": F.trim,
    },
    MENU: {"cuisine": F.trim, "price": numbers.usable_price},
    USERS: {
        "name": F.trim,
        "email": text.lower_trimmed,
        "gender": text.upper_trimmed,
        "marital_status": F.trim,
        "occupation": F.trim,
        "monthly_income": numbers.integer_from_digits,
    },
    ORDERS: {
        "order_date": dates.strict_date,
        "sales_qty": lambda quantity: numbers.non_negative_or_default(
            quantity, DEFAULT_QUANTITY
        ),
        "sales_amount": lambda amount: numbers.non_negative_or_default(
            amount, DEFAULT_AMOUNT
        ),
        "currency": lambda code: text.normalise_code_or_default(code, BASE_CURRENCY),
    },
}


def clean_column(
    entity: Entity, column: str, run_date: datetime.date | None = None
) -> Column:
    """Return the expression that cleans a raw column.

    Missing order dates default to `run_date`, or stay null if it is not given.
    """
    if column == "order_date" and run_date is not None:
        return dates.parse_date_or_default(F.col(column), run_date)
    return _CLEANING_RULES[entity][column](F.col(column))


def clean_values(
    raw_df: DataFrame, entity: Entity, run_date: datetime.date | None = None
) -> DataFrame:
    """Apply the entity's cleaning rules without dropping any rows or columns."""
    return raw_df.withColumns(
        {name: clean_column(entity, name, run_date) for name in _CLEANING_RULES[entity]}
    )


def row_order() -> Column:
    """Return the sort key for raw rows. Rows with an unparseable row number sort last."""
    return fill_null("serial_no", _MAX_ROW_NUMBER)


def deduplicate_by_key(
    raw_df: DataFrame, entity: Entity, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Keep the raw row with the lowest row number for each key.

    `tie_breakers` resolve equal row numbers, which occur when several files are combined.
    """
    return first_per_key(
        raw_df, entity.key, [F.asc_nulls_last("serial_no"), *tie_breakers]
    )


def has_any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when any of `columns` is null."""
    return reduce(operator.or_, map(F.isnull, columns), F.lit(False))


def drop_incomplete_rows(df: DataFrame, entity: Entity) -> DataFrame:
    """Drop rows with a null in the key or any other required column."""
    return df.where(~has_any_null(entity.needed))


def get_retained_rows(
    raw_df: DataFrame, entity: Entity, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate raw rows by key, then drop incomplete rows.

    If a key's first row is incomplete, the key is dropped with no fallback to later duplicates.
    Orders have no key and identical orders can be legitimate, so all of them are kept.
    """
    if entity.key is None:
        return raw_df
    return drop_incomplete_rows(
        deduplicate_by_key(raw_df, entity, tie_breakers), entity
    )


def select_entity_fields(df: DataFrame, entity: Entity) -> DataFrame:
    """Select the entity's fields, dropping export and feed metadata columns."""
    return df.select(*entity.fields)


def clean(
    raw_df: DataFrame,
    entity: Entity,
    run_date: datetime.date | None = None,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Return the entity's cleaned table. The result does not depend on input row order."""
    return select_entity_fields(
        clean_values(get_retained_rows(raw_df, entity, tie_breakers), entity, run_date),
        entity,
    )


def dated_orders(raw_df: DataFrame) -> DataFrame:
    """Return cleaned orders with a valid date, for analyses that default dates would distort."""
    # The explode blocks predicate pushdown, which would repeat the parsing in every date filter.
    parsed_df = clean_values(raw_df, ORDERS).withColumn(
        "order_date", F.explode(F.array("order_date"))
    )
    return parsed_df.where(F.col("order_date").isNotNull())
