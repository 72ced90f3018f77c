"""Aggregates and defaults shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_CURRENCY = "INR"

# The two recognised values of the cleaned diet flag. Other values may also occur.
VEG = "VEG"
NON_VEG = "NON-VEG"


def fill_null(value: Column | str, default: object) -> Column:
    return F.coalesce(value, F.lit(default))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return fill_null(F.sum(value), 0)


def is_base_currency() -> Column:
    return F.col("currency") == BASE_CURRENCY


def sum_base_currency_amounts() -> Column:
    """Sum the INR amounts of cleaned orders. Other currencies are excluded, not converted."""
    return sum_or_zero(F.when(is_base_currency(), F.col("sales_amount")))
