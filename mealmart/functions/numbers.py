"""Column expressions for parsing numbers from free text and cleaning invalid numeric values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mealmart.functions.text import lower_trimmed

_MAX_INT32 = 2**31 - 1


def digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]", "")


def integer_from_digits(text: Column | str) -> Column:
    """Parse all digits in a string as one integer. Return null if there are none or on overflow.

    'Rs. 1,200' becomes 1200. Separate numbers are concatenated, so '300 for 2' becomes 3002.
    """
    # A failed try_cast throws and catches an exception internally, so avoid the common failures.
    number = F.nullif(digits(text), F.lit("")).try_cast("bigint")
    return F.when(number <= _MAX_INT32, number).cast("int")


def decimal_from_digits(text: Column | str) -> Column:
    """Parse the digits and dots in a string as a float. Return null if they are not a number."""
    return F.regexp_replace(text, "[^0-9.]", "").try_cast("float")


def is_missing_or_negative(number: Column) -> Column:
    return number.isNull() | (number < 0)


def non_negative_or_default(number: Column, default: int) -> Column:
    return F.coalesce(F.when(number >= 0, number), F.lit(default))


def usable_price(price: Column | str) -> Column:
    """Return the absolute price. Null becomes 0.0; NaN and infinities become null."""
    abs_price = F.abs(F.coalesce(price, F.lit(0.0)))
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.when(abs_price < float("inf"), abs_price)


def stated_income(text: Column | str) -> Column:
    """Parse an income from a free-text form field. Return null if it specifies no amount.

    A range maps to its midpoint, 'Under 12000' to half its upper bound and 'No earnings' to 0.
    """
    normalised = F.replace(lower_trimmed(text), F.lit(","), F.lit(""))
    numbers = F.regexp_extract_all(normalised, F.lit(r"[0-9]+(?:\.[0-9]+)?"), 0)
    first, second = (F.get(numbers, index).cast("double") for index in (0, 1))
    return F.coalesce(
        (first + second) / 2,
        F.when(normalised.startswith("under"), first / 2).otherwise(first),
        F.when(normalised == "no earnings", 0.0),
    )
