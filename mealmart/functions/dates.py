"""Column expressions for parsing and truncating order dates."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from mealmart.functions.text import is_blank


def strict_date(text: Column) -> Column:
    """Parse a valid date in exact yyyy-MM-dd format. Anything else, including year zero, is null.

    Spark's cast also accepts padding, signs, short components and a trailing time. Requiring ten
    bytes with both dashes in place and a final digit rules these out, and is much cheaper than a
    regex. The result is independent of ANSI mode and the time parser policy.
    """
    has_valid_format = (
        (F.octet_length(text) == 10)
        & (text.substr(5, 1) == "-")
        & (text.substr(8, 1) == "-")
        & text.substr(10, 1).between("0", "9")
        & ~text.startswith("0000")
    )
    return F.when(has_valid_format, text.try_cast("date"))


def parse_date_or_default(text: Column, default: datetime.date) -> Column:
    """Parse a date, returning `default` for null or blank input and null for malformed input."""
    return F.when(is_blank(text), F.lit(default)).otherwise(strict_date(text))


def truncate_to_month(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")
