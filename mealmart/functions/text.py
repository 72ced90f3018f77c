"""Free-text normalisation. Trimming removes only plain spaces, not tabs or no-break spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, carriage return, line feed and no-break space.
_WHITESPACE_CHARS = (" ", "\t", "\r", "\n", "\N{NO-BREAK SPACE}")


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or all spaces."""
    return F.isnull(text) | (F.trim(text) == "")


def has_surrounding_whitespace(text: Column) -> Column:
    """Check for leading or trailing whitespace, including characters that `trim` keeps."""
    return text.substr(1, 1).isin(*_WHITESPACE_CHARS) | text.substr(-1, 1).isin(
        *_WHITESPACE_CHARS
    )


def upper_trimmed(text: Column | str) -> Column:
    return F.upper(F.trim(text))


def lower_trimmed(text: Column | str) -> Column:
    return F.lower(F.trim(text))


def normalise_code_or_default(text: Column | str, default: str) -> Column:
    """Trim and uppercase a code such as a currency, or return `default` if it is null or blank."""
    return F.when(is_blank(text), default).otherwise(upper_trimmed(text))


def tags(text: Column | str) -> Column:
    """Split on commas into distinct, trimmed, non-empty tags. Null becomes an empty array."""
    raw_tags = F.split(F.coalesce(text, F.lit("")), ",")
    return F.array_distinct(
        F.array_remove(F.transform(raw_tags, lambda tag: F.trim(tag)), "")
    )


def words(text: Column | str) -> Column:
    """Split a string into case-folded alphanumeric tokens, preserving their order."""
    case_folded = F.upper(F.lower(F.coalesce(text, F.lit(""))))
    return F.regexp_extract_all(case_folded, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
