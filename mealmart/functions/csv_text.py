"""Column expressions for parsing and validating a single CSV line.

Fields are comma-delimited. A field that starts with a double quote extends to the closing quote or
the end of the line, and a backslash inside it escapes a quote. Quotes elsewhere are literal.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive to keep matching linear and avoid stack overflows on long lines.
_QUOTED_TEXT_PATTERN = r'"(?:[^"\\]++|\\["\\]?+)*+'
_FIELD_PATTERN = rf'(?:{_QUOTED_TEXT_PATTERN}"?+)?+[^,]*+'

_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"

# Fields that are always valid for each type. Longer numbers may be valid but need a range check.
_SIMPLE_FIELD_PATTERNS = {
    "string": rf'(?:{_QUOTED_TEXT_PATTERN}"|(?!")[^,]*+)',
    "int": r"(?:-?+[0-9]{1,9}+)?+",
    "bigint": r"(?:-?+[0-9]{1,18}+)?+",
    "double": r"(?:-?+[0-9]++\.?+[0-9]*+)?+",
}

# Spark's CSV parser fails the task on a line with more fields than this.
_PARSER_FIELD_LIMIT = 20480


def parse_fields_as_struct(line: Column, field_names: Sequence[str]) -> Column:
    """Parse a line's leading fields into a struct of strings. Missing and empty fields are null."""
    truncated_line = F.regexp_extract(
        line, rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(field_names)}}}+", 0
    )
    parsable_line = F.when(F.octet_length(line) < _PARSER_FIELD_LIMIT, line).otherwise(
        truncated_line
    )
    return F.from_csv(
        parsable_line, ", ".join(f"{name} string" for name in field_names)
    )


def parse_fields_as_array(line: Column) -> Column:
    """Parse a line with any number of fields into an array of strings. Empty fields are null."""

    def unquote(raw_field: Column) -> Column:
        parsed = F.from_csv(raw_field, "value string").value
        return F.when(raw_field.startswith('"'), parsed).when(
            raw_field != "", raw_field
        )

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.transform(raw_fields, unquote)


def is_simple_valid_record(line: Column, data_types: Iterable[str]) -> Column:
    """Run a fast-path check of a line against `data_types`. Most, but not all, valid lines pass."""
    return line.rlike(
        r"\A"
        + ",".join(_SIMPLE_FIELD_PATTERNS[data_type] for data_type in data_types)
        + r"\z"
    )


def field_count(line: Column) -> Column:
    """Count the fields in a line, including empty ones."""
    return F.regexp_count(F.concat(F.lit(","), line), F.lit(f",{_FIELD_PATTERN}"))


def has_open_quote(line: Column) -> Column:
    """Check whether the line ends inside a quoted field."""
    return line.rlike(rf"\A(?:{_FIELD_PATTERN},)*+{_QUOTED_TEXT_PATTERN}\z")


def cast_field(text: Column, data_type: str) -> Column:
    """Cast a field to its declared type. Numbers are null unless in plain notation and in range."""
    if data_type == "string":
        return text
    pattern = _DECIMAL_PATTERN if data_type == "double" else _INTEGER_PATTERN
    return F.when(text.rlike(pattern), text.try_cast(data_type))
