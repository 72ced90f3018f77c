"""CSV header validation, to check that fields map to the expected columns by position."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mealmart.functions import csv_text
from mealmart.functions.text import lower_trimmed
from mealmart.schemas import Entity


def normalize_header_names(header: Column) -> Column:
    """Parse a header into normalized column names, e.g. 'Family Size' becomes family_size."""
    return F.transform(
        csv_text.parse_fields_as_array(header),
        lambda name: F.translate(lower_trimmed(F.coalesce(name, F.lit(""))), " ", "_"),
    )


def classify_header(header_names: Column, entity: Entity) -> Column:
    """Return 'ok', 'no_row_number' (fields would shift), 'reordered' (some swap) or 'mismatch'."""
    field_names = F.slice(header_names, 2, F.array_size(header_names))
    expected = F.lit(list(entity.fields))
    return (
        F.when(field_names == expected, "ok")
        .when(header_names == expected, "no_row_number")
        .when(F.sort_array(field_names) == F.sort_array(expected), "reordered")
        .otherwise("mismatch")
    )
