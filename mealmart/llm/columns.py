"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmart.operators.frames import unique_column_name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter where or how often `body` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Flatten `struct_column` into top-level columns, replacing any with the same name."""
    temp_name = unique_column_name("_result", df)
    with_struct = df.withColumn(temp_name, struct_column)
    field_names = with_struct.schema[temp_name].dataType.names
    return with_struct.drop(*field_names).select("*", f"{temp_name}.*").drop(temp_name)
