"""Constraint checks for output tables. Violations are reported and never fail a job."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.operators.frames import union_all
from mealmart.quality.keys import profile_key
from mealmart.sinks.declared import DeclaredTable


def check_primary_keys(tables: Mapping[DeclaredTable, DataFrame]) -> DataFrame:
    """Count null and duplicate primary keys in each table."""
    profiles = union_all(
        profile_key(df, table.name, table.primary_key) for table, df in tables.items()
    )
    return profiles.select(
        "table_name",
        "key_column",
        "n_rows",
        F.col("n_null").alias("null_keys"),
        (F.col("n_rows") - F.col("n_null") - F.col("n_distinct")).alias("dup_keys"),
        (F.col("n_rows") == F.col("n_distinct")).alias("passed"),
    )


def check_text_lengths(tables: Mapping[DeclaredTable, DataFrame]) -> DataFrame:
    """Count values over the declared length limit per table and column, skipping absent columns."""
    return union_all(_measure_lengths(df, table) for table, df in tables.items())


def _measure_lengths(df: DataFrame, table: DeclaredTable) -> DataFrame:
    """Compute length statistics for all of a table's length-limited columns in a single pass."""
    length_stats = [
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(max_length).alias("max_allowed"),
            F.count(column).alias("n_values"),
            F.count_if(F.length(column) > max_length).alias("n_too_long"),
            F.max(F.length(column)).alias("longest"),
        )
        for column, max_length in table.max_lengths.items()
        if column in df.columns
    ]
    return df.agg(F.array(*length_stats).alias("findings")).select(F.inline("findings"))
