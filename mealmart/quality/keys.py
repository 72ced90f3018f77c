"""Join key profiling and referential integrity checks for the cleaned tables."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.functions.measures import fill_null, sum_or_zero
from mealmart.operators.frames import union_all
from mealmart.schemas import FOOD, MENU, ORDERS, RESTAURANT, USERS, Entity


class ForeignKey(NamedTuple):
    """A column in the source table that references the target table's primary key."""

    source: Entity
    column: str
    target: Entity


FOREIGN_KEYS = (
    ForeignKey(ORDERS, "user_id", USERS),
    ForeignKey(ORDERS, "r_id", RESTAURANT),
    ForeignKey(MENU, "r_id", RESTAURANT),
    ForeignKey(MENU, "f_id", FOOD),
)


def count_rows_per_key(df: DataFrame, *key_columns: str) -> DataFrame:
    return df.groupBy(*key_columns).agg(F.count("*").alias("n_rows"))


def profile_key(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Return one row with a column's row, null and distinct counts and its maximum rows per key."""
    has_key = F.col(column).isNotNull()
    return count_rows_per_key(df, column).agg(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("key_column"),
        sum_or_zero("n_rows").alias("n_rows"),
        sum_or_zero(F.when(~has_key, F.col("n_rows"))).alias("n_null"),
        F.count(column).alias("n_distinct"),
        fill_null(F.max(F.when(has_key, F.col("n_rows"))), 0).alias("max_rows_per_key"),
    )


def profile_join_keys(cleaned_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Profile every foreign key and the primary key it references to detect skew before joining."""
    foreign_key_profiles = [
        profile_key(cleaned_tables[source], source.name, column)
        for source, column, _ in FOREIGN_KEYS
    ]
    return union_all(
        [
            *foreign_key_profiles,
            *(
                _profile_primary_key(cleaned_tables[e], e)
                for e in (USERS, RESTAURANT, FOOD)
            ),
        ]
    )


def _profile_primary_key(cleaned_df: DataFrame, entity: Entity) -> DataFrame:
    """Profile a primary key from the row count alone, as cleaning makes it unique and non-null."""
    n_rows = F.count("*")
    return cleaned_df.agg(
        F.lit(entity.name).alias("table_name"),
        F.lit(entity.key).alias("key_column"),
        n_rows.alias("n_rows"),
        F.lit(0).alias("n_null"),
        n_rows.alias("n_distinct"),
        F.least(n_rows, F.lit(1)).alias("max_rows_per_key"),
    )


def find_unmatched_keys(
    cleaned_tables: Mapping[Entity, DataFrame], foreign_key: ForeignKey
) -> DataFrame:
    """Return unmatched foreign key values, including null, with their row counts in `n_rows`."""
    target_keys = cleaned_tables[foreign_key.target].select(
        F.col(foreign_key.target.key).alias(foreign_key.column)
    )
    source_key_counts = count_rows_per_key(
        cleaned_tables[foreign_key.source], foreign_key.column
    )
    return source_key_counts.join(target_keys, foreign_key.column, "left_anti")


def orphan_keys(cleaned_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return all non-null orphan foreign keys, which cause dropped rows and placeholder values."""
    return union_all(
        find_unmatched_keys(cleaned_tables, foreign_key)
        .where(F.col(foreign_key.column).isNotNull())
        .select(
            F.lit(f"{foreign_key.source.name}.{foreign_key.column}").alias("relation"),
            F.col(foreign_key.column).cast("string").alias("key_value"),
            "n_rows",
        )
        for foreign_key in FOREIGN_KEYS
    )
