"""Data quality issues that remain after cleaning because they can only be resolved at the source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.functions.text import has_surrounding_whitespace, words
from mealmart.operators.dedup import first_per_key
from mealmart.operators.frames import union_all
from mealmart.operators.joins import lookup
from mealmart.schemas import Entity


def profile_text(cleaned_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return the null, empty and untrimmed counts and the maximum length of each string column."""
    return union_all(
        _profile_table(df, entity.name) for entity, df in cleaned_tables.items()
    )


def city_spellings(restaurants: DataFrame) -> DataFrame:
    """Find city names that differ from the most common spelling in case, spacing or punctuation.

    Cities are matched exactly everywhere else, so the summaries treat each variant as its own city.
    """
    spellings = (
        restaurants.groupBy("city")
        .agg(F.count("*").alias("n_restaurants"))
        .withColumn("letters", F.nullif(F.array_join(words("city"), ""), F.lit("")))
    )
    most_common = first_per_key(spellings, "letters", [F.desc("n_restaurants"), "city"])
    return (
        lookup(
            spellings,
            most_common.select("letters", F.col("city").alias("usual_spelling")),
            "letters",
        )
        .where(F.col("city") != F.col("usual_spelling"))
        .select("city", "usual_spelling", "n_restaurants")
    )


def shared_emails(users: DataFrame) -> DataFrame:
    """Find accounts that share an email, which may cause one person to be counted more than once.

    `main_user_id` is the lowest user ID with that email. The address is omitted from the output.
    """
    accounts = users.select("user_id", "email").where(F.col("email").contains("@"))
    duplicate_emails = (
        accounts.groupBy("email")
        .agg(F.min("user_id").alias("main_user_id"), F.count("*").alias("n_accounts"))
        .where(F.col("n_accounts") > 1)
    )
    return lookup(accounts, duplicate_emails, "email", "inner").drop("email")


def _profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Profile all string columns of a table in a single pass."""
    column_profiles = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(column)).alias("n_null"),
            F.count_if(F.col(column) == "").alias("n_empty"),
            F.count_if(has_surrounding_whitespace(F.col(column))).alias("n_padded"),
            F.max(F.length(column)).alias("longest"),
        )
        for column, data_type in df.dtypes
        if data_type == "string"
    ]
    return df.agg(F.array(*column_profiles).alias("findings")).select(
        F.inline("findings")
    )
