"""Audit the rows that cleaning drops and the values it defaults or sets to null."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmart.functions.measures import sum_or_zero
from mealmart.functions.numbers import is_missing_or_negative
from mealmart.functions.text import is_blank
from mealmart.operators import cleaning
from mealmart.operators.frames import union_all
from mealmart.operators.joins import lookup
from mealmart.schemas import MENU, ORDERS, RESTAURANT, USERS, Entity

_DROP_COUNT_COLUMNS = ("null_key_rows", "repeated_key_rows", "null_reference_rows")


def count_dropped_rows(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return one row with the raw row count and the number of rows dropped for each reason."""
    if entity.key is None:
        zero_counts = [
            F.lit(0).cast("bigint").alias(name) for name in _DROP_COUNT_COLUMNS
        ]
        return raw_df.agg(F.count("*").alias("rows_read"), *zero_counts)
    has_key = F.col(entity.key).isNotNull()
    is_incomplete = cleaning.has_any_null(entity.required)
    key_stats = raw_df.groupBy(entity.key).agg(
        F.count("*").alias("n_rows"),
        F.min_by(is_incomplete, cleaning.row_order()).alias("first_is_incomplete"),
    )
    drop_counts = (
        sum_or_zero(F.when(~has_key, F.col("n_rows"))),
        sum_or_zero(F.when(has_key, F.col("n_rows") - 1)),
        F.count_if(has_key & F.col("first_is_incomplete")),
    )
    return key_stats.agg(
        sum_or_zero("n_rows").alias("rows_read"),
        *(
            count.alias(name)
            for name, count in zip(_DROP_COUNT_COLUMNS, drop_counts, strict=True)
        ),
    )


def rejected_rows(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the raw rows of a keyed entity that cleaning drops, with the rejection reason.

    For duplicate keys, also identify the retained row and flag whether the values differ. This
    distinguishes harmless duplicates from conflicts that need investigation.
    """
    values = F.struct(*entity.fields)
    deduplicated_df = cleaning.deduplicate_by_key(raw_df, entity).select(
        entity.key,
        F.col("serial_no").alias("first_serial_no"),
        values.alias("first_values"),
    )
    is_duplicate = F.col("serial_no") != F.col("first_serial_no")
    reason = (
        F.when(F.col(entity.key).isNull(), "null_key")
        .when(is_duplicate, "repeated_key")
        .when(cleaning.has_any_null(entity.required), "null_reference")
    )
    classified_df = lookup(raw_df, deduplicated_df, entity.key).select(
        F.lit(entity.name).alias("table_name"),
        "serial_no",
        F.col(entity.key).cast("string").alias("key_value"),
        reason.alias("reason"),
        F.when(is_duplicate, F.col("first_serial_no")).alias("first_serial_no"),
        F.when(is_duplicate, ~values.eqNullSafe(F.col("first_values"))).alias(
            "conflicting"
        ),
    )
    return classified_df.where(F.col("reason").isNotNull())


def cleaning_audit(raw_dfs: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count retained rows with a value defaulted, altered or set to null, per table and rule."""
    return union_all(
        _count_affected_rows(
            cleaning.get_retained_rows(raw_dfs[entity], entity), entity.name, rules
        )
        for entity, rules in _audited_rules().items()
    )


def _audited_rules() -> dict[Entity, dict[str, Column]]:
    """Return a predicate on raw rows for each rule that changes the meaning of a value."""

    def is_nullified(entity: Entity, column: str) -> Column:
        return (
            F.col(column).isNotNull() & cleaning.clean_column(entity, column).isNull()
        )

    return {
        ORDERS: {
            "date_defaulted": is_blank("order_date"),
            "currency_defaulted": is_blank("currency"),
            "date_lost": ~is_blank("order_date") & is_nullified(ORDERS, "order_date"),
            "qty_defaulted": is_missing_or_negative(F.col("sales_qty")),
            "amount_defaulted": is_missing_or_negative(F.col("sales_amount")),
        },
        MENU: {
            "price_defaulted": F.isnull("price"),
            "price_negative": F.col("price") < 0,
        },
        RESTAURANT: {
            f"{column}_lost": is_nullified(RESTAURANT, column)
            for column in ("rating", "rating_count", "cost")
        },
        USERS: {"income_lost": is_nullified(USERS, "monthly_income")},
    }


def _count_affected_rows(
    df: DataFrame, table_name: str, rules: Mapping[str, Column]
) -> DataFrame:
    counts = df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("n_rows"),
        *(F.count_if(predicate).alias(name) for name, predicate in rules.items()),
    )
    return counts.unpivot(
        ["table_name", "n_rows"], list(rules), "rule_name", "n_affected"
    ).select(
        "table_name",
        "rule_name",
        "n_rows",
        "n_affected",
        F.try_divide("n_affected", "n_rows").alias("affected_share"),
    )
