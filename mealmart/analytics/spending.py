"""Spending reports by period, customer demographics and city."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmart.functions.dates import truncate_to_month
from mealmart.functions.measures import is_base_currency, sum_or_zero
from mealmart.functions.numbers import stated_income
from mealmart.operators import cleaning, masters
from mealmart.operators.joins import equi_join
from mealmart.schemas import USERS

AGE_BAND_YEARS = 10
INCOME_BAND_WIDTH = 10_000
TOP_INCOME_BAND_START = 100_000


def spending_by_month(orders: DataFrame) -> DataFrame:
    """Aggregate orders, customers and spend per month and currency.

    Orders with unparseable dates are grouped under a null month.
    """
    return (
        orders.groupBy(truncate_to_month("order_date").alias("order_month"), "currency")
        .agg(
            F.count("*").alias("n_orders"),
            F.count_distinct("user_id").alias("n_customers"),
            F.sum("sales_amount").alias("total_spent"),
        )
        .select("*", _avg_order_value())
    )


def demographic_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate orders and spend by gender, marital status, occupation and age band."""
    age_band = (F.floor(F.col("age") / AGE_BAND_YEARS) * AGE_BAND_YEARS).try_cast("int")
    return (
        masters.with_customer(_aggregate_spend_by_user(orders), users, equi_join)
        .groupBy("gender", "marital_status", "occupation", age_band.alias("age_band"))
        .agg(*_sum_spend_columns())
        .select("*", _avg_order_value())
    )


def aggregate_spend_by_income_band(
    orders: DataFrame, raw_users: DataFrame
) -> DataFrame:
    """Aggregate customers and their INR orders by income band. Unknown incomes get a null band.

    Income is parsed from the raw text because the cleaned column concatenates a range's bounds.
    """
    income = F.col("income")
    capped_income = F.when(
        income > TOP_INCOME_BAND_START, TOP_INCOME_BAND_START
    ).otherwise(income)
    income_band = (F.floor(capped_income / INCOME_BAND_WIDTH) * INCOME_BAND_WIDTH).cast(
        "int"
    )
    return (
        cleaning.get_retained_rows(raw_users, USERS)
        .select("user_id", stated_income("monthly_income").alias("income"))
        .join(
            _aggregate_spend_by_user(orders.where(is_base_currency())),
            "user_id",
            "left",
        )
        .groupBy(income_band.alias("income_band"))
        .agg(F.count("*").alias("n_users"), *_sum_spend_columns())
        .select("*", _avg_order_value())
    )


def revenue_rollup(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Aggregate orders, customers and revenue per currency by city-year, city, year and overall.

    Orders are pre-aggregated per customer so that the four grouping sets expand fewer rows.
    """
    per_customer = (
        masters.with_restaurant(orders, restaurants, "city")
        .groupBy(
            "currency", "city", F.year("order_date").alias("order_year"), "user_id"
        )
        .agg(F.count("*").alias("n_orders"), F.sum("sales_amount").alias("revenue"))
    )
    grouping_sets = {
        "city_year": ["currency", "city", "order_year"],
        "city": ["currency", "city"],
        "year": ["currency", "order_year"],
        "all": ["currency"],
    }
    # grouping_id() is a bitmask of the omitted columns, so it indexes the sets in the order above.
    grain = F.get(F.lit(list(grouping_sets)), F.grouping_id().cast("int"))
    return (
        per_customer.groupingSets(
            list(grouping_sets.values()), *grouping_sets["city_year"]
        )
        .agg(
            grain.alias("grain"),
            F.sum("n_orders").alias("n_orders"),
            F.count_distinct("user_id").alias("n_customers"),
            F.sum("revenue").alias("revenue"),
        )
        .select(
            "currency",
            "grain",
            "city",
            "order_year",
            "n_orders",
            "n_customers",
            "revenue",
        )
    )


def _aggregate_spend_by_user(orders: DataFrame) -> DataFrame:
    return orders.groupBy("user_id").agg(
        F.count("*").alias("n_orders"), F.sum("sales_amount").alias("total_spent")
    )


def _sum_spend_columns() -> list[Column]:
    return [sum_or_zero(name).alias(name) for name in ("n_orders", "total_spent")]


def _avg_order_value() -> Column:
    return F.try_divide("total_spent", "n_orders").alias("avg_order_value")
