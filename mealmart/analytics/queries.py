"""Report entry points. Each reads from the Parquet snapshot in `data_dir`."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from mealmart.analytics import (
    cuisines,
    customers,
    dishes,
    restaurants,
    revenue,
    spending,
    suspect_orders,
)
from mealmart.operators import masters, summaries
from mealmart.schemas import USERS
from mealmart.sources.snapshot import EXPORT_END, Snapshot


def top_restaurants_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three restaurants by revenue in each city."""
    snapshot = Snapshot(spark, data_dir)
    performance = summaries.restaurant_performance(
        snapshot.orders, snapshot.restaurants
    )
    return restaurants.top_restaurants_by_city(performance)


def chain_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlet and city counts, rating, revenue and the top outlet for each chain."""
    snapshot = Snapshot(spark, data_dir)
    return restaurants.chain_performance(snapshot.restaurants, snapshot.orders)


def restaurant_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per restaurant with 7-day, 28-day and running totals."""
    return restaurants.compute_rolling_revenue(Snapshot(spark, data_dir).dated_orders)


def restaurant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return menu statistics, sales and city rank for each listed restaurant."""
    snapshot = Snapshot(spark, data_dir)
    menu_items = masters.menu_with_dishes(snapshot.menu, snapshot.food)
    return restaurants.scorecard(snapshot.restaurants, menu_items, snapshot.orders)


def revenue_in_rupees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per restaurant and month, converted to INR at the daily exchange rate."""
    snapshot = Snapshot(spark, data_dir)
    return revenue.revenue_in_rupees(snapshot.orders, snapshot.exchange_rates)


def like_for_like_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year revenue per city for comparable and non-comparable restaurants."""
    snapshot = Snapshot(spark, data_dir)
    return revenue.like_for_like_sales(snapshot.dated_orders, snapshot.restaurants)


def spending_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, customer count and spend per month and currency."""
    return spending.spending_by_month(Snapshot(spark, data_dir).orders)


def demographic_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and spend by gender, marital status, occupation and age band."""
    snapshot = Snapshot(spark, data_dir)
    return spending.demographic_orders(snapshot.orders, snapshot.users)


def income_band_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and spend per income band, parsing income ranges from raw text."""
    snapshot = Snapshot(spark, data_dir)
    return spending.aggregate_spend_by_income_band(snapshot.orders, snapshot.raw(USERS))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers and revenue by city and year, with subtotals and totals per currency."""
    snapshot = Snapshot(spark, data_dir)
    return spending.revenue_rollup(snapshot.orders, snapshot.restaurants)


def cuisine_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, restaurant count, revenue and rating per cuisine tag."""
    snapshot = Snapshot(spark, data_dir)
    return cuisines.cuisine_performance(snapshot.orders, snapshot.restaurants)


def cuisine_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly order share, rank and growth of each cuisine."""
    snapshot = Snapshot(spark, data_dir)
    return cuisines.cuisine_trends(snapshot.dated_orders, snapshot.restaurants)


def frequent_cuisine_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of up to five cuisines that occur in at least 1% of customer-months."""
    snapshot = Snapshot(spark, data_dir)
    return cuisines.frequent_cuisine_sets(snapshot.dated_orders, snapshot.restaurants)


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: datetime.date = EXPORT_END
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value at `as_of`."""
    return customers.compute_rfm_scores(Snapshot(spark, data_dir).dated_orders, as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for customer cohorts defined by first order month."""
    return customers.cohort_retention(Snapshot(spark, data_dir).dated_orders)


def customer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of new, retained, returning and lapsed customers."""
    return customers.customer_growth(Snapshot(spark, data_dir).dated_orders)


def customer_reorder_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order frequency, reorder rate and favourite restaurant."""
    return customers.compute_reorder_metrics(Snapshot(spark, data_dir).dated_orders)


def repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected duplicate orders and the excess revenue they contribute."""
    return suspect_orders.repeated_orders(Snapshot(spark, data_dir).dated_orders)


def order_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose amount is a high outlier for their restaurant."""
    return suspect_orders.find_amount_outliers(
        Snapshot(spark, data_dir).numbered_orders
    )


def dish_city_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest restaurant per city and dish, with a price index against all cities."""
    return dishes.dish_city_prices(Snapshot(spark, data_dir).menu_master)
