"""Incremental maintenance of the per-customer summary, without reprocessing historical orders."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions.measures import sum_or_zero
from mealmart.incremental.order_masters import unseen_orders
from mealmart.operators import summaries
from mealmart.operators.joins import equi_join
from mealmart.runtime import files, scratch
from mealmart.runtime.threads import run_concurrently
from mealmart.sinks.keyed import KeyedTable
from mealmart.sinks.parquet import store

_VISIT_KEY = ["user_id", "r_id"]
_FULL_EXPORT_BATCH_ID = -1


class CustomerSummaryStore:
    """The customer summary and the state needed to merge new orders into it.

    Layout under the store's folder, with the full export as batch -1:
        summary: The summary table, keyed by user_id.
        orders/batch=N: The orders of each batch, used to deduplicate redelivered orders. Only
            serial_no is kept for the full export.
        visits: Each (customer, restaurant) pair with the batch it first appeared in, which keeps
            the distinct restaurant count exact.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.summary_path = files.join(folder, "summary")
        self.visits_path = files.join(folder, "visits")

    def exists(self) -> bool:
        return KeyedTable.exists(self.spark, self.summary_path)

    def initialize(self, numbered_orders: DataFrame, users: DataFrame) -> None:
        """Create the store from a full export's cleaned orders, which must include serial_no."""
        if self.exists():
            raise FileExistsError(f"{self.folder} already holds a customer summary")
        serial_numbers = numbered_orders.select("serial_no")
        run_concurrently(
            self.spark,
            lambda: initialise_visits_table(numbered_orders, self.visits_path),
            lambda: store(serial_numbers, self._orders_path(_FULL_EXPORT_BATCH_ID)),
        )
        initialise_summary_table(numbered_orders, users, self.summary_path)

    def read(self) -> DataFrame:
        summary = KeyedTable(self.spark, self.summary_path)
        return summary.read().select(*summaries.USER_BEHAVIOR_COLUMNS)

    def apply(self, feed: DataFrame, users: DataFrame, run_date: datetime.date) -> None:
        """Complete any batch left by an interrupted run, then merge the feed's new orders."""
        summary = KeyedTable(self.spark, self.summary_path)
        visits = KeyedTable(self.spark, self.visits_path)
        pending_path = self._orders_path(summary.last_batch + 1)
        if files.is_committed(self.spark, pending_path):
            orders = self.spark.read.parquet(pending_path)
            merge_order_batch(orders, summary.last_batch + 1, summary, visits, users)

        batch_id = summary.last_batch + 1
        reader = self.spark.read.schema("serial_no bigint, batch int")
        processed = reader.parquet(files.join(self.folder, "orders")).where(
            F.col("batch") < batch_id
        )
        new_orders = store(
            unseen_orders(feed, processed, run_date), self._orders_path(batch_id)
        )
        merge_order_batch(new_orders, batch_id, summary, visits, users)

    def _orders_path(self, batch_id: int) -> str:
        return files.join(self.folder, "orders", f"batch={batch_id}")


def initialise_visits_table(orders: DataFrame, path: str) -> None:
    """Create the visits table from the initial orders, unless an interrupted run already did."""
    if not KeyedTable.exists(orders.sparkSession, path):
        KeyedTable.create(
            _get_distinct_visits(orders, _FULL_EXPORT_BATCH_ID), path, _VISIT_KEY
        )


def initialise_summary_table(orders: DataFrame, users: DataFrame, path: str) -> None:
    summary = summaries.enrich_customer_totals(summaries.customer_totals(orders), users)
    KeyedTable.create(summary, path, ["user_id"])


def merge_order_batch(
    orders: DataFrame,
    batch_id: int,
    summary: KeyedTable,
    visits: KeyedTable,
    users: DataFrame,
) -> None:
    """Merge a batch of new, cleaned orders into the summary. Idempotent for a given `batch_id`.

    Each task pre-aggregates its orders into distinct visits and totals before the shuffle.
    """
    if batch_id <= summary.last_batch or orders.isEmpty():
        return
    with scratch.scope(orders.sparkSession):
        batch_visits = scratch.materialize(
            _get_distinct_visits(orders, batch_id), "visits"
        )
        prior_visits = (
            visits.read(batch_visits).where(F.col("batch") < batch_id).drop("batch")
        )
        first_visits = equi_join(
            batch_visits, prior_visits, _VISIT_KEY, "left_anti", match_nulls=True
        )
        first_visits = scratch.materialize(first_visits, "visits")
        visits.merge(first_visits)
        deltas = _compute_customer_deltas(orders, first_visits)
        summary.accumulate(
            deltas, batch_id, lambda partials: _build_customer_summary(partials, users)
        )


def _get_distinct_visits(orders: DataFrame, batch_id: int) -> DataFrame:
    pairs = orders.where(F.col("r_id").isNotNull()).select(*_VISIT_KEY).distinct()
    return pairs.withColumn("batch", F.lit(batch_id))


def _compute_customer_deltas(orders: DataFrame, first_visits: DataFrame) -> DataFrame:
    """Compute a batch's per-customer deltas: one row for spending, one for new restaurants."""
    spending = orders.groupBy("user_id").agg(*summaries.spending_aggregates())
    restaurant_counts = first_visits.groupBy("user_id").agg(
        F.count("*").alias("unique_restaurants")
    )
    return spending.unionByName(restaurant_counts, allowMissingColumns=True)


def _build_customer_summary(partials: DataFrame, users: DataFrame) -> DataFrame:
    additive_columns = ("n_orders", "total_spent", "total_orders", "unique_restaurants")
    totals = partials.groupBy("user_id").agg(
        *(sum_or_zero(name).alias(name) for name in additive_columns),
        F.max("last_order_date").alias("last_order_date"),
        F.min("first_order_date").alias("first_order_date"),
    )
    return summaries.enrich_customer_totals(totals, users)
