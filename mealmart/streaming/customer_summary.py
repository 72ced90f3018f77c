"""Incrementally update the per-customer summary from the order stream."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame

from mealmart.incremental import customers
from mealmart.operators import cleaning, summaries
from mealmart.operators.dedup import drop_redeliveries
from mealmart.runtime import files
from mealmart.schemas import ORDER_FEED, ORDERS
from mealmart.sinks.keyed import KeyedTable
from mealmart.streaming.job import FeedJob


@dataclass(eq=False)
class CustomerSummaryJob(FeedJob):
    """Upserts the summary rows of the customers with orders in each micro-batch.

    Streaming state is used only for deduplication. The restaurants each customer has ordered from
    are tracked in a separate table to avoid skew: a stateful operator would shuffle every order
    for a hot (customer, restaurant) key to a single task.
    """

    feed = ORDER_FEED

    users: DataFrame
    run_date: datetime.date

    @property
    def visits_path(self) -> str:
        return files.join(self.output_dir, "visits")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return cleaning.clean(drop_redeliveries(stream_df), ORDERS, self.run_date)

    def create_table(self, empty_df: DataFrame) -> None:
        customers.initialise_visits_table(empty_df, self.visits_path)
        customers.initialise_summary_table(empty_df, self.users, self.table_path)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        visits_table = KeyedTable(self.spark, self.visits_path)
        customers.merge_order_batch(
            batch_df, batch_id, self.table, visits_table, self.users
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*summaries.USER_BEHAVIOR_COLUMNS)
