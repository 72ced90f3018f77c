"""Append incoming orders to the complete order master."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.operators import cleaning, masters
from mealmart.operators.dedup import drop_redeliveries
from mealmart.schemas import ORDER_FEED, ORDERS
from mealmart.sinks.partitioned import PartitionedTable
from mealmart.streaming.job import FeedJob


@dataclass(eq=False)
class OrderMasterJob(FeedJob):
    """Cleans orders, enriches them with customer and restaurant data, and writes them exactly once.

    Each batch has its own partition, so a replayed batch overwrites its previous attempt. `users`
    and `restaurants` are read for every batch and should be cleaned, materialized tables.
    """

    feed = ORDER_FEED
    table_type = PartitionedTable

    users: DataFrame
    restaurants: DataFrame
    run_date: datetime.date

    def transform(self, stream_df: DataFrame) -> DataFrame:
        orders_df = drop_redeliveries(stream_df.select(*ORDERS.columns))
        return cleaning.clean_values(orders_df, ORDERS, self.run_date)

    def create_table(self, empty_df: DataFrame) -> None:
        master_df = masters.enrich_orders(empty_df, self.users, self.restaurants)
        initial_df = master_df.withColumn("batch", F.lit(0).cast("bigint"))
        PartitionedTable.create(initial_df, self.table_path, "batch")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        master_df = masters.enrich_orders(batch_df, self.users, self.restaurants)
        self.table.write_partition(batch_id, master_df)

    def read(self) -> DataFrame:
        return self.table.read().drop("batch")
