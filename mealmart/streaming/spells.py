"""Sessionize each customer's orders to surface inactivity as it happens."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealmart.functions.measures import sum_base_currency_amounts
from mealmart.operators import cleaning
from mealmart.operators.dedup import drop_redeliveries
from mealmart.schemas import ORDER_FEED
from mealmart.sinks.keyed import KeyedTable
from mealmart.streaming.job import FeedJob


@dataclass(eq=False)
class OrderingSpellsJob(FeedJob):
    """Groups a customer's orders into sessions with at most `max_gap_days` between orders.

    Spark's session windows would drop orders behind the watermark, but a very late order can still
    bridge two sessions. Each batch's daily aggregates are therefore merged with the same customers'
    stored sessions. A customer has at most one row per calendar day, regardless of order volume.
    """

    feed = ORDER_FEED

    max_gap_days: int = 14

    def transform(self, stream_df: DataFrame) -> DataFrame:
        orders_df = cleaning.dated_orders(stream_df).where(F.col("user_id").isNotNull())
        return drop_redeliveries(
            orders_df.select(
                "serial_no", "user_id", "order_date", "currency", "sales_amount"
            )
        )

    def create_table(self, empty_df: DataFrame) -> None:
        KeyedTable.create(_build_daily_sessions(empty_df), self.table_path, ["user_id"])

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.accumulate(_build_daily_sessions(batch_df), batch_id, self._unite)

    def _unite(self, sessions_df: DataFrame) -> DataFrame:
        """Merge each customer's sessions that overlap or are at most `max_gap_days` apart."""
        user_window = Window.partitionBy("user_id").orderBy("first_date", "last_date")
        max_prior_end = F.max("last_date").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions_df.withColumn(
                "follows_gap",
                F.datediff("first_date", max_prior_end) > self.max_gap_days,
            )
            .withColumn("spell_no", F.count_if("follows_gap").over(user_window))
            .groupBy("user_id", "spell_no")
            .agg(
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                F.sum("n_orders").alias("n_orders"),
                F.sum("inr_spent").alias("inr_spent"),
            )
            .drop("spell_no")
        )


def _build_daily_sessions(orders_df: DataFrame) -> DataFrame:
    order_date = F.col("order_date")
    return orders_df.groupBy(
        "user_id", order_date.alias("first_date"), order_date.alias("last_date")
    ).agg(
        F.count("*").alias("n_orders"), sum_base_currency_amounts().alias("inr_spent")
    )
