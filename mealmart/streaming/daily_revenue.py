"""Streaming revenue aggregation by day, city and currency."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.operators import cleaning, masters
from mealmart.operators.dedup import drop_redeliveries
from mealmart.schemas import ORDER_FEED
from mealmart.sinks.keyed import KeyedTable
from mealmart.streaming.job import FeedJob

_KEY_COLUMNS = ("order_date", "city", "currency")
_METRIC_COLUMNS = ("n_orders", "revenue", "n_late", "late_revenue")


@dataclass(eq=False)
class DailyRevenueJob(FeedJob):
    """Aggregates daily revenue, counting late orders separately.

    An order is late if it was exported more than `grace_days` after its order date. Lateness comes
    from the row rather than a watermark, so no order is dropped and the results do not depend on
    processing time.
    """

    feed = ORDER_FEED

    restaurants: DataFrame
    grace_days: int = 7

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_late = (
            F.datediff(F.to_date("exported_at"), "order_date") > self.grace_days
        ).cast("bigint")
        return drop_redeliveries(cleaning.dated_orders(stream_df)).select(
            "order_date",
            "r_id",
            "currency",
            (1 - is_late).alias("n_orders"),
            ((1 - is_late) * F.col("sales_amount")).alias("revenue"),
            is_late.alias("n_late"),
            (is_late * F.col("sales_amount")).alias("late_revenue"),
        )

    def create_table(self, empty_df: DataFrame) -> None:
        KeyedTable.create(self._per_city(empty_df), self.table_path, _KEY_COLUMNS)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.accumulate(
            self._per_city(batch_df),
            batch_id,
            lambda df: _sum_metrics(df, *_KEY_COLUMNS),
        )

    def _per_city(self, orders_df: DataFrame) -> DataFrame:
        restaurant_totals_df = _sum_metrics(orders_df, "order_date", "r_id", "currency")
        return _sum_metrics(
            masters.with_restaurant(restaurant_totals_df, self.restaurants, "city"),
            *_KEY_COLUMNS
        )


def _sum_metrics(df: DataFrame, *group_columns: str) -> DataFrame:
    return df.groupBy(*group_columns).agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )
