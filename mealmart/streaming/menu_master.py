"""Maintain the menu master from a stream of updates that may arrive out of order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.operators import cleaning, masters
from mealmart.schemas import MENU, MENU_UPDATES
from mealmart.sinks.keyed import KeyedTable
from mealmart.streaming.job import FeedJob


@dataclass(eq=False)
class MenuMasterJob(FeedJob):
    """Applies upserts and deletes to a table seeded from `initial_master`.

    Streaming state holds the latest update per menu entry, so a late-arriving older update can
    neither overwrite an entry nor restore one that was deleted for referencing an unknown dish or
    restaurant.
    """

    feed = MENU_UPDATES

    initial_master: DataFrame
    food: DataFrame
    restaurants: DataFrame

    def transform(self, stream_df: DataFrame) -> DataFrame:
        value_columns = [name for name in MENU.fields if name != MENU.key]
        latest_update = F.max(
            F.struct("exported_at", "serial_no", *value_columns)
        ).alias("newest")
        return (
            cleaning.drop_incomplete_rows(stream_df, MENU)
            .groupBy("menu_id")
            .agg(latest_update)
        )

    def create_table(self, empty_df: DataFrame) -> None:
        master_df = self.initial_master.withColumn(
            "updated_at", F.lit(None).cast("timestamp_ntz")
        )
        KeyedTable.create(master_df, self.table_path, ["menu_id"])

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = cleaning.clean_values(
            batch_df.select("menu_id", "newest.*"), MENU
        ).select(*MENU.fields, F.col("exported_at").alias("updated_at"))
        matched_df = masters.menu_restaurant_master(
            updates_df, self.food, self.restaurants
        )
        self.table.merge(matched_df, delete=updates_df)
