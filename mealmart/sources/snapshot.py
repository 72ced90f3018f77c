"""A Parquet snapshot of the raw tables and feeds, with standard derived views."""

import datetime
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mealmart.operators import cleaning, masters
from mealmart.operators.dedup import drop_redeliveries
from mealmart.operators.partitioning import repartition_if_needed
from mealmart.runtime import files
from mealmart.runtime.threads import map_concurrently
from mealmart.schemas import (
    ENTITIES,
    FOOD,
    CSV_LINE_COLUMNS,
    MENU,
    ORDER_FEED,
    ORDERS,
    RATE_COLUMNS,
    RESTAURANT,
    USERS,
    Entity,
    Feed,
    as_ddl,
)
from mealmart.sources.csv_export import CsvExport

# Named queries fill missing order dates with the feeds' closing date unless this session config
# overrides it. Using a fixed date instead of the current date keeps results reproducible.
RUN_DATE_CONF = "spark.mealmart.runDate"
CLOSING_DATE = datetime.date(2024, 12, 31)
# Last date covered by the full export; later orders arrive through the feed.
EXPORT_END = datetime.date(2024, 9, 30)


class Snapshot:
    """Lazy DataFrames over `<folder>/<dataset>.parquet`. Only accessed tables need to exist."""

    def __init__(
        self, spark: SparkSession, folder: str, run_date: datetime.date | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.run_date = run_date or datetime.date.fromisoformat(
            spark.conf.get(RUN_DATE_CONF, str(CLOSING_DATE))
        )

    @classmethod
    def from_export(cls, export: CsvExport, folder: str) -> "Snapshot":
        """Convert the raw tables of a CSV export to Parquet so queries avoid CSV parsing."""
        snapshot = cls(export.spark, folder)

        def convert_to_parquet(entity: Entity) -> None:
            export.raw(entity).write.mode("overwrite").parquet(
                snapshot._path(entity.dataset)
            )

        map_concurrently(export.spark, convert_to_parquet, ENTITIES)
        return snapshot

    def raw(self, source: Entity | Feed) -> DataFrame:
        return self._read(source.dataset, source.columns)

    def cleaned(self, entity: Entity) -> DataFrame:
        return cleaning.clean(self.raw(entity), entity, self.run_date)

    @cached_property
    def csv_lines(self) -> DataFrame:
        return self._read("csv_lines", CSV_LINE_COLUMNS)

    @cached_property
    def exchange_rates(self) -> DataFrame:
        return self._read("exchange_rates", RATE_COLUMNS)

    @cached_property
    def food(self) -> DataFrame:
        return self.cleaned(FOOD)

    @cached_property
    def restaurants(self) -> DataFrame:
        return self.cleaned(RESTAURANT)

    @cached_property
    def menu(self) -> DataFrame:
        return self.cleaned(MENU)

    @cached_property
    def users(self) -> DataFrame:
        return self.cleaned(USERS)

    @cached_property
    def orders(self) -> DataFrame:
        return self.cleaned(ORDERS)

    @cached_property
    def numbered_orders(self) -> DataFrame:
        """Cleaned orders with the serial_no column retained."""
        return cleaning.clean_values(self.raw(ORDERS), ORDERS, self.run_date)

    @cached_property
    def spread_orders(self) -> DataFrame:
        """`numbered_orders` partitioned across all cores, for jobs that enrich and write them."""
        return cleaning.clean_values(
            repartition_if_needed(self.raw(ORDERS), "serial_no"), ORDERS, self.run_date
        )

    @cached_property
    def dated_orders(self) -> DataFrame:
        """The subset of `numbered_orders` with a valid order date in the source."""
        return cleaning.dated_orders(self.raw(ORDERS))

    @cached_property
    def feed_orders(self) -> DataFrame:
        """Cleaned, deduplicated orders from the feed."""
        return cleaning.clean(
            drop_redeliveries(self.raw(ORDER_FEED)), ORDERS, self.run_date
        )

    @cached_property
    def menu_master(self) -> DataFrame:
        return masters.menu_restaurant_master(
            self.menu, self.food, self.restaurants, keys_like=self.raw(MENU)
        )

    @cached_property
    def orders_users_master(self) -> DataFrame:
        return masters.orders_users_master(
            self.spread_orders.drop("serial_no"), self.users
        )

    @cached_property
    def complete_master(self) -> DataFrame:
        orders_df = self.spread_orders.drop("serial_no")
        return masters.enrich_orders(orders_df, self.users, self.restaurants)

    def _read(self, dataset: str, columns: Mapping[str, str]) -> DataFrame:
        return self.spark.read.schema(as_ddl(columns)).parquet(self._path(dataset))

    def _path(self, dataset: str) -> str:
        return files.join(self.folder, f"{dataset}.parquet")
