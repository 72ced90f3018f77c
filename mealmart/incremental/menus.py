"""Incremental menu updates: the current menu, its summary, and the price change log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.incremental import versions
from mealmart.operators import cleaning, summaries
from mealmart.operators.dedup import drop_redeliveries
from mealmart.operators.sequences import Sequences
from mealmart.runtime import files, scratch
from mealmart.schemas import MENU
from mealmart.sinks.keyed import KeyedTable


@dataclass(frozen=True)
class MenuStore:
    """The cleaned menu and its per-restaurant summary, stored together and kept in sync."""

    menu: KeyedTable
    summary: KeyedTable

    @classmethod
    def open(cls, folder: str, initial_menu: DataFrame) -> "MenuStore":
        """Open the store in `folder`, creating any missing table from `initial_menu`."""

        def get_or_create_table(
            name: str, initial_df: DataFrame, key: str
        ) -> KeyedTable:
            spark = initial_df.sparkSession
            path = files.join(folder, name)
            if KeyedTable.exists(spark, path):
                return KeyedTable(spark, path)
            return KeyedTable.create(initial_df, path, [key])

        menu = get_or_create_table(
            "menu", versions.as_exported(initial_menu), "menu_id"
        )
        return cls(
            menu,
            get_or_create_table(
                "summary", summaries.restaurant_menu_summary(menu.read()), "r_id"
            ),
        )

    def apply(self, updates: DataFrame) -> None:
        """Merge a batch of updates, recomputing the summary only for the affected restaurants.

        The summary must be written first. Writing the menu overwrites a moved entry's previous
        restaurant, so in the reverse order a job that failed between the writes could not recover.
        """
        with scratch.scope(updates.sparkSession):
            changed = versions.pending_updates(self.menu, updates, MENU)
            if changed.isEmpty():
                return
            upserts = changed.drop("before")
            new_and_old_ids = F.explode(F.array_compact(F.array("r_id", "before.r_id")))
            affected = changed.select(new_and_old_ids.alias("r_id")).distinct()
            menu_ids = self.summary.read(affected).select(
                F.explode("menu_ids").alias("menu_id")
            )
            existing_entries = self.menu.read(scratch.materialize(menu_ids, "entries"))
            merged = existing_entries.join(upserts, "menu_id", "left_anti").unionByName(
                upserts
            )
            self.summary.merge(
                summaries.restaurant_menu_summary(merged), delete=affected
            )
            self.menu.merge(upserts)


def detect_price_changes(menu: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updates whose price differs from the menu entry's last known price.

    A price of 0 means unknown and is skipped, so it neither counts as a change nor masks one.
    """
    valid_updates = drop_redeliveries(cleaning.drop_incomplete_rows(updates, MENU))
    new_prices = scratch.materialize(
        cleaning.clean_values(valid_updates, MENU).drop("f_id", "cuisine"), "prices"
    )
    initial = menu.join(new_prices.select("menu_id").distinct(), "menu_id", "left_semi")
    prices = new_prices.unionByName(
        initial.select("menu_id", "price"), allowMissingColumns=True
    )
    history = Sequences.of(
        prices.where(F.col("price") > 0), "menu_id", ["exported_at", "serial_no"]
    )
    return (
        history.with_previous("old_price", F.col("price"))
        .rows.where(F.col("price") != F.col("old_price"))
        .select(
            "serial_no",
            "menu_id",
            "r_id",
            "exported_at",
            "old_price",
            F.col("price").alias("new_price"),
            (F.col("price") / F.col("old_price")).alias("price_ratio"),
        )
    )
