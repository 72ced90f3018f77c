"""Deterministic previews of the first few cleaned rows.

Each task keeps only its local top N rows, which avoids a global sort.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PREVIEW_SIZE = 5

_ORDER_COLUMNS = ("user_id", "r_id", "sales_amount")


def preview_menu(menu: DataFrame, size: int = PREVIEW_SIZE) -> DataFrame:
    return (
        menu.select("menu_id", "r_id", "f_id", "price").orderBy("menu_id").limit(size)
    )


def preview_orders(orders: DataFrame, size: int = PREVIEW_SIZE) -> DataFrame:
    projected_df = orders.select(*_ORDER_COLUMNS)
    return projected_df.orderBy(*map(F.asc_nulls_last, _ORDER_COLUMNS)).limit(size)


def preview_rows(
    menu: DataFrame, orders: DataFrame, size: int = PREVIEW_SIZE
) -> DataFrame:
    """Union the menu and order previews, numbering rows per table. Missing columns are null."""
    previews = (
        preview_menu(menu, size)
        .select(F.lit("menu").alias("table_name"), "*")
        .unionByName(
            preview_orders(orders, size).withColumn("table_name", F.lit("orders")),
            allowMissingColumns=True,
        )
    )
    sort_order = map(F.asc_nulls_last, ("menu_id", *_ORDER_COLUMNS))
    row_no = F.row_number().over(Window.partitionBy("table_name").orderBy(*sort_order))
    return previews.select("table_name", row_no.alias("row_no"), *previews.columns[1:])
