"""Feed quality metrics: daily volume, late-arriving data and distribution drift."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealmart.functions.dates import truncate_to_month
from mealmart.functions.measures import is_base_currency, fill_null
from mealmart.operators import cleaning, ranking
from mealmart.operators.dedup import drop_redeliveries
from mealmart.operators.frames import union_all
from mealmart.schemas import ORDERS, Feed

# Quantities at or above this value are grouped into power-of-two buckets, such as '16-31'.
_MIN_BINNED_QUANTITY = 16


def daily_deliveries(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count distinct, redelivered and incomplete rows per feed and export day.

    A missing or low-volume day reveals a failed export before it shows in downstream totals.
    """
    return union_all(_summarize_feed_by_day(df, feed) for feed, df in feeds.items())


def order_lateness(order_feed: DataFrame) -> DataFrame:
    """Return the distribution of order arrival delays, in days, per export month.

    Early orders have a negative delay. `share_arrived` is the cumulative share of the month's
    orders, which shows how complete a day would be if it were closed after that many days.
    """
    export_date = F.to_date("exported_at")
    delays = drop_redeliveries(cleaning.dated_orders(order_feed)).select(
        truncate_to_month(export_date).alias("export_month"),
        F.datediff(export_date, "order_date").alias("days_late"),
    )
    return ranking.distribution(delays, ["export_month"], "days_late").select(
        "export_month",
        "days_late",
        F.col("n_equal").alias("n_orders"),
        ((F.col("n_below") + F.col("n_equal")) / F.col("n_values")).alias(
            "share_arrived"
        ),
    )


def order_drift(raw_orders: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Compare the distributions of bucketed order features between the full export and the feed.

    `trait_drift` is the feature's population stability index (PSI). Values above about 0.1 suggest
    a change in the business or the source system, such as a new date format or unit for amounts.
    """
    features = {
        "currency": F.when(is_base_currency(), "home").otherwise("other"),
        "portions": _quantity_bucket(F.col("sales_qty")),
        "amount_digits": F.length(F.col("sales_amount").cast("string")).cast("string"),
        "weekday": fill_null(F.dayname("order_date"), "undated"),
        "customer": F.when(F.isnull("user_id"), "guest").otherwise("account"),
    }
    all_orders = raw_orders.unionByName(
        drop_redeliveries(order_feed), allowMissingColumns=True
    )
    source_filters = {
        "n_export": F.isnull("exported_at"),
        "n_feed": F.isnotnull("exported_at"),
    }
    counts = (
        cleaning.clean_values(all_orders, ORDERS)
        .groupBy(*(feature.alias(name) for name, feature in features.items()))
        .agg(
            *(
                F.count_if(condition).alias(count_col)
                for count_col, condition in source_filters.items()
            )
        )
        .unpivot(list(source_filters), list(features), "trait", "bucket")
        .groupBy("trait", "bucket")
        .agg(*(F.sum(count_col).alias(count_col) for count_col in source_filters))
    )
    # Add-one smoothing keeps the PSI finite when a bucket is empty.
    feature_window = Window.partitionBy("trait")
    export_share, feed_share = (
        (F.col(count_col) + 1) / F.sum(F.col(count_col) + 1).over(feature_window)
        for count_col in source_filters
    )
    psi_terms = counts.withColumn(
        "part", (feed_share - export_share) * F.log(feed_share / export_share)
    )
    return psi_terms.withColumn("trait_drift", F.sum("part").over(feature_window)).drop(
        "part"
    )


def _quantity_bucket(quantity: Column) -> Column:
    lower_bound = F.pow(2, F.length(F.bin(quantity)) - 1).cast("bigint")
    range_label = F.format_string("%d-%d", lower_bound, 2 * lower_bound - 1)
    return F.when(quantity < _MIN_BINNED_QUANTITY, quantity.cast("string")).otherwise(
        range_label
    )


def _summarize_feed_by_day(df: DataFrame, feed: Feed) -> DataFrame:
    delivery_counts = df.groupBy(
        "serial_no",
        F.to_date("exported_at").alias("export_day"),
        cleaning.has_any_null(feed.entity.needed).alias("is_incomplete"),
    ).agg(F.count("*").alias("n_copies"))
    return delivery_counts.groupBy(F.lit(feed.dataset).alias("feed"), "export_day").agg(
        F.count("*").alias("n_rows"),
        F.sum(F.col("n_copies") - 1).alias("n_redelivered"),
        F.count_if("is_incomplete").alias("n_incomplete"),
    )
