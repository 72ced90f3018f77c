"""Deterministic deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    top_n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `top_n` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit in every map task before the shuffle, so even a heavily skewed key
    sends only a few rows per task to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= top_n)


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each non-null key, according to `order_by`."""
    return top_per_key(
        df.where(F.col(key).isNotNull()), [key], order_by, 1, "_rank"
    ).drop("_rank")


def latest_per_key(updates: DataFrame, key: str) -> DataFrame:
    """Return the latest feed row per key by export time, breaking ties by highest row number."""
    return first_per_key(updates, key, [F.desc("exported_at"), F.desc("serial_no")])


def drop_redeliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate a feed. Streams are deduplicated across all deliveries, with no watermark.

    Rows with the same serial_no are identical. Streams deduplicate on that column alone to keep
    state small. Batches compare whole rows, which Spark can do without a sort.
    """
    return feed.dropDuplicates(["serial_no"]) if feed.isStreaming else feed.distinct()
