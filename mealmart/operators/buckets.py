"""Bucketed Parquet directories, for shuffle-free joins and aggregations on the bucket key.

A shuffled row takes about three times the bytes of a stored one, so a table that is written anyway
can be bucketed by its next join key. The output remains a plain Parquet directory. It is only
registered in the catalog temporarily, as an external table, so dropping it leaves the files intact.
"""

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.operators.joins import is_broadcastable, key_census
from mealmart.operators.partitioning import scanned_bytes, task_memory
from mealmart.runtime import files
from mealmart.session import temporary_settings

# Bytes of task memory needed to sort one compressed byte of, respectively, a table widened by a
# join, a plain file scan and a shuffle.
_WIDENED_GROWTH = 48
_SCANNED_GROWTH = 24
_SHUFFLED_GROWTH = 12
# Up to this many buckets, each task writes one file per bucket. Above it, rows are shuffled first.
_MAX_FILES_PER_TASK = 200
# A key is hot if this many keys of its size would fill a bucket.
_HOT_KEYS_PER_BUCKET = 4


class BucketSpec(NamedTuple):
    """Bucketing layout: `n_buckets` buckets hashed on `key`, with each file sorted by `order`."""

    n_buckets: int
    key: str
    order: str


_bucketed_scans: WeakKeyDictionary[DataFrame, tuple[str, BucketSpec]] = (
    WeakKeyDictionary()
)


def estimate_bucket_count(sources: Iterable[DataFrame]) -> int | None:
    """Estimate the bucket count for tables built from `sources`, or None if all are broadcastable.

    A bucket must fit in task memory after a join widens it, as a spill costs as much as a shuffle.
    """
    largest = max(sources, key=scanned_bytes)
    if is_broadcastable(largest):
        return None
    spark = largest.sparkSession
    cores = spark.sparkContext.defaultParallelism
    min_buckets = scanned_bytes(largest) * _WIDENED_GROWTH / task_memory(spark)
    return cores * max(math.ceil(min_buckets / cores), 1)


def limit_partition_sizes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap scan and shuffle partition sizes at what a task can sort in memory.

    Session settings that are already lower are left unchanged.
    """

    def get_conf_bytes(name: str) -> int:
        return spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(
            spark.conf.get(name)
        )

    memory = task_memory(spark)
    limits = {
        "spark.sql.files.maxPartitionBytes": memory // _SCANNED_GROWTH,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": memory // _SHUFFLED_GROWTH,
    }
    overrides = {
        name: str(limit)
        for name, limit in limits.items()
        if limit < get_conf_bytes(name)
    }
    return temporary_settings(spark, overrides)


def store(df: DataFrame, path: str, spec: BucketSpec) -> DataFrame:
    """Overwrite `path` with `df` as bucketed Parquet and return a scan of the written data."""
    spark = df.sparkSession
    if spec.n_buckets > _MAX_FILES_PER_TASK:
        df = df.hint("rebalance", spec.n_buckets, spec.key)
    writer = (
        files.parquet_writer(df).bucketBy(spec.n_buckets, spec.key).sortBy(spec.order)
    )
    with _temp_table_name(spark) as name:
        writer.saveAsTable(
            name, "parquet", "overwrite", path=files.qualify_path(spark, path)
        )
    return register_bucketed_scan(
        spark.read.schema(df.schema).parquet(path), path, spec
    )


def register_bucketed_scan(scan: DataFrame, path: str, spec: BucketSpec) -> DataFrame:
    """Register `scan` as bucketed. `path` must hold exactly what `store` wrote with this spec."""
    _bucketed_scans[scan] = (path, spec)
    return scan


def split_for_bucketed_join(
    df: DataFrame, key: str, table: DataFrame, table_key: str | None = None
) -> list[tuple[DataFrame, DataFrame]]:
    """Split `df` and `table` by join key into (left, right) pairs that can be joined directly.

    Regular keys use a bucketed join. Null and hot keys would cause straggler tasks, so their rows
    are read in ordinary file splits and the few matching rows of `table` are broadcast.

    Return an empty list unless both sides are bucketed on their join keys with equal bucket counts.
    """
    table_key = table_key or key
    if df not in _bucketed_scans or table not in _bucketed_scans:
        return []
    (_, left_spec), (_, right_spec) = _bucketed_scans[df], _bucketed_scans[table]
    if (left_spec.key, right_spec.key, left_spec.n_buckets) != (
        key,
        table_key,
        right_spec.n_buckets,
    ):
        return []
    left_bucketed = _read_bucketed(df)
    right_bucketed = _read_bucketed(table)
    if left_bucketed is None or right_bucketed is None:
        return []

    def hash_key(column: str) -> Column:
        return F.xxhash64(F.col(column).try_cast(df.schema[key].dataType))

    hot_keys, _ = key_census(
        df, hash_key(key), _HOT_KEYS_PER_BUCKET * left_spec.n_buckets
    )

    def is_null_or_hot(column: str) -> Column:
        return F.isnull(column) | hash_key(column).isin(list(hot_keys))

    # A sort-merge join clusters rows by key, so the joined columns compress well. Data already
    # sorted by the key uses a hash join to avoid the sort and its memory cost.
    join_hint = "shuffle_hash" if left_spec.order == key else "merge"
    return [
        (left_bucketed.where(~is_null_or_hot(key)), right_bucketed.hint(join_hint)),
        (
            df.where(is_null_or_hot(key)),
            F.broadcast(table.where(is_null_or_hot(table_key))),
        ),
    ]


def _read_bucketed(scan: DataFrame) -> DataFrame | None:
    """Re-read `scan` with bucketing metadata, or return None if its size on disk has changed."""
    spark, (path, spec) = scan.sparkSession, _bucketed_scans[scan]
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({scan.schema.toDDL()}) USING parquet "
            f"CLUSTERED BY (`{spec.key}`) INTO {spec.n_buckets} BUCKETS LOCATION '{location}'"
        )
        df = spark.table(name)
    return df if scanned_bytes(df) == scanned_bytes(scan) else None


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"mealmart_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
