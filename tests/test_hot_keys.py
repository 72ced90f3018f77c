"""Test generic operators against plain Spark on skewed data (one key has a third of the rows)."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from mealmart.operators.dedup import first_per_key
from mealmart.operators.frames import create_local_df
from mealmart.operators.joins import lookup, tiled_join
from mealmart.operators.partitioning import split_hot_keys, repartition_if_needed
from mealmart.operators.sequences import Sequences
from mealmart.schemas import FOOD, MENU, ORDERS, RESTAURANT, USERS
from mealmart.sinks.parquet import store
from mealmart.sources.snapshot import Snapshot
from tests.support.builders import get_final_plan
from tests.support.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def uneven(spark, n_rows, hot_key=7):
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id") % 500)
    return spark.range(0, n_rows, 1, 8).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )


def max_rows_per_task(df):
    partition_counts = df.groupBy(F.spark_partition_id()).count().collect()
    return max((count for _, count in partition_counts), default=0)


@pytest.mark.parametrize(
    ("how", "hot_key", "match_nulls"),
    [
        ("left", 7, False),
        ("left", None, False),
        ("inner", 7, False),
        ("inner", None, True),
        ("left_semi", 7, False),
        ("left_anti", None, True),
    ],
)
def test_lookup_splits_hot_key(spark, how, hot_key, match_nulls):
    df = uneven(spark, 60_000, hot_key)
    lookup_df = first_per_key(uneven(spark, 400), "key", ["value"]).toDF(
        "key", "detail"
    )
    aggs = (F.count("*"), F.max("value"))
    joined_df = lookup(df, lookup_df, "key", how, match_nulls)
    assert max_rows_per_task(joined_df.where(F.col("key").eqNullSafe(hot_key))) < 12_000
    actual = joined_df.groupBy("key").agg(*aggs)
    assert_same_rows(actual, df.join(lookup_df, "key", how).groupBy("key").agg(*aggs))


@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookup_splits_non_nullable_hot_key(spark, match_nulls):
    df = uneven(spark, 60_000).withColumn("key", F.coalesce("key", F.lit(0)))
    assert not df.schema["key"].nullable
    joined_df = lookup(df, df.select("key").distinct(), "key", "left_semi", match_nulls)
    assert max_rows_per_task(joined_df.where("key = 7")) < 12_000


@pytest.mark.parametrize("master", ["menu_master", "complete_master"])
def test_master_tables_split_hot_keys_without_aqe(spark, configure, tmp_path, master):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 200)
    tables = {
        FOOD: (200, {"f_id": F.col("id")}),
        RESTAURANT: (200, {"id": F.col("id")}),
        USERS: (200, {"user_id": F.col("id")}),
        MENU: (30_000, {"menu_id": F.col("id"), "r_id": key, "f_id": key}),
        ORDERS: (30_000, {"sales_amount": F.col("id"), "r_id": key, "user_id": key}),
    }
    for entity, (n_rows, exprs) in tables.items():
        exprs = {"serial_no": F.col("id"), **exprs}
        columns = (
            exprs.get(c, F.lit(None)).cast(t).alias(c)
            for c, t in entity.columns.items()
        )
        path = tmp_path / f"{entity.dataset}.parquet"
        spark.range(0, n_rows, 1, 1).select(*columns).write.parquet(str(path))
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    )
    df = getattr(Snapshot(spark, str(tmp_path)), master)
    assert max_rows_per_task(df) < df.count() / 10


def test_key_filter_is_pushed_down_to_both_sides_of_salted_lookup(spark, tmp_path):
    df = store(uneven(spark, 60_000), str(tmp_path / "rows"))
    lookup_df = store(df.select("key").distinct(), str(tmp_path / "table"))
    plan = get_final_plan(lookup(df, lookup_df, "key", "inner").where("key = 8"))
    assert (
        "_slice_no" in plan
        and plan.count("EqualTo(key,8)") == plan.count("IsNotNull(key)") == 2
    )


def test_lookup_is_null_safe_only_when_requested(spark):
    df = create_local_df(spark, [(None,), (0,)], "key int")
    lookup_df = create_local_df(spark, [(None, "found")], "key int, detail string")
    assert_same_rows(lookup(df, lookup_df, "key"), [(None, None), (0, None)])
    assert_same_rows(
        lookup(df, lookup_df, "key", match_nulls=True), [(None, "found"), (0, None)]
    )


def test_first_per_key_reduces_before_shuffle(spark):
    plan = get_final_plan(first_per_key(uneven(spark, 1000), "key", ["value"]))
    assert "1, Partial" in plan[plan.index("Exchange") :]


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    left = uneven(spark, 900)
    right = uneven(spark, 600).toDF("key", "other")
    joined_df = tiled_join(left, right, "key", tile=20)
    assert_same_rows(joined_df, left.join(right, "key"))
    partition_counts = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_counts) < sum(partition_counts) / 4


@pytest.mark.parametrize("hot_key", [7, None])
def test_split_hot_keys_isolates_only_hot_keys(spark, hot_key):
    df = uneven(spark, 3000, hot_key)
    non_hot_df, hot_df = split_hot_keys(df, ["key"])
    assert_same_rows(hot_df, df.where(F.col("key").eqNullSafe(hot_key)))
    assert_same_rows(non_hot_df.union(hot_df), df)
    assert split_hot_keys(non_hot_df, ["key"]).hot is None


def test_repartitions_only_when_input_has_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    parallel_df = spark.range(0, 1000, 1, cores)
    single_partition_df = spark.range(0, 1000, 1, 1)
    assert repartition_if_needed(parallel_df, "id") is parallel_df
    assert (
        "REBALANCE" in get_final_plan(repartition_if_needed(single_partition_df, "id"))
    ) == (cores > 2)


def test_sequences_match_window_functions_across_slice_boundaries(spark):
    df = uneven(spark, 3000).withColumn("amount", F.col("value") % 100)
    sequences = Sequences.of(df, "key", ["value"])
    assert sequences.sliced.where("key = 7").select("_slice").distinct().count() >= 3

    # The filter leaves the hot key's middle slices empty.
    predicate = F.abs("value") > 2**62
    result = (
        sequences.where(predicate)
        .with_previous("before", F.col("amount"))
        .with_next("after", F.col("amount"))
        .with_running_total("so_far", F.col("amount"))
    )
    window = Window.partitionBy("key").orderBy("value")
    expected_cols = [func("amount").over(window) for func in (F.lag, F.lead, F.sum)]
    assert_same_rows(result.rows, df.where(predicate).select("*", *expected_cols))
