"""Tests that bucketed tables join without a shuffle and give the same rows as unbucketed ones."""

import pytest
from pyspark.sql import functions as F

from mealmart.operators import buckets, summaries
from mealmart.plans import tables
from mealmart.plans.transform import run_transform, transform_snapshot
from mealmart.runtime import scratch
from mealmart.schemas import FOOD, MENU, ORDERS, RESTAURANT, USERS
from mealmart.session import temporary_settings
from mealmart.sinks.parquet import store
from mealmart.sources.snapshot import CLOSING_DATE, Snapshot
from tests.support.builders import (
    get_data_file_mtimes,
    get_final_plan,
    write_csv_export,
)
from tests.support.comparison import assert_same_rows
from tests.test_data_volume import pseudorandom_int, total_shuffle_write

pytestmark = pytest.mark.usefixtures("as_if_large")

N_ORDERS, N_ENTRIES = 6000, 4000


def uneven(seed, n_keys):
    """Return a skewed join key column: about half the keys are 0, some null and some unmatched."""
    return F.when(pseudorandom_int(-seed, 2) == 0, 0).otherwise(
        F.nullif(pseudorandom_int(seed, n_keys + 3), F.lit(1))
    )


@pytest.fixture(scope="module")
def uneven_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("uneven")
    row_id = F.col("id")
    order_exprs = {
        "r_id": uneven(1, 50),
        "user_id": uneven(2, 200),
        "sales_amount": row_id,
    }
    table_specs = {
        FOOD: (60, {"f_id": row_id, "item": row_id}),
        RESTAURANT: (50, {"id": row_id, "name": row_id}),
        USERS: (200, {"user_id": row_id, "name": row_id}),
        MENU: (
            N_ENTRIES,
            {"menu_id": row_id, "r_id": uneven(1, 50), "f_id": uneven(2, 60)},
        ),
        ORDERS: (N_ORDERS, order_exprs),
    }
    for entity, (n_rows, exprs) in table_specs.items():
        exprs = {"serial_no": row_id, **exprs}
        columns = (
            exprs.get(c, F.lit(None)).cast(t).alias(c)
            for c, t in entity.columns.items()
        )
        df = spark.range(0, n_rows, 1, 2).select(*columns)
        store(df, str(data_dir / f"{entity.dataset}.parquet"))
    return str(data_dir)


def built(output, table):
    return table.build(*map(output.read, table.inputs))


def test_resumed_run_enriches_existing_orders_without_shuffle(
    spark, configure, uneven_dir, tmp_path
):
    dirs = (
        write_csv_export(spark, uneven_dir, tmp_path / "in"),
        str(tmp_path / "it's out"),
    )
    run_transform(spark, *dirs, CLOSING_DATE, derived=[])
    resumed = run_transform(spark, *dirs, CLOSING_DATE, derived=[], resume=True)
    assert set(resumed.outcomes.values()) == {"kept"}
    master_df = built(resumed, tables.ORDERS_USERS_MASTER)
    assert total_shuffle_write(master_df, "Records") == 0
    assert_same_rows(master_df, Snapshot(spark, uneven_dir).orders_users_master)
    # Force one task per file to mimic the scan of a large table.
    configure({"spark.sql.files.openCostInBytes": "128m"})
    partition_counts = master_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(count for _, count in partition_counts) < 0.45 * N_ORDERS
    assert spark.sql("SHOW TABLES LIKE 'mealmart_buckets_*'").isEmpty()


def test_writes_one_file_per_bucket_when_buckets_exceed_file_limit(
    spark, tmp_path, monkeypatch
):
    df = spark.range(0, 200, 1, 4)
    bucket_spec = buckets.BucketSpec(3, "id", "id")
    buckets.store(df, str(tmp_path), bucket_spec)
    monkeypatch.setattr(buckets, "_MAX_FILES_PER_TASK", 2)
    assert_same_rows(buckets.store(df, str(tmp_path), bucket_spec), df)
    assert len(get_data_file_mtimes(tmp_path)) == 3


@pytest.fixture(scope="module")
def transformed(spark, uneven_dir):
    with scratch.scope(spark):
        with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            output = transform_snapshot(spark, uneven_dir, [tables.ORDERS_USERS_MASTER])
        yield output


def test_enriched_orders_join_restaurants_without_shuffle(
    spark, uneven_dir, transformed
):
    master_df = built(transformed, tables.COMPLETE_MASTER)
    assert total_shuffle_write(master_df, "Records") == 0
    assert_same_rows(master_df, Snapshot(spark, uneven_dir).complete_master)


def test_non_skewed_customers_are_aggregated_without_shuffle(
    spark, uneven_dir, transformed
):
    summary_df = built(transformed, tables.USER_BEHAVIOR_SUMMARY)
    snapshot = Snapshot(spark, uneven_dir)
    assert total_shuffle_write(summary_df, "Records") < N_ORDERS / 8
    assert_same_rows(
        summary_df, summaries.user_behavior_summary(snapshot.orders, snapshot.users)
    )


def test_menu_is_shuffled_once_for_two_joins(spark, uneven_dir, transformed):
    master_df = built(transformed, tables.MENU_MASTER)
    assert total_shuffle_write(master_df, "Records") < 1.1 * N_ENTRIES
    assert_same_rows(master_df, Snapshot(spark, uneven_dir).menu_master)


def test_orders_join_users_without_sort(transformed):
    assert "Sort" not in get_final_plan(built(transformed, tables.ORDERS_USERS_MASTER))


def test_lower_task_memory_reduces_bucket_and_split_sizes(
    spark, uneven_dir, monkeypatch
):
    def read_orders():
        return Snapshot(spark, uneven_dir).raw(ORDERS)

    n_buckets = buckets.estimate_bucket_count([read_orders()])
    n_splits = read_orders().rdd.getNumPartitions()
    monkeypatch.setattr(buckets, "task_memory", lambda _: 10_000, raising=False)
    assert buckets.estimate_bucket_count([read_orders()]) > n_buckets
    with buckets.limit_partition_sizes(spark):
        assert read_orders().rdd.getNumPartitions() > n_splits
    assert read_orders().rdd.getNumPartitions() == n_splits
