"""Tests that jobs do not shuffle or write more data than necessary."""

from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.sql import functions as F

from mealmart.analytics import customers
from mealmart.models.recommendations import recommend_unvisited
from mealmart.operators import joins
from mealmart.plans import tables
from mealmart.schemas import FOOD, MENU, ORDERS, RESTAURANT, USERS
from mealmart.sinks.keyed import KeyedTable
from mealmart.sinks.parquet import store
from mealmart.sources.snapshot import Snapshot
from tests.support.builders import get_data_file_mtimes, get_final_plan, stop
from tests.support.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_codecs(directory):
    footers = map(pyarrow.parquet.read_metadata, get_data_file_mtimes(directory))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def pseudorandom_int(seed, upper_bound):
    return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(upper_bound))


def total_shuffle_write(df, unit):
    """Execute `df` and return its total shuffle write in `unit` ("Records" or "Bytes")."""

    def sum_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        is_shuffle = node.nodeName() == "Exchange"
        children = node.children()
        written = (
            node.metrics().apply(f"shuffle{unit}Written").value() if is_shuffle else 0
        )
        return written + sum(
            sum_subtree(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    """Write a snapshot in which 40 customers place repeat orders at 10 restaurants."""
    data_dir = tmp_path_factory.mktemp("busy")
    table_specs = {
        FOOD: (10, {"f_id": F.col("id")}),
        RESTAURANT: (9, {"id": F.col("id")}),
        USERS: (39, {"user_id": F.col("id")}),
        MENU: (
            200,
            {
                "menu_id": F.col("id"),
                "r_id": pseudorandom_int(1, 10),
                "f_id": pseudorandom_int(2, 11),
            },
        ),
        ORDERS: (
            2000,
            {"r_id": pseudorandom_int(1, 10), "user_id": pseudorandom_int(2, 40)},
        ),
    }
    for entity, (n_rows, exprs) in table_specs.items():
        exprs = {"serial_no": F.col("id"), **exprs}
        columns = (
            exprs.get(c, F.lit(None)).cast(t).alias(c)
            for c, t in entity.columns.items()
        )
        store(
            spark.range(n_rows).select(*columns),
            str(data_dir / f"{entity.dataset}.parquet"),
        )
    return str(data_dir)


def test_tables_use_zstd_unless_session_sets_codec(spark, configure, tmp_path):
    store(spark.range(100), str(tmp_path / "default"))
    configure({"spark.sql.parquet.compression.codec": "snappy"})
    store(spark.range(100), str(tmp_path / "named"))
    assert (get_codecs(tmp_path / "default"), get_codecs(tmp_path / "named")) == (
        {"ZSTD"},
        {"SNAPPY"},
    )


def test_recommendation_scoring_does_not_shuffle_candidates(spark, tmp_path):
    pairs = spark.range(8000).select(
        pseudorandom_int(1, 2000).alias("user_id"),
        pseudorandom_int(2, 600).alias("r_id"),
    )
    visits = store(pairs.distinct(), str(tmp_path / "visits"))
    markets = spark.range(600).selectExpr("id AS r_id", "id % 6 AS market_id")
    recommendations = recommend_unvisited(visits, markets, 5)
    assert recommendations.count() == 5 * visits.select("user_id").distinct().count()
    assert total_shuffle_write(recommendations, "Records") < 15 * 8000


@pytest.mark.parametrize("n_buckets", [1, 2])
def test_read_after_merge_preserves_row_clustering(
    spark, configure, tmp_path, n_buckets
):
    configure({"spark.sql.shuffle.partitions": "64"})
    detail = F.sha2(F.floor(F.col("id") / 32).cast("string"), 512).alias("detail")
    df = spark.range(0, 20_000, 1, 2).select(
        F.nullif("id", F.lit(0)).alias("key"), detail
    )
    table = KeyedTable.create(
        df, str(tmp_path / "table"), ["key"], min_buckets=n_buckets
    )
    updates_df = df.where("key IS NULL OR key % 100 = 63").withColumn(
        "detail", F.lit("new")
    )
    table.merge(updates_df, delete=df.where("key % 100 = 64"))
    assert_same_rows(
        table.read(), df.where("key % 100 NOT IN (63, 64)").union(updates_df)
    )
    assert total_shuffle_write(table.read(), "Bytes") < 70 * 20_000


def test_hot_key_detection_does_not_recompute_cleaned_menu(
    spark, busy_dir, monkeypatch
):
    scanned_dfs = []
    monkeypatch.setattr(joins, "_slices_per_key", lambda df, _: scanned_dfs.append(df))
    assert not Snapshot(spark, busy_dir).menu_master.isEmpty()
    assert ["Exchange" in get_final_plan(df) for df in scanned_dfs] == [False, False]


def test_reorder_metrics_parallelism_scales_with_order_count(spark, monkeypatch):
    monkeypatch.setattr(customers, "_ORDERS_PER_TASK", 100, raising=False)
    orders = spark.range(4000).selectExpr(
        "greatest(id DIV 4, 99) AS user_id",
        "id % 2 AS r_id",
        "date_add(DATE '2000-01-01', CAST(id AS int)) AS order_date",
    )
    metrics_df = customers.compute_reorder_metrics(orders)
    non_skewed_rows = [(user_id, 4, 4, 1.0, 1, 0.5, 1) for user_id in range(100, 1000)]
    assert_same_rows(metrics_df, [(99, 400, 400, 1.0, 1, 0.995, 1), *non_skewed_rows])
    partition_counts = metrics_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(count for _, count in partition_counts) < 60
