"""Partitioning and data skew helpers. These affect performance only, never results."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.operators.joins import lookup
from mealmart.runtime.scratch import materialize

# Session config key and default for the maximum rows per key that a single task may sort.
HOT_KEY_ROWS_CONF = "spark.mealmart.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = "20000"
# Spark's reserved memory per JVM heap.
_RESERVED_HEAP_BYTES = 300 * 2**20


class KeySplit(NamedTuple):
    """Input rows split into two disjoint sets. `hot` is None if there are no hot keys."""

    ordinary: DataFrame
    hot: DataFrame | None


def split_hot_keys(rows: DataFrame, key_columns: Sequence[str]) -> KeySplit:
    """Separate rows with hot keys from those that a regular window can process.

    Skew handling costs several shuffles, which this split avoids for most rows. `rows` is
    recomputed for each output, so it should be cheap to compute. Null is treated as a regular key.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_CONF, _DEFAULT_HOT_KEY_ROWS)
    )
    key_counts = rows.groupBy(*key_columns).agg(F.count("*").alias("_n_rows"))
    hot_keys = materialize(
        key_counts.where(F.col("_n_rows") > threshold).select(*key_columns), "hot-keys"
    )
    if hot_keys.isEmpty():
        return KeySplit(rows, None)
    return KeySplit(
        ordinary=lookup(rows, hot_keys, key_columns, "left_anti", match_nulls=True),
        hot=lookup(rows, hot_keys, key_columns, "left_semi", match_nulls=True),
    )


def repartition_if_needed(scan_df: DataFrame, column: str) -> DataFrame:
    """Rebalance a file scan by `column` if it would leave most cores idle.

    A compressed CSV file, or a densely packed Parquet file, is read by one task. Enriching and
    writing its rows costs far more than one shuffle. A scan with enough input splits, as any
    large table has, is returned unchanged.
    """
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.hint("rebalance", column)
        if 2 * scan_df.rdd.getNumPartitions() < cores
        else scan_df
    )


def scanned_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the largest source table in the plan of `rows`, or 0 if none."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    relation_nodes = (node for node in nodes if node.nodeName() == "LogicalRelation")
    return max((node.relation().sizeInBytes() for node in relation_nodes), default=0)


def task_memory(spark: SparkSession) -> int:
    """Estimate the execution memory per task, in bytes, when all cores are busy."""
    sc = spark.sparkContext
    if sc.master.split("[")[0] == "local":
        heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
        n_executors = 1
    else:
        scala_sc = sc._jsc.sc()
        heap_bytes = scala_sc.executorMemory() * 2**20
        n_executors = max(len(scala_sc.statusTracker().getExecutorInfos()) - 1, 1)
    memory_fraction = float(sc.getConf().get("spark.memory.fraction", "0.6"))
    return int(
        (heap_bytes - _RESERVED_HEAP_BYTES)
        * memory_fraction
        * n_executors
        / sc.defaultParallelism
    )
