"""Joins that handle skewed keys."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmart.functions.measures import fill_null
from mealmart.operators.frames import union_all, unique_column_name
from mealmart.runtime.scratch import materialize

# Hot keys are detected from a sample and must reach a minimum count in it. Sampling only affects
# how rows are partitioned, never the join result.
_SKEW_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_OCCURRENCES = 8
_MAX_HOT_KEYS = 500


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    spread_by: Sequence[str] = (),
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to `table` on columns of the same name, salting any skewed keys in `rows`.

    If either side is small, this is a plain join and no broadcast is forced. Otherwise a sampling
    job finds the keys, including null, that would exceed one shuffle partition. Their rows are
    salted, and the matching rows of `table` are replicated for each salt value. This does not rely
    on adaptive query execution (AQE), which misses skew in shuffles of over 2,000 partitions.

    Args:
        how: "left", "inner", "left_semi" or "left_anti".
        match_nulls: Use null-safe equality, so null keys match each other as in a groupBy.
        spread_by: Columns hashed into the salt, which should vary within a key. Defaults to all.
        keys_like: A cheaper DataFrame with a similar key distribution to sample instead of `rows`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if rows.isStreaming or is_broadcastable(table) or is_broadcastable(rows):
        return equi_join(rows, table, keys, how, match_nulls)

    key_fields = rows.select(*keys).schema.toNullable()
    key_hash = F.xxhash64(
        *(F.col(key.name).try_cast(key.dataType) for key in key_fields)
    )
    n_salts = _slices_per_key(rows if keys_like is None else keys_like, key_hash)
    if n_salts is None:
        return equi_join(rows, table, keys, how, match_nulls)

    salt_col = unique_column_name("_slice_no", rows, table)
    salted = rows.withColumn(salt_col, F.pmod(F.xxhash64(*spread_by or "*"), n_salts))
    replicated = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return equi_join(salted, replicated, [*keys, salt_col], how, match_nulls).drop(
        salt_col
    )


def equi_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join without skew handling, returning `rows` columns followed by non-key `table` columns."""
    key_aliases = {
        key: unique_column_name(f"_{key}_sought", rows, table) for key in keys
    }
    equality_op = "<=>" if match_nulls else "="
    condition = [
        F.expr(f"`{key}` {equality_op} `{alias}`") for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile: int = 1000
) -> DataFrame:
    """Perform a many-to-many inner join, salting large keys on both sides.

    AQE detects skew from a task's input size, so it misses small inputs that produce huge outputs.
    Each key's output is split into tiles of about `tile` by `tile` rows that are joined
    independently. Both inputs are read twice, so they should be cheap to compute.
    """
    sides = {"_left": left, "_right": right}
    tagged = union_all(
        rows.select(key, F.lit(side).alias("_side")) for side, rows in sides.items()
    )
    tile_counts = (
        tagged.groupBy(key)
        .agg(
            *(
                F.ceil(F.count_if(F.col("_side") == side) / tile).alias(side)
                for side in sides
            )
        )
        .where(F.col("_left") * F.col("_right") > 1)
    )
    tile_counts = materialize(tile_counts, "grids")

    def assign_tiles(this_side: str, other_side: str) -> DataFrame:
        rows = sides[this_side]
        return lookup(rows, tile_counts, key).select(
            *rows.columns,
            F.pmod(F.xxhash64(*rows.columns), fill_null(this_side, 1)).alias(this_side),
            F.explode(F.sequence(F.lit(0), fill_null(other_side, 1) - 1)).alias(
                other_side
            ),
        )

    join_keys = [key, *sides]
    tiled_left = assign_tiles("_left", "_right").repartition(
        get_shuffle_partitions(left), *join_keys
    )
    return tiled_left.join(assign_tiles("_right", "_left"), join_keys).drop(*sides)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the shuffle partition count. Passing it to `repartition` prevents AQE coalescing."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for `rows` is within the auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def key_census(
    rows: DataFrame, key_hash: Column, n_partitions: int
) -> tuple[dict[int, int], float]:
    """Sample `rows` to find hot keys that would each fill one of `n_partitions` equal partitions.

    Return their sampled counts by key hash, and the mean number of sampled rows per partition.
    """
    sample_counts = (
        rows.select(key_hash.alias("key"))
        .sample(_SKEW_SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .count()
        .orderBy(F.desc("count"), "key")
        .limit(_MAX_HOT_KEYS + 1)
    )
    counts = dict(map(tuple, sample_counts.collect()))
    rows_per_partition = counts.pop(None, 0) / n_partitions
    threshold = max(rows_per_partition, _MIN_SAMPLE_OCCURRENCES)
    return {
        key: count for key, count in counts.items() if count >= threshold
    }, rows_per_partition


def _slices_per_key(rows: DataFrame, key_hash: Column) -> Column | None:
    """Return an expression for each key's number of salt values, or None if no key is skewed."""
    counts, rows_per_partition = key_census(
        rows, key_hash, get_shuffle_partitions(rows)
    )
    keys_by_salt_count = defaultdict(list)
    for key, count in counts.items():
        keys_by_salt_count[
            2 ** math.ceil(math.log2(2 * count / max(rows_per_partition, 1)))
        ].append(key)
    if not keys_by_salt_count:
        return None
    cases = [
        F.when(key_hash.isin(keys), n_salts)
        for n_salts, keys in keys_by_salt_count.items()
    ]
    return F.coalesce(*cases, F.lit(1)).cast("bigint")
