"""Exact similarity join of restaurants with near-duplicate menus. No qualifying pair is missed.

Identical menus are deduplicated to one representative. Distinct menus are matched by prefix
filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008): with each
menu's dishes sorted by ascending frequency, two similar menus must have overlapping prefixes.
Common dishes sort last, so they do not generate large numbers of candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmart.graphs.network import count_shared_members
from mealmart.operators.joins import lookup, tiled_join
from mealmart.operators.sequences import Sequences
from mealmart.runtime.scratch import materialize


def find_similar_menus(
    menu: DataFrame, min_similarity: Fraction = Fraction(4, 5), min_dishes: int = 5
) -> DataFrame:
    """Find restaurant pairs whose menus have a Jaccard similarity of at least `min_similarity`."""
    dishes = materialize(menu.select("r_id", "f_id").distinct(), "dishes")
    menu_groups = materialize(_group_identical_menus(dishes, min_dishes), "copies")
    representatives = menu_groups.where(F.col("r_id") == F.col("original")).select(
        "r_id", "size"
    )

    similar_pairs = _find_similar_pairs(
        lookup(dishes, representatives, "r_id", "inner"), min_similarity
    )
    self_pairs = representatives.select(
        "r_id",
        F.col("r_id").alias("other_r_id"),
        F.col("size").alias("shared_dishes"),
        F.lit(1.0).alias("similarity"),
    )
    return _expand_pairs_to_duplicates(
        similar_pairs.unionByName(self_pairs), menu_groups
    )


def _group_identical_menus(dishes: DataFrame, min_dishes: int) -> DataFrame:
    """Return each restaurant's menu `size` and the minimum r_id with the same menu (`original`).

    Menus are compared by an order-independent 128-bit hash to avoid collecting their dishes.
    """
    hash_parts = (
        F.bit_xor(F.xxhash64(F.lit(seed), "f_id")).alias(f"half_{seed}")
        for seed in (0, 1)
    )
    digests = (
        dishes.groupBy("r_id")
        .agg(F.count("*").alias("size"), *hash_parts)
        .where(F.col("size") >= min_dishes)
    )
    digest_columns = ["size", "half_0", "half_1"]
    representatives = digests.groupBy(*digest_columns).agg(
        F.min("r_id").alias("original")
    )
    return lookup(digests, representatives, digest_columns).select(
        "r_id", "size", "original"
    )


def _find_similar_pairs(dishes: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Find similar pairs among distinct menus, with the smaller menu first in each pair."""
    dish_frequencies = dishes.groupBy("f_id").agg(F.count("*").alias("n_menus"))
    sorted_dishes = Sequences.of(
        lookup(dishes, dish_frequencies, "f_id"), "r_id", ["n_menus", "f_id"]
    )
    # Minimum fraction of its dishes that a menu must share with a smaller or a larger similar menu.
    min_overlap_with_smaller = min_similarity
    min_overlap_with_larger = 2 * min_similarity / (1 + min_similarity)
    ranked_dishes = sorted_dishes.with_running_total("position", F.lit(1)).rows
    prefix_dishes = ranked_dishes.where(
        _is_in_prefix(min_overlap_with_smaller) & (F.col("n_menus") > 1)
    )
    prefixes = materialize(prefix_dishes, "prefixes")
    smaller = prefixes.where(_is_in_prefix(min_overlap_with_larger)).select(
        "f_id", "r_id", "size"
    )
    larger = prefixes.select("f_id", "r_id", "size").toDF(
        "f_id", "other_r_id", "other_size"
    )
    size = F.col("size")
    other_size = F.col("other_size")
    intersection_size = F.col("shared_dishes")
    is_ordered = (size < other_size) | (
        (size == other_size) & (F.col("r_id") < F.col("other_r_id"))
    )
    candidates = (
        tiled_join(smaller, larger, "f_id")
        .where(is_ordered & _meets_ratio_threshold(size, min_similarity, other_size))
        .drop("f_id")
        .distinct()
    )
    union_size = size + other_size - intersection_size
    return (
        count_shared_members(candidates, sorted_dishes.rows, "f_id", "shared_dishes")
        .where(_meets_ratio_threshold(intersection_size, min_similarity, union_size))
        .select(
            "r_id",
            "other_r_id",
            intersection_size,
            (intersection_size / union_size).alias("similarity"),
        )
    )


def _expand_pairs_to_duplicates(pairs: DataFrame, menu_groups: DataFrame) -> DataFrame:
    """Expand pairs of representatives to all restaurant pairs from their identical-menu groups."""
    members = menu_groups.select("original", "r_id")
    left_expanded = materialize(
        lookup(members.toDF("r_id", "one"), pairs, "r_id", "inner"), "pairs"
    )
    return (
        tiled_join(left_expanded, members.toDF("other_r_id", "another"), "other_r_id")
        .where(
            (F.col("r_id") != F.col("other_r_id")) | (F.col("one") < F.col("another"))
        )
        .select(
            F.least("one", "another").alias("r_id"),
            F.greatest("one", "another").alias("other_r_id"),
            "shared_dishes",
            "similarity",
        )
    )


def _is_in_prefix(min_overlap: Fraction) -> Column:
    """Check whether a dish and those sorted after it make up at least `min_overlap` of the menu."""
    return _meets_ratio_threshold(
        F.col("size") - F.col("position") + 1, min_overlap, F.col("size")
    )


def _meets_ratio_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    """Check `count / total >= threshold` using integers to avoid rounding errors at the boundary."""
    return count * threshold.denominator >= total * threshold.numerator
