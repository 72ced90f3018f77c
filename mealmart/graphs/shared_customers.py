"""Exact nearest neighbours of each restaurant by Jaccard similarity of their customer sets.

A customer of k restaurants generates about k*k/2 pairs. This is cheap for regular customers, who
use a few dozen restaurants at most, but a high-degree customer ("roamer"), such as a company
account, may have ordered from all of them. Pairs from regular customers and a few likely pairs from
roamers are therefore scored first. This gives each restaurant a lower bound on the similarity of
any further neighbour, and `roamer_candidates` generates only the pairs that can still reach it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealmart.functions.measures import fill_null
from mealmart.graphs.network import count_shared_members
from mealmart.operators.dedup import top_per_key
from mealmart.operators.joins import lookup, tiled_join
from mealmart.operators.sequences import Sequences
from mealmart.runtime.scratch import materialize

_PAIR_KEY = ("r_id", "other_r_id")
_PREFIX_GROUP_KEY = ["user_id", "roamers_so_far"]
# Roamers are numbered and split into blocks of this size, with one bitmask per restaurant and block.
_BLOCK_SIZE = 63


def find_nearest_neighbours(
    visits: DataFrame, count: int = 5, min_shared: int = 2, roamer_threshold: int = 200
) -> DataFrame:
    """Return each restaurant's top `count` neighbours by Jaccard similarity of their customers.

    Args:
        visits: The result of `network.visits`.
        min_shared: Minimum number of shared customers for two restaurants to be neighbours.
        roamer_threshold: Customers of more restaurants than this are treated as roamers. It
            affects performance only, never the result.
    """
    customer_counts = visits.groupBy("r_id").agg(F.count("*").alias("size"))
    user_degrees = visits.groupBy("user_id").agg(F.count("*").alias("reach"))
    roamers = materialize(
        user_degrees.where(F.col("reach") > roamer_threshold), "roamers"
    )

    pairs = _count_shared_regulars(lookup(visits, roamers, "user_id", "left_anti"))
    if not roamers.isEmpty():
        prefixes = build_roamer_prefixes(visits, roamers, customer_counts)
        smallest = top_per_key(
            prefixes, _PREFIX_GROUP_KEY, ["size", "r_id"], count + 1, "rank"
        ).drop("rank")
        partners = materialize(smallest, "partners")
        partner_ids = partners.select(
            *_PREFIX_GROUP_KEY, F.col("r_id").alias("other_r_id")
        )
        pairs = _add_shared_roamer_counts(
            pairs, lookup(prefixes, partner_ids, _PREFIX_GROUP_KEY, "inner"), prefixes
        )

        kth_neighbours = _select_top_neighbours(
            pairs, customer_counts, count, min_shared
        ).where(f"neighbour_rank = {count}")
        floors = kth_neighbours.select("r_id", F.col("overlap").alias("floor"))
        candidates = _canonicalise_pairs(
            roamer_candidates(prefixes, partners, floors, count, min_shared)
        )
        new_pairs = _add_shared_roamer_counts(
            pairs.limit(0), candidates.join(pairs, list(_PAIR_KEY), "anti"), prefixes
        )
        pairs = pairs.unionByName(new_pairs)
    return _select_top_neighbours(pairs, customer_counts, count, min_shared)


def build_roamer_prefixes(
    visits: DataFrame, roamers: DataFrame, customer_counts: DataFrame
) -> DataFrame:
    """Materialize the prefixes of each restaurant's roamer list, ordered by descending degree.

    Each row is the prefix ending at one roamer: `n_so_far` is its length and `roamers_so_far`, a
    sum of hashes, is its fingerprint. `bit` marks the roamer's position in its block, and `mask`
    is the bitmask of all the restaurant's roamers in that block.
    """
    keyed = roamers.withColumns({"everybody": F.lit(0), "narrowness": -F.col("reach")})
    by_degree = Sequences.of(keyed, "everybody", ["narrowness", "user_id"])
    roamer_ranks = by_degree.with_running_total("number", F.lit(1)).rows.select(
        "user_id", "number"
    )
    roamer_visits = lookup(
        lookup(visits, roamer_ranks, "user_id", "inner"),
        customer_counts,
        "r_id",
        "inner",
    )
    prefixes = (
        Sequences.of(roamer_visits, "r_id", ["number"])
        .with_running_total(
            "roamers_so_far", F.xxhash64("user_id").cast("decimal(20,0)")
        )
        .with_running_total("n_so_far", F.lit(1))
        .rows.withColumn("bit", F.expr(f"shiftleft(1L, int(number % {_BLOCK_SIZE}))"))
    )
    block_window = Window.partitionBy("r_id", F.expr(f"number div {_BLOCK_SIZE}"))
    mask = F.bit_or("bit").over(block_window).alias("mask")
    return materialize(
        prefixes.select("r_id", "size", *_PREFIX_GROUP_KEY, "n_so_far", "bit", mask),
        "walks",
    )


def roamer_candidates(
    walks: DataFrame,
    partners: DataFrame,
    floors: DataFrame,
    count: int,
    min_shared: int,
) -> DataFrame:
    """Generate candidates that include every top-k pair whose shared customers are all roamers.

    All roamers shared by a pair lie in the prefix ending at its last shared roamer. Restaurants
    with the same prefix as the second of the pair share at least as many with the first, so only
    those with the fewest customers, the `partners`, can be in its top k. A restaurant probes a
    roamer's partners only if its own prefix is long enough to reach its similarity `floor`. A pair
    is emitted only at its last shared roamer in a block, and only if the upper bound from its
    bitmasks meets the thresholds. Where the bitmasks give the exact count, each task keeps only a
    restaurant's top `count` pairs.
    """
    has_min_length = F.col("n_so_far") >= min_shared
    min_overlap = fill_null("floor", 0.0)
    probes = lookup(walks, floors, "r_id").where(
        has_min_length & (F.expr("n_so_far / size") >= min_overlap)
    )
    eligible_partners = partners.where(has_min_length).select(
        "user_id", F.struct(*partners.columns).alias("other")
    )
    probe = F.struct("n_so_far", "mask")
    other = F.col("other")

    def count_in_earlier_blocks(side: Column) -> Column:
        return side.n_so_far - 1 - F.bit_count(side.mask.bitwiseAND(F.col("bit") - 1))

    shared_mask = probe.mask.bitwiseAND(other.mask)
    is_last_shared = shared_mask - F.col("bit") < F.col("bit")
    max_shared_earlier = F.least(
        count_in_earlier_blocks(probe), count_in_earlier_blocks(other)
    )
    max_shared = F.bit_count(shared_mask) + max_shared_earlier
    max_overlap = max_shared / (F.col("size") + other.size - max_shared)
    candidates = (
        tiled_join(materialize(probes, "askers"), eligible_partners, "user_id")
        .where(
            is_last_shared
            & (other.r_id != F.col("r_id"))
            & (max_shared >= min_shared)
            & (max_overlap >= min_overlap)
        )
        .select(
            "r_id", other.r_id, max_overlap, F.when(max_shared_earlier > 0, other.r_id)
        )
        .toDF(*_PAIR_KEY, "ceiling", "in_doubt")
    )
    sort_order = [F.desc("ceiling"), "other_r_id"]
    return top_per_key(
        candidates, ["r_id", "in_doubt"], sort_order, count, "rank"
    ).select(*_PAIR_KEY)


def _select_top_neighbours(
    pairs: DataFrame, customer_counts: DataFrame, count: int, min_shared: int
) -> DataFrame:
    shared = F.col("shared_customers")
    overlap = shared / (F.col("size") + F.col("other_size") - shared)
    both_directions = F.array(
        _build_pair_struct("r_id", "other_r_id"),
        _build_pair_struct("other_r_id", "r_id"),
    )
    scored = _with_customer_counts(
        pairs.where(shared >= min_shared), customer_counts
    ).select(F.inline(both_directions), shared, overlap.alias("overlap"))
    sort_order = [F.desc("overlap"), "other_r_id"]
    ranked = top_per_key(scored, ["r_id"], sort_order, count, "neighbour_rank")
    return ranked.select("r_id", "neighbour_rank", "other_r_id", shared, "overlap")


def _count_shared_regulars(visits: DataFrame) -> DataFrame:
    """Count shared regular customers per pair. The roamer threshold bounds each collected array."""
    subsequent_ids = F.slice("visited", F.col("position") + 2, F.array_size("visited"))
    return (
        visits.groupBy("user_id")
        .agg(F.sort_array(F.collect_list("r_id")).alias("visited"))
        .select("visited", F.posexplode("visited").alias("position", "r_id"))
        .select("r_id", F.explode(subsequent_ids).alias("other_r_id"))
        .groupBy(*_PAIR_KEY)
        .agg(F.count("*").alias("shared_customers"))
    )


def _add_shared_roamer_counts(
    regular_pairs: DataFrame, roamer_pairs: DataFrame, walks: DataFrame
) -> DataFrame:
    """Union the regular and roamer pairs, and add each pair's shared roamers to its count."""
    zero_counts = _canonicalise_pairs(roamer_pairs).withColumn(
        "shared_customers", F.lit(0)
    )
    candidates = materialize(
        _sum_shared_customers(regular_pairs.unionByName(zero_counts)), "pairs"
    )
    roamer_counts = walks.groupBy("r_id").agg(F.count("*").alias("size"))
    smaller_first = F.when(
        F.col("size") <= F.col("other_size"), _build_pair_struct("r_id", "other_r_id")
    ).otherwise(_build_pair_struct("other_r_id", "r_id"))
    ordered_pairs = _with_customer_counts(candidates, roamer_counts).select(
        F.inline(F.array(smaller_first))
    )
    shared_counts = _canonicalise_pairs(
        count_shared_members(ordered_pairs, walks, "user_id", "shared_customers"), True
    )
    return materialize(
        _sum_shared_customers(candidates.unionByName(shared_counts)),
        "pairs",
        supersedes=candidates,
    )


def _canonicalise_pairs(pairs: DataFrame, with_counts: bool = False) -> DataFrame:
    """Drop self-pairs and put the lower id first in each remaining pair."""
    id_columns = (
        F.least(*_PAIR_KEY).alias("r_id"),
        F.greatest(*_PAIR_KEY).alias("other_r_id"),
    )
    count_columns = ["shared_customers"] if with_counts else []
    return pairs.where(F.col("r_id") != F.col("other_r_id")).select(
        *id_columns, *count_columns
    )


def _sum_shared_customers(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_KEY).agg(
        F.sum("shared_customers").alias("shared_customers")
    )


def _with_customer_counts(pairs: DataFrame, customer_counts: DataFrame) -> DataFrame:
    with_size = lookup(pairs, customer_counts, "r_id", "inner")
    return lookup(
        with_size,
        customer_counts.toDF("other_r_id", "other_size"),
        "other_r_id",
        "inner",
    )


def _build_pair_struct(first: str, second: str) -> Column:
    return F.struct(F.col(first).alias("r_id"), F.col(second).alias("other_r_id"))
