"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Deduplicate documents with identical shingle sets.
2. Prune sets with too many unique shingles to reach the threshold with any other set. Sets of the
   same size that differ only in unique shingles, such as templated pages, are equivalent: they
   match the same sets, so only one representative is compared.
3. Partition the remaining sets into size-bounded groups of similar sets. Each matrix row holds a
   group and the union of its shingles.
4. A set's overlap with that union is an upper bound on its overlap with any member. Compare a set
   exactly against the group's members only if this bound reaches the threshold.

The matrix is sparse: matching sets share one of their rarest shingles (prefix filtering), so bounds
are computed only between groups that do. Each group pair emits a spanning forest and link counts
instead of set pairs, so even a huge near-duplicate cluster never materializes its full edge list.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmart.functions.measures import fill_null
from mealmart.graphs.components import find_component_roots
from mealmart.llm.columns import let
from mealmart.llm.words import Words, ngram_hashes, sorted_distinct
from mealmart.llm.workers import eager_shuffle_cleanup, text_udf
from mealmart.operators.joins import equi_join, lookup, tiled_join
from mealmart.runtime.scratch import materialize_and_clean_up, materialize
from mealmart.session import temporary_settings

# Groups that would exceed this many shingles are split.
_SHINGLES_PER_GROUP = 200_000
# A matrix row can take megabytes, so use a small read batch size.
_WIDE_ROW_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "32"}
# Overlaps are computed by multiplying binary matrices, in batches of this many shingles.
_COLUMN_BATCH_SIZE = 4096
_ROW_KEY = ["doc_id", "text_hash"]


def near_duplicate_classes(
    docs: DataFrame, width: int = 5, percent: int = 80, sets_per_group: int = 512
) -> DataFrame:
    """Cluster near duplicates, returning doc_id, n_shingles, component_id and n_links per row.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A document's shingle set holds
    its distinct n-grams of `width` words, or a single shingle of all its words if it has fewer. Two
    documents are linked if 100 * intersection >= `percent` * union. `component_id` is the smallest
    doc_id in the connected component, and `n_links` is the number of other rows directly linked to
    the row. Shingles are compared by 64-bit hash; everything else is exact.

    A null or blank text has an empty set and forms its own component. Duplicate rows are treated
    like any other duplicates. A row with a null doc_id is linked as usual but never supplies the
    component_id. Other columns are ignored, and empty input gives an empty result.

    Args:
        sets_per_group: Approximate maximum number of sets per group. Affects only speed and memory.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent above 0 and at most 100")
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    with eager_shuffle_cleanup(spark):
        return materialize_and_clean_up(
            spark,
            "classes",
            lambda: _cluster_near_duplicates(texts, width, percent, sets_per_group),
        )


def _cluster_near_duplicates(
    texts: DataFrame, width: int, percent: int, sets_per_group: int
) -> DataFrame:
    profiles = materialize(_build_shingle_profiles(texts, width, percent), "profiles")
    sets = materialize(_deduplicate_sets(profiles, percent), "sets")
    doc_digests = materialize(
        profiles.select("doc_id", "n_shingles", "digest"), "rows", profiles
    )

    sorted_sets = _sort_shingles_by_rarity(
        texts, sets.where("may_link"), width, percent
    )
    equivalent_sets = materialize(_group_equivalent_sets(sorted_sets, percent), "twins")
    representatives = equivalent_sets.where("set_id = eldest").select(
        "set_id", F.col("n_alike").alias("n_copies")
    )
    members = sorted_sets.drop("n_copies").join(representatives, "set_id")
    matrix = materialize(
        _build_token_group_matrix(members, percent, sets_per_group),
        "matrix",
        sorted_sets,
    )
    with temporary_settings(texts.sparkSession, _WIDE_ROW_CONF):
        links = materialize(_find_similarity_links(matrix, percent), "set-links")

    return lookup(
        doc_digests, _assign_components(sets, equivalent_sets, links), "digest"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        fill_null("n_links", 0).alias("n_links"),
    )


def _build_shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    words = Words.between_spaces(texts, fold_case=True)
    word_hashes = words.hashes()
    shingle_hashes = ngram_hashes(word_hashes, width).view(np.int64)

    def get_shingles(start: int, end: int) -> np.ndarray:
        if end - start >= width:
            return sorted_distinct(shingle_hashes[start : end - width + 1])
        return ngram_hashes(word_hashes[start:end], max(end - start, 1)).view(np.int64)

    return list(
        map(get_shingles, words.bounds[:-1].tolist(), words.bounds[1:].tolist())
    )


def _build_shingle_profiles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute each row's set size, digest and a sample of its lowest shingle hashes (`witnesses`).

    All rows are sampled over the same hash range, so counting sampled shingles shows exactly which
    are unique to a set. The range is wide enough to prune most texts as having no possible match.
    """
    sample_fraction = min(1.5 * (100 - percent) / 100 + 0.02, 1)
    max_sampled_hash = int(sample_fraction * (2**64 - 2**12)) - 2**63

    def build_profiles(chunk: list[str]) -> list[tuple]:
        return [
            (
                len(shingles),
                xxhash.xxh3_128_digest(shingles.tobytes()),
                shingles[shingles <= max_sampled_hash],
            )
            for shingles in _build_shingle_sets(chunk, width)
        ]

    schema = "n_shingles bigint, digest binary, witnesses array<bigint>"
    profile_col = text_udf(texts.sparkSession, build_profiles, schema)("text").alias(
        "profile"
    )
    return texts.select(*_ROW_KEY, profile_col).select(
        F.monotonically_increasing_id().alias("row_id"), *_ROW_KEY, "profile.*"
    )


def _deduplicate_sets(profiles: DataFrame, percent: int) -> DataFrame:
    """Return each distinct non-empty set with a source row key and a `may_link` candidate flag."""
    sets = (
        profiles.where(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("row_id").alias("set_id"),
            F.count("*").alias("n_copies"),
            F.min("doc_id").alias("first_id"),
            *(F.min_by(name, "row_id").alias(name) for name in _ROW_KEY),
        )
    )
    # A shingle is unique to a set if its count equals the copy count of its first row's set.
    unique_counts = (
        profiles.select("row_id", F.explode("witnesses").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("row_id").alias("set_id"), F.count("*").alias("n_copies"))
        .groupBy("set_id", "n_copies")
        .agg(F.count("*").alias("n_private"))
    )
    max_overlap = F.col("n_shingles") - fill_null("n_private", 0)
    return sets.join(unique_counts, ["set_id", "n_copies"], "left").select(
        *sets.columns, (max_overlap >= _min_required_overlap(percent)).alias("may_link")
    )


def _sort_shingles_by_rarity(
    texts: DataFrame, sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Keep sets with enough shared shingles to match, and sort those shingles rarest first."""
    shingle_udf = text_udf(
        texts.sparkSession, partial(_build_shingle_sets, width=width), "array<bigint>"
    )
    set_texts = equi_join(
        texts, sets.select(*_ROW_KEY, "set_id"), _ROW_KEY, "inner", True
    )
    distinct_texts = set_texts.dropDuplicates([*_ROW_KEY, "set_id"])
    set_shingles = materialize(
        distinct_texts.select("set_id", shingle_udf("text").alias("shingles")),
        "shingles",
    )
    postings = set_shingles.select("set_id", F.explode("shingles").alias("shingle"))
    shingle_counts = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("n_sets"))
        .where(F.col("n_sets") > 1)
    )
    sorted_sets = (
        lookup(postings, shingle_counts, "shingle", "inner")
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("n_sets", "shingle"))).alias("shared")
        )
        .join(sets.select("set_id", "n_shingles", "n_copies"), "set_id")
        .where(F.size("shared") >= _min_required_overlap(percent))
    )
    equivalence_key = F.struct(
        *(F.xxhash64(F.lit(seed), "n_shingles", "shared.shingle") for seed in range(2))
    )
    key_columns = {
        "anchor": _compute_anchor_minhash(F.col("shared")),
        "likeness": equivalence_key,
    }
    return materialize(sorted_sets.withColumns(key_columns), "members", set_shingles)


def _group_equivalent_sets(sorted_sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's equivalence class representative, row count and within-class link count."""
    equivalence_classes = sorted_sets.groupBy("likeness").agg(
        F.min("set_id").alias("eldest"), F.sum("n_copies").alias("n_alike")
    )
    overlap = F.size("shared").cast("bigint")
    meets_threshold = 100 * overlap >= percent * (2 * F.col("n_shingles") - overlap)
    flagged_sets = sorted_sets.select(
        "set_id", "likeness", "n_copies", meets_threshold.cast("int").alias("close")
    )
    n_class_links = F.col("close") * (F.col("n_alike") - F.col("n_copies"))
    return lookup(flagged_sets, equivalence_classes, "likeness").select(
        "set_id", "eldest", "n_alike", n_class_links.alias("n_twin_links")
    )


def _compute_anchor_minhash(shared_shingles: Column) -> Column:
    """Compute a MinHash for grouping similar sets, ignoring rare edits and common boilerplate."""

    def get_min_typical_hash(median_count: Column) -> Column:
        typical_shingles = F.filter(
            shared_shingles,
            lambda entry: entry.n_sets.between(median_count / 2, median_count * 2),
        )
        return F.array_min(typical_shingles.shingle)

    return let(
        F.get(shared_shingles, F.shiftright(F.size(shared_shingles), 1)).n_sets,
        get_min_typical_hash,
    )


def _build_token_group_matrix(
    members: DataFrame, percent: int, sets_per_group: int
) -> DataFrame:
    """Return each group's members, their shingle union and the union of their rarest shingles."""
    load_factor = F.greatest(
        F.count("*") / sets_per_group, F.sum("n_shingles") / _SHINGLES_PER_GROUP
    )
    split_counts = members.groupBy("anchor").agg(F.ceil(load_factor).alias("n_parts"))
    skewed_anchors = materialize(split_counts.where(F.col("n_parts") > 1), "anchors")
    salt = F.pmod(F.xxhash64("set_id"), fill_null("n_parts", 1))
    shingles = F.col("shared.shingle")
    prefix_length = (F.size("shared") - _min_required_overlap(percent) + 1).cast("int")
    assigned_members = lookup(
        members, skewed_anchors, "anchor", spread_by=["set_id"]
    ).select(
        F.xxhash64("anchor", salt).alias("group_id"),
        F.struct("set_id", "n_shingles", "n_copies", shingles.alias("shingles")).alias(
            "member"
        ),
        F.slice(shingles, 1, prefix_length).alias("probes"),
    )
    return (
        assigned_members.groupBy("group_id")
        .agg(
            F.collect_list("member").alias("members"),
            F.collect_list("probes").alias("probes"),
        )
        .select(
            "group_id",
            "members",
            F.size("members").alias("n_members"),
            F.array_distinct(F.flatten("members.shingles")).alias("union"),
            F.array_distinct(F.flatten("probes")).alias("probes"),
        )
    )


def _find_similarity_links(matrix: DataFrame, percent: int) -> DataFrame:
    """Return each linked set's local component root (`hub`) and link count per group pair."""
    probes = matrix.select("group_id", F.explode("probes").alias("shingle"))
    candidate_pairs = (
        tiled_join(probes.toDF("asker_id", "shingle"), probes, "shingle")
        .where(F.col("asker_id") < F.col("group_id"))
        .select("asker_id", "group_id")
        .distinct()
    )
    query_groups = matrix.select(
        F.col("group_id").alias("asker_id"), F.col("members").alias("queries")
    )
    target_groups = matrix.select("group_id", "members", "union")
    cross_comparisons = (
        candidate_pairs.join(query_groups, "asker_id")
        .join(target_groups, "group_id")
        .drop("asker_id", "group_id")
    )
    # A group with null `queries` is compared with itself.
    self_comparisons = matrix.where(F.col("n_members") > 1).select("members", "union")
    return cross_comparisons.unionByName(
        self_comparisons, allowMissingColumns=True
    ).mapInArrow(
        partial(_compare_groups, percent=percent),
        "set_id bigint, hub bigint, n_linked bigint",
    )


class _Sets(NamedTuple):
    """A batch of sets with flattened shared `shingles`; `owners` holds each shingle's set index."""

    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    shingles: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> "_Sets":
        *scalar_columns, shingle_lists = members.flatten()
        set_indices = np.repeat(
            np.arange(len(shingle_lists)), np.diff(shingle_lists.offsets.to_numpy())
        )
        return cls(
            *(column.to_numpy() for column in scalar_columns),
            shingle_lists.flatten().to_numpy(),
            set_indices,
        )


def _compare_groups(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        summaries = [np.empty((3, 0), np.int64)]
        for query_members, members, union in zip(
            batch["queries"], batch["members"], batch["union"]
        ):
            group = _Sets.of(members.values)
            queries = (
                _Sets.of(query_members.values) if query_members.is_valid else group
            )
            adjacency = _match_group_members(
                queries, group, np.sort(union.values.to_numpy()), percent
            )
            if adjacency.any():
                summaries.append(_summarise_links(adjacency, queries, group))
        yield pa.record_batch(
            [*map(pa.array, np.hstack(summaries))], ["set_id", "hub", "n_linked"]
        )


def _match_group_members(
    queries: _Sets, group: _Sets, union: np.ndarray, percent: int
) -> np.ndarray:
    """Return the query-member adjacency matrix, skipping queries whose overlap bound is too low."""
    columns = np.searchsorted(union, queries.shingles).clip(max=len(union) - 1)
    in_union = union[columns] == queries.shingles
    upper_bounds = np.bincount(queries.owners[in_union], minlength=len(queries.ids))
    is_candidate = 100 * upper_bounds >= percent * queries.sizes.clip(
        min=group.sizes.min()
    )

    overlap = np.zeros((len(queries.ids), len(group.ids)))
    if is_candidate.any():
        shingle_mask = in_union & is_candidate[queries.owners]
        sides = (
            (len(queries.ids), queries.owners[shingle_mask], columns[shingle_mask]),
            (len(group.ids), group.owners, np.searchsorted(union, group.shingles)),
        )
        for start in range(0, len(union), _COLUMN_BATCH_SIZE):
            column_range = range(start, min(start + _COLUMN_BATCH_SIZE, len(union)))
            query_matrix, member_matrix = (
                _build_incidence_matrix(*side, column_range) for side in sides
            )
            overlap[is_candidate] += query_matrix[is_candidate] @ member_matrix.T
    return 100 * overlap >= percent * (queries.sizes[:, None] + group.sizes - overlap)


def _build_incidence_matrix(
    n_sets: int, set_indices: np.ndarray, columns: np.ndarray, column_range: range
) -> np.ndarray:
    in_range = (columns >= column_range.start) & (columns < column_range.stop)
    matrix = np.zeros((n_sets, len(column_range)), np.float32)
    matrix[set_indices[in_range], columns[in_range] - column_range.start] = 1
    return matrix


def _summarise_links(adjacency: np.ndarray, queries: _Sets, group: _Sets) -> np.ndarray:
    """Return three rows: linked set IDs, their local component's minimum ID and link counts."""
    sentinel = np.iinfo(np.int64).max
    query_roots = queries.ids
    while True:
        member_roots = np.minimum(
            group.ids, np.where(adjacency, query_roots[:, None], sentinel).min(axis=0)
        )
        updated_roots = np.minimum(
            query_roots, np.where(adjacency, member_roots, sentinel).min(axis=1)
        )
        if np.array_equal(updated_roots, query_roots):
            break
        query_roots = updated_roots
    summary = np.array([queries.ids, query_roots, adjacency @ group.copies])
    if queries is group:
        summary[2] -= adjacency.diagonal() * group.copies
    else:
        summary = np.hstack(
            [summary, [group.ids, member_roots, queries.copies @ adjacency]]
        )
    return summary[:, summary[2] > 0]


def _assign_components(
    sets: DataFrame, equivalent_sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the component ID and link count of every set that has a duplicate or a link."""
    roots = find_component_roots(links.select("set_id", "hub")).toDF("eldest", "root")
    degrees = links.groupBy("set_id").agg(F.sum("n_linked")).toDF("eldest", "n_linked")
    set_roots = (
        lookup(
            equivalent_sets,
            materialize(degrees.join(roots, "eldest", "left"), "degrees"),
            "eldest",
        )
        .select(
            "set_id",
            F.coalesce("root", "eldest").alias("root"),
            (F.col("n_twin_links") + fill_null("n_linked", 0)).alias("n_linked"),
        )
        .where(F.col("n_linked") > 0)
    )
    linked_sets = (
        sets.join(set_roots, "set_id", "left")
        .select(
            "digest",
            "first_id",
            F.coalesce("root", "set_id").alias("root"),
            (F.col("n_copies") - 1 + fill_null("n_linked", 0)).alias("n_links"),
        )
        .where(F.col("n_links") > 0)
    )
    linked_sets = materialize(linked_sets, "linked-sets")
    component_ids = linked_sets.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup(linked_sets, component_ids, "root").select(
        "digest", "component_id", "n_links"
    )


def _min_required_overlap(percent: int) -> Column:
    """Return the minimum number of shingles a set must share with another set to match it."""
    return F.expr(f"(n_shingles * {percent} + 99) div 100")
