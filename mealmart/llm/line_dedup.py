"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

A variant of a line has k gaps, each replacing zero or one character. Two lines are within k edits
if and only if they share a variant. All lines sharing a variant are therefore near duplicates, and
each only needs to be compared with the earliest, which avoids enumerating all pairs.

A line of n characters has 2n + 1 variants for one edit, and almost none match another line, so
variants are emitted in bundles. A bundle represents all variants whose last gap falls in one
segment of the line, keyed by the hash of everything outside that segment. Only bundles shared by
multiple lines are expanded: from halves into progressively smaller blocks, and finally into single
variants. No matching variants are missed, and the cost per line is linear in its length.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions.measures import fill_null
from mealmart.llm.columns import with_struct_fields, let
from mealmart.llm.word_edits import (
    find_word_edit_duplicates,
    with_word_columns,
    min_words_for_edits,
)
from mealmart.llm.workers import eager_shuffle_cleanup
from mealmart.operators.frames import unique_column_name
from mealmart.operators.joins import equi_join, lookup
from mealmart.runtime.scratch import materialize_and_clean_up, materialize
from mealmart.session import temporary_settings

# Lines never contain a newline, so it is safe to use as the gap marker.
_GAP_MARKER = "\n"
# Approximate maximum number of sub-bundles per split.
_FAN_OUT = 64
# Intermediate tables are short-lived and read several times, so favour speed over size.
_FAST_PARQUET_CONF = {
    "spark.sql.parquet.compression.codec": "snappy",
    "parquet.enable.dictionary": "false",
}


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 1, by_words: bool = False
) -> DataFrame:
    """Remove duplicate lines from `text` and add n_lines, n_exact_copies and n_near_copies.

    A line is removed if any earlier line, retained or not, is within `max_edits` character edits.
    Lines are ordered by doc_id, then line number. Blank lines are always retained. Each edit beyond
    the first multiplies the cost by twice the line length, so higher limits suit only short lines.

    With `by_words`, a line of five or more words is also removed if an earlier line is within one
    word edit of it, plus one edit for every ten of its words.

    A null text stays null and has zero lines; a text with all lines removed becomes empty. Null
    doc_ids sort first. Rows with the same doc_id and text count as one document and get the same
    result; different texts with the same doc_id are ordered by hash. Existing columns with the
    output names are overwritten, other columns pass through, and empty input gives an empty result.
    """
    if max_edits < 1:
        raise ValueError("max_edits must be at least 1")
    doc_key_col, result_col = (
        unique_column_name(name, docs) for name in ("_doc", "_verdict")
    )
    keyed_docs = docs.withColumn(
        doc_key_col, F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    )
    texts = keyed_docs.select(F.col(doc_key_col).alias("doc"), "text")
    with eager_shuffle_cleanup(docs.sparkSession), _use_fast_parquet_conf(
        docs.sparkSession
    ):
        dedup_results = materialize_and_clean_up(
            docs.sparkSession,
            "line-verdicts",
            lambda: _verdicts(texts, max_edits, by_words),
        )

    def remove_duplicates(lines: Column) -> Column:
        retained_line_nos = F.coalesce(
            F.col(result_col).kept, F.array().cast("array<int>")
        )
        n_lines = fill_null(F.array_size(lines), 0)
        n_near = fill_null(F.col(result_col).n_near, 0)
        deduplicated_text = F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )
        return F.struct(
            F.when(lines.isNotNull(), deduplicated_text).alias("text"),
            n_lines.cast("bigint").alias("n_lines"),
            (n_lines - F.size(retained_line_nos) - n_near).alias("n_exact_copies"),
            n_near.alias("n_near_copies"),
        )

    docs_with_results = equi_join(
        keyed_docs, dedup_results.toDF(doc_key_col, result_col), [doc_key_col]
    )
    return with_struct_fields(
        docs_with_results, let(F.split("text", "\n"), remove_duplicates)
    ).drop(doc_key_col, result_col)


def _use_fast_parquet_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune Parquet for fast I/O. Existing session settings take precedence."""
    settings = {
        name: spark.conf.get(name, value) for name, value in _FAST_PARQUET_CONF.items()
    }
    return temporary_settings(spark, settings)


def _verdicts(texts: DataFrame, max_edits: int, by_words: bool) -> DataFrame:
    """Return the retained line numbers and the near-duplicate count for each document."""
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    position = F.struct("doc", "line_no")
    # Whitespace sorts before "!", so the comparison short-circuits the regex for most lines.
    is_blank = (F.col("line") < "!") & ~F.col("line").rlike(r"\S")
    # Key blank lines by position so they are never treated as duplicates.
    blank_position = F.when(is_blank, position).alias("blank_at")
    # The aggregation is sort-based, so leading with the hash avoids most string comparisons.
    first_occurrences = (
        lines.groupBy(F.xxhash64("line"), "line", blank_position)
        .agg(F.min(position).alias("place"))
        .select("place", "line", F.isnull("blank_at").alias("has_content"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    distinct_lines = materialize(
        with_word_columns(first_occurrences) if by_words else first_occurrences,
        "first-lines",
    )
    near_duplicates = _find_near_duplicate_lines(
        distinct_lines.where("has_content"), max_edits, by_words
    )
    flagged_lines = distinct_lines.select("place", F.lit(False).alias("is_near")).union(
        near_duplicates.select("place", F.lit(True))
    )
    line_no = F.col("place.line_no")
    removed_line_nos = F.collect_set(F.when(F.col("is_near"), line_no))
    dedup_result = F.struct(
        F.sort_array(F.array_except(F.collect_list(line_no), removed_line_nos)).alias(
            "kept"
        ),
        F.size(removed_line_nos).cast("bigint").alias("n_near"),
    )
    # A document's lines span many partitions, so co-locate them before building any partial lists.
    repartitioned_lines = flagged_lines.withColumn(
        "text_hash", F.col("place.doc.text_hash")
    ).repartition("text_hash")
    per_doc = repartitioned_lines.groupBy("text_hash", "place.doc")
    return per_doc.agg(dedup_result.alias("verdict")).drop("text_hash")


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, by_words: bool
) -> DataFrame:
    """Return positions of near duplicates among distinct `lines`. A position may appear twice."""
    if not by_words:
        return _find_char_edit_duplicates(lines, max_edits)
    # A character edit is at most two word edits and adds at most one word, so the word-level join
    # already finds the character-level duplicates of longer lines.
    short_lines = lines.where(
        F.col("n_words") < min_words_for_edits(2 * max_edits) + max_edits
    )
    char_duplicates = materialize_and_clean_up(
        lines.sparkSession,
        "respelt-lines",
        lambda: _find_char_edit_duplicates(short_lines, max_edits),
    )
    return char_duplicates.union(find_word_edit_duplicates(lines))


def _find_char_edit_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Prune lines that share no half-line bundle, then run `_match_candidate_lines` on the rest."""
    keys = _build_half_bundles(F.col("line"), max_edits).key.alias("keys")
    keyed_lines = materialize(lines.select("id", "place", "line", keys), "halved-lines")
    shared_keys = (
        _filter_shared_bundles(
            keyed_lines.select("id", F.explode("keys").alias("key")), "id"
        )
        .groupBy("id")
        .agg(F.collect_set("key").alias("keys"))
    )
    return _match_candidate_lines(
        keyed_lines.drop("keys").join(shared_keys, "id").drop("id"), max_edits
    )


def _match_candidate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of lines within `max_edits` edits of an earlier line.

    `candidates` holds the lines that share a half-line bundle with another, and the shared keys.
    """
    candidates = materialize(candidates, "suspect-lines")
    bundle = F.struct("key", "stretch", "n_gaps")
    half_bundles = candidates.select(
        "place", "keys", F.inline(_build_half_bundles(F.col("line"), max_edits))
    )
    bundles = half_bundles.where(F.array_contains("keys", F.col("key")))
    max_length = candidates.agg(F.max(F.length("line"))).first()[0] or 1
    for steps_left in range(math.ceil(math.log(max_length / 2, _FAN_OUT)), 1, -1):
        blocks = F.inline(_split_bundle(bundle, F.pow("n_gaps", 1 - 1 / steps_left)))
        bundles = _filter_shared_bundles(
            materialize(bundles.select("place", blocks), "line-blocks"), "place"
        )
    variant_key = F.explode(_split_bundle(bundle, F.lit(1)).key).alias("key")
    variants = materialize(bundles.select("place", variant_key), "line-variants")
    first_occurrences = (
        variants.groupBy("key")
        .agg(F.min("place").alias("earliest"), F.count("*").alias("n_lines"))
        .where(F.col("n_lines") > 1)
    )
    pairs = (
        lookup(variants, first_occurrences, "key", "inner")
        .where(F.col("place") != F.col("earliest"))
        .select("place", "earliest")
        .distinct()
    )
    lines = candidates.select("place", "line")
    pairs_with_text = materialize(pairs.join(lines, "place"), "line-pairs")
    return (
        lookup(
            pairs_with_text,
            lines.toDF("earliest", "other"),
            "earliest",
            "inner",
            spread_by=["place"],
        )
        .where(_is_within_edit_distance(F.col("line"), F.col("other"), max_edits))
        .select("place")
        .distinct()
    )


def _filter_shared_bundles(bundles: DataFrame, line_id_col: str) -> DataFrame:
    shared_keys = bundles.groupBy("key").count().where(F.col("count") > 1).select("key")
    return lookup(bundles, shared_keys, "key", "left_semi", spread_by=[line_id_col])


def _build_half_bundles(line: Column, max_edits: int) -> Column:
    """Bundle all variants of a line by the half that contains their last gap."""

    def build_gap_variants(text: Column) -> Column:
        def insert_gap(position: Column) -> Column:
            prefix = F.concat(F.left(text, position), F.lit(_GAP_MARKER))
            return F.array(
                *(
                    F.concat(prefix, F.substr(text, position + offset))
                    for offset in (1, 2)
                )
            )

        return F.flatten(F.transform(F.sequence(F.lit(0), F.length(text)), insert_gap))

    def split_in_half(text: Column) -> Column:
        # The last gap replaces a character (n positions) or is inserted (n + 1 positions).
        gap_counts = (F.length(text), F.length(text) + 1)
        return F.concat(
            *(
                _split_bundle(_build_bundle_struct(F.xxhash64(n), text, n), n / 2)
                for n in gap_counts
            )
        )

    partial_variants = F.array(line)
    for _ in range(max_edits - 1):
        partial_variants = F.array_distinct(
            F.flatten(F.transform(partial_variants, build_gap_variants))
        )
    return F.flatten(F.transform(partial_variants, split_in_half))


def _split_bundle(bundle: Column, width: Column) -> Column:
    """Split a bundle into sub-bundles of up to ceil(`width`) gap positions each."""
    step = F.ceil(width).cast("int")
    extra_gaps = bundle.n_gaps - F.length(bundle.stretch)

    def build_sub_bundle(start: Column) -> Column:
        n_gaps = F.least(step, bundle.n_gaps - start)
        prefix = F.left(bundle.stretch, start)
        segment = F.substr(bundle.stretch, start + 1, n_gaps - extra_gaps)
        suffix = F.substr(bundle.stretch, start + n_gaps - extra_gaps + 1)
        return _build_bundle_struct(
            F.xxhash64(bundle.key, prefix, suffix), segment, n_gaps
        )

    return F.transform(F.sequence(F.lit(0), bundle.n_gaps - 1, step), build_sub_bundle)


def _build_bundle_struct(key: Column, segment: Column, n_gaps: Column) -> Column:
    return F.struct(key.alias("key"), segment.alias("stretch"), n_gaps.alias("n_gaps"))


def _is_within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between two lines is at most `max_edits`.

    The common prefix and suffix are stripped first, which does not affect the distance.
    """

    def strip_prefix_and_reverse(pair: Column) -> Column:
        def extend_prefix(prefix_length: Column, step: Column) -> Column:
            in_bounds = prefix_length + step <= F.least(
                F.length(pair[0]), F.length(pair[1])
            )
            prefixes_match = F.left(pair[0], prefix_length + step) == F.left(
                pair[1], prefix_length + step
            )
            return F.when(in_bounds & prefixes_match, prefix_length + step).otherwise(
                prefix_length
            )

        steps = F.lit([2**power for power in range(30, -1, -1)])
        return let(
            F.aggregate(steps, F.lit(0), extend_prefix),
            lambda prefix_length: F.transform(
                pair, lambda line: F.reverse(F.substr(line, prefix_length + 1))
            ),
        )

    trimmed_pair = let(
        let(F.array(left, right), strip_prefix_and_reverse), strip_prefix_and_reverse
    )
    return (
        let(trimmed_pair, lambda pair: F.levenshtein(pair[0], pair[1], max_edits)) >= 0
    )
