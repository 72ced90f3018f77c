"""Exact detection of near-duplicate lines by word-level edit distance.

The edit threshold grows with line length, so there are too many deletion variants to enumerate.
Instead, lines are blocked on segments that the edits leave intact. A line allowed k edits gets
k + 1 non-overlapping segments, laid out contiguously from its two ends. One of them, the j-th from
its end, is unedited and has fewer than j edits between it and that end, so the other line contains
it at nearly the same offset. Lines that share a segment are then verified by edit distance.

Most candidate pairs share a common phrase and little else. A small bitset signature of each line's
words prunes them before they are materialized or joined to their text. For the remaining pairs,
each line is encoded as one character per word and compared by bounded Levenshtein distance.

One earlier match is enough. When many lines share a segment, each is first compared with the
earliest of them and the earliest of the same length. Only lines that remain unmatched are compared
with the rest.
"""

import operator
import posixpath
from collections.abc import Callable
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealmart.functions.measures import fill_null
from mealmart.llm.columns import let
from mealmart.operators.frames import union_all
from mealmart.operators.joins import (
    equi_join,
    key_census,
    lookup,
    get_shuffle_partitions,
    tiled_join,
)
from mealmart.operators.partitioning import scanned_bytes, task_memory
from mealmart.runtime.scratch import materialize

_WORDS_PER_EDIT = 10
# Minimum line length -> segment width, in words. A line's segments must fit without overlapping.
_SEGMENT_WIDTHS = {5: 2, 6: 3, 12: 4, 15: 5, 24: 6}
# In shorter lines, changing a single word changes the meaning.
_MIN_WORDS = min(_SEGMENT_WIDTHS)
# Each word of a line sets one bit in one of these 64-bit masks.
_MASK_COLUMNS = tuple(f"mask_{index}" for index in range(8))
# Encode words as code points above the Basic Multilingual Plane to avoid surrogates.
_BASE_CODE_POINT = 0x10000
_N_LETTERS = 2**20
# Conservative estimate of segment hash table bytes per byte of stored lines.
_HASHED_GROWTH = 16
# Preceding keys carried with each key to deduplicate pairs. A miss only yields a duplicate pair.
_N_LOWER_KEYS = 12
# Broadcast limit in blocks of 64 ids (about 100 MB). Above it, the lines are shuffled.
_MAX_BROADCAST_BLOCKS = 2_000_000


def min_words_for_edits(n_edits: int) -> int:
    """Return the minimum word count at which a line is allowed `n_edits` word edits."""
    return max((n_edits - 1) * _WORDS_PER_EDIT, _MIN_WORDS)


def with_word_columns(lines: DataFrame) -> DataFrame:
    """Add `n_words` and `spaced`, the whitespace-normalized line (null if unchanged)."""
    line = F.col("line")
    # Substring checks, which are fastest on bytes, let most lines skip the much slower regex.
    checks = (
        F.contains(line.cast("binary"), F.lit(sep.encode()))
        for sep in ("  ", *"\t\v\f\r")
    )
    needs_normalizing = reduce(operator.or_, checks)
    collapsed = F.regexp_replace(line, r"\s\s+|[\t\x0B\f\r]", " ")
    normalized = F.trim(F.when(needs_normalizing, collapsed).otherwise(line))
    lines = lines.withColumn("spaced", normalized)
    n_words = (
        F.octet_length("spaced") - F.octet_length(F.replace("spaced", F.lit(" "))) + 1
    )
    return lines.withColumns({"n_words": n_words, "spaced": F.nullif("spaced", "line")})


def find_word_edit_duplicates(lines: DataFrame) -> DataFrame:
    """Return the `place` of each line that is within its edit threshold of an earlier line.

    A line of at least five words is allowed one edit, plus one for every ten words it contains.
    An edit inserts, deletes or substitutes a whitespace-delimited word.

    Args:
        lines: Rows of `id`, `place` and `line`, passed through `with_word_columns`. They must be
            materialized so that their ids are stable.
    """
    lines = lines.where(F.col("n_words") >= _MIN_WORDS - 1).select(
        "id", "place", "n_words", F.coalesce("spaced", "line").alias("line")
    )
    matches = union_all(
        _find_segment_matches(lines, from_end) for from_end in (False, True)
    )
    direct_pairs = matches.select(
        F.explode("owners").alias("id"), F.col("id").alias("other_id")
    )
    lines = materialize(
        _filter_lines_by_ids(
            lines, matches.select("id").union(direct_pairs.select("id"))
        ),
        "met-lines",
    )
    signatures = materialize(_build_line_signatures(lines), "line-heads")
    frequent_matches = (
        matches.where(F.isnull("owners")).repartition("id").groupBy("id", "key")
    )
    postings = frequent_matches.agg(F.bool_or("is_piece").alias("is_piece")).join(
        signatures, "id"
    )
    postings = materialize(postings, "piece-holders")

    initial_pairs = direct_pairs.union(
        _find_earliest_lines_per_segment(postings)
    ).where(F.col("id") != F.col("other_id"))
    initial_pairs = materialize(initial_pairs.distinct(), "first-pairs")
    other_signatures = signatures.toDF("other_id", "other")
    candidates = initial_pairs.join(signatures, "id")
    candidates = lookup(
        candidates,
        other_signatures,
        "other_id",
        "inner",
        spread_by=["id"],
        keys_like=initial_pairs,
    )
    pairs = materialize(_possible(candidates), "word-pairs", supersedes=initial_pairs)
    verified = _verify_candidates(_select_best_candidates(pairs), lines)

    unmatched = _with_lower_keys(
        postings.where("is_piece").join(verified, "id", "left_anti")
    )
    other_postings = _with_lower_keys(postings).toDF("key", "other", "other_lower")
    segment_pairs = tiled_join(
        materialize(unmatched, "open-pieces"), other_postings, "key"
    )
    # Lines that share a passage match on each of its segments. Keep only the lowest key's match.
    remaining_pairs = _possible(
        segment_pairs, ~F.arrays_overlap("lower", "other_lower")
    )
    remaining_pairs = remaining_pairs.union(
        pairs.join(verified, "id", "left_anti")
    ).distinct()
    return verified.union(_verify_best_first(remaining_pairs, lines)).select("place")


def _filter_lines_by_ids(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join `lines` to a bitmap of `ids`, which is compact as ids form consecutive ranges."""
    block = F.shiftright("id", 6)
    bit = F.expr("shiftleft(1L, int(id & 63))")
    blocks = ids.groupBy(block.alias("block")).agg(F.bit_or(bit).alias("bits"))
    blocks = materialize(blocks, "id-blocks")
    if blocks.count() <= _MAX_BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    is_in_bitmap = (block == F.col("block")) & (F.col("bits").bitwiseAND(bit) != 0)
    return lines.join(blocks, is_in_bitmap, "left_semi")


def _sample_by_file(lines: DataFrame) -> DataFrame:
    """Sample every twentieth input file. Unlike row sampling, this avoids scanning the rest."""
    file_names = sorted(map(posixpath.basename, lines.inputFiles()))[::20]
    return lines.where(F.col("_metadata.file_name").isin(file_names))


def _with_lower_keys(postings: DataFrame) -> DataFrame:
    window = Window.partitionBy("id").orderBy("key").rowsBetween(-_N_LOWER_KEYS, -1)
    return postings.select(
        "key", "head", F.collect_list("key").over(window).alias("lower")
    )


def _find_earliest_lines_per_segment(postings: DataFrame) -> DataFrame:
    """Pair each line with each segment's earliest line, overall and of the same length."""
    group_keys = F.array("key", F.xxhash64("key", "head.n_words"))
    exploded = postings.select(
        F.explode(group_keys).alias("key"), "id", "is_piece", "head.place"
    )
    earliest = exploded.groupBy("key").agg(
        F.min(F.struct("place", "id"))["id"].alias("other_id")
    )
    segments = exploded.where("is_piece").select("key", "id")
    return lookup(segments, earliest, "key", "inner").select("id", "other_id")


def _max_word_edits(n_words: Column) -> Column:
    return 1 + F.floor(n_words / _WORDS_PER_EDIT).cast("int")


def _build_line_signatures(lines: DataFrame) -> DataFrame:
    """Build each line's signature (position, length, bitmasks) to prune pairs without the text."""
    word_bits = lines.select(
        "id", F.explode(F.split("line", " ")).alias("word")
    ).select(
        "id",
        F.pmod(F.xxhash64("word"), F.lit(64 * len(_MASK_COLUMNS)))
        .cast("int")
        .alias("bit"),
    )
    masks = word_bits.groupBy("id").agg(
        *(
            F.expr(
                f"bit_or(if(bit div 64 = {index}, shiftleft(1L, bit % 64), 0L))"
            ).alias(name)
            for index, name in enumerate(_MASK_COLUMNS)
        )
    )
    with_masks = lines.drop("line").join(masks, "id")
    n_bits = sum(map(F.bit_count, _MASK_COLUMNS)).alias("n_bits")
    return with_masks.select(
        "id", F.struct("place", "id", "n_words", n_bits, *_MASK_COLUMNS).alias("head")
    )


def _edit_distance_lower_bound(left: Column, right: Column) -> Column:
    """Return a lower bound on the edit distance between two lines, given their signatures.

    A bit set in only one line implies a word that must be deleted or substituted. If that line is
    the shorter one, the insertions needed to make up the length difference are added.
    """
    n_common = sum(
        F.bit_count(left[name].bitwiseAND(right[name])) for name in _MASK_COLUMNS
    )
    # Start from the longer length, then discount shared bits and words whose bit was already set.
    n_collisions = F.least(left.n_words - left.n_bits, right.n_words - right.n_bits)
    return F.greatest(left.n_words, right.n_words) - n_collisions - n_common


def _find_segment_matches(lines: DataFrame, from_end: bool) -> DataFrame:
    """Find n-grams at one end of a line that match a segment of another line of similar length.

    Each row has `key`, `id` and `is_piece`, which flags a segment of the n-gram's own line.
    `owners` holds the ids of the lines with that segment, or null if there may be more than two.
    Hot keys are salted, so their n-grams are never grouped together and are all returned.
    """
    # A sample is enough to detect hot keys.
    sampled_ngrams = _generate_candidate_segments(_sample_by_file(lines), from_end)
    hot_keys, _ = key_census(
        sampled_ngrams, F.col("key"), get_shuffle_partitions(lines)
    )
    ngrams = _generate_candidate_segments(lines, from_end)
    join_keys = ["key"]
    is_hot = F.lit(False)
    if hot_keys:
        is_hot = F.col("key").isin(list(hot_keys))
        ngrams = ngrams.withColumn(
            "slice_no", fill_null(F.when(is_hot, F.col("id")), 0)
        )
        join_keys.append("slice_no")
    # Segments are a subset of the n-grams, so both sides of the join can reuse one shuffle. A
    # filter for segments would be pushed below the exchange and cause a second shuffle.
    ngrams = ngrams.repartition(*join_keys)
    n_words = F.abs("signed_length")
    is_segment = F.col("signed_length") < 0
    segments = ngrams.withColumn(
        "n_words", F.explode(F.when(is_segment, F.array(n_words)))
    )
    segment_stats = segments.groupBy(*join_keys).agg(
        F.min("id").alias("low"),
        F.max("id").alias("high"),
        F.min("n_words").alias("fewest"),
        F.max("n_words").alias("most"),
        (F.count("*") <= 2).alias("are_few"),
    )
    hash_table_bytes = (
        scanned_bytes(lines) * _HASHED_GROWTH / get_shuffle_partitions(lines)
    )
    if hash_table_bytes < task_memory(lines.sparkSession):
        segment_stats = segment_stats.hint("shuffle_hash")
    min_id, max_id, min_words, max_words = map(F.col, ("low", "high", "fewest", "most"))
    is_match = (F.col("id") != min_id) | (F.col("id") != max_id)
    is_match &= n_words.between(
        min_words - _max_word_edits(min_words), max_words + _max_word_edits(max_words)
    )
    has_all_owners = ~is_hot & (F.col("are_few") | (min_id == max_id))
    owner_ids = F.when(has_all_owners, F.array(min_id, max_id)).alias("owners")
    matches = equi_join(ngrams, segment_stats, join_keys).where(is_hot | is_match)
    return materialize(
        matches.select("key", "id", is_segment.alias("is_piece"), owner_ids), "met-runs"
    )


def _generate_candidate_segments(lines: DataFrame, from_end: bool) -> DataFrame:
    """Generate every word n-gram that could be an unedited segment of a near-duplicate line."""
    n_words = F.col("n_words")
    width = F.col("width")
    start = F.col("start")
    min_words = n_words - _max_word_edits(n_words)
    max_words = n_words + 1 + F.floor((n_words + 1) / (_WORDS_PER_EDIT - 1)).cast("int")
    widths = (
        F.when((max_words >= lower) & (min_words < upper), _SEGMENT_WIDTHS[lower])
        for lower, upper in pairwise([*_SEGMENT_WIDTHS, 2**31])
    )
    # Even longer lines have more segments, but too few edits left to shift them any further.
    max_index = _last_segment_index(
        F.least(max_words, n_words + 2 * _WORDS_PER_EDIT), from_end
    )
    max_start = F.least(max_index * (width + 1), n_words - width)
    max_width = max(_SEGMENT_WIDTHS.values())
    boundary_words = _with_boundary_words(
        lines, max_index * (max_width + 1) + max_width, from_end
    )
    with_widths = boundary_words.withColumn("width", F.explode(F.array(*widths))).where(
        width <= n_words
    )
    last_segment_start = F.when(
        width == _segment_width(n_words), _last_segment_index(n_words, from_end) * width
    )
    with_widths = with_widths.withColumn("own_last", last_segment_start.otherwise(-1))
    ngrams = with_widths.withColumn("start", F.explode(F.sequence(F.lit(0), max_start)))
    # Segment j (zero-based) starts at j * width and shifts by at most j words.
    segment_index = F.ceil(start / (width + 1))
    is_reachable = segment_index * (width - 1) <= start
    # The outer segments have disjoint offset ranges, so each gets its own key space.
    position_bucket = F.least(segment_index, F.shiftright(width, 1))
    is_segment = (start <= F.col("own_last")) & (start % width == 0)
    # This step has by far the most rows, so pack the segment flag into the sign of the length.
    signed_length = fill_null(F.when(is_segment, -n_words).otherwise(n_words), 0)
    key = _blocking_key(position_bucket, from_end)
    return ngrams.where(is_reachable).select(
        key, "id", signed_length.alias("signed_length")
    )


def _segment_width(n_words: Column) -> Column:
    return F.coalesce(
        *(
            F.when(n_words >= lower, _SEGMENT_WIDTHS[lower])
            for lower in reversed(_SEGMENT_WIDTHS)
        )
    )


def _last_segment_index(n_words: Column, from_end: bool) -> Column:
    """Return the zero-based index of one end's innermost segment. The front gets any extra one."""
    return F.shiftright(_max_word_edits(n_words) - int(from_end), 1)


def _with_boundary_words(lines: DataFrame, count: Column, from_end: bool) -> DataFrame:
    """Extract `count` words from one end of each line, enough to cover its segments."""
    boundary = F.call_function(
        "substring_index", lines.line, F.lit(" "), -count if from_end else count
    )
    words = F.split(boundary, " ")
    return lines.select(
        "id", "n_words", (F.reverse(words) if from_end else words).alias("words")
    )


def _blocking_key(position_bucket: Column, from_end: bool) -> Column:
    ngram = (
        F.when(F.col("width") > offset, F.get("words", F.col("start") + offset))
        for offset in range(max(_SEGMENT_WIDTHS.values()))
    )
    # Shorter keys reduce shuffle size. Hash collisions only add candidate pairs.
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(from_end), position_bucket, *ngram), 16
    ).alias("key")


def _possible(candidates: DataFrame, wanted: Column | bool = True) -> DataFrame:
    """Keep `wanted` pairs where `other` precedes `head` and may be within its edit threshold."""
    current, other = F.col("head"), F.col("other")
    min_edits = _edit_distance_lower_bound(current, other)
    return (
        candidates.where(
            F.abs(current.n_words - other.n_words) <= _max_word_edits(current.n_words)
        )
        .where(
            (min_edits <= _max_word_edits(current.n_words))
            & (other.place < current.place)
            & wanted
        )
        .select(
            current.id.alias("id"),
            other.id.alias("other_id"),
            min_edits.alias("fewest"),
        )
    )


def _select_best_candidates(pairs: DataFrame) -> DataFrame:
    best = F.min(F.struct("fewest", "other_id"))
    return pairs.groupBy("id").agg(best["other_id"].alias("other_id"))


def _verify_best_first(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Run `_verify_candidates` for lines that appear in many pairs.

    Each line is encoded once, and its most likely match is verified first.
    """
    pairs = materialize(pairs, "word-pairs")
    ids = materialize(
        pairs.select(F.explode(F.array("id", "other_id")).alias("id")).distinct(),
        "paired-ids",
    )
    encoding = _hash_encode_words(F.split("line", " "))
    encoded_lines = lines.join(ids, "id", "left_semi").withColumn("spelling", encoding)
    encoded_lines = materialize(encoded_lines, "paired-lines", supersedes=ids)
    verified = _verify_candidates(_select_best_candidates(pairs), encoded_lines)
    return verified.union(
        _verify_candidates(lookup(pairs, verified, "id", "left_anti"), encoded_lines)
    )


def _verify_candidates(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return `id` and `place` for each line within its edit threshold of a paired `other_id`.

    If `lines` has no precomputed `spelling` column, the lines are encoded on demand.
    """
    pairs = materialize(pairs, "tried-pairs")
    later_lines = lookup(pairs, lines, "id", "inner")
    earlier_lines = lines.toDF(*(f"other_{name}" for name in lines.columns))
    duplicates = (
        lookup(
            later_lines,
            earlier_lines,
            "other_id",
            "inner",
            spread_by=["id"],
            keys_like=pairs,
        )
        .where(
            _is_within_edit_distance(
                _max_word_edits(F.col("n_words")), "spelling" in lines.columns
            )
        )
        .select("id", "place")
        .distinct()
    )
    return materialize(duplicates, "reworded-lines", supersedes=pairs)


def _is_within_edit_distance(max_edits: Column, has_encodings: bool) -> Column:
    """Check whether `line` and `other_line` are within `max_edits` word edits.

    Lines that differ in few positions need no alignment. For the rest, the distance between their
    hash encodings is a lower bound, and is exact unless two words hash to the same character.
    Only on such a collision is the pair re-encoded using its own vocabulary.
    """

    def is_within_threshold(*encoded: Column) -> Column:
        return F.call_function("levenshtein", *encoded, max_edits) >= 0

    def compare_words(left: Column, right: Column) -> Column:
        def compare_with_vocabulary(vocabulary: Column) -> Column:
            def word_index(word: Column) -> Column:
                return F.array_position(vocabulary, word)

            return is_within_threshold(
                _encode_words(left, word_index), _encode_words(right, word_index)
            )

        def compare_encodings(*encoded: Column) -> Column:
            n_distinct_chars = F.size(F.array_distinct(F.split(F.concat(*encoded), "")))
            return (
                F.when(~is_within_threshold(*encoded), False)
                .when(n_distinct_chars == F.size(F.array_union(left, right)), True)
                .otherwise(let(F.array_distinct(left), compare_with_vocabulary))
            )

        n_mismatches = F.size(
            F.array_remove(F.zip_with(left, right, F.equal_null), True)
        )
        encodings = (
            precomputed if has_encodings else map(_hash_encode_words, (left, right))
        )
        return F.when(n_mismatches <= max_edits, True).otherwise(
            _apply_predicate(compare_encodings, *encodings)
        )

    precomputed = F.col("spelling"), F.col("other_spelling")
    is_match = _apply_predicate(
        compare_words, F.split("line", " "), F.split("other_line", " ")
    )
    # Precomputed encodings rule out most pairs before their lines are split.
    return (
        F.when(is_within_threshold(*precomputed), is_match).otherwise(False)
        if has_encodings
        else is_match
    )


def _apply_predicate(
    predicate: Callable[[Column, Column], Column], left: Column, right: Column
) -> Column:
    """Apply `predicate(left, right)`, evaluating each argument only once."""
    return F.exists(
        F.array(F.array(left, right)), lambda pair: predicate(pair[0], pair[1])
    )


def _hash_encode_words(words: Column) -> Column:
    return _encode_words(words, lambda word: F.pmod(F.hash(word), F.lit(_N_LETTERS)))


def _encode_words(words: Column, word_index: Callable[[Column], Column]) -> Column:
    """Encode `words` as a string with one character per word, determined by `word_index`."""
    hex_codes = F.transform(
        words, lambda word: F.lpad(F.hex(_BASE_CODE_POINT + word_index(word)), 8, "0")
    )
    return F.decode(F.unhex(F.array_join(hex_codes, "")), "UTF-32")
