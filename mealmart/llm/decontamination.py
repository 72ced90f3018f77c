"""Detect benchmark items in documents by exact or approximate substring matching.

An item that allows k edits is split into k + 1 segments. Any match within k edits leaves at least
one segment unchanged, so a single Aho-Corasick automaton over all segments finds every candidate.
Candidates are verified hierarchically with Myers' bit-parallel edit distance: first two segments
with one edit, then four with three, up to the whole item. The pigeonhole principle holds at every
level, so no match is missed, while nearly all false positives are rejected after a few characters.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.llm.workers import text_udf
from mealmart.runtime.scratch import materialize

Item = tuple[int | None, str]


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_percent: int = 10,
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Add `matches`, an array of (item_id, distance), and a `contaminated` flag to `docs`.

    Documents and items are lowercased and their whitespace is collapsed. An item matches a document
    of any length if some substring is within the item's maximum character edit distance:
    `edit_percent` percent of the item's length, rounded down. `distance` is the minimum over all
    substrings.

    Null or blank documents and items never match. Duplicate items count once, items without an ID
    are reported with a null ID, and duplicate documents each keep their row. Existing `matches` and
    `contaminated` columns are overwritten. An empty benchmark flags no documents.

    Args:
        benchmark: DataFrame with `item_id` and `text` columns.
        block_chars: Approximate maximum number of item characters per broadcast. Each additional
            block requires another pass over the documents.
    """
    if not 0 <= edit_percent < 100:
        raise ValueError("edit_percent must be at least 0 and below 100")
    spark = docs.sparkSession
    blocks = _iter_item_blocks(benchmark, block_chars)
    matches_df = docs.drop("matches", "contaminated").withColumn(
        "matches", _find_benchmark_matches(spark, next(blocks), edit_percent)
    )
    materialized_df = None
    for items in blocks:
        materialized_df = materialize(
            matches_df, "contamination", supersedes=materialized_df
        )
        block_matches = _find_benchmark_matches(spark, items, edit_percent)
        matches_df = materialized_df.withColumn(
            "matches", F.concat("matches", block_matches)
        )
    return matches_df.withColumns(
        {"matches": F.sort_array("matches"), "contaminated": F.size("matches") > 0}
    )


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text` (Myers, 1999).

    Each column of the edit-distance matrix is encoded as two bit vectors that mark its positive and
    negative vertical deltas. Python's arbitrary-precision integers allow patterns of any length.
    """
    char_masks = _build_char_bitmasks(pattern)
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = all_rows_mask, 0
    min_distance = distance = len(pattern)
    for char in text:
        match_mask = char_masks.get(char, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_mask:
            distance += 1
        elif horiz_neg & last_row_mask:
            distance -= 1
            min_distance = min(min_distance, distance)
        horiz_pos <<= 1
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | horiz_pos)) & all_rows_mask
        vert_neg = horiz_pos & diag_zero & all_rows_mask
    return min_distance


class _SegmentIndex:
    """Aho-Corasick index over the segments of a block of items, with candidate verification."""

    def __init__(self, items: list[Item], edit_percent: int):
        self.items = items
        self.cuts = []
        postings_by_segment = defaultdict(list)
        for item_idx, (_, text) in enumerate(items):
            n_segments = len(text) * edit_percent // 100 + 1
            self.cuts.append(
                [len(text) * i // n_segments for i in range(n_segments + 1)]
            )
            for segment_idx, (start, end) in enumerate(pairwise(self.cuts[-1])):
                postings_by_segment[text[start:end]].append((item_idx, segment_idx))
        self.automaton = ahocorasick.Automaton()
        for segment, postings in postings_by_segment.items():
            self.automaton.add_word(segment, postings)
        self.automaton.make_automaton()

    def matches(self, text: str) -> list[tuple[int | None, int]]:
        distances: dict[int, int] = {}
        for end_idx, postings in self.automaton.iter(text) if self.items else ():
            for item_idx, segment_idx in postings:
                if distances.get(item_idx) != 0:
                    distance = self._verify(text, end_idx + 1, item_idx, segment_idx)
                    if distance is not None:
                        distances[item_idx] = min(
                            distance, distances.get(item_idx, distance)
                        )
        return [
            (self.items[item_idx][0], distance)
            for item_idx, distance in distances.items()
        ]

    def _verify(
        self, text: str, hit_end: int, item_idx: int, segment_idx: int
    ) -> int | None:
        """Return the item's edit distance around a segment hit, or None if it exceeds the limit."""
        item = self.items[item_idx][1]
        offsets = self.cuts[item_idx]
        origin = hit_end - offsets[segment_idx + 1]
        n_segments = len(offsets) - 1
        span = 1
        distance = 0
        while span < n_segments:
            span *= 2
            start = segment_idx - segment_idx % span
            end = min(start + span, n_segments)
            max_edits = end - start - 1
            window = text[
                max(origin + offsets[start] - max_edits, 0) : origin
                + offsets[end]
                + max_edits
            ]
            distance = substring_edit_distance(
                item[offsets[start] : offsets[end]], window
            )
            if distance > max_edits:
                return None
        return distance


def _find_benchmark_matches(
    spark: SparkSession, items: list[Item], edit_percent: int
) -> Column:
    broadcast_index = spark.sparkContext.broadcast(_SegmentIndex(items, edit_percent))

    def match_batch(texts: list[str]) -> list[list]:
        return [broadcast_index.value.matches(_normalise_text(text)) for text in texts]

    return text_udf(
        spark, match_batch, "array<struct<item_id: bigint, distance: int>>"
    )("text")


def _iter_item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[Item]]:
    """Yield the distinct benchmark items in blocks. Always yields at least one, possibly empty."""
    block, n_chars = [], 0
    items_df = benchmark.select("item_id", "text").dropna(subset="text").distinct()
    for item_id, text in materialize(items_df, "items").toLocalIterator():
        if n_chars >= block_chars:
            yield block
            block, n_chars = [], 0
        if normalised_text := _normalise_text(text):
            block.append((item_id, normalised_text))
            n_chars += len(normalised_text)
    yield block


def _normalise_text(text: str) -> str:
    return " ".join(text.lower().split())


@lru_cache(maxsize=16_384)
def _build_char_bitmasks(pattern: str) -> dict[str, int]:
    """Map each character to a bitmask of its positions in `pattern`."""
    char_masks: dict[str, int] = {}
    for position, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    return char_masks
