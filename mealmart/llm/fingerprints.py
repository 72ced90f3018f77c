"""Document fingerprints for recovering paragraph-level diffs between versions.

A fingerprint is an invertible Bloom lookup table (IBLT) of a text's distinct paragraphs, defined as
its trimmed, non-blank lines. Each paragraph's 64-bit digest is inserted into one cell in each of
three subtables. A cell stores a count, the XOR of its digests and the XOR of their checksums.
Subtracting two sketches cancels their common paragraphs. The result is decoded by peeling: a pure
cell holds a single digest, and removing that digest from its other cells can make them pure too.
If decoding stalls, it is retried with larger sketches of both texts.

Only non-empty cells are stored, and fingerprint size is bounded regardless of text length. All
operations are row-level column expressions, so there is no shuffle, and duplicate rows, extra
columns and empty DataFrames need no special handling. Null text is treated as empty. Paragraph
order and duplicate paragraphs are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmart.functions.measures import fill_null
from mealmart.llm.columns import let
from mealmart.operators.frames import unique_column_name

_N_SUBTABLES = 3
# Cells per fingerprint, usually enough to recover about two dozen differing paragraphs.
FINGERPRINT_CELLS = 16 * _N_SUBTABLES
# Sketch sizes to retry with. The last exceeds what the largest possible row could require.
_FALLBACK_SKETCH_SIZES = [FINGERPRINT_CELLS * 8**step for step in range(1, 11)]
# A sketch that needs more passes than this is near capacity; a larger one is cheaper.
_PEELING_PASSES = 16
# Matches a line from its first to its last non-whitespace character.
_PARAGRAPH_PATTERN = r"\S(?:[^\n]*\S)?"


def compare_versions(
    df: DataFrame, text_col: str, version_cols: Sequence[str]
) -> DataFrame:
    """Add a `fingerprint` of `text_col` and compare it with each of `version_cols`.

    Each version adds `<version>_fingerprint`, `<version>_changes` (its complete diff from the text;
    see `diff_fingerprints`) and `near_<version>` (their Jaccard similarity; see `likeness`).

    Null text is treated as empty, and long texts are never truncated. Duplicate rows are preserved,
    existing output columns are overwritten, and empty input produces empty output.
    """
    sketch_cols = {
        text_col: "fingerprint",
        **{name: f"{name}_fingerprint" for name in version_cols},
    }
    digest_cols = {
        name: unique_column_name(f"_{name}_digests", df) for name in sketch_cols
    }

    def compute_diff(version: str) -> Column:
        initial_diff = diff_fingerprints(
            F.col(sketch_cols[text_col]), F.col(sketch_cols[version])
        )
        return reconcile_diff(
            initial_diff, F.col(digest_cols[text_col]), F.col(digest_cols[version])
        )

    def compute_similarity(version: str) -> Column:
        return likeness(F.col(sketch_cols[text_col]), F.col(f"{version}_changes"))

    return (
        df.withColumns(
            {digest_cols[name]: hash_paragraphs(name) for name in sketch_cols}
        )
        .withColumns(
            {
                sketch_cols[name]: fingerprint(F.col(digest_cols[name]))
                for name in sketch_cols
            }
        )
        .withColumns({f"{name}_changes": compute_diff(name) for name in version_cols})
        .withColumns(
            {f"near_{name}": compute_similarity(name) for name in version_cols}
        )
        .drop(*digest_cols.values())
    )


def split_paragraphs(text: Column | str) -> Column:
    """Split text into an array of paragraphs, preserving their order."""
    return F.regexp_extract_all(fill_null(text, ""), F.lit(_PARAGRAPH_PATTERN), 0)


def hash_paragraphs(text: Column | str) -> Column:
    """Return the distinct `xxhash64` digests of a text's paragraphs."""
    return F.array_distinct(
        F.transform(split_paragraphs(text), lambda line: F.xxhash64(line))
    )


def fingerprint(digests: Column) -> Column:
    """Serialize an IBLT of `hash_paragraphs` digests: its size, then each non-empty cell in hex."""

    def serialize_cell(cell: Column) -> Column:
        return F.concat_ws(
            ":", *(F.hex(cell[name]) for name in ("place", "n", "digest", "check"))
        )

    cells = F.transform(
        _build_sketch(digests, F.lit(FINGERPRINT_CELLS)), serialize_cell
    )
    return F.concat_ws(" ", F.lit(str(FINGERPRINT_CELLS)), cells)


def diff_fingerprints(old_fingerprint: Column, new_fingerprint: Column) -> Column:
    """Decode the diff of two fingerprints as a struct of removed, added, complete and n_cells.

    `removed` holds digests found only in the old version, and `added` those found only in the new
    one. If `complete` is false, the diff is partial.
    """
    return _decode_sketch_diff(
        _read(old_fingerprint), _read(new_fingerprint), F.lit(FINGERPRINT_CELLS)
    )


def reconcile_diff(
    initial_diff: Column, old_digests: Column, new_digests: Column
) -> Column:
    """Retry a partial `diff_fingerprints` result with larger sketches until it is complete."""

    def retry(diff: Column, n_cells: Column) -> Column:
        next_diff = _decode_sketch_diff(
            _build_sketch(old_digests, n_cells),
            _build_sketch(new_digests, n_cells),
            n_cells,
        )
        return F.when(diff.complete, diff).otherwise(next_diff)

    return F.aggregate(F.lit(_FALLBACK_SKETCH_SIZES), initial_diff, retry)


def likeness(old_fingerprint: Column, diff: Column) -> Column:
    """Compute the Jaccard similarity of two versions' paragraph sets from their complete diff.

    Returns 1.0 if neither version has any paragraphs.
    """
    n_old = (
        F.aggregate(_read(old_fingerprint), F.lit(0.0), lambda acc, cell: acc + cell.n)
        / _N_SUBTABLES
    )

    def compute_jaccard(inputs: Column) -> Column:
        n_common = inputs.n_old - F.size(inputs.changes.removed)
        return fill_null(
            F.try_divide(n_common, inputs.n_old + F.size(inputs.changes.added)), 1.0
        )

    return let(F.struct(n_old.alias("n_old"), diff.alias("changes")), compute_jaccard)


def _build_sketch(digests: Column, n_cells: Column) -> Column:
    return _aggregate_cells(_entries(digests, 1, n_cells))


def _entries(digests: Column, sign: int, n_cells: Column) -> Column:
    """Build the cell updates that insert (`sign` = 1) or delete (`sign` = -1) the digests."""
    width = F.floor(n_cells / _N_SUBTABLES)

    def hash_to_subtables(digest: Column) -> Column:
        indices = (
            F.pmod(F.xxhash64(digest, F.lit(i)), width) + i * width
            for i in range(_N_SUBTABLES)
        )
        return F.array(
            *(
                _build_cell_struct(idx, F.lit(sign), digest, _checksum(digest))
                for idx in indices
            )
        )

    return F.flatten(F.transform(digests, hash_to_subtables))


def _aggregate_cells(entries: Column) -> Column:
    """Sort entries to group them by cell index, merge each group and drop empty cells."""

    def merge_sorted_entries(sorted_entries: Column) -> Column:
        def is_group_boundary(i: Column) -> Column:
            return ~F.get(sorted_entries, i).place.eqNullSafe(
                F.get(sorted_entries, i - 1).place
            )

        def merge_entry(acc: Column, i: Column) -> Column:
            entry = sorted_entries[i]
            xor_sums = (
                acc[name].bitwiseXOR(entry[name]) for name in ("digest", "check")
            )
            return _build_cell_struct(acc.place, acc.n + entry.n, *xor_sums)

        def merge_group(start: Column, end: Column) -> Column:
            merged = F.aggregate(
                F.sequence(start + 1, end - 1), sorted_entries[start], merge_entry
            )
            return F.when(end == start + 1, sorted_entries[start]).otherwise(merged)

        def merge_groups(boundaries: Column) -> Column:
            ends = F.slice(boundaries, 2, F.size(boundaries))
            return F.transform(ends, lambda end, i: merge_group(boundaries[i], end))

        return let(
            F.filter(F.sequence(F.lit(0), F.size(sorted_entries)), is_group_boundary),
            merge_groups,
        )

    cells = let(F.sort_array(entries), merge_sorted_entries)
    return F.filter(
        cells, lambda cell: (cell.n != 0) | (cell.digest != 0) | (cell.check != 0)
    )


def _decode_sketch_diff(
    old_cells: Column, new_cells: Column, n_cells: Column
) -> Column:
    """Subtract two sketches and decode the result, peeling all pure cells in each pass."""

    def build_state(entries: Column, removed: Column, added: Column) -> Column:
        def to_state_struct(cells: Column) -> Column:
            pure_cells = F.filter(
                cells, lambda c: (F.abs(c.n) == 1) & (c.check == _checksum(c.digest))
            )
            fields = {
                "cells": cells,
                "pure": pure_cells,
                "removed": removed,
                "added": added,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        return let(_aggregate_cells(entries), to_state_struct)

    def peel(state: Column, _: Column) -> Column:
        def remove_digests(decoded: Column) -> Column:
            inverse_entries = (
                _entries(decoded[0], -1, n_cells),
                _entries(decoded[1], 1, n_cells),
            )
            return build_state(
                F.concat(state.cells, *inverse_entries),
                F.concat(state.removed, decoded[0]),
                F.concat(state.added, decoded[1]),
            )

        def get_pure_digests(sign: int) -> Column:
            return F.array_distinct(
                F.filter(state.pure, lambda cell: cell.n == sign).digest
            )

        next_state = let(
            F.array(get_pure_digests(1), get_pure_digests(-1)), remove_digests
        )
        return F.when(F.size(state.pure) == 0, state).otherwise(next_state)

    def build_result(state: Column) -> Column:
        return F.struct(
            F.sort_array(state.removed).alias("removed"),
            F.sort_array(state.added).alias("added"),
            (F.size(state.cells) == 0).alias("complete"),
            n_cells.cast("bigint").alias("n_cells"),
        )

    negated = F.transform(
        new_cells, lambda c: _build_cell_struct(c.place, -c.n, c.digest, c.check)
    )
    empty_digests = F.array().cast("array<bigint>")
    initial_state = build_state(
        F.concat(old_cells, negated), empty_digests, empty_digests
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), _PEELING_PASSES), initial_state, peel, build_result
    )


def _read(serialized: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        return _build_cell_struct(*(F.conv(fields[i], 16, -10) for i in range(4)))

    cell_strings = F.slice(F.split(serialized, " "), 2, FINGERPRINT_CELLS)
    return F.transform(cell_strings, lambda entry: let(F.split(entry, ":"), parse_cell))


def _build_cell_struct(
    cell_idx: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    fields = {"place": cell_idx, "n": count, "digest": digest, "check": checksum}
    return F.struct(
        *(value.cast("bigint").alias(name) for name, value in fields.items())
    )


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 32)
