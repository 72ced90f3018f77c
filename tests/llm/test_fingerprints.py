"""Tests that subtracting and decoding fingerprints recovers the exact paragraph-level diff."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from mealmart.llm import fingerprints
from mealmart.operators.frames import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support.builders import get_final_plan

SPARK_HASH_SEED = 42


def compare_versions(spark, versions):
    df = create_local_df(spark, versions, "old string, new string").select(
        "*",
        *(
            fingerprints.hash_paragraphs(name).alias(f"{name}s")
            for name in ("old", "new")
        ),
    )
    df = df.withColumns(
        {
            f"{name}_print": fingerprints.fingerprint(F.col(f"{name}s"))
            for name in ("old", "new")
        }
    )
    df = df.withColumn(
        "first_try", fingerprints.diff_fingerprints(df.old_print, df.new_print)
    )
    df = df.withColumn(
        "changes", fingerprints.reconcile_diff(df.first_try, df.olds, df.news)
    )
    return df.withColumn("likeness", fingerprints.likeness(df.old_print, df.changes))


def compute_digests(text):
    lines = filter(None, map(str.strip, (text or "").split("\n")))
    hashes = (xxhash.xxh64_digest(line.encode(), SPARK_HASH_SEED) for line in lines)
    return {int.from_bytes(digest, "big", signed=True) for digest in hashes}


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number} é😀" for number in numbers)


def test_recovers_diffs_of_any_size(spark):
    rng = random.Random(1)
    sizes = [*range(40), 300, 20_000]
    versions = [
        tuple(make_paragraphs(rng.sample(range(2 * size), size)) for _ in range(2))
        for size in sizes
    ]
    rows = compare_versions(spark, versions).collect()
    for row in rows:
        old = compute_digests(row.old)
        new = compute_digests(row.new)
        assert row.changes[:3] == (sorted(old - new), sorted(new - old), True)
        assert row.likeness == pytest.approx(
            len(old & new) / len(old | new) if old else 1
        )
        assert len(row.old_print) < 40 * fingerprints.FINGERPRINT_CELLS
    assert not rows[-1].first_try.complete and rows[-1].changes.n_cells > 20_000


def test_recovers_small_diff_in_long_text_from_fingerprints_alone(spark):
    row = compare_versions(
        spark, [(make_paragraphs(range(5000)), make_paragraphs(range(2, 5001)))]
    ).first()
    assert (
        row.first_try.complete and row.changes.n_cells == fingerprints.FINGERPRINT_CELLS
    )
    assert set(row.first_try.removed) == compute_digests(make_paragraphs([0, 1]))
    assert set(row.first_try.added) == compute_digests(make_paragraphs([5000]))


def test_handles_edge_case_texts(spark):
    long_line = "x" * 2_000_000
    expected = {
        (None, ""): 1.0,
        (" \n\t\n", None): 1.0,
        (None, "a"): 0.0,
        ("a\nb\na", " b \r\n\na"): 1.0,
        (long_line, f"{long_line}{' ' * 100_000}\nb"): 0.5,
    }
    for row in compare_versions(spark, [*expected, (None, "a")]).collect():
        assert row.likeness == expected[row.old, row.new]
        assert (row.old_print == row.new_print) == (row.likeness == 1)
    assert compare_versions(spark, []).collect() == []


def test_compares_multiple_versions_with_conflicting_columns(spark):
    texts = [("a\nb", "b\nc", None)] * 2 + [
        (make_paragraphs(range(200)), make_paragraphs(range(100, 400)), "")
    ]
    base_df = create_local_df(spark, texts, "text string, draft string, final string")
    df = with_conflicting_columns(base_df, "Fingerprint", "near_draft", "_text_digests")
    actual = fingerprints.compare_versions(df, "text", ["draft", "final"]).collect()
    assert [row.near_draft for row in actual] == pytest.approx([1 / 3, 1 / 3, 1 / 4])
    for row in actual:
        old = compute_digests(row.text)
        new = compute_digests(row.draft)
        assert row.draft_changes[:3] == (sorted(old - new), sorted(new - old), True)
        assert row.final_changes[:3] == (sorted(old), [], True) and row.near_final == 0
        assert (
            len({row.fingerprint, row.draft_fingerprint, row.final_fingerprint, "x"})
            == 4
        )
        assert row["_text_digests"] == row["a.b"] == "x"
    assert fingerprints.compare_versions(df.limit(0), "text", ["draft"]).collect() == []


def test_plan_has_no_shuffle_or_python_udf(spark):
    digests = fingerprints.hash_paragraphs(F.col("id").cast("string"))
    plan = get_final_plan(spark.range(3).select(fingerprints.fingerprint(digests)))
    assert "Exchange" not in plan and "Python" not in plan
