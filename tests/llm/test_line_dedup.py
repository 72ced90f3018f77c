"""Tests that the deletion-neighborhood join removes the same lines as brute-force deduplication."""

import random

import pytest
from pyspark.sql import functions as F

from mealmart.llm import word_edits
from mealmart.llm.line_dedup import deduplicate_lines
from mealmart.llm.queries import deduplicated_lines
from mealmart.runtime.scratch import materialize
from tests.llm.support import (
    collect_by_id,
    documents,
    edit_distance,
    mutate_text,
    prose,
    with_conflicting_columns,
)
from tests.support.builders import get_final_plan
from tests.support.comparison import assert_same_rows
from tests.test_data_volume import total_shuffle_write

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_exact_copies", "n_near_copies")


def brute_force_dedup(texts, max_edits):
    seen = set()
    for doc_id, text in enumerate(texts):
        retained_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            if line in seen:
                n_exact += 1
            elif line.strip() and any(
                edit_distance(line, other) <= max_edits for other in seen
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            if line.strip():
                seen.add(line)
        yield doc_id, "\n".join(retained_lines), text.count("\n") + 1, n_exact, n_near


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("max_edits", [1, 2])
def test_deduplication_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("abé😀 ", k=length)) for length in [*range(26), 7, 7, 7]
    ]
    texts = [
        "\n".join(
            mutate_text(rng, line, rng.randrange(4))
            for line in rng.choices(base_lines, k=5)
        )
        for _ in range(50)
    ]
    result = deduplicate_lines(
        documents(spark, enumerate(texts)).repartition(3), max_edits
    )
    assert_same_rows(
        result.select(*RESULT_COLUMNS), brute_force_dedup(texts, max_edits)
    )


@pytest.mark.usefixtures("as_if_large")
def test_keeps_earliest_of_many_lines_sharing_a_deletion_variant(spark):
    rows = [(n, f"Posted in room {chr(0x4E00 + n)} yesterday") for n in range(5000)]
    result = deduplicate_lines(documents(spark, rows))
    assert [row.doc_id for row in result.where("text <> ''").collect()] == [0]
    assert "Python" not in get_final_plan(result)


def test_handles_edge_case_rows(spark):
    long_line = "a" * 300_000
    expected = {
        (None, "first of all"): ("first of all", 1, 0, 0),
        (1, None): (None, 0, 0, 0),
        (2, ""): ("", 1, 0, 0),
        (3, f"{long_line}\n\n \n\nfirst of all"): (f"{long_line}\n\n \n", 5, 1, 0),
        (4, long_line[:200_000] + "b" + long_line[200_000:]): ("", 1, 0, 1),
    }
    docs = with_conflicting_columns(
        documents(spark, [*expected] * 2), "doc", "_doc", "line", "n_lines"
    )
    result = deduplicate_lines(docs).select(*RESULT_COLUMNS, "_doc")
    assert_same_rows(
        result, [(doc_id, *row, "x") for (doc_id, _), row in expected.items()] * 2
    )


def test_handles_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []


def mutate_words(rng, line, n_edits):
    words = line.split()
    edit_types = rng.choice([[(1, 0)], [(0, 1)], [(1, 0), (0, 1), (1, 1)]])
    for _ in range(n_edits):
        pos, (n_inserted, n_deleted) = rng.randrange(len(words) + 1), rng.choice(
            edit_types
        )
        words[pos : pos + n_deleted] = prose(rng, n_inserted).split()
    return rng.choice([" ", " ", "\t", "  "]).join(words)


def is_near(line, earlier_line):
    words = line.split()
    earlier_words = earlier_line.split()
    max_edits = 1 + len(words) // 10
    if len(set(words) - set(earlier_words)) > max_edits + 1:
        return False
    if len(words) >= 5 and edit_distance(words, earlier_words) <= max_edits:
        return True
    return (
        abs(len(line) - len(earlier_line)) <= 1
        and edit_distance(line, earlier_line) <= 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_query_matches_brute_force_on_word_edits(spark, tmp_path):
    # The lines and their deliberate corruptions are synthetic test data.
    rng = random.Random(1)
    lines = [
        mutate_words(rng, line, rng.randrange(4 + length // 10))
        for length in [*range(3, 32), 39, 40, 50, 79, 130]
        for line in [prose(rng, length)] * 14
    ]
    rng.shuffle(lines)
    documents(spark, enumerate(lines)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (
            n,
            (
                ""
                if line and any(is_near(line, other) for other in lines[:n] if other)
                else line
            ),
        )
        for n, line in enumerate(lines)
    ]
    assert_same_rows(
        deduplicated_lines(spark, str(tmp_path)).select("doc_id", "text"), expected
    )


def test_finds_near_duplicate_after_dissimilar_line_with_same_prefix(spark):
    texts = [
        "a b c d e f",
        "a b c x y z",
        "a b c x q z",
        "one two",
        "six ten",
        None,
        "\n \n",
    ]
    result = collect_by_id(
        deduplicate_lines(documents(spark, [*enumerate(texts)] * 2), by_words=True)
    )
    assert [result[n].text for n in range(len(texts))] == [*texts[:2], "", *texts[3:]]
    assert (result[2].n_exact_copies, result[2].n_near_copies) == (0, 1)


def test_does_not_materialize_pairs_that_only_share_a_phrase(spark, monkeypatch):
    row_counts = []

    def materialize_spy(df, label, supersedes=None):
        materialized_df = materialize(df, label, supersedes)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(word_edits, "materialize", materialize_spy)
    texts = [
        "one of the most " + " ".join(f"w{n}x{k}" for k in range(10))
        for n in range(300)
    ]
    docs = documents(spark, enumerate([*texts, texts[150].replace("w150x9", "other")]))
    result = deduplicate_lines(docs, by_words=True)
    assert_same_rows(result.select("doc_id", "text"), enumerate([*texts, ""]))
    assert max(row_counts) < 5 * len(texts)


def test_compares_long_lines_without_per_pair_vocabulary(spark, monkeypatch):
    # The lines and their deliberate corruptions are synthetic test data.
    monkeypatch.setattr(
        word_edits, "let", lambda *_: F.raise_error("spelt anew").cast("boolean")
    )
    words = [f"w{n}" for n in range(200)]
    at_limit, over_limit = (words[: 200 - n] + [f"x{n}"] * n for n in (21, 22))
    texts = [
        " ".join(line)
        for line in (words, at_limit, over_limit, words[:20] + words[:19:-1])
    ]
    result = deduplicate_lines(documents(spark, enumerate(texts)), by_words=True)
    assert_same_rows(
        result.select("doc_id", "text"), enumerate([texts[0], "", *texts[2:]])
    )


def test_word_encoding_collisions_do_not_hide_edits(spark, monkeypatch):
    monkeypatch.setattr(word_edits, "_N_LETTERS", 1)
    # Swapping words does not change the mask, so only the text comparison detects the edits.
    texts = ["aa bb cc dd ee ff", "aa bb cc dd ff ee", "aa bb cc xx ee ff"]
    result = deduplicate_lines(documents(spark, enumerate(texts)), by_words=True)
    assert_same_rows(result.select("doc_id", "text"), enumerate([*texts[:2], ""]))


def test_avoids_pairwise_join_of_near_duplicates_after_dissimilar_first_line(
    spark, monkeypatch
):
    row_counts = []

    def materialize_spy(df, label, supersedes=None):
        materialized_df = materialize(df, label, supersedes)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(word_edits, "materialize", materialize_spy)
    passage = " ".join(f"p{k}" for k in range(30))
    texts = ["other " * 30 + passage, *(f"a{n} b{n} {passage}" for n in range(300))]
    result = deduplicate_lines(documents(spark, enumerate(texts)), by_words=True)
    assert_same_rows(result.select("doc_id", "text"), enumerate(texts[:2] + [""] * 299))
    assert max(row_counts) < 10 * len(texts)


def test_single_space_edit_is_near_duplicate_at_every_length(spark):
    # The lines and their deliberate corruptions are synthetic test data.
    texts = []
    for length in range(2, 14):
        for step in (1, -1):
            line = " ".join(f"w{length}s{step}n{k}" for k in range(length))
            texts += [line, line.replace(" ", "", 1)][::step]
    result = deduplicate_lines(documents(spark, enumerate(texts)), by_words=True)
    expected = [(n, "" if n % 2 else text, 1, 0, n % 2) for n, text in enumerate(texts)]
    assert_same_rows(result.select(*RESULT_COLUMNS), expected)


def test_candidate_pairs_are_unique_when_multiple_segments_match(spark, monkeypatch):
    candidate_pairs = []
    find_candidates = word_edits._possible

    def capture_candidates(*args):
        pairs = find_candidates(*args)
        candidate_pairs[:] = pairs.collect()
        return pairs

    monkeypatch.setattr(word_edits, "_possible", capture_candidates)
    # Reordering the same words gives identical masks, although no two lines are near-duplicates.
    suffix = [f"w{k}" for k in range(20)]
    texts = [
        " ".join([f"p{k}" for k in range(20)] + suffix[n:] + suffix[:n])
        for n in (0, 5, 10, 15)
    ]
    result = deduplicate_lines(documents(spark, enumerate(texts)), by_words=True)
    assert_same_rows(result.select("doc_id", "text"), enumerate(texts))
    assert len(candidate_pairs) == len(set(candidate_pairs)) == 6


@pytest.mark.usefixtures("as_if_large")
def test_shuffles_ngrams_once_without_shuffling_texts(spark, monkeypatch):
    shuffle_records = {}

    def materialize_spy(df, label, supersedes=None):
        if label in ("met-runs", "met-lines"):
            shuffle_records[label] = total_shuffle_write(df, "Records")
        return materialize(df, label, supersedes)

    monkeypatch.setattr(word_edits, "materialize", materialize_spy)
    # A seven-word line has one n-gram at each end, which is also its segment for that end.
    texts = [" ".join(f"w{n}x{k}" for k in range(7)) for n in range(200)]
    docs = documents(spark, enumerate([*texts, texts[150].replace("w150x3", "other")]))
    result = deduplicate_lines(docs, by_words=True)
    assert_same_rows(result.select("doc_id", "text"), enumerate([*texts, ""]))
    assert shuffle_records == {"met-runs": 201, "met-lines": 0}


@pytest.mark.usefixtures("as_if_large")
def test_matches_long_lines_at_edit_limit_with_hot_keys(spark, monkeypatch):
    def mark_even_keys_hot(ngrams_df, key, _):
        return dict(ngrams_df.where(key % 2 == 0).groupBy(key).count().collect()), 1

    monkeypatch.setattr(word_edits, "key_census", mark_even_keys_hot)
    monkeypatch.setattr(word_edits, "_MAX_BROADCAST_BLOCKS", 0)
    # The lines and their deliberate corruptions are synthetic test data. A 400-word line has 21
    # segments at each end. The earlier line has an edit in all but the one at `unedited_start`.
    segment_starts = [*range(0, 126, 6), *range(274, 400, 6)]
    cases = []
    for n_front, n_back in [(0, 0), (2, 0), (0, 2), (2, 2), (1, 1)]:
        for unedited_start in (0, 6, 12, 18, 120, 274, 394, None):
            words = [f"w{len(cases)}x{k}" for k in range(400)]
            earlier_words = list(words)
            for start in reversed(segment_starts):
                if start != unedited_start:
                    n_inserted = n_front if start < 200 else n_back
                    earlier_words[start + 2 : start + 3] = ["new", words[start + 2]][
                        :n_inserted
                    ]
            first = " ".join(earlier_words)
            second = " ".join(words)
            cases += [
                (first, first),
                (second, second if unedited_start is None else ""),
            ]
    texts, expected_texts = zip(*cases, strict=True)
    result = deduplicate_lines(documents(spark, enumerate(texts)), by_words=True)
    assert_same_rows(result.select("doc_id", "text"), enumerate(expected_texts))
