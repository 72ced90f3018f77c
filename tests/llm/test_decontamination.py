"""Tests that pigeonhole matching returns the same results as a brute-force edit-distance search."""

import random

import pytest

from mealmart.llm.decontamination import flag_contamination, substring_edit_distance
from tests.llm.support import (
    collect_by_id,
    documents,
    edit_distance,
    mutate_text,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support.comparison import assert_same_rows

BENCHMARK_ITEM = "Which of these four rivers flows north into the sea?"


def test_bit_parallel_distance_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(400):
        pattern = "".join(rng.choices("ab😀", k=rng.choice([1, 2, 7, 63, 64, 65, 130])))
        text = "".join(rng.choices("ab😀c", k=rng.randrange(150)))
        assert substring_edit_distance(pattern, text) == edit_distance(
            pattern, text, anywhere=True
        )


@pytest.mark.parametrize(
    ("edit_percent", "block_chars"), [(10, 10_000), (25, 150), (0, 10_000)]
)
def test_contamination_matches_brute_force(spark, edit_percent, block_chars):
    rng = random.Random(edit_percent)
    items = [(item_id, prose(rng, rng.randint(2, 12))) for item_id in range(8)]
    texts = [
        " ".join(
            f"{prose(rng, n % 4)} {mutate_text(rng, item, n % 9)} {prose(rng, n % 3)}".split()
        )
        for n, (_, item) in enumerate(rng.choices(items, k=70))
    ]
    docs = documents(spark, enumerate(texts))
    benchmark = table(spark, "benchmark", items)
    rows_by_id = collect_by_id(
        flag_contamination(docs, benchmark, edit_percent, block_chars)
    )

    for doc_id, text in enumerate(texts):
        distances = [edit_distance(item, text, anywhere=True) for _, item in items]
        assert rows_by_id[doc_id].matches == [
            (item_id, distance)
            for (item_id, item), distance in zip(items, distances, strict=True)
            if distance <= len(item) * edit_percent // 100
        ]
    assert {row.contaminated for row in rows_by_id.values()} == {True, False}


def test_handles_edge_case_rows(spark):
    unnormalized = BENCHMARK_ITEM.upper().replace(" ", " \n\t")
    rows = [
        (1, None),
        (2, ""),
        (3, unnormalized),
        (3, unnormalized),
        (None, BENCHMARK_ITEM),
        (4, "x " * 10**6 + BENCHMARK_ITEM),
    ]
    benchmark = table(
        spark,
        "benchmark",
        [
            (7, BENCHMARK_ITEM),
            (7, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (8, None),
            (9, " "),
        ],
    )
    docs = with_conflicting_columns(
        documents(spark, rows), "matches", "Contaminated", "item_id"
    )
    flagged_df = flag_contamination(docs, with_conflicting_columns(benchmark, "doc_id"))
    both_matches = [(None, 0), (7, 0)]
    actual = [
        (row.doc_id, list(map(tuple, row.matches)), row.item_id)
        for row in flagged_df.collect()
    ]
    expected = {1: [], 2: [], 3: both_matches, None: both_matches, 4: both_matches}
    assert_same_rows(actual, [(doc_id, expected[doc_id], "x") for doc_id, _ in rows])


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, BENCHMARK_ITEM)])
    benchmark = table(spark, "benchmark", [(1, BENCHMARK_ITEM)])
    assert flag_contamination(docs.limit(0), benchmark).collect() == []
    assert not flag_contamination(docs, benchmark.limit(0)).first().contaminated
