"""Tests that the token-group matrix join finds the same links as an all-pairs comparison."""

import random
import re

import pytest

from mealmart.definitions import DefinitionRegistry
from mealmart.llm import queries
from mealmart.llm.jaccard_join import near_duplicate_classes
from tests.llm.support import documents, prose, with_conflicting_columns
from tests.support.comparison import assert_matches_sql, assert_same_rows


def brute_force_jaccard_join(rows, width, percent):
    def get_shingles(text):
        words = re.findall(rb"\S+", text.encode().lower())
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    neighbors = {
        a: [
            b
            for b in shingles
            if 100 * len(a_set & shingles[b]) >= percent * len(a_set | shingles[b]) > 0
        ]
        for a, a_set in shingles.items()
    }
    labels = {doc_id: doc_id for doc_id in shingles}
    while labels != (
        new_labels := {a: min(labels[b] for b in [a, *neighbors[a]]) for a in shingles}
    ):
        labels = new_labels
    return [
        (a, len(shingles[a]), labels[a], len(set(neighbors[a]) - {a})) for a in shingles
    ]


def make_near_duplicate_clusters(rng):
    """Generate clusters through successive word edits, with about a third of rows in one cluster."""
    boilerplate = prose(rng, 12)
    texts = []
    for size in [120, *rng.choices(range(1, 9), k=50)]:
        cluster = [prose(rng, 90 if size > 100 else rng.randint(1, 120)).split()]
        while len(cluster) < size:
            words = list(rng.choice(cluster))
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(2)] = prose(
                    rng, rng.randrange(3)
                ).split()
            cluster.append(words)
        texts += [
            " ".join([*words, rng.choice(["", boilerplate])]) for words in cluster
        ]
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("width", "percent", "group_sets"), [(5, 80, 16), (2, 40, 512)]
)
def test_classes_and_links_match_brute_force(spark, width, percent, group_sets):
    rows = make_near_duplicate_clusters(random.Random(width))
    result = near_duplicate_classes(documents(spark, rows), width, percent, group_sets)
    assert_same_rows(result, brute_force_jaccard_join(rows, width, percent))


@pytest.mark.usefixtures("as_if_large")
def test_avoids_pairwise_comparison_of_templated_pages(spark):
    # Each filled-in page has 20 shared shingles plus 2 or 3 unique ones. Pages with 3 do not match
    # each other, but they do match the blank template.
    def fill_template(template, doc_id, n_unique):
        suffix = [f"{doc_id}"] * n_unique
        return doc_id, " ".join([*(f"{template}{pos}" for pos in range(24)), *suffix])

    n_docs = 100_000
    rows = [fill_template("a", doc_id, 2) for doc_id in range(n_docs)]
    rows += [
        fill_template("b", -1, 3),
        fill_template("b", -2, 3),
        fill_template("b", -2, 3),
    ]
    rows += [
        fill_template("c", -3, 3),
        fill_template("c", -4, 3),
        fill_template("c", -5, 0),
    ]
    expected = [(doc_id, 22, 0, n_docs - 1) for doc_id in range(n_docs)]
    expected += [(-1, 23, -1, 0), (-2, 23, -2, 1), (-2, 23, -2, 1)]
    expected += [(-3, 23, -5, 1), (-4, 23, -5, 1), (-5, 20, -5, 2)]
    assert_same_rows(near_duplicate_classes(documents(spark, rows)), expected)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = " ".join(map(str, range(300_004)))
    cases = [
        ((1, None), (0, 1, 0)),
        ((2, " \t\n\v\f\r"), (0, 2, 0)),
        ((3, ""), (0, 3, 0)),
        ((4, "One  two"), (1, 4, 2)),
        ((4, "One  two"), (1, 4, 2)),
        ((None, "one\nTWO"), (1, 4, 2)),
        ((5, "one\N{NO-BREAK SPACE}two"), (1, 5, 0)),
        ((6, "É"), (1, 6, 0)),
        ((7, "é"), (1, 7, 0)),
        ((8, "a b c d e f g"), (3, 8, 0)),
        ((9, "a b c d e f g h"), (4, 9, 1)),
        ((10, "a b c d e f g h i"), (5, 9, 1)),
        ((11, long_text), (300_000, 11, 1)),
        ((12, long_text + " end"), (300_001, 11, 1)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [row for row, _ in cases]), "n_shingles", "set_id"
    )
    assert_same_rows(
        near_duplicate_classes(docs), [(row[0], *expected) for row, expected in cases]
    )


def test_handles_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []


def test_query_matches_sql_definition(spark, sample_dir):
    statement = DefinitionRegistry().statement("near_duplicate_classes")
    assert_matches_sql(
        queries.near_duplicate_classes(spark, sample_dir), statement, sample_dir
    )
