"""Tests that each named query expressible in SQL returns the same rows as its SQL definition."""

import pytest

from mealmart.definitions import DefinitionRegistry
from mealmart.registry import named_queries
from tests.support.comparison import assert_matches_sql, assert_same_rows
from tests.support.side_by_side import started_checks
from tests.support.snapshots import SNAPSHOT_KINDS

DEFINITIONS = DefinitionRegistry()
QUERIES = named_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark):
    def compare(name, data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), DEFINITIONS.statement(name), data_dir
        )

    with started_checks(request, spark, compare) as futures:
        yield futures


@pytest.mark.parametrize(
    "rest", [[], [(1, 0.5)] * 2, [(1, 0.5001)], [(1, None)], [(2, 0.5)]]
)
def test_assert_same_rows_detects_mismatches(rest):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 0.5), (1, 0.5)], [(1, 0.5), *rest])
