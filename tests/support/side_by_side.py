"""Run independent checks concurrently, since a single check on small tables leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from mealmart.runtime import scratch

_THREADS = 4


@contextmanager
def started_checks(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    check: Callable[[str, str], None],
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit `check(name, data_dir)` for every selected test that uses the calling fixture.

    The tests must be parametrized by `name` and `kind`. Yields futures keyed by `(name, kind)`.
    """

    def run_in_scratch_scope(name: str, data_dir: str) -> None:
        with scratch.scope(spark):
            check(name, data_dir)

    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    fixture_tests = [
        test for test in module_tests if request.fixturename in test.fixturenames
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["kind"])
        for test in fixture_tests
    ]
    pool = ThreadPoolExecutor(_THREADS)

    def submit_check(name: str, kind: str) -> Future:
        """Submit one check. An unavailable data directory fails only the cases that use it."""
        try:
            return pool.submit(
                run_in_scratch_scope, name, request.getfixturevalue(f"{kind}_dir")
            )
        except KeyError as exc:
            failed_future: Future = Future()
            failed_future.set_exception(exc)
            return failed_future

    try:
        yield {case: submit_check(*case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
