"""Helpers for running parametrized test cases concurrently.

Queries on small inputs spend most of their time in single-threaded query planning.
"""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


def selected_cases(request: pytest.FixtureRequest) -> dict[str, dict]:
    """Return the parameters of each selected test that uses the requesting fixture, keyed by test ID."""
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    return {test.nodeid: test.callspec.params for test in tests}


@contextmanager
def started(work: Callable, cases: dict[str, dict]) -> Iterator[dict[str, Future]]:
    """Submit `work` to a thread pool for each case and yield the futures, keyed by test ID."""
    pool = ThreadPoolExecutor(os.cpu_count())
    try:
        yield {
            test_id: pool.submit(work, **params) for test_id, params in cases.items()
        }
    finally:
        pool.shutdown(cancel_futures=True)
