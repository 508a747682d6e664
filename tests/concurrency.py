"""Run parametrized test queries concurrently, since on small tables they are latency-bound."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def submit_selected_cases(
    request: pytest.FixtureRequest, run_case: Callable, *param_names: str
) -> Iterator[dict[tuple, Future]]:
    """Submit ``run_case`` with the parameters of each selected test using the calling fixture."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [
        tuple(test.callspec.params[name] for name in param_names) for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)
