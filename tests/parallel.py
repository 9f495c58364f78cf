"""Running the cases of a parametrized test at once, since each spends most of its time waiting on tiny jobs."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest

THREADS = 6


def precompute_in_parallel(
    request: pytest.FixtureRequest, compute: Callable
) -> Iterator[Callable]:
    """The body of a fixture that starts `compute(**parameters)` for every selected test that uses it.

    The fixture is a function that takes the same parameters, and returns or raises what `compute` did.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(THREADS)
    started = {frozenset(case.items()): pool.submit(compute, **case) for case in cases}
    yield lambda **case: started[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)
