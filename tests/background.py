"""Run the jobs of a parametrized test concurrently, since query planning dominates the runtime on tiny inputs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def start_in_background(
    request: pytest.FixtureRequest, work: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``work(name)`` for each selected test that uses the calling fixture, and yield the futures by ``name``."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    try:
        yield {name: pool.submit(work, name) for name in dict.fromkeys(names)}
    finally:
        pool.shutdown(cancel_futures=True)
