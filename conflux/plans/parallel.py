"""Running independent Spark actions side by side.

Writing several small tables one after another leaves most of the cluster idle between
jobs. Submitting independent actions from a few driver threads lets Spark schedule their
tasks together, as a model runner with several worker threads would.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

DEFAULT_WORKERS = 4


def run_all(actions: Mapping[str, Callable[[], T]], max_workers: int = DEFAULT_WORKERS) -> dict[str, T]:
    """Run every action, at most ``max_workers`` at a time; re-raise the first failure."""
    if len(actions) <= 1 or max_workers <= 1:
        return {name: action() for name, action in actions.items()}
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(action) for name, action in actions.items()}
        return {name: future.result() for name, future in futures.items()}
