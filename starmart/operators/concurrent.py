"""Run independent Spark actions side by side.

Spark schedules jobs submitted from several driver threads at the same
time, so independent writes (three feeds, three dimensions, three
aggregates) overlap instead of queueing one after another; the first
error is raised after all have finished.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Callable


def run_all(actions: list[Callable[[], object]], max_workers: int = 4) -> list[object]:
    """Call every action, concurrently; return their results in order."""
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]
