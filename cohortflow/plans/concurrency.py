"""Submitting independent Spark jobs together.

Small jobs (a check's failure table, a small mart) leave most task slots idle
while they run; submitted from a few threads, the scheduler fills those slots
with the other jobs. Results come back in submission order and the first error
is raised.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

R = TypeVar("R")


def run_together(jobs: Sequence[Callable[[], R]], max_parallel: int = 8) -> list[R]:
    """Run zero-argument job functions concurrently; results in the given order."""
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(jobs))) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]
