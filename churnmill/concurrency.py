"""Submit Spark jobs from multiple threads, so one model fit can use the idle time between another's passes."""

import threading
from collections import deque
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

THREADS = 5

Item = TypeVar("Item")
Result = TypeVar("Result")


class SharedContexts(ExitStack):
    """An exit stack whose contexts are entered on first use and shared across threads until the stack closes."""

    def __init__(self) -> None:
        super().__init__()
        self._locks, self._entered = {}, {}

    def enter_once(
        self, key: Hashable, factory: Callable[[], AbstractContextManager[Result]]
    ) -> Result:
        """Enter the context for ``key`` once and return its value. Other threads block while it is being entered."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._entered:
                self._entered[key] = self.enter_context(factory())
            return self._entered[key]


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply ``func`` to the items concurrently and return the results in input order."""
    with ThreadPoolExecutor(THREADS) as pool:
        # Wrapping once per item gives each thread its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def prefetch_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    prefetch_size: int,
) -> Iterator[tuple[Item, Result]]:
    """Yield ``(item, func(item))`` in order, computing up to ``prefetch_size`` results ahead in the background."""
    with ThreadPoolExecutor(prefetch_size) as pool:
        pending = deque()
        for item in items:
            pending.append(
                (item, pool.submit(inheritable_thread_target(spark)(func), item))
            )
            if len(pending) > prefetch_size:
                oldest_item, future = pending.popleft()
                yield oldest_item, future.result()
        yield from ((item, future.result()) for item, future in pending)


def prefetch_next(spark: SparkSession, items: Iterator[Item]) -> Iterator[Item]:
    """Yield each item while prefetching the next in a background thread. ``items`` must not contain None."""
    fetch_next = inheritable_thread_target(spark)(lambda: next(items, None))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(fetch_next)
        while (item := future.result()) is not None:
            future = pool.submit(fetch_next)
            yield item
