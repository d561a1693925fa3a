"""Starting, waiting for and stopping a group of named streaming queries."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

# Seconds between two looks at the queries' states.
PAUSE = 0.05


def trigger_options(available_now: bool, interval_seconds: float | None) -> dict:
    """Trigger keyword arguments: run to the end of the input, or every N seconds (default: at once)."""
    if available_now:
        return {"availableNow": True}
    return {"processingTime": f"{interval_seconds or 0} seconds"}


@dataclass
class QueryGroup:
    """Named streaming queries that live and die together."""

    spark: SparkSession
    queries: list[StreamingQuery] = field(default_factory=list)

    def add(self, query: StreamingQuery) -> StreamingQuery:
        self.queries.append(query)
        return query

    def _check(self) -> None:
        """Stop all queries and raise if one of them failed."""
        for query in self.queries:
            if not query.isActive and query.exception() is not None:
                self.stop()
                raise RuntimeError(f"query {query.name} failed: {query.exception()}")

    def _wait_while(self, busy: Callable[[StreamingQuery], bool], timeout: float | None) -> None:
        end = None if timeout is None else time.monotonic() + timeout
        while any(busy(query) for query in self.queries):
            self._check()
            if end is not None and time.monotonic() >= end:
                return
            time.sleep(PAUSE)
        self._check()

    def wait(self, timeout: float | None = None) -> None:
        """Block until every query ends; on the first failure stop all and raise."""
        self._wait_while(lambda query: query.isActive, timeout)

    def wait_for_trigger(self, timeout: float | None = None) -> None:
        """Block until every query has ended a trigger; on the first failure stop all and raise."""
        self._wait_while(lambda query: query.isActive and query.lastProgress is None, timeout)

    def stop(self) -> None:
        for query in self.queries:
            if query.isActive:
                query.stop()
