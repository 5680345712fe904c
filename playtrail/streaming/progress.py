"""Collect the progress report of every micro-batch in a streaming query.

A query retains only its last 100 reports, so a listener buffers them until they are consumed.
"""

import threading
from collections import deque
from collections.abc import Callable, Iterator
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

# Spark drops listener events when overloaded, so the termination event may never arrive.
_PROGRESS_TIMEOUT_SEC = 600


class ProgressLostError(RuntimeError):
    """Raised when Spark does not deliver the progress report of a completed batch."""


class ReportingQuery(StreamingQuery, StreamingQueryListener):
    """Starts a query that calls `write_fn` on each batch and tracks progress until termination."""

    def __init__(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        write_fn: Callable[[DataFrame, int], None],
    ):
        self._streams = spark.streams
        self._reports = deque()
        self._run_id = self._next_number = None
        self._started = threading.Event()
        self._ended = threading.Event()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self._next_number is None:
                self._next_number = batch_id
            write_fn(batch_df, batch_id)

        self._streams.addListener(self)
        try:
            super().__init__(writer.foreachBatch(write_batch).start()._jsq)
            self._run_id = self.runId
        except BaseException:
            self._streams.removeListener(self)
            raise
        finally:
            self._started.set()

    def finished_batches(self) -> Iterator[StreamingQueryProgress]:
        """Yield unconsumed progress reports in order, waiting for all of them after termination."""
        if not self.isActive:
            if not self._ended.wait(_PROGRESS_TIMEOUT_SEC):
                raise ProgressLostError(
                    f"the last reports of query {self.id} did not arrive"
                )
            # Without this, losing the final reports would leave no detectable gap in batch IDs.
            self._keep(self.lastProgress)
        for _ in range(len(self._reports)):
            if (batch_id := self._reports[0].batchId) > self._next_number:
                missing_range = f"batches {self._next_number} to {batch_id - 1}"
                raise ProgressLostError(
                    f"query {self.id} has no reports of {missing_range}"
                )
            progress = self._reports.popleft()
            if batch_id == self._next_number:
                self._next_number += 1
                yield progress

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Ignore start events, which carry no progress metrics."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        """Only queue the report, since a slow listener makes Spark drop events."""
        if self._is_own(event.progress.runId):
            self._keep(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        """Remove the listener; Spark sends this event after the query's last progress report."""
        if self._is_own(event.runId):
            self._streams.removeListener(self)
            self._ended.set()

    def _is_own(self, run_id: UUID) -> bool:
        self._started.wait()
        return str(run_id) == self._run_id

    def _keep(self, progress: StreamingQueryProgress | None) -> None:
        # Idle triggers also report progress, so only buffer reports of executed batches.
        if progress and "addBatch" in progress.durationMs:
            self._reports.append(progress)
