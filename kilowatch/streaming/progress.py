"""Log one line per batch so operators can monitor a job's throughput and dropped rows."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event
from uuid import UUID

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

log = logging.getLogger(__name__)

_TERMINATION_EVENT_TIMEOUT_SECONDS = 10


def format_batch_summary(progress: StreamingQueryProgress) -> str:
    """Format a batch's input row count and duration, plus state metrics and watermark if present.

    Late rows are counted after partial aggregation, so the number of late readings may be higher.
    """
    seconds = progress.batchDuration / 1000
    parts = [
        f"batch {progress.batchId}: {progress.numInputRows} rows in {seconds:.1f} s"
    ]
    if state_operators := progress.stateOperators:
        parts.append(f"{sum(op.numRowsTotal for op in state_operators)} in state")
        parts.append(
            f"{sum(op.numRowsDroppedByWatermark for op in state_operators)} late"
        )
    if "watermark" in progress.eventTime:
        parts.append(f"watermark {progress.eventTime['watermark']}")
    return ", ".join(parts)


class _ProgressLogListener(StreamingQueryListener):
    def __init__(self) -> None:
        self.ends: dict[UUID, Event] = {}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self.ends[event.runId] = Event()
        log.info("query %s started from the checkpoint %s", event.id, event.name)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        log.info("query %s %s", event.progress.id, format_batch_summary(event.progress))

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        log.info("query %s %s", event.id, "failed" if event.exception else "ended")
        if event.runId in self.ends:
            self.ends[event.runId].set()


@contextmanager
def logged_progress(spark: SparkSession) -> Iterator[None]:
    """Log the start, progress and termination of streaming queries that run within the block."""
    listener = _ProgressLogListener()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        # Listener events are asynchronous, and the last ones arrive after their query has stopped.
        for termination_event in list(listener.ends.values()):
            termination_event.wait(_TERMINATION_EVENT_TIMEOUT_SECONDS)
        spark.streams.removeListener(listener)
