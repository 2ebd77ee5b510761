"""Launch configuration and lifecycle management for streaming queries."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kilowatch.filesystem import HadoopPath
from kilowatch.functions.times import format_interval
from kilowatch.sinks.batch_folder import BatchFolder
from kilowatch.sinks.formats import FileFormat
from kilowatch.sources.topics import Subscription, Topic
from kilowatch.workspace import cached

CONSOLE_ROWS = 10
_MIN_ROWS_PER_TASK = 10_000
_POLL_SECONDS = 0.2
_STATE_CHANGELOG_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_SETTINGS_LOCK = threading.Lock()


@dataclass(frozen=True)
class RunningJob:
    """A group of streaming queries that succeed or fail together. Combine jobs with ``+``."""

    queries: tuple[StreamingQuery, ...] = ()

    def __add__(self, other: RunningJob) -> RunningJob:
        return RunningJob(self.queries + other.queries)

    def __enter__(self) -> RunningJob:
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()

    def wait(self, should_stop: Callable[[], bool] = lambda: False) -> None:
        """Block until all queries terminate or ``should_stop`` returns true, then stop them all.

        If a query fails, the others are stopped and its exception is raised.
        """
        with self:
            running = self.queries
            while running and not should_stop():
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]

    def wait_until_subscribed(self) -> None:
        """Block until every query has completed a trigger, so its starting offsets are resolved."""
        for query in self.queries:
            while query.lastProgress is None and not query.awaitTermination(
                _POLL_SECONDS
            ):
                continue

    def catch_up(self) -> None:
        """Block until each query in turn has processed all available data, leaving it running."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    @contextmanager
    def stopping_on_error(self) -> Iterator[None]:
        """Stop the queries if the block raises; otherwise leave them running."""
        try:
            yield
        except BaseException:
            self.stop()
            raise


def start_jobs(*start_fns: Callable[[], RunningJob]) -> RunningJob:
    """Start several jobs as one. If any fails to start, stop those already started."""
    job = RunningJob()
    for start_fn in start_fns:
        with job.stopping_on_error():
            job += start_fn()
    return job


def coalesce_batch(batch_df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a cached batch based on ``row_count`` to avoid writing many small files."""
    return batch_df.coalesce(max(1, math.ceil(row_count / _MIN_ROWS_PER_TASK)))


@dataclass(frozen=True)
class LaunchConfig:
    """Runtime options for a streaming job, independent of its transformations.

    Attributes:
        checkpoint: Checkpoint location for offsets, window state and the watermark. A job started
            from an existing checkpoint resumes where it stopped.
        from_latest: On the first start, skip the messages already in the topic.
        until_caught_up: Process the available data and stop, instead of running indefinitely.
        interval: Trigger interval. ``None`` uses the job's default, usually back-to-back batches.
        batch_limit: Maximum number of messages (broker) or files (folder) per batch.
        settings: Spark config overrides for this job only. Set ``spark.sql.shuffle.partitions``
            before the first start, because it cannot change once the checkpoint exists.
    """

    checkpoint: str
    from_latest: bool = True
    until_caught_up: bool = False
    interval: timedelta | None = None
    batch_limit: int | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    def branch(self, name: str) -> LaunchConfig:
        """Return a copy with its own checkpoint subfolder, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def subscribe(
        self, spark: SparkSession, topic: Topic, tolerate_loss: bool
    ) -> DataFrame:
        """Read ``topic`` as a stream for the query that this config will start."""
        subscription = Subscription(
            self.checkpoint, self.from_latest, tolerate_loss, self.batch_limit
        )
        return topic.subscribe(spark, subscription)

    def to_folder(
        self, df: DataFrame, path: str, file_format: FileFormat
    ) -> RunningJob:
        """Append each finalized row to a folder exactly once, using Spark's built-in file sink."""
        writer = (
            df.writeStream.format(file_format.name)
            .outputMode("append")
            .option("path", path)
        )
        return self._start(df.sparkSession, writer.options(**file_format.write_options))

    def to_console(self, df: DataFrame, num_rows: int = CONSOLE_ROWS) -> RunningJob:
        """Print up to ``num_rows`` finalized rows per batch, without truncation."""
        writer = df.writeStream.format("console").outputMode("append")
        return self._start(
            df.sparkSession, writer.options(numRows=num_rows, truncate=False)
        )

    def to_batches(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        outputs: Sequence[BatchFolder] = (),
        mode: str = "append",
    ) -> RunningJob:
        """Call ``write_batch(batch_df, batch_id)`` for every non-empty micro-batch.

        Each batch is cached, so it is computed once however often ``write_batch`` reads it. It is
        evaluated even if never read, because that commits its state. The last batch is replayed
        after a crash, so ``write_batch`` must write to ``outputs`` idempotently by ``batch_id``.
        """

        def cache_and_write(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                if row_count := batch_df.count():
                    write_batch(coalesce_batch(batch_df, row_count), batch_id)

        return self.to_lazy_batches(df, cache_and_write, outputs, mode)

    def to_lazy_batches(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        outputs: Sequence[BatchFolder] = (),
        mode: str = "append",
    ) -> RunningJob:
        """Like ``to_batches``, but without caching batches or skipping empty ones.

        Intended for stateless queries whose ``write_batch`` reads the batch once.
        """
        self._refuse_foreign_batches(df.sparkSession, outputs)
        writer = df.writeStream.outputMode(mode).foreachBatch(write_batch)
        return self._start(df.sparkSession, writer)

    def _refuse_foreign_batches(
        self, spark: SparkSession, outputs: Sequence[BatchFolder]
    ) -> None:
        """Raise if the checkpoint is new but an output folder already contains batches.

        A new checkpoint restarts batch IDs at 0, so they would collide with the existing ones.
        """
        if HadoopPath(spark, f"{self.checkpoint}/offsets").exists():
            return
        for folder in outputs:
            if folder.batch_ids(spark):
                raise FileExistsError(
                    f"{folder.path} was not written under the checkpoint {self.checkpoint}; "
                    "resume from its own checkpoint or choose an empty output folder"
                )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> RunningJob:
        # Changelog checkpointing speeds up batches, but a short run ends before Spark takes a
        # snapshot, so each restart would replay the changelogs of all previous runs.
        settings = {
            _STATE_CHANGELOG_KEY: str(not self.until_caught_up).lower(),
            **self.settings,
        }
        if self.until_caught_up:
            writer = writer.trigger(availableNow=True)
        elif self.interval is not None:
            writer = writer.trigger(processingTime=format_interval(self.interval))
        # A query copies the session config at startup, so it keeps the overrides after this block.
        with _SETTINGS_LOCK, _override_conf(spark, settings):
            query = writer.start(
                queryName=self.checkpoint, checkpointLocation=self.checkpoint
            )
        return RunningJob((query,))


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
