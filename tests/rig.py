"""Streaming test harness that manages a job's file-backed input topic, output and checkpoint."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from kilowatch import schemas
from kilowatch.sinks.batch_folder import BatchFolder
from kilowatch.sources.topics import FolderTopic
from kilowatch.streaming.launch import LaunchConfig, RunningJob
from kilowatch.streaming.replay import build_replay_settings
from tests.rows import make_arrow_table, utc_time


class Crash(Exception):
    """A failure injected by a test."""


def crash_after_writes(writes: int):
    """Return a context manager that simulates a crash right after publishing ``writes`` batches."""
    original_publish = BatchFolder.publish
    write_counter = count(1)

    def publish_and_crash(folder, rows, batch_id):
        written = original_publish(folder, rows, batch_id)
        if next(write_counter) == writes:
            raise Crash
        return written

    return mock.patch.object(BatchFolder, "publish", publish_and_crash)


class StreamingHarness:
    def __init__(self, spark: SparkSession, base_dir: Path) -> None:
        self.spark = spark
        self.topic = FolderTopic(str(base_dir / "topic"))
        self.output = str(base_dir / "output")
        settings = build_replay_settings(spark, 0, str(base_dir)) | {
            "spark.sql.shuffle.partitions": "2"
        }
        self.launch = LaunchConfig(
            str(base_dir / "checkpoint"),
            from_latest=False,
            until_caught_up=True,
            settings=settings,
        )
        self._offsets = count()

    def send(
        self, *payloads: bytes | None, arrival_time: datetime = utc_time("23:00")
    ) -> None:
        """Append the payloads to the topic as one segment."""
        rows = [(0, next(self._offsets), arrival_time, payload) for payload in payloads]
        segments = self.topic.segments
        segment_dir = Path(segments.batch_path(segments.next_batch_id(self.spark)))
        segment_dir.mkdir(parents=True)
        pq.write_table(
            make_arrow_table(schemas.MESSAGE_SCHEMA, rows), segment_dir / "_unfinished"
        )
        (segment_dir / "_unfinished").rename(segment_dir / "messages.parquet")

    def run(
        self, start: Callable[..., RunningJob], *payloads: bytes | None, **job_kwargs
    ) -> None:
        """Send the payloads, if any, then start the job and wait until it has caught up."""
        if payloads:
            self.send(*payloads)
        start(
            self.spark, self.topic, output=self.output, launch=self.launch, **job_kwargs
        ).wait()

    def crash_and_rerun(
        self, start: Callable[..., RunningJob], *payloads: bytes | None, writes: int = 1
    ) -> None:
        """Like ``run``, but crash the job after ``writes`` batch writes and then restart it."""
        with crash_after_writes(writes), pytest.raises(
            StreamingQueryException, match="Crash"
        ):
            self.run(start, *payloads)
        self.run(start)
