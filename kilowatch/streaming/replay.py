"""Replay a stored topic through a streaming job to check its behaviour on real traffic."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kilowatch.filesystem import HadoopPath
from kilowatch.session import ROCKSDB_STATE_SETTINGS, SHUFFLE_PARTITIONS_KEY
from kilowatch.sinks.formats import PARQUET
from kilowatch.sources.tables import estimate_parallelism, estimate_task_count
from kilowatch.sources.topics import FolderTopic
from kilowatch.streaming.launch import LaunchConfig, RunningJob
from kilowatch.workspace import create_scratch_folder

# On-disk input bytes per task in a batch, assuming each message updates one key. A task holds all
# its keys for the batch in hash tables, which use about eight times as much memory.
_BYTES_PER_TASK = 32 << 20
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# Replays don't need the state row count metric, which costs a lookup before every write.
_STATE_STORE_SETTINGS = {
    **ROCKSDB_STATE_SETTINGS,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A replay adds no JARs, so it needs no artifact isolation. Without a per-query class loader, a
# restarted job reuses the code generated and compiled for the previous run.
_SHARED_CLASS_LOADER_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

# On local disk, Hadoop already writes checksums and renames are atomic. Spark's defaults would
# add a second checksum file and spawn several shell commands for every state file.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def delivery_number(stop_times: Sequence[datetime]) -> Column:
    """Return the delivery number: 1 plus the count of stop times at or before ``arrived_at``."""
    return sum(((F.col("arrived_at") >= ts).cast("int") for ts in stop_times), F.lit(1))


class Replay:
    """A harness that replays a stored topic, with its output and checkpoint in scratch space.

    Without ``stop_times``, the job streams the stored messages in place. Otherwise the messages
    are partitioned by arrival time into deliveries, and the job is restarted between them.

    Set ``payloads_only`` to omit offsets and arrival times from the deliveries. Set
    ``expected_keys`` to the number of state keys if it does not grow with the household count.
    For overlapping windows, set ``keys_per_message`` to the number of keys each message updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        stored_topic: FolderTopic,
        stop_times: Sequence[datetime] = (),
        from_latest: bool = False,
        payloads_only: bool = False,
        expected_keys: int | None = None,
        keys_per_message: int = 1,
    ) -> None:
        folder = create_scratch_folder(spark, "replay")
        input_bytes = HadoopPath(spark, stored_topic.path).size()
        # Each delivery is one batch, which may contain every message regardless of the stop times.
        batch_bytes = 0 if expected_keys else input_bytes * keys_per_message
        self._spark = spark
        self._stored = stored_topic
        self._stops = stop_times
        self._split_bytes = _BYTES_PER_TASK // keys_per_message
        self._delivered_columns = "value" if payloads_only else "*"
        self._undelivered = f"{folder}/undelivered"
        self.topic = FolderTopic(f"{folder}/topic") if stop_times else stored_topic
        self.output = f"{folder}/output"
        self.launch = LaunchConfig(
            f"{folder}/checkpoint",
            from_latest=from_latest,
            until_caught_up=True,
            settings=build_replay_settings(
                spark, input_bytes, folder, expected_keys, batch_bytes
            ),
        )

    def deliveries(self) -> Iterator[int]:
        """Publish each delivery to the topic in order and yield its number."""
        if not self._stops:
            yield 1
            return
        messages = self._stored.replay(self._spark)
        delivery_col = delivery_number(self._stops).alias("delivery")
        numbered_messages = messages.select(self._delivered_columns, delivery_col)
        PARQUET.write(numbered_messages, self._undelivered, ["delivery"])
        HadoopPath(self._spark, self.topic.path).make_folder()
        for number in range(1, len(self._stops) + 2):
            staged_path = HadoopPath(
                self._spark, f"{self._undelivered}/delivery={number}"
            )
            if staged_path.exists():
                staged_path.move_to(
                    HadoopPath(self._spark, self.topic.segments.batch_path(number))
                )
            yield number

    def run(self, start: Callable[..., RunningJob], **kwargs) -> None:
        """Start a job and wait until it has processed all messages delivered so far."""
        spark = self._spark
        with _limit_split_size(spark, self._split_bytes):
            start(
                spark, self.topic, output=self.output, launch=self.launch, **kwargs
            ).wait()

    def play(self, start: Callable[..., RunningJob], **kwargs) -> str:
        """Run a job once after each delivery and return its output folder."""
        for _ in self.deliveries():
            self.run(start, **kwargs)
        return self.output


def build_replay_settings(
    spark: SparkSession,
    input_bytes: int,
    checkpoint: str,
    expected_keys: int | None = None,
    batch_bytes: int = 0,
) -> dict[str, str]:
    """Build Spark settings for replaying ``input_bytes`` of data. Session values take precedence.

    Each state partition opens a store and writes files in every batch, so the partition count is
    capped by both the core count and ``expected_keys``, regardless of input size. The state stores
    are disk-backed and can grow larger than memory.

    The keys of a single batch are still held in memory, and Spark never splits a state partition.
    The partition count is therefore increased if it is too low for a batch of ``batch_bytes``,
    even when it was set on the session.
    """
    cores = estimate_parallelism(spark, input_bytes)
    partitions = str(min(cores, expected_keys or cores))
    settings = {
        SHUFFLE_PARTITIONS_KEY: partitions,
        **_STATE_STORE_SETTINGS,
        **_SHARED_CLASS_LOADER_SETTINGS,
    }
    if HadoopPath(spark, checkpoint).is_on_local_disk():
        settings |= _LOCAL_CHECKPOINT_SETTINGS
    settings = {
        key: spark.conf.get(key, None) or value for key, value in settings.items()
    }
    if batch_bytes > int(settings[SHUFFLE_PARTITIONS_KEY]) * _BYTES_PER_TASK:
        settings[SHUFFLE_PARTITIONS_KEY] = str(
            estimate_task_count(spark, batch_bytes, _BYTES_PER_TASK)
        )
    return settings


@contextmanager
def _limit_split_size(spark: SparkSession, split_bytes: int) -> Iterator[None]:
    """Temporarily cap the file scan split size, unless the session already sets a limit.

    A file stream reads this limit from the session that defined it, not from the launch settings.
    """
    if spark.conf.get(_MAX_PARTITION_BYTES_KEY, None):
        yield
        return
    spark.conf.set(_MAX_PARTITION_BYTES_KEY, split_bytes)
    try:
        yield
    finally:
        spark.conf.unset(_MAX_PARTITION_BYTES_KEY)
