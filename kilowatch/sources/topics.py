"""Message topics backed by Kafka or by a directory of Parquet files.

Both return rows with ``schemas.MESSAGE_SCHEMA``, so jobs are independent of the backend.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch import schemas
from kilowatch.filesystem import HadoopPath
from kilowatch.sinks.batch_folder import BatchFolder, drafting
from kilowatch.sinks.formats import GZIP_PARQUET, PARQUET

# Topics that meters and appliances publish to.
METER_TOPIC = "energy_usage"
APPLIANCE_TOPIC = "energy-data"

# Kafka producer defaults: 5 retries, 30-second timeout, 10 MiB request limit, gzip compression.
PRODUCER_DEFAULTS = {
    "kafka.retries": "5",
    "kafka.request.timeout.ms": "30000",
    "kafka.max.request.size": "10485760",
    "kafka.compression.type": "gzip",
    "kafka.security.protocol": "PLAINTEXT",
}
# A Kafka partition with more unread messages than this is split across multiple tasks.
CONSUMER_DEFAULTS = {"maxRecordsPerPartition": "2000000"}

_SEGMENT_FILE_PATTERN = r"/batch=(\d+)/[^/]+$"
_SCHEME_AND_HOST_PATTERN = r"^[^/]*(//[^/]*)?"


@dataclass(frozen=True)
class Subscription:
    """Options for reading a topic as a stream.

    Attributes:
        checkpoint: Checkpoint directory of the streaming query.
        from_latest: Skip existing messages on the first start. Restarts always resume.
        tolerate_loss: Continue instead of failing when unread messages are no longer available.
        batch_limit: Maximum number of messages (Kafka) or files (directory) per micro-batch.
    """

    checkpoint: str
    from_latest: bool = True
    tolerate_loss: bool = False
    batch_limit: int | None = None


class Topic(Protocol):
    """Interface for reading from and writing to a topic."""

    def subscribe(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        """Read messages as a streaming DataFrame."""

    def replay(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""

    def send(self, messages: DataFrame) -> None:
        """Publish the ``value`` of each row as an unkeyed message."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.

    ``options`` are connector options, such as security settings or ``minPartitions``, and
    override those set by this class.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "latest" if subscription.from_latest else "earliest",
            "failOnDataLoss": str(not subscription.tolerate_loss).lower(),
            **CONSUMER_DEFAULTS,
        }
        if subscription.batch_limit:
            options["maxOffsetsPerTrigger"] = str(subscription.batch_limit)
        return _to_messages(
            spark.readStream.load(format="kafka", **self._connect(options))
        )

    def replay(self, spark: SparkSession) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "endingOffsets": "latest",
            **CONSUMER_DEFAULTS,
        }
        return _to_messages(spark.read.load(format="kafka", **self._connect(options)))

    def send(self, messages: DataFrame) -> None:
        options = self._connect({"topic": self.name, **PRODUCER_DEFAULTS})
        messages.select("value").write.save(format="kafka", mode="append", **options)

    def _connect(self, options: Mapping[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **options, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic: a static dump or an append-only directory of numbered segments.

    Attributes:
        spread: Repartition messages into this many partitions on read. Use it for dumps with
            too few row groups to parallelize decoding across the cores.
    """

    path: str
    spread: int | None = None

    @property
    def segments(self) -> BatchFolder:
        return BatchFolder(self.path, schemas.MESSAGE_SCHEMA, GZIP_PARQUET)

    def subscribe(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        options = {"ignoreMissingFiles": subscription.tolerate_loss}
        if subscription.batch_limit:
            options["maxFilesPerTrigger"] = subscription.batch_limit
        topic_dir = HadoopPath(spark, self.path)
        if not topic_dir.exists():
            topic_dir.make_folder()
        messages = PARQUET.stream(spark, self.path, schemas.MESSAGE_SCHEMA, **options)
        if subscription.from_latest:
            # File path filters are applied during file listing, so the backlog is never read.
            messages = messages.where(
                self._is_past_backlog(spark, subscription.checkpoint)
            )
        return self._spread(messages)

    def replay(self, spark: SparkSession) -> DataFrame:
        messages = PARQUET.read(
            spark, self.path, schemas.MESSAGE_SCHEMA, recursiveFileLookup=True
        )
        return self._spread(messages)

    def send(self, messages: DataFrame) -> None:
        """Append one segment. Each write task gets its own topic partition, starting at offset 0."""
        segment_id = self.segments.next_batch_id(messages.sparkSession)
        task_id = F.spark_partition_id().cast("long")
        with_offsets = messages.select(
            (F.lit(segment_id << 32) + task_id).alias("partition_id"),
            (F.monotonically_increasing_id() - F.shiftleft(task_id, 33)).alias(
                "msg_offset"
            ),
            F.current_timestamp().alias("arrived_at"),
            "value",
        )
        if not self.segments.publish(with_offsets, segment_id):
            raise FileExistsError(
                f"another sender has taken segment {segment_id} of {self.path}"
            )

    def _is_past_backlog(self, spark: SparkSession, checkpoint: str) -> Column:
        """Build a predicate for files added after the first start. Segments are compared by ID."""
        path = F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST_PATTERN, "")
        segment_id = F.regexp_extract(path, _SEGMENT_FILE_PATTERN, 1).try_cast("long")
        is_new_file = ~path.isin(self._loose_backlog(spark, checkpoint))
        return F.coalesce(
            segment_id >= self._first_segment(spark, checkpoint), is_new_file
        )

    def _loose_backlog(self, spark: SparkSession, checkpoint: str) -> list[str]:
        """Return the non-segment files present at the first start, persisted in the checkpoint."""
        manifest = HadoopPath(spark, f"{checkpoint}/backlog_files.json")
        if not manifest.exists():
            paths = (
                re.sub(_SCHEME_AND_HOST_PATTERN, "", file)
                for file in self.replay(spark).inputFiles()
            )
            non_segment_paths = [
                path for path in paths if not re.search(_SEGMENT_FILE_PATTERN, path)
            ]
            with drafting(spark, manifest.path) as staging_path:
                HadoopPath(spark, staging_path).write_bytes(
                    json.dumps(non_segment_paths).encode()
                )
        return json.loads(manifest.read_bytes())

    def _first_segment(self, spark: SparkSession, checkpoint: str) -> int:
        """Return the first segment ID after the initial backlog, persisted in the checkpoint."""
        saved_ids = HadoopPath(spark, f"{checkpoint}/first_segment").child_names()
        if saved_ids:
            return int(saved_ids[0])
        first_segment_id = self.segments.next_batch_id(spark)
        HadoopPath(
            spark, f"{checkpoint}/first_segment/{first_segment_id}"
        ).make_folder()
        return first_segment_id

    def _spread(self, messages: DataFrame) -> DataFrame:
        return (
            messages.repartition(self.spread, "msg_offset") if self.spread else messages
        )


def topic_at(address: str, default_name: str = METER_TOPIC) -> Topic:
    """Create a topic from a path or ``kafka://host:port[,host:port][/name][?option=value]``."""
    if not address.startswith("kafka://"):
        return FolderTopic(address.rstrip("/"))
    url = urlsplit(address)
    if not url.netloc:
        raise ValueError(f"{address} names no broker")
    options = dict(parse_qsl(url.query, strict_parsing=True))
    return KafkaTopic(url.netloc, url.path.strip("/") or default_name, options)


def _to_messages(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        "value",
    )
