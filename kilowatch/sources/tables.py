"""Source tables, each stored in the data directory as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kilowatch import schemas
from kilowatch.filesystem import HadoopPath
from kilowatch.session import get_shuffle_partitions
from kilowatch.sinks.formats import PARQUET
from kilowatch.sources.topics import FolderTopic

# On-disk sizes: the minimum that justifies a separate task, and Spark's minimum input split.
MIN_TASK_BYTES = 256 << 10
_MIN_SPLIT_BYTES = 4 << 20

_MAX_TASKS_PER_CORE = 64


def estimate_parallelism(spark: SparkSession, size_bytes: int) -> int:
    """Estimate how many cores a table of this size can use when every row needs decoding."""
    max_useful_tasks = math.ceil(size_bytes / MIN_TASK_BYTES)
    return max(1, min(spark.sparkContext.defaultParallelism, max_useful_tasks))


def estimate_task_count(spark: SparkSession, size_bytes: int, task_bytes: int) -> int:
    """Estimate the task count, as a multiple of the usable cores, for at most ``task_bytes`` each.

    The count is capped at a per-core limit or the session's shuffle partition count, whichever is
    higher. Input that is very large for the cluster therefore gets larger tasks, which spill.
    """
    cores = estimate_parallelism(spark, size_bytes)
    target_tasks = cores * max(1, math.ceil(size_bytes / (cores * task_bytes)))
    return min(
        target_tasks, max(cores * _MAX_TASKS_PER_CORE, get_shuffle_partitions(spark))
    )


@dataclass(frozen=True)
class Table:
    """A table with a declared schema."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def size(self, spark: SparkSession, data_dir: str) -> int:
        return HadoopPath(spark, self.path(data_dir)).size()

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return PARQUET.read(spark, self.path(data_dir), self.schema)

    def read_spread(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Like ``read``, but repartition a small table to parallelize expensive per-row work."""
        df = self.read(spark, data_dir)
        num_partitions = self._spread_tasks(spark, data_dir)
        return df.repartition(num_partitions, *df.columns) if num_partitions else df

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return PARQUET.stream(spark, self.path(data_dir), self.schema)

    def _spread_tasks(self, spark: SparkSession, data_dir: str) -> int | None:
        """Return the target partition count if a scan would yield at most half of it, else None."""
        size_bytes = self.size(spark, data_dir)
        scan_tasks = max(1, size_bytes / _MIN_SPLIT_BYTES)
        target_tasks = estimate_parallelism(spark, size_bytes)
        return target_tasks if scan_tasks <= target_tasks / 2 else None


@dataclass(frozen=True)
class TopicDump(Table):
    """A topic's retained messages, stored as a table."""

    schema: str = schemas.MESSAGE_SCHEMA

    def topic(self, spark: SparkSession, data_dir: str) -> FolderTopic:
        """Return the dump as a topic. Small dumps are repartitioned on read."""
        return FolderTopic(self.path(data_dir), self._spread_tasks(spark, data_dir))

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return FolderTopic(self.path(data_dir)).replay(spark)


METER_MESSAGES = TopicDump("meter_messages")
APPLIANCE_MESSAGES = TopicDump("appliance_messages")
METER_READINGS = Table("meter_readings", schemas.READING_SCHEMA)
POWER_FILES = Table("power_files", schemas.POWER_FILE_SCHEMA)
POWER_SAMPLES = Table("power_samples", schemas.POWER_SAMPLE_SCHEMA)
CIRCUIT_SAMPLES = Table("circuit_samples", schemas.CIRCUIT_SAMPLE_SCHEMA)
HOUSEHOLDS = Table("households", schemas.HOUSEHOLD)
ALERT_LIMITS = Table("alert_limits", schemas.ALERT_LIMIT_SCHEMA)

ALL_TABLES = (
    METER_MESSAGES,
    APPLIANCE_MESSAGES,
    METER_READINGS,
    POWER_FILES,
    POWER_SAMPLES,
    CIRCUIT_SAMPLES,
    HOUSEHOLDS,
    ALERT_LIMITS,
)
