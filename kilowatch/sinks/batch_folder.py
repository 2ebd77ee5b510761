"""An append-only output folder of numbered, atomically committed batches."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.filesystem import HadoopPath
from kilowatch.sinks.formats import PARQUET, FileFormat


def list_partition_values(
    spark: SparkSession, base_path: str, partition_col: str
) -> list[int]:
    """List the integer values of ``<partition_col>=<value>`` subfolders in ascending order."""
    names = HadoopPath(spark, base_path).child_names()
    matches = (re.fullmatch(rf"{partition_col}=(\d+)", name) for name in names)
    return sorted(int(match[1]) for match in matches if match)


@contextmanager
def drafting(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging path next to ``target`` and rename it to ``target`` on success."""
    parent, separator, _ = target.rstrip("/").rpartition("/")
    staging_path = f"{parent}{separator}_draft-{uuid4().hex}"
    yield staging_path
    HadoopPath(spark, staging_path).move_to(HadoopPath(spark, target))


@dataclass(frozen=True)
class BatchFolder:
    """A folder of ``batch=<id>`` subfolders, which Spark reads as one partitioned table.

    A batch is written to a hidden staging path and then renamed, so readers never see a partial
    batch. Existing batch ids are skipped, which turns the at-least-once calls of
    ``foreachBatch`` into exactly-once output without ever deleting a file. Like a streaming
    checkpoint, it requires a single writer at a time and a file system with atomic renames.
    """

    path: str
    schema: str
    file_format: FileFormat = PARQUET
    partition_by: tuple[str, ...] = ()

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def batch_ids(self, spark: SparkSession) -> list[int]:
        """Return the published batch ids in ascending order."""
        return list_partition_values(spark, self.path, "batch")

    def next_batch_id(self, spark: SparkSession) -> int:
        return max(self.batch_ids(spark), default=-1) + 1

    def has_batch(self, spark: SparkSession, batch_id: int) -> bool:
        return HadoopPath(spark, self.batch_path(batch_id)).exists()

    def publish(self, df: DataFrame, batch_id: int) -> bool:
        """Write ``df`` as the given batch unless it exists. Return whether it was written."""
        if self.has_batch(df.sparkSession, batch_id):
            return False
        if self.partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        with drafting(df.sparkSession, self.batch_path(batch_id)) as staging_path:
            self.file_format.write(df, staging_path, self.partition_by)
        return True

    def append(self, df: DataFrame) -> int:
        """Write ``df`` as the next batch and return its id."""
        batch_id = self.next_batch_id(df.sparkSession)
        if not self.publish(df, batch_id):
            raise FileExistsError(
                f"another writer has taken {self.batch_path(batch_id)}"
            )
        return batch_id

    def without_stored(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not in any stored batch."""
        batch_ids = self.batch_ids(df.sparkSession)
        if not batch_ids:
            return df
        existing_keys = (
            self.read(df.sparkSession, batch_ids).select(*key_cols).distinct()
        )
        return df.join(existing_keys, list(key_cols), "left_anti").select(df.columns)

    def read(
        self, spark: SparkSession, batch_ids: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self.read_numbered(spark, batch_ids).drop("batch")

    def read_numbered(
        self, spark: SparkSession, batch_ids: Iterable[int] | None = None
    ) -> DataFrame:
        """Like ``read``, but include each row's batch id in a trailing ``batch`` column."""
        selected_ids = self.batch_ids(spark) if batch_ids is None else batch_ids
        paths = [self.batch_path(batch_id) for batch_id in selected_ids]
        if paths:
            df = self.file_format.read(spark, paths, self.schema, basePath=self.path)
        else:
            # limit(0) tells Catalyst the relation is empty, so it can optimize away joins with it.
            df = self.file_format.read(spark, [], self.schema).limit(0)
        if "batch" not in df.columns:
            return df.withColumn("batch", F.lit(None).cast("long"))
        return df.select(*df.drop("batch").columns, F.col("batch").cast("long"))

    def read_from(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the given batch and all later ones."""
        return self.read(
            spark, [batch for batch in self.batch_ids(spark) if batch >= batch_id]
        )

    def read_latest(self, spark: SparkSession) -> DataFrame:
        """Read the latest batch, for folders where each batch is a full snapshot."""
        return self.read(spark, self.batch_ids(spark)[-1:])

    def read_previous(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the latest batch before ``batch_id``, so a retried batch sees the same rows."""
        if self.has_batch(spark, batch_id - 1):
            return self.read(spark, [batch_id - 1])
        return self.read(
            spark, [batch for batch in self.batch_ids(spark) if batch < batch_id][-1:]
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read all existing and future batches as a stream."""
        HadoopPath(spark, self.path).make_folder()
        return self.file_format.stream(spark, self.path, self.schema)
