"""A flat output folder, without subfolders, for non-Spark consumers."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from kilowatch.filesystem import HadoopPath
from kilowatch.sinks.batch_folder import BatchFolder

_BATCH_FILE_PATTERN = re.compile(r"batch-(\d+)-")


@dataclass(frozen=True)
class FlatFolder(BatchFolder):
    """A sink that stores all batches in one folder, with the batch id in each file name.

    A batch is first committed under ``staging``, on the same file system, and its files are then
    moved in one by one. A retry after a crash only moves the remaining files, so no row is
    duplicated. Readers never see a partial file, but may briefly see a partial batch.
    """

    staging: str = field(kw_only=True)

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch-{batch_id}-*"

    def batch_ids(self, spark: SparkSession) -> list[int]:
        matches = map(
            _BATCH_FILE_PATTERN.match, HadoopPath(spark, self.path).child_names()
        )
        return sorted({int(match[1]) for match in matches if match})

    def has_batch(self, spark: SparkSession, batch_id: int) -> bool:
        return batch_id in self.batch_ids(spark)

    def publish(self, df: DataFrame, batch_id: int) -> bool:
        spark = df.sparkSession
        staging = BatchFolder(self.staging, self.schema, self.file_format)
        written = staging.publish(df, batch_id)
        HadoopPath(spark, self.path).make_folder()
        for name in HadoopPath(spark, staging.batch_path(batch_id)).child_names():
            if name.startswith("part-"):
                target = HadoopPath(spark, f"{self.path}/batch-{batch_id}-{name}")
                HadoopPath(spark, f"{staging.batch_path(batch_id)}/{name}").move_to(
                    target
                )
        return written
