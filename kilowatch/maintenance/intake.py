"""Ingest raw input and quarantine invalid records so that nothing is silently dropped."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch import schemas
from kilowatch.operators.messages import find_rejected_messages
from kilowatch.sinks.batch_folder import BatchFolder
from kilowatch.sources.power_files import MEASURES, parse_power_files
from kilowatch.workspace import cached

_LINE_KEY_SCHEMA = "file_id BIGINT, line_no BIGINT"


def get_message_quarantine(output_dir: str) -> BatchFolder:
    """Return the store of invalid meter messages, with their raw bytes and rejection reason."""
    return BatchFolder(
        f"{output_dir}/rejected_messages", f"{schemas.MESSAGE_SCHEMA}, reason STRING"
    )


def quarantine_messages(messages: DataFrame, output_dir: str) -> None:
    """Append rejected messages to the quarantine, skipping any that are already stored."""
    quarantine = get_message_quarantine(output_dir)
    quarantine.append(
        quarantine.without_stored(find_rejected_messages(messages), schemas.MESSAGE_KEY)
    )


@dataclass(frozen=True)
class PowerStore:
    """Storage for the parsed samples and rejected lines of logger uploads."""

    path: str

    @property
    def samples(self) -> BatchFolder:
        return BatchFolder(
            f"{self.path}/power_samples",
            f"{_LINE_KEY_SCHEMA}, {schemas.POWER_SAMPLE_SCHEMA}",
        )

    @property
    def rejected_lines(self) -> BatchFolder:
        schema = (
            f"{_LINE_KEY_SCHEMA}, household_id STRING, status STRING, line_text STRING"
        )
        return BatchFolder(f"{self.path}/rejected_lines", schema)

    def load(self, files: DataFrame) -> None:
        """Load the uploads whose ``file_id`` is new.

        Samples are written last, so an upload with stored samples is complete and is not reparsed.
        """
        new_files = self.samples.without_stored(files, ["file_id"])
        with cached(parse_power_files(new_files)) as lines:
            is_valid = F.col("status") == "OK"
            rejected = lines.where(~is_valid).drop("sampled_at", *MEASURES)
            self.rejected_lines.append(
                self.rejected_lines.without_stored(rejected, ["file_id"])
            )
            self.samples.append(lines.where(is_valid).drop("status", "line_text"))

    def read_lines(self, spark: SparkSession) -> DataFrame:
        """Return all loaded lines with their status. Rejected lines have null time and measures."""
        samples = self.samples.read(spark).withColumn("status", F.lit("OK"))
        rejected = self.rejected_lines.read(spark).drop("line_text")
        return rejected.unionByName(samples, allowMissingColumns=True)
