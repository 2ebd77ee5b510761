"""Archive readings from the topic before its retention period expires."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch import schemas
from kilowatch.operators.messages import decode_valid_readings
from kilowatch.operators.usage import filter_complete_readings
from kilowatch.sinks.upsert_table import UpsertTable
from kilowatch.workspace import cached

READING_KEY = ("household_id", "event_time")


def get_archive_table(output_dir: str) -> UpsertTable:
    """Return the archive, keyed by household and event time. ``outcome`` is the merge action."""
    schema = f"{schemas.READING_SCHEMA}, outcome STRING"
    return UpsertTable(
        f"{output_dir}/archive", schema, READING_KEY, dated_by="event_time"
    )


def create_archive(readings: DataFrame, archive: UpsertTable) -> None:
    """Populate a new archive from raw readings, keeping the highest energy value per key.

    Does nothing if the archive has already been populated.
    """
    grouped = filter_complete_readings(readings).groupBy(*READING_KEY)
    deduplicated = grouped.agg(
        F.max("energy_kwh").alias("energy_kwh"), F.lit("KEPT").alias("outcome")
    )
    archive.upsert(deduplicated, batch_id=0)


def merge_messages(messages: DataFrame, archive: UpsertTable) -> None:
    """Upsert the readings in ``messages`` that are new or whose energy value has changed.

    Messages are deduplicated by household and event time, keeping the latest arrival. Only the
    affected date partitions are read, and only changed rows are written.
    """
    latest_energy = F.max_by("energy_kwh", F.struct(*schemas.ARRIVAL_ORDER)).alias(
        "energy_kwh"
    )
    with cached(
        decode_valid_readings(messages).groupBy(*READING_KEY).agg(latest_energy)
    ) as incoming:
        stored = archive.lookup(incoming).select(
            *READING_KEY, F.col("energy_kwh").alias("stored")
        )
        changed = incoming.join(stored, list(READING_KEY), "left").where(
            ~F.col("energy_kwh").eqNullSafe(F.col("stored"))
        )
        is_new = F.isnull("stored")
        outcome = F.when(is_new, "INSERTED").otherwise("UPDATED")
        archive.upsert(changed.withColumn("outcome", outcome), is_new=is_new)
