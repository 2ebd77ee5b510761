"""Ingestion health reports for topics and their producers."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.payloads import payload_size, decode_payload
from kilowatch.functions.times import HOUR, period_start, utc_date
from kilowatch.operators.messages import (
    decode_appliance_messages,
    decode_meter_messages,
    is_complete,
)
from kilowatch.operators.sequences import SlicedOrder
from kilowatch.schemas import MESSAGE_KEY
from kilowatch.workspace import materialize

# A task sorts at most 2^16 messages of a partition, or 2^20 summaries of such blocks.
_OFFSET_BLOCK_BITS = (16, 36)
# The frequent-items sketch overcounts by at most (3.5 / this value) of a day's readings.
_MAX_TRACKED_SENDERS = 4_000


def to_readable_messages(messages: DataFrame) -> DataFrame:
    """Return each message with its payload text and size. Both are null for a missing payload."""
    return messages.select(
        *MESSAGE_KEY,
        "arrived_at",
        decode_payload(F.col("value")).alias("payload_text"),
        F.octet_length("value").cast("long").alias("payload_bytes"),
    )


def summarize_partitions(messages: DataFrame) -> DataFrame:
    """Summarize each partition's offset range, arrival time range, message count and bytes."""
    return messages.groupBy("partition_id").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.count("*").alias("messages"),
        F.sum(payload_size(F.col("value"))).alias("payload_bytes"),
    )


def find_offset_gaps(
    meter_messages: DataFrame, appliance_messages: DataFrame
) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each partition.

    Blocks of offsets are sorted independently. Only messages that lack an adjacent offset
    within their block are then sorted across blocks.
    """
    messages = _union_topics(
        meter_messages.drop("value"), appliance_messages.drop("value")
    )
    partition_cols = ["topic", "partition_id"]
    offset = F.col("msg_offset")
    blocks = [F.shiftright(offset, bits) for bits in _OFFSET_BLOCK_BITS]
    block_window = Window.partitionBy(*partition_cols, blocks[0]).orderBy(offset)
    adjacency = {
        "follows": F.lag(offset).over(block_window).eqNullSafe(offset - 1),
        "is_followed": F.lead(offset).over(block_window).eqNullSafe(offset + 1),
    }
    boundaries = messages.withColumns(adjacency).where(
        ~(F.col("follows") & F.col("is_followed"))
    )

    by_offset = SlicedOrder(partition_cols, [offset], blocks)
    pairs = by_offset.max_before(
        materialize(boundaries), previous=F.struct(offset, "arrived_at")
    )
    prev_offset = F.col("previous.msg_offset")
    curr_offset = offset
    return pairs.where(~F.col("follows") & (curr_offset > prev_offset + 1)).select(
        "topic",
        "partition_id",
        (prev_offset + 1).alias("first_missing"),
        (curr_offset - 1).alias("last_missing"),
        (curr_offset - prev_offset - 1).alias("missing_messages"),
        F.col("previous.arrived_at").alias("arrived_before"),
        F.col("arrived_at").alias("arrived_after"),
    )


def compute_hourly_health(
    meter_messages: DataFrame, appliance_messages: DataFrame
) -> DataFrame:
    """Count messages, bytes, incomplete messages and duplicates per topic and arrival hour.

    A duplicate has the same payload bytes as an earlier message. To avoid sorting the copies of
    each payload, ``repeats`` is the hour's non-empty message count minus the payloads first seen
    in that hour. Grouping sets produce the per-hour and per-payload aggregates in a single scan.
    """
    appliances = decode_appliance_messages(appliance_messages)
    size = payload_size(F.col("value"))
    common_cols = [
        period_start("arrived_at", HOUR).alias("hour"),
        F.when(size > 0, F.unhex(F.sha2("value", 256))).alias("payload"),
        size.alias("size"),
        "arrived_at",
    ]
    validated = _union_topics(
        decode_meter_messages(meter_messages).select(*common_cols, "is_valid"),
        appliances.select(
            *common_cols, is_complete("appliance", "consumption").alias("is_valid")
        ),
    )
    metrics = {
        "messages": F.count("*"),
        "payload_bytes": F.sum("size"),
        "incomplete": F.count_if(~F.col("is_valid")),
        "non_empty": F.count_if(F.col("size") > 0),
    }
    grouping_sets = [["topic", "hour"], ["topic", "payload"]]
    hours_and_payloads = validated.groupingSets(
        grouping_sets, "topic", "hour", "payload"
    ).agg(
        period_start(F.min("arrived_at"), HOUR).alias("hour_start"),
        *(
            F.when(F.isnotnull("hour"), metric).alias(name)
            for name, metric in metrics.items()
        ),
    )
    return (
        hours_and_payloads.groupBy("topic", "hour_start")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.count("payload").alias("first_seen"),
        )
        .withColumn("repeats", F.col("non_empty") - F.col("first_seen"))
        .drop("non_empty", "first_seen")
    )


def find_heavy_hitters(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find households whose estimated share of a day's readings is at least ``min_share``.

    Only one frequent-items sketch per day is shuffled. The sketch never undercounts, so
    no household at or above the threshold is missed.
    """
    top_k = 2 * math.ceil(1 / min_share)
    max_tracked = max(_MAX_TRACKED_SENDERS, 20 * top_k)
    daily_counts = readings.groupBy(utc_date("arrived_at").alias("arrival_date")).agg(
        F.count("*").alias("day_readings"),
        F.expr(f"approx_top_k(household_id, {top_k}, {max_tracked})").alias("senders"),
    )
    return (
        daily_counts.select("*", F.inline("senders"))
        .where(F.col("count") / F.col("day_readings") >= min_share)
        .select(
            "arrival_date",
            F.col("item").alias("household_id"),
            "day_readings",
            F.col("count").alias("approx_readings"),
        )
    )


def compute_roster_status(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Classify each id as REPORTING, SILENT or UNKNOWN, with a likely roster match if unknown."""
    senders = readings.groupBy("household_id").agg(
        F.count("*").alias("reading_count"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    enrolled = roster.select("household_id", F.lit(True).alias("is_enrolled"))
    id_lookup = roster.groupBy(_normalized_household_id()).agg(
        F.min("household_id").alias("likely_id")
    )
    is_unknown = F.isnull("is_enrolled")
    status = F.when(is_unknown, "UNKNOWN").when(F.isnull("reading_count"), "SILENT")
    return (
        senders.join(enrolled, "household_id", "full")
        .select("*", _normalized_household_id())
        .join(id_lookup, "spelling", "left")
        .select(
            "household_id",
            status.otherwise("REPORTING").alias("status"),
            F.coalesce("reading_count", F.lit(0)).alias("reading_count"),
            "last_arrived_at",
            F.when(is_unknown, F.col("likely_id")).alias("likely_id"),
        )
    )


def _normalized_household_id() -> Column:
    """Trim and uppercase the id. Avoids ``upper``, which maps some non-ASCII letters to ASCII."""
    trimmed = F.trim("household_id")
    return F.translate(trimmed, string.ascii_lowercase, string.ascii_uppercase).alias(
        "spelling"
    )


def _union_topics(meter_df: DataFrame, appliance_df: DataFrame) -> DataFrame:
    return meter_df.withColumn("topic", F.lit("METER")).unionByName(
        appliance_df.withColumn("topic", F.lit("APPLIANCE"))
    )
