"""Queries that read, decode, quarantine, encode and publish messages."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch import schemas
from kilowatch.functions.payloads import (
    parse_iso_timestamp,
    payload_size,
    decode_payload,
)
from kilowatch.functions.times import HOUR
from kilowatch.maintenance.intake import get_message_quarantine, quarantine_messages
from kilowatch.operators.messages import (
    decode_appliance_messages,
    decode_meter_messages,
    encode_readings,
    with_payload_fields,
    decode_valid_readings,
)
from kilowatch.operators.usage import aggregate_usage
from kilowatch.plans import shared_sql as sql
from kilowatch.plans.inputs import (
    load_appliance_messages,
    load_meter_messages,
    create_meter_replay,
    load_usable_readings,
)
from kilowatch.reports.topics import to_readable_messages
from kilowatch.schemas import MESSAGE_KEY
from kilowatch.sources.synthetic import generate_roster_readings
from kilowatch.sources.tables import (
    APPLIANCE_MESSAGES,
    HOUSEHOLDS,
    METER_MESSAGES,
    METER_READINGS,
)
from kilowatch.sources.topics import FolderTopic
from kilowatch.streaming.mirror import read_mirror, start_mirror_job
from kilowatch.streaming.publisher import publish_readings
from kilowatch.workspace import create_scratch_folder

_ENVELOPE_COLUMNS = (
    "partition_id, msg_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at"
)
_READABLE_COLUMNS = f"{_ENVELOPE_COLUMNS}, try(decode(value)) AS payload_text, octet_length(value) AS payload_bytes"


def topic_mirror_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the meter topic to a Parquet mirror and return its messages as readable text."""
    output = create_meter_replay(spark, data_dir).play(start_mirror_job)
    return to_readable_messages(read_mirror(spark, output))


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the meter topic from the earliest offsets as readable text."""
    return to_readable_messages(METER_MESSAGES.read(spark, data_dir))


READABLE_METER_MESSAGES_SQL = f"SELECT {_READABLE_COLUMNS} FROM meter_messages"


def appliance_topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the appliance topic from the earliest offsets as readable text."""
    return to_readable_messages(APPLIANCE_MESSAGES.read(spark, data_dir))


READABLE_APPLIANCE_MESSAGES_SQL = f"SELECT {_READABLE_COLUMNS} FROM appliance_messages"


def meter_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each meter message's three payload fields, leaving the timestamp unparsed."""
    parsed_messages = with_payload_fields(
        load_meter_messages(spark, data_dir), schemas.METER_PAYLOAD_SCHEMA
    )
    return parsed_messages.drop("arrived_at", "value")


METER_PAYLOAD_FIELDS_SQL = f"""
WITH {sql.TOPIC_READINGS_CTE}
SELECT partition_id, msg_offset, sent_time AS timestamp, household_id, energy_kwh FROM decoded
"""


def appliance_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each appliance message's three payload fields, leaving the timestamp unparsed."""
    parsed_messages = with_payload_fields(
        load_appliance_messages(spark, data_dir), schemas.APPLIANCE_PAYLOAD_SCHEMA
    )
    return parsed_messages.drop("arrived_at", "value")


APPLIANCE_PAYLOAD_FIELDS_SQL = f"""
WITH {sql.APPLIANCE_RECORDS_CTE}
SELECT partition_id, msg_offset, sent_time AS timestamp, appliance, consumption FROM records
"""


def meter_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw timestamp and parsed event time of each meter message."""
    raw_timestamp = F.col("timestamp")
    return meter_payload_fields(spark, data_dir).select(
        *MESSAGE_KEY,
        raw_timestamp.alias("sent_time"),
        parse_iso_timestamp(raw_timestamp).alias("event_time"),
    )


METER_EVENT_TIMES_SQL = f"""
WITH {sql.TOPIC_READINGS_CTE} SELECT partition_id, msg_offset, sent_time, event_time FROM decoded
"""


def meter_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every meter message into a typed reading with a validity flag."""
    return decode_meter_messages(load_meter_messages(spark, data_dir)).drop(
        "arrived_at", "value"
    )


DECODED_METER_MESSAGES_SQL = f"""
WITH {sql.TOPIC_READINGS_CTE}
SELECT partition_id, msg_offset, event_time, household_id, energy_kwh, is_valid FROM decoded
"""


def appliance_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every appliance message into a typed record without dropping any rows."""
    records = decode_appliance_messages(load_appliance_messages(spark, data_dir))
    return records.drop("arrived_at", "value")


DECODED_APPLIANCE_MESSAGES_SQL = f"""
WITH {sql.APPLIANCE_RECORDS_CTE}
SELECT partition_id, msg_offset, event_time, appliance, consumption FROM records
"""


def meter_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid meter messages to a quarantine folder with their rejection reasons."""
    output = create_scratch_folder(spark, "quarantine")
    quarantine_messages(load_meter_messages(spark, data_dir), output)
    rejected = get_message_quarantine(output).read(spark)
    return rejected.withColumn("payload_bytes", payload_size(F.col("value"))).drop(
        "value"
    )


REJECTED_MESSAGES_SQL = f"""
WITH {sql.TOPIC_READINGS_CTE}
SELECT partition_id, msg_offset, arrived_at,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'EMPTY'
            WHEN NOT is_object THEN 'NOT_OBJECT'
            WHEN event_time IS NULL THEN 'BAD_TIME'
            WHEN household_id IS NULL THEN 'NO_HOUSEHOLD'
            ELSE 'BAD_ENERGY' END AS reason,
       coalesce(octet_length(value), 0) AS payload_bytes
FROM decoded WHERE NOT is_valid
"""


def encoded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the archived readings as JSON meter messages."""
    messages = encode_readings(load_usable_readings(spark, data_dir))
    return messages.select(decode_payload(F.col("value")).alias("message"))


def readings_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived readings to a topic and return each message with its decoded fields."""
    return decode_meter_messages(_publish_and_read_archive(spark, data_dir)).select(
        decode_payload(F.col("value")).alias("message"),
        "event_time",
        "household_id",
        "energy_kwh",
    )


def published_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived readings to a topic, then read them back and aggregate usage."""
    return aggregate_usage(
        decode_valid_readings(_publish_and_read_archive(spark, data_dir))
    )


PUBLISHED_USAGE_SQL = f"WITH {sql.USABLE_WINDOWS_CTE} SELECT * FROM usage"


def roster_test_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate six hours of deterministic synthetic readings for the enrolled households."""
    start = datetime(2025, 1, 1, tzinfo=UTC)
    return generate_roster_readings(HOUSEHOLDS.read(spark, data_dir), start, 6 * HOUR)


_UNIFORM_DRAW_TEMPLATE = "('0x' || md5('0:{}:' || tick)[:8])::BIGINT / 4294967296"
ROSTER_TEST_LOAD_SQL = f"""
WITH roster AS (
    SELECT household_id, row_number() OVER (ORDER BY md5(household_id), household_id) - 1 AS number
    FROM households
), ticks AS (
    SELECT unnest(range(180 * count(*))) AS tick, count(*) AS enrolled FROM households
)
SELECT household_id,
       TIMESTAMP '2025-01-01' + to_microseconds(floor(tick / enrolled * 120000000)::BIGINT)
           AS event_time,
       round(CASE WHEN {_UNIFORM_DRAW_TEMPLATE.format("spike")} < 0.15 THEN 2.0 + {_UNIFORM_DRAW_TEMPLATE.format("energy")} * 0.5
                  ELSE 0.0005 + {_UNIFORM_DRAW_TEMPLATE.format("energy")} * 0.001 END, 6) AS energy_kwh
FROM ticks JOIN roster ON number = floor({_UNIFORM_DRAW_TEMPLATE.format("household")} * enrolled)
"""


def _publish_and_read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    publish_readings(METER_READINGS.read_spread(spark, data_dir), topic)
    return topic.replay(spark)
