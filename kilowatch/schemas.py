"""Explicit schemas. The library never uses schema inference."""

ENVELOPE_SCHEMA = "partition_id BIGINT, msg_offset BIGINT, arrived_at TIMESTAMP"
MESSAGE_SCHEMA = f"{ENVELOPE_SCHEMA}, value BINARY"

# JSON payloads that meters and appliances send as the message value.
METER_PAYLOAD_SCHEMA = "timestamp STRING, household_id STRING, energy_kwh DOUBLE"
APPLIANCE_PAYLOAD_SCHEMA = "timestamp STRING, appliance STRING, consumption DOUBLE"

READING_SCHEMA = "household_id STRING, event_time TIMESTAMP, energy_kwh DOUBLE"
READING_WITH_ENVELOPE_SCHEMA = f"{ENVELOPE_SCHEMA}, {READING_SCHEMA}"
HOUSEHOLD = "household_id STRING, district STRING"
ALERT_LIMIT_SCHEMA = (
    "change_id BIGINT, household_id STRING, valid_from TIMESTAMP, limit_kwh DOUBLE"
)
POWER_FILE_SCHEMA = "file_id BIGINT, household_id STRING, content STRING"
POWER_SAMPLE_SCHEMA = "household_id STRING, sampled_at TIMESTAMP, power_kw DOUBLE, voltage DOUBLE, intensity DOUBLE"
CIRCUIT_SAMPLE_SCHEMA = (
    "household_id STRING, appliance STRING, sampled_at TIMESTAMP, power_kw DOUBLE"
)

# The published CSV outputs, in column order.
WINDOW_TOTAL_SCHEMA = "household_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, total_energy_kwh DOUBLE"
USAGE_SCHEMA = f"{WINDOW_TOTAL_SCHEMA}, reading_count BIGINT"
ALERT_SCHEMA = f"{WINDOW_TOTAL_SCHEMA}, alert_type STRING"
APPLIANCE_AVERAGE_SCHEMA = "appliance STRING, avg_consumption DOUBLE"

# Key columns and sort orders.
MESSAGE_KEY = ("partition_id", "msg_offset")
ARRIVAL_ORDER = ("arrived_at", *MESSAGE_KEY)
WINDOW_KEY = ("household_id", "window_start")


def column_names(schema: str) -> list[str]:
    """Return the column names of one of the DDL schemas above, in order."""
    return [column.split()[0] for column in schema.split(",")]
