"""Shared common table expressions (CTEs) for the DuckDB SQL of the named queries.

Comments list the relations each fragment defines. All timestamps are timezone-naive UTC.
"""

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
)
_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"


def _build_decode_sql(
    table: str, id_field: str, value_field: str, epoch_seconds: bool
) -> str:
    return f"""
    SELECT partition_id, msg_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at, value,
           object IS NOT NULL AS is_object, object ->> 'timestamp' AS sent_time,
           CASE WHEN regexp_full_match(object ->> 'timestamp', '{_ISO_TIMESTAMP_PATTERN}')
                     AND regexp_matches(object ->> 'timestamp', ':.*[Z+-]')
                THEN make_timestamp(epoch_us(try_cast(object ->> 'timestamp' AS TIMESTAMPTZ)))
                WHEN regexp_full_match(object ->> 'timestamp', '{_ISO_TIMESTAMP_PATTERN}')
                THEN try_cast(object ->> 'timestamp' AS TIMESTAMP)
                WHEN {epoch_seconds} AND json_type(object, '$.timestamp') IN ({_INTEGER_TYPES})
                THEN try(make_timestamp((object ->> 'timestamp')::BIGINT * 1000000))
           END AS event_time,
           object ->> '{id_field}' AS {id_field},
           CASE WHEN json_type(object, '$.{value_field}') IN ({_INTEGER_TYPES}, 'DOUBLE')
                THEN try_cast(object ->> '{value_field}' AS DOUBLE)
           END AS {value_field}
    FROM (
        SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object
        FROM (SELECT *, try(decode(value)) AS text FROM {table})
    )"""


def usage_cte(source: str, cte_name: str = "usage") -> str:
    """Build the CTE ``cte_name``, aggregating the ``source`` relation into 15-minute usage."""
    return f"""{cte_name} AS (
    SELECT household_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
           round(sum(energy_kwh), 6) AS total_energy_kwh, count(*) AS reading_count
    FROM {source} GROUP BY ALL
)"""


def closed_usage_cte(source: str, cte_name: str = "closed") -> str:
    """Build the CTE ``cte_name`` with the usage windows of ``source`` closed by its watermark."""
    return f"""{usage_cte(source, f"all_{cte_name}")}, {cte_name} AS (
    SELECT * FROM all_{cte_name}
    WHERE window_end <= (SELECT max(event_time) - INTERVAL 5 MINUTE FROM {source})
)"""


WINDOW_START_EXPR = "time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start"
ALERT_TYPE_EXPR = "CASE WHEN total_energy_kwh > 2.0 THEN 'HIGH_USAGE' END AS alert_type"
ALERT_COLUMNS = (
    f"household_id, window_start, window_end, total_energy_kwh, {ALERT_TYPE_EXPR}"
)
DELIVERY_EXPR = (
    "1 + (arrived_at >= TIMESTAMP '2025-02-12 18:22:00')::INT"
    " + (arrived_at >= TIMESTAMP '2025-02-14 18:22:00')::INT AS delivery"
)

# decoded: all meter messages. readings: valid messages with their window start.
TOPIC_READINGS_CTE = f"""decoded AS MATERIALIZED (
    SELECT *, coalesce(event_time IS NOT NULL AND household_id IS NOT NULL
                       AND NOT isnan(energy_kwh), false) AS is_valid
    FROM ({_build_decode_sql("meter_messages", "household_id", "energy_kwh", epoch_seconds=False)})
), readings AS (
    SELECT *, {WINDOW_START_EXPR} FROM decoded WHERE is_valid
)"""

# closed: the windows a usage job writes when it processes the whole topic in one batch.
CLOSED_USAGE_CTE = f"{TOPIC_READINGS_CTE}, {closed_usage_cte('readings')}"

# records: all appliance messages. measured: records with an appliance and finite consumption.
# timed: measured records that also have an event time.
APPLIANCE_RECORDS_CTE = f"""records AS MATERIALIZED (
    {_build_decode_sql("appliance_messages", "appliance", "consumption", epoch_seconds=True)}
), measured AS (
    SELECT * FROM records WHERE appliance IS NOT NULL AND isfinite(consumption)
), timed AS (
    SELECT *, {WINDOW_START_EXPR} FROM measured WHERE event_time IS NOT NULL
)"""


def delivered_readings_cte(source: str) -> str:
    """Build CTEs ``delivered`` (``source`` plus ``delivery`` and ``is_late``) and ``on_time``."""
    return f"""numbered AS (
    SELECT *, {DELIVERY_EXPR} FROM {source}
), watermarks AS (
    SELECT delivery,
           (SELECT max(event_time) - INTERVAL 5 MINUTE FROM numbered
            WHERE numbered.delivery < runs.delivery) AS watermark_before,
           (SELECT max(event_time) - INTERVAL 5 MINUTE FROM numbered
            WHERE numbered.delivery <= runs.delivery) AS watermark_after
    FROM (VALUES (1), (2), (3)) runs(delivery)
), delivered AS (
    SELECT numbered.*,
           coalesce(window_start + INTERVAL 15 MINUTE <= watermark_before, false) AS is_late
    FROM numbered JOIN watermarks USING (delivery)
), on_time AS (
    SELECT * FROM delivered WHERE NOT is_late
)"""


DELIVERED_READINGS_CTE = f"{TOPIC_READINGS_CTE}, {delivered_readings_cte('readings')}"

# complete: archived readings without nulls or NaN. usable: complete readings with finite energy.
ARCHIVE_READINGS_CTE = f"""complete AS (
    SELECT *, {WINDOW_START_EXPR}
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time) FROM meter_readings)
    WHERE household_id IS NOT NULL AND event_time IS NOT NULL AND NOT isnan(energy_kwh)
), usable AS (
    SELECT * FROM complete WHERE isfinite(energy_kwh)
)"""

# usage: 15-minute windows over the usable or complete archived readings, respectively.
USABLE_WINDOWS_CTE = f"{ARCHIVE_READINGS_CTE}, {usage_cte('usable')}"
COMPLETE_WINDOWS_CTE = f"{ARCHIVE_READINGS_CTE}, {usage_cte('complete')}"
