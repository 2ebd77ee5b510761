"""Queries that ingest power logger uploads and report on their samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilowatch.maintenance.intake import PowerStore
from kilowatch.plans import shared_sql as sql
from kilowatch.plans.inputs import load_circuit_samples, load_usable_readings
from kilowatch.reports import circuits, power
from kilowatch.sources.tables import POWER_FILES, POWER_SAMPLES
from kilowatch.workspace import create_scratch_folder

# samples: finite values of a measure, deduplicated by household and timestamp.
_SAMPLES_CTE_TEMPLATE = """samples AS (
    SELECT household_id, make_timestamp(epoch_us(sampled_at)) AS sampled_at,
           {choose}({measure}) AS {measure}
    FROM power_samples
    WHERE household_id IS NOT NULL AND sampled_at IS NOT NULL AND isfinite({measure}) GROUP BY 1, 2
)"""
_POWER_SAMPLES_CTE = _SAMPLES_CTE_TEMPLATE.format(choose="max", measure="power_kw")
_VOLTAGE_SAMPLES_CTE = _SAMPLES_CTE_TEMPLATE.format(choose="min", measure="voltage")


def power_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded logger files as typed samples, quarantining malformed lines."""
    store = PowerStore(create_scratch_folder(spark, "power"))
    store.load(POWER_FILES.read_spread(spark, data_dir))
    return store.read_lines(spark)


POWER_FILE_LINES_SQL = r"""
WITH files AS (
    SELECT file_id, household_id,
           string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10)) AS lines
    FROM power_files
), lines AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, household_id,
           regexp_replace(unnest(lines), '\r$', '') AS line
    FROM files
), split AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(line, ',')] AS fields
    FROM lines WHERE line NOT IN ('', 'datetime,power_kW,voltage,intensity')
), typed AS (
    SELECT *,
           CASE WHEN len(fields) = 4
                 AND regexp_full_match(fields[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d')
                THEN try_cast(fields[1] AS TIMESTAMP) END AS sampled_at,
           [if(sampled_at IS NOT NULL AND regexp_full_match(field, '-?\d+(\.\d+)?'),
               try_cast(field AS DOUBLE), NULL) FOR field IN fields] AS numbers
    FROM split
)
SELECT file_id, line_no, household_id,
       CASE WHEN len(fields) <> 4 THEN 'BAD_SHAPE' WHEN sampled_at IS NULL THEN 'BAD_TIME'
            ELSE 'OK' END AS status,
       sampled_at, numbers[2] AS power_kw, numbers[3] AS voltage, numbers[4] AS intensity
FROM typed
"""


def power_to_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate power samples into 15-minute usage and alerts, as for meter readings."""
    return power.aggregate_logger_usage(POWER_SAMPLES.read(spark, data_dir))


LOGGER_USAGE_SQL = f"""
WITH {_POWER_SAMPLES_CTE}, holds AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, sampled_at) + INTERVAL 15 MINUTE AS boundary,
           least(lead(sampled_at) OVER (PARTITION BY household_id ORDER BY sampled_at),
                 sampled_at + INTERVAL 10 SECOND) AS held_until
    FROM samples
), parts AS (
    SELECT household_id, boundary - INTERVAL 15 MINUTE AS window_start, power_kw,
           (epoch_us(least(held_until, boundary)) - epoch_us(sampled_at)) / 1e6 AS seconds
    FROM holds
    UNION ALL
    SELECT household_id, boundary, power_kw, (epoch_us(held_until) - epoch_us(boundary)) / 1e6
    FROM holds WHERE held_until > boundary
)
SELECT household_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       sum(power_kw * seconds) / 3600 AS total_energy_kwh, sum(seconds) AS covered_seconds,
       max(power_kw) AS peak_kw,
       CASE WHEN round(total_energy_kwh, 6) > 2.0 THEN 'HIGH_USAGE' END AS alert_type
FROM parts GROUP BY 1, 2
"""


def power_meter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each meter with its household's power logger to find inaccurate meters."""
    return power.reconcile_meter_with_logger(
        load_usable_readings(spark, data_dir), POWER_SAMPLES.read(spark, data_dir)
    )


METER_LOGGER_RECONCILIATION_SQL = f"""
WITH {sql.ARCHIVE_READINGS_CTE}, {_POWER_SAMPLES_CTE}, intervals AS (
    SELECT household_id,
           lag(event_time) OVER (PARTITION BY household_id ORDER BY event_time) AS opened,
           event_time AS closed, max(energy_kwh) AS energy_kwh
    FROM usable GROUP BY household_id, event_time
), compared AS (
    SELECT household_id, energy_kwh, (epoch_us(closed) - epoch_us(opened)) / 1e6 AS seconds,
           avg(power_kw) AS mean_kw
    FROM intervals JOIN samples USING (household_id)
    WHERE sampled_at >= opened AND sampled_at < closed
    GROUP BY household_id, opened, closed, energy_kwh HAVING 12 * count(*) >= seconds
)
SELECT household_id, count(*) AS interval_count, round(sum(energy_kwh), 6) AS meter_kwh,
       sum(mean_kw * seconds / 3600) AS logger_kwh,
       CASE WHEN logger_kwh > 0.000001 THEN meter_kwh / logger_kwh END AS meter_ratio
FROM compared GROUP BY 1
"""


def voltage_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a household's voltage deviates more than 10% from the nominal 230 V."""
    return power.find_voltage_excursions(POWER_SAMPLES.read(spark, data_dir))


EXCURSIONS_SQL = f"""
WITH {_VOLTAGE_SAMPLES_CTE}, kinds AS (
    SELECT *, CASE WHEN voltage < 207 THEN 'SAG' WHEN voltage > 253 THEN 'SWELL' END AS kind
    FROM samples
), marked AS (
    SELECT *, kind IS DISTINCT FROM lag(kind) OVER series
              OR sampled_at > lag(sampled_at) OVER series + INTERVAL 30 SECOND AS opens
    FROM kinds WINDOW series AS (PARTITION BY household_id ORDER BY sampled_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY household_id ORDER BY sampled_at) AS run
    FROM marked
)
SELECT household_id, min(sampled_at) AS first_at, max(sampled_at) AS last_at, kind,
       count(*) AS sample_count, if(kind = 'SAG', min(voltage), max(voltage)) AS extreme_voltage
FROM numbered WHERE kind IS NOT NULL GROUP BY household_id, run, kind
"""


def circuit_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clamp-measured energy by household, appliance and 15-minute window."""
    return circuits.aggregate_circuit_windows(load_circuit_samples(spark, data_dir))


CIRCUIT_USAGE_SQL = """
WITH minutes AS (
    SELECT household_id, appliance, max(power_kw) AS power_kw,
           date_trunc('minute', make_timestamp(epoch_us(sampled_at))) AS minute
    FROM circuit_samples WHERE COLUMNS(*) IS NOT NULL AND isfinite(power_kw) GROUP BY ALL
)
SELECT household_id, appliance, time_bucket(INTERVAL 15 MINUTE, minute) AS window_start,
       sum(power_kw) / 60 AS energy_kwh, count(*) AS covered_minutes
FROM minutes GROUP BY ALL
"""
