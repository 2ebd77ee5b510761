"""Throttle alerts to at most one notification per household per cooldown period."""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kilowatch import schemas
from kilowatch.functions.times import to_micros
from kilowatch.sinks.formats import CSV, PARQUET, FileFormat
from kilowatch.streaming.household import HouseholdOutput
from kilowatch.streaming.launch import LaunchConfig, RunningJob

COOLDOWN = timedelta(minutes=60)
NOTIFICATION_SCHEMA = f"{schemas.WINDOW_TOTAL_SCHEMA}, suppressed_before BIGINT"

_WINDOW_BOUND_COLUMNS = ("window_start", "window_end")


def throttle_alerts(alerts: DataFrame, cooldown: timedelta = COOLDOWN) -> DataFrame:
    """Emit only alerts that start at least ``cooldown`` after the household's last emitted alert.

    Suppressed alerts do not extend the cooldown, and the next notification reports their count.
    Micro-batches must arrive in event-time order, as closed windows do. A household has at most
    one alert per window, so its group size is bounded by the batch's time span.
    """
    cooldown_micros = to_micros(cooldown)

    def throttle(
        _, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        quiet_until, suppressed_count = state.get if state.exists else (None, 0)
        pdf = pd.concat(pdfs, ignore_index=True)
        suppressed_before = {}
        for window_start, row_index in sorted(
            zip(pdf["window_start"].tolist(), pdf.index)
        ):
            if quiet_until is None or window_start >= quiet_until:
                suppressed_before[row_index] = suppressed_count
                quiet_until = window_start + cooldown_micros
                suppressed_count = 0
            else:
                suppressed_count += 1
        state.update((quiet_until, suppressed_count))
        if suppressed_before:
            yield pdf.take(list(suppressed_before)).assign(
                suppressed_before=list(suppressed_before.values())
            )

    # Pass timestamps to pandas as epoch microseconds to avoid time zone and out-of-range issues.
    # A NaN total comes back as null because pandas does not distinguish the two, so restore it.
    return (
        alerts.drop("alert_type")
        .withColumns({name: F.unix_micros(name) for name in _WINDOW_BOUND_COLUMNS})
        .groupBy("household_id")
        .applyInPandasWithState(
            throttle,
            NOTIFICATION_SCHEMA.replace("TIMESTAMP", "BIGINT"),
            "quiet_until BIGINT, suppressed BIGINT",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumns({name: F.timestamp_micros(name) for name in _WINDOW_BOUND_COLUMNS})
        .fillna({"total_energy_kwh": math.nan})
    )


def start_notifier(
    spark: SparkSession,
    output: str,
    launch: LaunchConfig,
    cooldown: timedelta = COOLDOWN,
    file_format: FileFormat = CSV,
) -> RunningJob:
    """Stream a household or alert job's alerts and append notifications to a sibling folder."""
    alerts = HouseholdOutput(output, file_format).alerts.stream(spark)
    return launch.to_folder(
        throttle_alerts(alerts, cooldown), f"{output}/notifications", PARQUET
    )


def read_notifications(spark: SparkSession, output: str) -> DataFrame:
    """Read the notifications written so far."""
    return PARQUET.read(spark, f"{output}/notifications", NOTIFICATION_SCHEMA)
