"""Tests for how the household job handles late data, restarts, crashes and query failures."""

from __future__ import annotations

import csv
import time
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from kilowatch.operators.messages import decode_valid_readings
from kilowatch.session import ROCKSDB_STATE_SETTINGS, SHUFFLE_PARTITIONS_KEY
from kilowatch.sinks.formats import PLAIN_TIMESTAMP_FORMAT, csv_format
from kilowatch.sources import synthetic
from kilowatch.sources.topics import FolderTopic
from kilowatch.streaming import household, inputs
from kilowatch.streaming.audit import (
    AuditOutput,
    read_audit_summaries,
    run_with_audit,
    start_audit_job,
)
from kilowatch.streaming.household import HouseholdOutput, read_open_windows, read_usage
from kilowatch.streaming.launch import start_jobs
from kilowatch.streaming.progress import format_batch_summary
from kilowatch.streaming.publisher import start_publisher
from kilowatch.streaming.replay import build_replay_settings
from tests.rig import Crash, crash_after_writes
from tests.rows import utc_time, messages, meter_payload, collect_sorted

TOTAL_COLUMNS = ("household_id", "window_start", "total_energy_kwh", "reading_count")
WINDOW_CLOSING_PAYLOAD = meter_payload("closer", "12:00", 0)


@pytest.mark.parametrize(
    "start", [household.start_household_job, household.start_usage_job]
)
def test_late_reading_is_counted_until_window_closes(spark, rig, start):
    # Energy values are powers of two, so each total identifies which readings were counted.
    on_time = [
        meter_payload("H1", "10:00", 1),
        meter_payload("H1", "10:14:59.999999", 2),
    ]
    rig.run(start, *on_time, meter_payload("H2", "10:19:59", 4))
    rig.run(start, meter_payload("H1", "10:01", 8), meter_payload("H2", "10:20", 16))
    assert collect_sorted(read_usage(spark, rig.output), *TOTAL_COLUMNS) == [
        ("H1", utc_time("10:00"), 11, 3)
    ]

    rig.run(start, meter_payload("H1", "10:02", 32), meter_payload("H3", "10:35", 64))
    rig.run(start)
    expected = [("H1", utc_time("10:00"), 11, 3), ("H2", utc_time("10:15"), 20, 2)]
    assert collect_sorted(read_usage(spark, rig.output), *TOTAL_COLUMNS) == expected
    open_windows_df = read_open_windows(spark, rig.launch.checkpoint)
    assert collect_sorted(open_windows_df, *TOTAL_COLUMNS) == [
        ("H3", utc_time("10:30"), 64, 1)
    ]


def test_catch_up_and_long_running_jobs_share_checkpoint_state(spark, rig):
    rig.run(household.start_usage_job, meter_payload("H1", "10:00", 1))
    assert not list(Path(rig.launch.checkpoint).rglob("*.changelog"))

    rig.send(meter_payload("H1", "10:01", 2))
    long_running_config = replace(rig.launch, until_caught_up=False)
    with household.start_usage_job(
        spark, rig.topic, rig.output, long_running_config
    ) as job:
        job.catch_up()
    assert list(Path(rig.launch.checkpoint).rglob("*.changelog"))

    rig.run(
        household.start_usage_job,
        meter_payload("H1", "10:02", 4),
        WINDOW_CLOSING_PAYLOAD,
    )
    assert collect_sorted(read_usage(spark, rig.output), *TOTAL_COLUMNS) == [
        ("H1", utc_time("10:00"), 7, 3)
    ]


def test_replay_uses_rocksdb_and_caps_partitions_at_core_count(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    small_settings, large_settings = (
        build_replay_settings(session, size, str(tmp_path)) for size in (1000, 10**14)
    )
    assert small_settings[SHUFFLE_PARTITIONS_KEY] == "1"
    assert large_settings[SHUFFLE_PARTITIONS_KEY] == str(
        spark.sparkContext.defaultParallelism
    )
    assert (
        ROCKSDB_STATE_SETTINGS.items()
        <= small_settings.items() & large_settings.items()
    )


@pytest.mark.parametrize("keys", [1, 2, 10**9])
def test_replay_caps_partitions_at_expected_key_count(spark, tmp_path, keys):
    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    settings = build_replay_settings(session, 10**14, str(tmp_path), expected_keys=keys)
    assert settings[SHUFFLE_PARTITIONS_KEY] == str(
        min(keys, spark.sparkContext.defaultParallelism)
    )


def test_session_settings_override_replay_defaults(spark, tmp_path):
    session, [provider_key] = spark.newSession(), ROCKSDB_STATE_SETTINGS
    overrides = {SHUFFLE_PARTITIONS_KEY: "3000", provider_key: "com.example.Store"}
    for key, value in overrides.items():
        session.conf.set(key, value)
    assert (
        overrides.items()
        <= build_replay_settings(session, 10**14, str(tmp_path)).items()
    )


def test_invalid_message_does_not_close_window(spark, rig):
    rig.run(
        household.start_household_job,
        meter_payload("H1", "10:00", 3),
        meter_payload("H1", "12:00", None),
    )
    assert collect_sorted(read_usage(spark, rig.output)) == []


@pytest.mark.parametrize("writes", [1, 2])
def test_crash_between_sink_writes_does_not_lose_or_duplicate_rows(spark, rig, writes):
    payloads = [
        meter_payload("H1", "10:00", 3),
        meter_payload("H2", "10:00", 1),
        meter_payload("H2", "12:00", 5),
    ]
    rig.crash_and_rerun(household.start_household_job, *payloads, writes=writes)
    rig.run(household.start_household_job, meter_payload("H3", "13:00", 0))
    output = HouseholdOutput(rig.output)
    assert collect_sorted(output.usage.read(spark), "total_energy_kwh") == [
        (1,),
        (3,),
        (5,),
    ]
    assert collect_sorted(output.alerts.read(spark), "total_energy_kwh") == [(3,), (5,)]


def test_small_batch_writes_one_file_per_output(rig):
    payloads = [meter_payload(f"H{i}", "10:00", 3) for i in range(20)]
    rig.run(
        household.start_household_job, *payloads, WINDOW_CLOSING_PAYLOAD, console_rows=0
    )
    assert len(list(Path(rig.output).glob("*/*/*.csv"))) == 2


def test_usage_and_alerts_are_written_as_csv_with_header(rig):
    rig.run(
        household.start_household_job,
        meter_payload("H1", "10:00", 3),
        WINDOW_CLOSING_PAYLOAD,
    )
    header = "household_id,window_start,window_end,total_energy_kwh"
    row = "H1,2025-02-10T10:00:00.000Z,2025-02-10T10:15:00.000Z,3.0"

    def read_lines(folder: str) -> set[str]:
        files = Path(rig.output, folder).glob("*/*.csv")
        return {line for file in files for line in file.read_text().splitlines()}

    assert read_lines("usage") == {f"{header},reading_count", f"{row},1"}
    assert read_lines("alerts") == {f"{header},alert_type", f"{row},HIGH_USAGE"}


@pytest.mark.parametrize("writes", [1, 2])
def test_flat_layout_gives_csv_reader_each_row_exactly_once_after_crash(
    spark, rig, writes
):
    file_format = csv_format(timestamp_format=PLAIN_TIMESTAMP_FORMAT)
    start = partial(household.start_household_job, file_format=file_format, flat=True)
    rig.crash_and_rerun(
        start,
        meter_payload(' "H1",', "10:00", 3),
        WINDOW_CLOSING_PAYLOAD,
        writes=writes,
    )
    rig.run(start, meter_payload("H2", "13:00", 0))

    def read_records(folder: str) -> list[tuple]:
        files = (
            path for path in Path(rig.output, folder).iterdir() if path.suffix != ".crc"
        )
        readers = (csv.DictReader(file.read_text().splitlines()) for file in files)
        return sorted(tuple(record.values()) for reader in readers for record in reader)

    window = (' "H1",', "2025-02-10 10:00:00", "2025-02-10 10:15:00", "3.0")
    assert read_records("alerts") == [(*window, "HIGH_USAGE")]
    assert read_records("energy_aggregations") == [
        (*window, "1"),
        ("closer", "2025-02-10 12:00:00", "2025-02-10 12:15:00", "0.0", "1"),
    ]
    assert collect_sorted(
        read_usage(spark, rig.output, file_format), "total_energy_kwh"
    ) == [(0,), (3,)]
    assert collect_sorted(household.read_alerts(spark, rig.output, file_format)) == [
        (' "H1",', utc_time("10:00"), utc_time("10:15"), 3, "HIGH_USAGE")
    ]


@pytest.mark.parametrize(
    "start", [household.start_household_job, household.start_alert_job]
)
def test_console_shows_ten_untruncated_alerts(rig, capsys, start):
    long_id = "H" * 60
    rig.run(
        start,
        *(meter_payload(f"{long_id}{i}", "10:00", 3) for i in range(12)),
        WINDOW_CLOSING_PAYLOAD,
    )
    alert_lines = [
        line for line in capsys.readouterr().out.splitlines() if "HIGH_USAGE" in line
    ]
    assert len(alert_lines) == 10
    assert all(long_id in line for line in alert_lines)


def test_alert_watch_writes_only_to_console_sink(spark, rig):
    rig.send(
        meter_payload("H1", "10:00", 3),
        meter_payload("H2", "10:00", 1),
        WINDOW_CLOSING_PAYLOAD,
    )
    job = household.start_alert_watch(spark, rig.topic, rig.launch)
    job.wait()
    sink = job.queries[0].lastProgress.sink
    assert "Console" in sink.description and sink.numOutputRows == 1
    assert not Path(rig.output).exists()


def test_progress_log_reports_state_rows_and_dropped_readings(spark, rig):
    # Use production settings because replay settings don't track the state row count.
    rig.launch = replace(rig.launch, settings=ROCKSDB_STATE_SETTINGS)
    rig.run(household.start_usage_job, WINDOW_CLOSING_PAYLOAD)
    rig.send(meter_payload("H1", "10:00", 1), meter_payload("H1", "11:59", 1))
    job = household.start_usage_job(spark, rig.topic, rig.output, rig.launch)
    job.wait()
    summary = format_batch_summary(job.queries[0].recentProgress[0])
    assert summary.startswith("batch 2: 2 rows in")
    assert summary.endswith("2 in state, 1 late, watermark 2025-02-10T11:55:00.000Z")


def test_from_latest_skips_backlog_only_on_first_start(spark, rig):
    rig.launch = replace(rig.launch, from_latest=True)
    rig.run(
        household.start_usage_job,
        meter_payload("backlog", "10:00", 1),
        meter_payload("backlog", "22:00", 1),
    )
    rig.run(
        household.start_usage_job,
        meter_payload("H1", "10:00", 2),
        WINDOW_CLOSING_PAYLOAD,
    )
    assert collect_sorted(read_usage(spark, rig.output), *TOTAL_COLUMNS) == [
        ("H1", utc_time("10:00"), 2, 1)
    ]


def test_non_segment_files_are_skipped_only_if_present_before_first_start(spark, rig):
    rig.launch = replace(rig.launch, from_latest=True)
    folder = f"{rig.topic.path}/by hand é"
    for payloads in (
        [meter_payload("backlog", "10:00", 1)],
        [meter_payload("H1", "10:00", 2), WINDOW_CLOSING_PAYLOAD],
    ):
        messages(spark, *payloads).write.mode("append").parquet(folder)
        rig.run(household.start_usage_job)
    assert collect_sorted(read_usage(spark, rig.output), *TOTAL_COLUMNS) == [
        ("H1", utc_time("10:00"), 2, 1)
    ]


def test_only_meter_stream_tolerates_data_loss(spark, rig):
    topic = mock.Mock()
    inputs.read_meter_stream(spark, topic, rig.launch)
    inputs.read_appliance_stream(spark, topic, rig.launch)
    assert [call.args[1].tolerate_loss for call in topic.subscribe.call_args_list] == [
        True,
        False,
    ]


def test_new_checkpoint_rejects_existing_output_folder(rig):
    rig.run(
        household.start_household_job,
        meter_payload("H1", "10:00", 1),
        WINDOW_CLOSING_PAYLOAD,
    )
    rig.launch = rig.launch.branch("new")
    with pytest.raises(FileExistsError, match="checkpoint"):
        rig.run(household.start_household_job)


def test_query_failure_stops_all_queries_and_propagates(spark, rig):
    rig.send(meter_payload("H1", "10:00", 3), WINDOW_CLOSING_PAYLOAD)
    long_running_config = replace(rig.launch, until_caught_up=False)
    with crash_after_writes(1), pytest.raises(StreamingQueryException, match="Crash"):
        job = start_jobs(
            lambda: household.start_usage_job(
                spark, rig.topic, rig.output, long_running_config.branch("one")
            ),
            lambda: household.start_alert_job(
                spark, rig.topic, rig.output, long_running_config.branch("two")
            ),
        )
        job.wait()
    assert not any(query.isActive for query in job.queries)


def test_startup_failure_stops_already_started_jobs(spark, rig):
    long_running_config = replace(rig.launch, until_caught_up=False)
    first_job = household.start_usage_job(
        spark, rig.topic, rig.output, long_running_config
    )
    with pytest.raises(Crash):
        start_jobs(lambda: first_job, mock.Mock(side_effect=Crash))
    assert not first_job.queries[0].isActive


def test_job_settings_do_not_leak_into_session(spark, rig):
    original_conf = spark.conf.getAll
    rig.run(household.start_usage_job, WINDOW_CLOSING_PAYLOAD)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("writes", [1, 2, 4, 5])
def test_audit_records_only_dropped_readings_exactly_once(spark, rig, writes):
    rig.run(start_audit_job, meter_payload("H1", "10:24", 1))
    accepted_payload = meter_payload("H1", "10:15", 2)
    late_payload = meter_payload("H1", "10:14:59", 4)
    rig.crash_and_rerun(
        start_audit_job,
        accepted_payload,
        late_payload,
        late_payload,
        WINDOW_CLOSING_PAYLOAD,
        writes=writes,
    )
    late_df = AuditOutput(rig.output).late_readings.read(spark)
    assert (
        collect_sorted(late_df, "energy_kwh", "window_start")
        == [(4, utc_time("10:00"))] * 2
    )
    assert collect_sorted(read_usage(spark, rig.output), *TOTAL_COLUMNS) == [
        ("H1", utc_time("10:15"), 3, 2)
    ]
    assert collect_sorted(
        household.read_alerts(spark, rig.output), "total_energy_kwh"
    ) == [(3,)]


def test_reading_is_either_counted_or_late_across_micro_batches(spark, rig):
    late_payloads = meter_payload("H1", "10:01", 2), meter_payload("H1", "10:02", 4)
    for payload in (
        meter_payload("H1", "10:00", 1),
        WINDOW_CLOSING_PAYLOAD,
        *late_payloads,
    ):
        rig.send(payload)
    with mock.patch.object(
        FolderTopic, "subscribe", wraps=rig.topic.subscribe
    ) as subscribe:
        run_with_audit(spark, rig.topic, rig.output, replace(rig.launch, batch_limit=1))
    assert subscribe.call_count == 1
    audit_output = AuditOutput(rig.output)
    assert collect_sorted(read_usage(spark, rig.output), *TOTAL_COLUMNS) == [
        ("H1", utc_time("10:00"), 1, 1)
    ]
    assert collect_sorted(audit_output.late_readings.read(spark), "energy_kwh") == [
        (2,),
        (4,),
    ]
    assert collect_sorted(read_audit_summaries(spark, rig.output)) == [
        (1, 4, 0, 2, utc_time("11:55"), 1, 1, 1)
    ]
    assert audit_output.pending_windows.batch_ids(spark) == [2, 3]


def test_audit_summaries_match_unaudited_job_state(spark, rig):
    unaudited_config = rig.launch.branch("plain")
    deliveries = [
        [b"junk"],
        [
            meter_payload("H1", "10:00", 1),
            meter_payload("H1", "10:01", 1),
            meter_payload("H2", "10:20:00.0019", 1),
        ],
        [],
        [meter_payload("H1", "10:02", 1), meter_payload("H2", "10:16", 1), None],
    ]
    for payloads in deliveries:
        if payloads:
            rig.send(*payloads)
        run_with_audit(spark, rig.topic, rig.output, rig.launch.branch("audited"))
        household.start_household_job(
            spark, rig.topic, f"{rig.output}/plain", unaudited_config
        ).wait()

    watermark = utc_time("10:15:00.001")
    assert collect_sorted(read_audit_summaries(spark, rig.output)) == [
        (1, 1, 1, 0, None, 0, 0, 0),
        (2, 3, 0, 0, watermark, 1, 2, 1),
        (3, 0, 0, 0, watermark, 0, 0, 1),
        (4, 3, 1, 1, watermark, 0, 0, 2),
    ]
    state_df = read_open_windows(spark, unaudited_config.checkpoint)
    assert collect_sorted(state_df, "reading_count") == [(2,)]
    assert collect_sorted(read_usage(spark, rig.output)) == collect_sorted(
        read_usage(spark, f"{rig.output}/plain")
    )


def test_generator_publishes_on_every_trigger(spark, rig):
    readings_df = synthetic.generate_readings(
        synthetic.stream_ticks(spark, per_batch=3)
    )
    launch_config = replace(
        rig.launch, until_caught_up=False, interval=timedelta(seconds=0.2)
    )
    with start_publisher(readings_df, rig.topic, launch_config):
        deadline = time.monotonic() + 120
        while (
            len(rig.topic.segments.batch_ids(spark)) < 2 and time.monotonic() < deadline
        ):
            time.sleep(0.1)
    assert decode_valid_readings(rig.topic.segments.read(spark, [0, 1])).count() == 6
