"""Tests for the CLI, run against folder-backed topics."""

from __future__ import annotations

import signal
from argparse import Namespace
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from kilowatch.cli import build_parser, main, options, stream_commands
from kilowatch.maintenance.compaction import get_usage_table
from kilowatch.plans.catalog import get_named_queries, parse_query_arguments
from kilowatch.plans.household_job import CLOSED_USAGE_SQL
from kilowatch.plans.meter_faults import OUTAGES_SQL
from kilowatch.rules import DEFAULT_RULES
from kilowatch.session import DEFAULT_SETTINGS
from kilowatch.sources.tables import METER_MESSAGES
from kilowatch.sources.topics import KafkaTopic
from kilowatch.streaming.appliances import read_appliance_averages
from kilowatch.streaming.household import HouseholdOutput, start_usage_job
from kilowatch.streaming.launch import LaunchConfig
from tests.comparing import assert_matches_sql
from tests.rows import appliance_payload, utc_time, meter_payload, collect_sorted


@pytest.fixture(autouse=True)
def restore_session(spark):
    """Unset the default settings that commands apply, so they don't leak into other tests."""
    unset_keys = [key for key in DEFAULT_SETTINGS if spark.conf.get(key, None) is None]
    yield
    for key in unset_keys:
        spark.conf.unset(key)


def run_once(rig, *args: str) -> None:
    path_args = ["--output", rig.output, "--checkpoint", rig.launch.checkpoint]
    main([*args, *path_args, "--from-earliest", "--until-caught-up"])


def test_job_defaults_to_running_indefinitely_from_latest_offsets():
    command = "household --meters kafka://b:9092 --output o --checkpoint c"
    args = build_parser().parse_args(command.split())
    assert args.meters == KafkaTopic("b:9092", "energy_usage")
    assert options.build_usage_rules(args) == DEFAULT_RULES
    assert options.build_launch_config(args) == LaunchConfig(
        "c", from_latest=True, until_caught_up=False
    )


def test_parses_and_validates_durations(capsys):
    assert options.duration("1.5h") == timedelta(minutes=90)
    with pytest.raises(SystemExit):
        main("watch --meters m --checkpoint c --window 15".split())
    assert "not a duration" in capsys.readouterr().err


def test_household_job_accepts_custom_rules(spark, rig):
    rig.send(
        meter_payload("H1", "10:00", 0.5),
        meter_payload("H1", "10:50", 0.75),
        meter_payload("H2", "11:00", 0),
    )
    rule_args = "--window 1h --delay 0s --limit-kwh 1".split()
    run_once(rig, "household", "--meters", rig.topic.path, *rule_args)
    alerts = HouseholdOutput(rig.output).alerts.read(spark)
    assert collect_sorted(alerts) == [
        ("H1", utc_time("10:00"), utc_time("11:00"), 1.25, "HIGH_USAGE")
    ]


def test_household_job_accepts_layout_time_format_and_console_rows(rig, capsys):
    rig.send(
        meter_payload("H1", "10:00", 3),
        meter_payload("H2", "10:00", 3),
        meter_payload("H2", "11:00", 0),
    )
    output_args = ["--flat", "--time-format", "dd.MM.yyyy HH:mm", "--console-rows", "1"]
    run_once(rig, "household", "--meters", rig.topic.path, *output_args)
    [csv_file] = Path(rig.output).glob("energy_aggregations/*.csv")
    assert "H1,10.02.2025 10:00,10.02.2025 10:15,3.0,1" in csv_file.read_text()
    assert capsys.readouterr().out.count("HIGH_USAGE") == 1


def test_appliance_job_logs_start_progress_and_termination(spark, rig, caplog):
    rig.send(
        appliance_payload("oven", "10:00", 1), appliance_payload("oven", "10:00", 2)
    )
    run_once(rig, "appliance", "--appliances", rig.topic.path, "--keep", "2")
    assert collect_sorted(read_appliance_averages(spark, rig.output)) == [("oven", 1.5)]
    started, batch, ended = (
        line for line in caplog.messages if line.startswith("query")
    )
    assert (
        "started" in started and "batch 0: 2 rows" in batch and ended.endswith("ended")
    )


@pytest.mark.parametrize("number", [signal.SIGINT, signal.SIGTERM])
def test_signal_stops_long_running_job_gracefully(spark, rig, number):
    def start_and_signal(session, _):
        long_running_config = replace(rig.launch, until_caught_up=False)
        job = start_usage_job(session, rig.topic, rig.output, long_running_config)
        signal.raise_signal(number)
        return job

    original_handler = signal.getsignal(number)
    stream_commands.run_job(start_and_signal, Namespace())
    assert rig.launch.checkpoint not in [query.name for query in spark.streams.active]
    assert signal.getsignal(number) == original_handler


def test_streamed_dump_matches_reference_sql_after_repair(spark, rig, tiny_dir):
    meter_args = ["--meters", METER_MESSAGES.path(tiny_dir)]
    run_once(rig, "household", *meter_args)
    main(["repair", *meter_args, "--output", rig.output])
    assert_matches_sql(
        get_usage_table(rig.output).read(spark), CLOSED_USAGE_SQL, tiny_dir
    )


def test_named_queries_can_be_listed_and_saved(spark, tiny_dir, tmp_path, capsys):
    main(["queries"])
    assert "reporting_gaps: Meter outages" in capsys.readouterr().out
    main(["query", "reporting_gaps", "--data", tiny_dir, "--save", f"{tmp_path}/gaps"])
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/gaps"), OUTAGES_SQL, tiny_dir)


def test_named_query_accepts_string_parameters(spark, tiny_dir, tmp_path):
    path_args = ["--data", tiny_dir, "--save", f"{tmp_path}/means"]
    main(
        [
            "query",
            "appliance_average_restart",
            *path_args,
            "--set",
            "stops",
            "2025-02-11",
        ]
    )
    assert set(collect_sorted(spark.read.parquet(f"{tmp_path}/means"), "delivery")) == {
        (1,),
        (2,),
    }


def test_query_parameters_are_parsed_and_validated():
    query = get_named_queries()["usage_forecast_coming_day"]
    assert parse_query_arguments(query, {"midnight": "2025-02-10"}) == {
        "midnight": utc_time("00:00")
    }
    with pytest.raises(ValueError, match="midnight"):
        parse_query_arguments(query, {"noon": "2025-02-10"})
