"""Commands that start streaming jobs and await their termination."""

from __future__ import annotations

import signal
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from kilowatch.cli import options
from kilowatch.cli.options import (
    add_command,
    build_launch_config,
    option,
    build_usage_rules,
    get_docstring_summary,
)
from kilowatch.session import build_session
from kilowatch.sources import synthetic
from kilowatch.sources.tables import ALERT_LIMITS, HOUSEHOLDS
from kilowatch.streaming import (
    appliances,
    audit,
    current_tables,
    early_alerts,
    fleet,
    guarded_usage,
    household,
    live,
    mirror,
    notifications,
    own_limits,
    publisher,
)
from kilowatch.streaming.launch import RunningJob
from kilowatch.streaming.progress import logged_progress

JobStarter = Callable[[SparkSession, Namespace], RunningJob]

_RULE_OPTIONS = (options.meters, options.rules)
_ALERT_OPTIONS = (*_RULE_OPTIONS, options.console_rows)

# Options forwarded to the job as keyword arguments of the same name.
_FORWARDED_ARGS = ("file_format", "console_rows", "flat", "keep")

# Jobs that need only one topic, an output directory and the options above.
_SIMPLE_JOBS = {
    "household": (
        household.start_household_job,
        *_ALERT_OPTIONS,
        options.time_format,
        options.flat,
    ),
    "appliance": (
        appliances.start_appliance_job,
        options.appliances,
        options.keep_snapshots,
    ),
    "usage": (household.start_usage_job, *_RULE_OPTIONS, options.time_format),
    "alerts": (household.start_alert_job, *_ALERT_OPTIONS, options.time_format),
    "early-alerts": (early_alerts.start_early_alert_job, *_RULE_OPTIONS),
    "distinct-usage": (guarded_usage.start_distinct_usage_job, *_RULE_OPTIONS),
    "guarded-usage": (guarded_usage.start_clock_guarded_usage_job, *_ALERT_OPTIONS),
    "current-usage": (current_tables.start_current_usage_job, *_RULE_OPTIONS),
    "status": (current_tables.start_status_job, options.meters),
    "arrival-delays": (current_tables.start_arrival_delay_job, *_RULE_OPTIONS),
    "fleet-load": (fleet.start_fleet_load_job, *_RULE_OPTIONS),
    "audit": (audit.start_audit_job, *_ALERT_OPTIONS),
    "mirror": (mirror.start_mirror_job, options.meters),
    "appliance-windows": (
        appliances.start_appliance_window_job,
        options.appliances,
        options.rules,
    ),
}


def add_to(subparsers) -> None:
    def add_job(
        name: str, start: JobStarter, *job_options: options.OptionAdder, about: str = ""
    ) -> None:
        handler = partial(run_job, start)
        add_command(
            subparsers,
            name,
            handler,
            *job_options,
            options.launch,
            about=about or get_docstring_summary(start),
        )

    for name, (start, *job_options) in _SIMPLE_JOBS.items():
        add_job(
            name,
            partial(start_plain_job, start),
            *job_options,
            options.output,
            about=get_docstring_summary(start),
        )

    meter_options = (options.meters, options.rules, options.output)
    cooldown = option(
        "--cooldown", type=options.duration, default=notifications.COOLDOWN
    )
    add_job("watch", start_watch, options.meters, options.rules)
    add_job("own-limits", start_own_limits, options.data, *meter_options)
    add_job("alert-context", start_alert_context, options.appliances, *meter_options)
    add_job(
        "notify", start_notifications, cooldown, options.output, options.time_format
    )
    add_job("generate", start_generator, options.meters, _add_load_options)
    add_job("live", start_live, options.appliances, _add_load_options, *meter_options)
    add_command(subparsers, "accounted", run_accounted, *meter_options, options.launch)


def run_job(start: JobStarter, given: Namespace) -> None:
    """Start a job and log batch progress until it finishes, fails or receives a stop signal."""
    spark = build_session()
    with logged_progress(spark), _trap_stop_signals() as stop_event:
        start(spark, given).wait(stop_event.is_set)


def run_accounted(given: Namespace) -> None:
    """Run the household job until it has caught up, then show the message audit summaries."""
    spark = build_session()
    audit.run_with_audit(
        spark,
        given.meters,
        given.output,
        build_launch_config(given),
        build_usage_rules(given),
    )
    audit.read_audit_summaries(spark, given.output).orderBy(
        "run", ascending=False
    ).show(truncate=False)


def start_plain_job(
    start: Callable[..., RunningJob], spark: SparkSession, given: Namespace
) -> RunningJob:
    topic = given.meters if "meters" in given else given.appliances
    rule_kwargs = {"rules": build_usage_rules(given)} if "window" in given else {}
    forwarded_kwargs = {
        name: getattr(given, name) for name in _FORWARDED_ARGS if name in given
    }
    return start(
        spark,
        topic,
        given.output,
        build_launch_config(given),
        **rule_kwargs,
        **forwarded_kwargs,
    )


def start_watch(spark: SparkSession, given: Namespace) -> RunningJob:
    """Print alerts to the console without writing output files."""
    return household.start_alert_watch(
        spark, given.meters, build_launch_config(given), build_usage_rules(given)
    )


def start_own_limits(spark: SparkSession, given: Namespace) -> RunningJob:
    """Alert on per-household limits from the alert_limits and households tables."""
    return own_limits.start_own_limit_job(
        spark,
        given.meters,
        given.output,
        build_launch_config(given),
        load_changes=partial(ALERT_LIMITS.read, spark, given.data),
        load_roster=partial(HOUSEHOLDS.read, spark, given.data),
        rules=build_usage_rules(given),
    )


def start_alert_context(spark: SparkSession, given: Namespace) -> RunningJob:
    """Append the highest-consuming appliance for each window with alerts."""
    return fleet.start_alert_context_job(
        spark,
        given.meters,
        given.appliances,
        given.output,
        build_launch_config(given),
        build_usage_rules(given),
    )


def start_notifications(spark: SparkSession, given: Namespace) -> RunningJob:
    """Stream a job's alert files and write at most one notification per household per cooldown."""
    return notifications.start_notifier(
        spark,
        given.output,
        build_launch_config(given),
        given.cooldown,
        given.file_format,
    )


def start_generator(spark: SparkSession, given: Namespace) -> RunningJob:
    """Publish synthetic readings (default: one every 15 seconds, for one of eight households)."""
    launch_config = replace(
        build_launch_config(given), interval=given.interval or synthetic.DEFAULT_STEP
    )
    return publisher.start_publisher(
        _generate_readings(spark, given), given.meters, launch_config
    )


def start_live(spark: SparkSession, given: Namespace) -> RunningJob:
    """Run the generator, the household job and the appliance job in one application."""
    return live.start_live_system(
        spark,
        given.meters,
        given.appliances,
        given.output,
        build_launch_config(given),
        readings=_generate_readings(spark, given),
        send_interval=given.interval or synthetic.DEFAULT_STEP,
        rules=build_usage_rules(given),
    )


@contextmanager
def _trap_stop_signals() -> Iterator[Event]:
    """Temporarily make SIGINT and SIGTERM set the yielded event instead of ending the process."""
    stop_event = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _add_load_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("generated load").add_argument
    add("--households", type=int, default=synthetic.DEFAULT_HOUSEHOLDS)
    add("--per-batch", type=int, default=1, help="readings in each batch")
    add("--profile", choices=synthetic.PROFILES, default="fine")
    add("--seed", type=int, default=0)


def _generate_readings(spark: SparkSession, given: Namespace) -> DataFrame:
    ticks_df = synthetic.stream_ticks(spark, given.per_batch)
    profile = synthetic.PROFILES[given.profile]
    return synthetic.generate_readings(ticks_df, given.households, profile, given.seed)
