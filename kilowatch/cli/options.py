"""Shared CLI option groups and builders for the corresponding config objects."""

from __future__ import annotations

import inspect
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import timedelta
from functools import partial

from kilowatch.rules import DEFAULT_RULES, UsageRules
from kilowatch.session import SHUFFLE_PARTITIONS_KEY
from kilowatch.sinks.formats import CSV, PLAIN_TIMESTAMP_FORMAT, csv_format
from kilowatch.sources.topics import APPLIANCE_TOPIC, METER_TOPIC, topic_at
from kilowatch.streaming.appliances import RETAINED_SNAPSHOTS
from kilowatch.streaming.launch import CONSOLE_ROWS, LaunchConfig

OptionAdder = Callable[[ArgumentParser], object]

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def get_docstring_summary(func: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(func).partition("\n")[0]


def add_command(
    subparsers,
    name: str,
    handler: Callable[[Namespace], None],
    *options: OptionAdder,
    about: str = "",
) -> None:
    """Register a subcommand for ``handler``, using ``about`` or its docstring summary as help."""
    about = about or get_docstring_summary(handler)
    parser = subparsers.add_parser(name, help=about, description=about)
    parser.set_defaults(run=handler)
    for add_option in options:
        add_option(parser)


def option(*flags: str, **kwargs) -> OptionAdder:
    """Define a reusable option. Takes the same arguments as ``ArgumentParser.add_argument``."""
    return lambda parser: parser.add_argument(*flags, **kwargs)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``30s``, ``15m``, ``1.5h`` or ``1d``."""
    match = re.fullmatch(r"(\d+(?:\.\d+)?)([smhd])", text)
    if not match:
        raise ArgumentTypeError(
            f"{text!r} is not a duration such as 30s, 15m, 1h or 1d"
        )
    return timedelta(**{_DURATION_UNITS[match[2]]: float(match[1])})


def _make_topic_option(flag: str, default_name: str) -> OptionAdder:
    help_text = (
        f"a folder, or kafka://HOST:PORT[/NAME][?OPTION=VALUE] (NAME: {default_name})"
    )
    parse_topic = partial(topic_at, default_name=default_name)
    return option(
        flag, required=True, type=parse_topic, metavar="TOPIC", help=help_text
    )


meters = _make_topic_option("--meters", METER_TOPIC)
appliances = _make_topic_option("--appliances", APPLIANCE_TOPIC)
output = option(
    "--output", required=True, help="folder under which the results are kept"
)
data = option(
    "--data", required=True, help="folder of the stored tables, each as NAME.parquet"
)
flat = option(
    "--flat", action="store_true", help="put the CSV files directly into their folders"
)
keep_snapshots = option(
    "--keep",
    type=int,
    default=RETAINED_SNAPSHOTS,
    help="snapshots that a run keeps (20)",
)
console_rows = option(
    "--console-rows",
    type=int,
    default=CONSOLE_ROWS,
    help="alerts printed per batch (10)",
)
time_format = option(
    "--time-format",
    dest="file_format",
    type=lambda pattern: csv_format(timestamp_format=pattern),
    default=CSV,
    metavar="PATTERN",
    help=f"how the CSV files give UTC times, such as '{PLAIN_TIMESTAMP_FORMAT}' (ISO 8601)",
)


def rules(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("rules").add_argument
    add(
        "--window",
        type=duration,
        default=DEFAULT_RULES.window,
        help="window length (15m)",
    )
    add("--slide", type=duration, help="time between the starts of overlapping windows")
    add(
        "--delay",
        type=duration,
        default=DEFAULT_RULES.delay,
        help="allowed lateness (5m)",
    )
    add(
        "--limit-kwh",
        type=float,
        default=DEFAULT_RULES.limit_kwh,
        help="alert above this (2.0)",
    )


def build_usage_rules(args: Namespace) -> UsageRules:
    return UsageRules(args.window, args.slide, args.delay, args.limit_kwh)


def launch(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("launch").add_argument
    add(
        "--checkpoint", required=True, help="folder in which the job keeps its progress"
    )
    add(
        "--from-earliest",
        action="store_true",
        help="read the backlog at the first start",
    )
    add(
        "--until-caught-up",
        action="store_true",
        help="process what is there, then stop",
    )
    add("--interval", type=duration, help="time between batches")
    add(
        "--batch-limit",
        type=int,
        help="most messages (broker) or files (folder) in a batch",
    )
    add(
        "--state-partitions",
        type=int,
        help="tasks that hold the state; fixed at the first start",
    )


def build_launch_config(args: Namespace) -> LaunchConfig:
    num_partitions = args.state_partitions
    return LaunchConfig(
        args.checkpoint,
        from_latest=not args.from_earliest,
        until_caught_up=args.until_caught_up,
        interval=args.interval,
        batch_limit=args.batch_limit,
        settings=(
            {SHUFFLE_PARTITIONS_KEY: str(num_partitions)} if num_partitions else {}
        ),
    )
