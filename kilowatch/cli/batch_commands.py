"""Batch commands for publishing, maintenance and named queries."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame

from kilowatch.cli import options
from kilowatch.cli.options import (
    add_command,
    option,
    build_usage_rules,
    get_docstring_summary,
)
from kilowatch.maintenance.archive import (
    get_archive_table,
    create_archive,
    merge_messages,
)
from kilowatch.maintenance.compaction import compact_outputs
from kilowatch.maintenance.intake import PowerStore, quarantine_messages
from kilowatch.maintenance.rebuild import rebuild_usage
from kilowatch.maintenance.repair import repair_usage
from kilowatch.plans.catalog import get_named_queries, parameters, parse_query_arguments
from kilowatch.reports.topics import to_readable_messages
from kilowatch.session import build_session
from kilowatch.sinks.formats import PARQUET
from kilowatch.sources.tables import METER_READINGS, POWER_FILES
from kilowatch.streaming.household import HouseholdOutput
from kilowatch.streaming.publisher import publish_readings


def register_commands(subparsers) -> None:
    meters = options.meters
    data = options.data
    output = options.output
    save = option(
        "--save", help="write the result to this new Parquet folder, not the console"
    )
    query_name = option(
        "name",
        choices=get_named_queries(),
        metavar="NAME",
        help="see the command queries",
    )
    query_param = option(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("PARAMETER", "VALUE"),
        help="one of the query's parameters; times are ISO text, and several take commas",
    )
    add_command(subparsers, "publish", publish, data, meters)
    add_command(subparsers, "replay", replay, meters, save)
    add_command(
        subparsers,
        "rebuild",
        rebuild,
        meters,
        output,
        options.rules,
        options.time_format,
    )
    add_command(subparsers, "compact", compact, output, options.time_format)
    add_command(
        subparsers,
        "repair",
        repair,
        meters,
        output,
        save,
        options.rules,
        options.time_format,
    )
    add_command(subparsers, "merge", merge, data, meters, output)
    add_command(subparsers, "quarantine", quarantine, meters, output)
    add_command(subparsers, "load-power", load_power, data, output)
    add_command(subparsers, "query", run_query, query_name, data, save, query_param)
    add_command(subparsers, "queries", list_queries)


def publish(given: Namespace) -> None:
    """Publish the meter_readings table to the meter topic."""
    publish_readings(
        METER_READINGS.read_spread(build_session(), given.data), given.meters
    )


def replay(given: Namespace) -> None:
    """Dump a topic from its beginning as readable text, then stop."""
    _save_or_show(to_readable_messages(given.meters.replay(build_session())), given)


def rebuild(given: Namespace) -> None:
    """Recompute and overwrite a stopped job's usage and alerts from all retained messages."""
    messages_df = given.meters.replay(build_session())
    rebuild_usage(
        messages_df, given.output, build_usage_rules(given), given.file_format
    )


def compact(given: Namespace) -> None:
    """Compact a household job's CSV files into date-partitioned tables in its output directory."""
    spark = build_session()
    job_output = HouseholdOutput.found(spark, given.output, given.file_format)
    compact_outputs(spark, job_output, tables=given.output)


def repair(given: Namespace) -> None:
    """Compact a household job's output and backfill the tables with the readings it dropped."""
    compact(given)
    messages_df = given.meters.replay(build_session())
    _save_or_show(
        repair_usage(messages_df, given.output, build_usage_rules(given)), given
    )


def merge(given: Namespace) -> None:
    """Upsert the topic's readings into an archive seeded from the meter_readings table."""
    spark = build_session()
    archive = get_archive_table(given.output)
    create_archive(METER_READINGS.read(spark, given.data), archive)
    merge_messages(given.meters.replay(spark), archive)


def quarantine(given: Namespace) -> None:
    """Quarantine messages that are not valid readings, recording each rejection reason."""
    quarantine_messages(given.meters.replay(build_session()), given.output)


def load_power(given: Namespace) -> None:
    """Load new uploads from the power_files table as typed samples."""
    PowerStore(given.output).load(POWER_FILES.read_spread(build_session(), given.data))


def run_query(given: Namespace) -> None:
    """Run a named query over the stored tables."""
    query = get_named_queries()[given.name]
    query_kwargs = parse_query_arguments(query, dict(given.set))
    _save_or_show(query(build_session(), given.data, **query_kwargs), given)


def list_queries(_: Namespace) -> None:
    """List the named queries with their parameters."""
    for name, query in get_named_queries().items():
        print(
            f"{name}: {get_docstring_summary(query)}",
            *(f"[{parameter}]" for parameter in parameters(query)),
        )


def _save_or_show(df: DataFrame, given: Namespace) -> None:
    if given.save:
        PARQUET.write(df, given.save)
    else:
        df.show(truncate=False)
