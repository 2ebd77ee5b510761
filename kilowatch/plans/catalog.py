"""Finding the named queries by their names, and giving them parameters as text."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from kilowatch.plans import (
    alert_history,
    alert_streams,
    appliances,
    backfill,
    consumption,
    household_job,
    learning,
    messages,
    meter_faults,
    power_loggers,
    topic_health,
    upkeep,
    usage_streams,
)
from kilowatch.plans.inputs import Cutoffs

NamedQuery = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    household_job,
    usage_streams,
    alert_streams,
    appliances,
    messages,
    topic_health,
    upkeep,
    backfill,
    consumption,
    alert_history,
    meter_faults,
    power_loggers,
    learning,
)


def get_named_queries() -> dict[str, NamedQuery]:
    """The public functions of the query modules, under their own names."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def parameters(query: NamedQuery) -> list[str]:
    """The names of the optional parameters that follow the session and the data folder."""
    return list(inspect.signature(query).parameters)[2:]


def parse_query_arguments(
    query: NamedQuery, texts: Mapping[str, str]
) -> dict[str, object]:
    """Values for those parameters. Times are ISO text, UTC by default; several take commas."""
    known = parameters(query)
    types = get_type_hints(query)
    if unknown := sorted(texts.keys() - known):
        raise ValueError(f"{query.__name__} takes {known}, not {unknown}")
    readers = {
        datetime: _instant,
        Cutoffs: lambda text: sorted(map(_instant, text.split(","))),
    }
    return {name: readers.get(types[name], str)(text) for name, text in texts.items()}


def _instant(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)
