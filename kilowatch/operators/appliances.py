"""Per-appliance consumption aggregations for batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.operators.usage import aggregate_windows
from kilowatch.rules import DEFAULT_RULES, UsageRules


def compute_appliance_averages(records: DataFrame) -> DataFrame:
    """Compute the mean consumption of each appliance over all its records.

    The input is not cleaned: records without an appliance form one null group, null values are
    skipped and any NaN makes the mean NaN. In streaming queries the state holds a sum and a count
    per appliance and is never evicted.
    """
    return records.groupBy("appliance").agg(
        F.avg("consumption").alias("avg_consumption")
    )


def aggregate_appliance_windows(
    records: DataFrame, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Compute mean and maximum consumption and the record count per appliance and window."""
    aggregates = [
        F.avg("consumption").alias("avg_consumption"),
        F.max("consumption").alias("max_consumption"),
        F.count("consumption").alias("record_count"),
    ]
    return aggregate_windows(records, "appliance", aggregates, rules)
