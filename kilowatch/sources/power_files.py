"""Parse CSV files uploaded by portable power loggers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.binding import flatten_struct

# Logger file header and the output column names for its three measures.
HEADER = "datetime,power_kW,voltage,intensity"
MEASURES = ("power_kw", "voltage", "intensity")

_BYTE_ORDER_MARK = "\ufeff"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DECIMAL_PATTERN = r"\A-?\d+(?:\.\d+)?\z"


def explode_power_file_lines(files: DataFrame) -> DataFrame:
    """Explode each file into one row per line, numbered from 1, and drop empty and header lines."""
    content = F.regexp_replace("content", rf"\A{_BYTE_ORDER_MARK}", "")
    lines = files.select(
        "file_id", "household_id", F.posexplode(F.split(content, r"\r?\n|\r\z"))
    )
    return lines.where(~F.col("col").isin("", HEADER)).select(
        "file_id",
        (F.col("pos").cast("long") + 1).alias("line_no"),
        "household_id",
        F.col("col").alias("line_text"),
    )


def parse_power_files(files: DataFrame) -> DataFrame:
    """Parse each line into a ``status`` and, for OK lines, a timestamp and measures.

    The status is BAD_SHAPE if the line does not have four fields, or BAD_TIME if the first is not
    a valid UTC timestamp. Measures that are not plain decimals, such as ``?``, become null.
    """
    lines = explode_power_file_lines(files)
    fields = F.col("_fields")
    has_expected_fields = F.size(fields) == 1 + len(MEASURES)

    def extract_field(index: int, pattern: str) -> Column:
        text = F.trim(F.get(fields, index))
        return F.when(has_expected_fields & text.rlike(pattern), text)

    with_fields = flatten_struct(
        lines, F.struct(F.split("line_text", ",").alias("_fields"))
    )
    sampled_at = F.concat(extract_field(0, _TIMESTAMP_PATTERN), F.lit("Z")).try_cast(
        "timestamp"
    )
    with_timestamp = flatten_struct(
        with_fields, F.struct(sampled_at.alias("sampled_at"))
    )
    is_valid = F.isnotnull("sampled_at")
    status = (
        F.when(is_valid, "OK")
        .when(has_expected_fields, "BAD_TIME")
        .otherwise("BAD_SHAPE")
    )
    measures = [
        F.when(is_valid, extract_field(index, _DECIMAL_PATTERN).cast("double")).alias(
            name
        )
        for index, name in enumerate(MEASURES, start=1)
    ]
    return with_timestamp.select(
        *lines.columns, status.alias("status"), "sampled_at", *measures
    )
