"""Helpers for inspecting physical plans, including those of materialised intermediate results."""

from __future__ import annotations

import io
import re
from collections.abc import Callable
from contextlib import redirect_stdout
from unittest import mock

from pyspark.sql.classic.dataframe import DataFrame


def capture_query_plans(build_query: Callable[[], DataFrame]) -> str:
    """Return the formatted plans of all DataFrames ``build_query`` checkpoints, writes or returns."""
    original_checkpoint = DataFrame.checkpoint
    original_write = DataFrame.write.fget

    def print_plan(df: DataFrame) -> DataFrame:
        df.explain("formatted")
        return df

    with (
        mock.patch.object(
            DataFrame, "checkpoint", lambda df: original_checkpoint(print_plan(df))
        ),
        mock.patch.object(
            DataFrame, "write", property(lambda df: original_write(print_plan(df)))
        ),
        redirect_stdout(io.StringIO()) as stdout,
    ):
        print_plan(build_query())
    return stdout.getvalue()


def count(operator: str, plans: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plans, re.MULTILINE))
