"""Helpers to evaluate an expensive expression once where Catalyst would inline it at each use."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def flatten_struct(
    df: DataFrame, struct_col: Column, keep_cols: Sequence[str] | None = None
) -> DataFrame:
    """Select ``keep_cols`` (all columns by default) followed by the fields of ``struct_col``.

    With ``select("struct.*")`` Catalyst inlines the struct expression into every filter on its
    fields, which parses a payload up to five times. A single-row generator evaluates it once.
    """
    return df.select(
        *(df.columns if keep_cols is None else keep_cols), F.inline(F.array(struct_col))
    )


def get_unused_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name not used by any of the DataFrames (case-insensitive)."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate
