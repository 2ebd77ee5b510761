"""Column expressions for short numeric arrays, such as a day's 24 hourly values."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two vectors of the same length."""
    return array_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def sorted_median(sorted_values: Column) -> Column:
    """Return the median of a sorted array, or null if empty. Even sizes average the middle two."""
    size = F.size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1)) / 2
        + F.get(sorted_values, F.shiftright(size, 1)) / 2
    )


def collect_vector(position_col: str, value_col: str) -> Column:
    """Aggregate ``value_col`` into an array ordered by ``position_col``, for fixed-size groups."""
    return F.sort_array(F.collect_list(F.struct(position_col, value_col)))[value_col]


def vectors_literal(vectors: Sequence[Sequence[float]]) -> Column:
    """Encode a few vectors as one literal so that generated code does not depend on the values."""
    return F.from_json(F.lit(json.dumps(vectors)), "ARRAY<ARRAY<DOUBLE>>")
