"""Skew-aware joins of per-key aggregates back to their source rows.

Adaptive query execution does not split a skewed join adjacent to an aggregation on the same key,
which is where these joins typically occur.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.binding import get_unused_column_name
from kilowatch.session import get_shuffle_partitions
from kilowatch.workspace import materialize

MAX_BROADCAST_KEYS = 100_000
ROWS_PER_TASK = 100_000


def broadcast_if_small(keys: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``size``, its maximum row count, is small enough."""
    return F.broadcast(keys) if size <= MAX_BROADCAST_KEYS else keys


def materialize_join_side(keys: DataFrame) -> DataFrame:
    """Materialize and count a narrow table, adding a broadcast hint if it is small enough."""
    keys = materialize(keys)
    return broadcast_if_small(keys, keys.count())


class KeyLookup:
    """A lookup table with one row per key, materialized once for joins to large DataFrames.

    Args:
        count_col: The column holding the row count for each key.
        max_broadcast: The maximum number of keys for a broadcast join. Pass 0 if the row width
            is unbounded.
        size: A known upper bound on the number of keys. If set, ``lookup`` is neither
            materialized nor counted, so it should be cheap to recompute.
        rows_per_task: Keys with more rows than this are salted across multiple tasks.
    """

    def __init__(
        self,
        lookup: DataFrame,
        keys: Sequence[str],
        count_col: str,
        max_broadcast: int = MAX_BROADCAST_KEYS,
        size: int | None = None,
        rows_per_task: int = ROWS_PER_TASK,
    ) -> None:
        self.table = materialize(lookup) if size is None else lookup
        self._keys = list(keys)
        self._is_small = (self.table.count() if size is None else size) <= max_broadcast
        max_tasks = F.lit(get_shuffle_partitions(lookup.sparkSession))
        self._tasks = F.least(F.ceil(F.col(count_col) / rows_per_task), max_tasks)

    def attach(
        self, rows: DataFrame, how: str = "inner", spread: Column | None = None
    ) -> DataFrame:
        """Inner or left join ``rows`` to the lookup table, scanning ``rows`` once.

        A small lookup table is broadcast. Otherwise, rows with hot keys are salted and the matching
        lookup row is replicated for each salt. The salt is derived from ``spread``, an integer
        expression that varies within a key and defaults to the row's partition id.
        """
        if self._is_small:
            return rows.join(F.broadcast(self.table), self._keys, how)
        salt_col = get_unused_column_name("salt", rows, self.table)
        hot_keys = self.table.select(*self._keys, self._tasks.alias(salt_col)).where(
            F.col(salt_col) > 1
        )
        hot_keys = F.broadcast(
            hot_keys.orderBy(F.desc(salt_col), *self._keys).limit(MAX_BROADCAST_KEYS)
        )
        num_salts = F.coalesce(salt_col, F.lit(1))
        salted_rows = rows.join(hot_keys, self._keys, "left").withColumn(
            salt_col,
            F.pmod(F.spark_partition_id() if spread is None else spread, num_salts),
        )
        replicated_lookup = self.table.join(hot_keys, self._keys, "left").withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_rows.join(replicated_lookup, [*self._keys, salt_col], how).drop(
            salt_col
        )


def with_group_size(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``group_size``, the number of rows with the same ``keys``. Reads ``rows`` twice."""
    group_sizes = rows.groupBy(*keys).agg(F.count("*").alias("group_size"))
    return KeyLookup(group_sizes, keys, "group_size").attach(rows)
