"""Order-dependent operators that never sort all rows of one key in a single task.

A window function over ``PARTITION BY household`` sends each household to a single task, and the
data is skewed: one household may hold a third of it. These operators split the ordering into
slices, such as hours. Slices are sorted independently, and only per-slice aggregates are shuffled
to combine results across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.times import DAY, to_micros, period_index, shift_timestamp
from kilowatch.operators.joins import KeyLookup

Aggregate = Callable[[Column | str], Column]

MAX_SLICE_ROWS = 200_000
# Rank slices are log-scale buckets, about 256 per power of two.
_RANK_SLICES_PER_DOUBLING = 256


@dataclass(frozen=True)
class SlicedOrder:
    """A per-key ordering for computing running aggregates that exclude the current row.

    Every method scans its input twice: once for the slice aggregates and once for the rows.

    Attributes:
        keys: Non-null columns that identify a sequence.
        order: Ascending sort expressions for the rows of a sequence.
        slices: Non-null expressions that are non-decreasing in ``order``, from finest to coarsest.
            The first bounds the rows per task; each later one bounds the slice aggregates per task.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    slices: Sequence[Column]

    def sum_before(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the sum of each of ``values`` over the preceding rows, or 0 if there are none."""
        return self._with_earlier(df, values, F.sum, _null_safe_add)

    def min_before(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the minimum of each of ``values`` over preceding rows, or null if there are none."""
        return self._with_earlier(df, values, F.min, F.least)

    def max_before(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the maximum of each of ``values`` over preceding rows, or null if there are none.

        For a struct whose leading fields are the sort columns, this is the previous row.
        """
        return self._with_earlier(df, values, F.max, F.greatest)

    def _with_earlier(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        agg_fn: Aggregate,
        combine_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Combine the running aggregate within a slice with the aggregate of preceding slices."""
        slice_cols = [f"_slice_{level}" for level in range(len(self.slices), 0, -1)]
        group_cols = [*self.keys, *slice_cols]
        sliced_df = df
        carry_over = {name: F.lit(None) for name in values}
        if slice_cols:
            sliced_df = df.withColumns(dict(zip(slice_cols, self.slices)))
            summary_df = sliced_df.groupBy(*group_cols).agg(
                *(agg_fn(value).alias(f"_all_{name}") for name, value in values.items())
            )
            slice_order = SlicedOrder(
                self.keys, slice_cols[:1], [F.col(c) for c in slice_cols[1:]]
            )
            carry_inputs = {
                f"_carried_{name}": F.col(f"_all_{name}") for name in values
            }
            summary_df = slice_order._with_earlier(
                summary_df, carry_inputs, agg_fn, combine_fn
            )
            sliced_df = sliced_df.join(
                summary_df.select(*group_cols, *carry_inputs), group_cols, "left"
            )
            carry_over = {name: F.col(f"_carried_{name}") for name in values}

        slice_window = Window.partitionBy(*group_cols).orderBy(*self.order)
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        return sliced_df.select(
            *df.columns,
            *(
                combine_fn(
                    agg_fn(value).over(preceding_window), carry_over[name]
                ).alias(name)
                for name, value in values.items()
            ),
        )


def with_rank(
    df: DataFrame, rank_col: str, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with the same key and a greater ``value_col``.

    Rows are first counted per distinct value, then the counts are accumulated in slices of similar
    magnitude. Scans ``df`` twice. The keys and the value must not be null or NaN.
    """
    sort_key = -F.col(value_col)
    signed_log = F.signum(sort_key) * F.log2(1 + F.abs(sort_key))
    value_order = SlicedOrder(
        keys, [sort_key], [F.rint(signed_log * _RANK_SLICES_PER_DOUBLING)]
    )
    counts_df = value_order.sum_before(
        df.groupBy(*keys, value_col).count(), _greater=F.col("count")
    )
    ranks_df = counts_df.select(
        *keys, value_col, (F.col("_greater") + 1).alias(rank_col)
    )
    return df.join(ranks_df, [*keys, value_col]).select(*df.columns, rank_col)


def with_time_slice(
    df: DataFrame, key: str, time: str, max_rows: int = MAX_SLICE_ROWS
) -> DataFrame:
    """Add a ``time_slice`` column that is non-decreasing in ``time``. Scans ``df`` twice.

    A slice is one day by default. If a key has more than ``max_rows`` rows on a day, that day is
    split into shorter slices that hold ``max_rows`` rows on average.
    """
    dated_df = df.withColumn("_day", period_index(time, DAY))
    daily_counts_df = dated_df.groupBy(key, "_day").agg(F.count("*").alias("_rows"))
    skew_lookup = KeyLookup(
        daily_counts_df.where(F.col("_rows") > max_rows), [key, "_day"], "_rows"
    )
    slice_micros = F.ceil(
        to_micros(DAY) / F.coalesce(F.col("_rows") / max_rows, F.lit(1))
    )
    epoch_micros = F.unix_micros(time)
    slice_start = (
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(DAY))) % slice_micros
    )
    return skew_lookup.attach(dated_df, "left").select(
        *df.columns, slice_start.alias("time_slice")
    )


def find_runs(
    df: DataFrame,
    key: str,
    time: str,
    label: str,
    time_slice: Column,
    min_rows: int = 1,
    max_step: timedelta | None = None,
    measures: Mapping[str, tuple[Aggregate, str]] | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same key and ``label``.

    This is a gaps-and-islands query. Each key's rows are ordered by ``time`` and then ``label``,
    both of which must be non-null. The result contains the key, the label, ``first_at``,
    ``last_at``, ``row_count`` and the ``measures``.

    Args:
        time_slice: Must be non-decreasing in ``time``. Each slice of a key is sorted separately.
        min_rows: Minimum run length. Shorter runs are dropped, mostly before aggregation.
        max_step: Maximum time gap between consecutive rows. A larger gap also ends the run.
        measures: Maps output names to ``F.min``, ``F.max`` or ``F.sum`` and an input column.
    """
    measures = {
        "first_at": (F.min, time),
        "last_at": (F.max, time),
        "row_count": (F.sum, F.lit(1)),
        **(measures or {}),
    }
    has_min_rows = F.col("row_count") >= min_rows

    def continues_run(window: Window, start_col: str, end_col: str) -> Column:
        is_same_run = F.col(label) == F.lag(label).over(window)
        if max_step is not None:
            is_same_run &= F.col(start_col) <= shift_timestamp(
                F.lag(end_col).over(window), max_step
            )
        return F.coalesce(is_same_run, F.lit(False))

    def assign_run_id(window: Window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.count_if(~F.col("_continues")).over(running_window)

    slice_window = Window.partitionBy(key, "_slice").orderBy(time, label)
    prev_label = F.col("_before")
    next_label = F.col("_after")
    is_slice_boundary = F.isnull(prev_label) | F.isnull(next_label)
    segments_df = (
        df.withColumn("_slice", time_slice)
        .withColumns(
            {
                "_continues": continues_run(slice_window, time, time),
                "_before": F.lag(label).over(slice_window),
                "_after": F.lead(label).over(slice_window),
            }
        )
        .where(
            is_slice_boundary
            | F.col(label).isin(prev_label, next_label)
            | (min_rows <= 1)
        )
        .withColumn("_piece", assign_run_id(slice_window))
        .groupBy(key, "_slice", "_piece", label)
        .agg(
            F.max(is_slice_boundary).alias("_on_edge"),
            *(
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in measures.items()
            ),
        )
    )

    # Only a slice's first and last segments can be part of a longer run, so at most two per slice
    # go to the key's null `_lane` partition. The rest are complete runs, partitioned by slice.
    is_first_segment = F.col("_piece") == 1
    merge_window = Window.partitionBy(key, "_lane").orderBy("_slice", "_piece")
    return (
        segments_df.where(F.col("_on_edge") | has_min_rows)
        .withColumn("_lane", F.when(~F.col("_on_edge"), F.col("_slice")))
        .withColumn(
            "_continues",
            is_first_segment & continues_run(merge_window, "first_at", "last_at"),
        )
        .withColumn("_run", assign_run_id(merge_window))
        .groupBy(key, "_lane", "_run", label)
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()))
        .where(has_min_rows)
        .drop("_lane", "_run")
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
