"""A keyed Parquet table that supports inserts, updates and deletes."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.filesystem import HadoopPath
from kilowatch.functions.times import utc_date
from kilowatch.operators.joins import broadcast_if_small
from kilowatch.schemas import column_names
from kilowatch.sinks.batch_folder import BatchFolder


class _BatchRange(NamedTuple):
    """A range of ``length`` consecutive batch ids starting at ``first``."""

    first: int
    length: int

    @property
    def last(self) -> int:
        return self.first + self.length - 1


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table of change batches, where the latest version of each key is current.

    An upsert writes only changed rows, so one late reading does not rewrite a day of data, and a
    crash leaves the table unchanged. Compaction is tiered: every ``fanout`` batches are merged into
    one folder, then every ``fanout`` of those, and so on. The current folders are derived from the
    batch count, so reads need no directory listing and open O(log n) folders for n batches.

    Attributes:
        key: Primary key columns. They are never null.
        dated_by: A timestamp column of the key. Files are partitioned by its UTC date, which
            enables partition pruning in ``lookup`` and ``insert_new``.
    """

    path: str
    schema: str
    key: tuple[str, ...]
    dated_by: str | None = None
    fanout: int = 8

    @property
    def changes(self) -> BatchFolder:
        """The change log, with flags that mark known inserts and tombstones."""
        schema = f"{self.schema}, is_new BOOLEAN, is_removed BOOLEAN"
        if self.dated_by:
            return BatchFolder(self.path, f"{schema}, day DATE", partition_by=("day",))
        return BatchFolder(self.path, schema)

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        remove: DataFrame | None = None,
        is_new: Column | bool = False,
    ) -> bool:
        """Atomically upsert ``df`` and delete the keys in ``remove``.

        A key may appear at most once across both inputs. Batch ids start at 0, and an id at or
        below the latest stored one is skipped. Returns whether anything was written. With
        ``is_new``, the caller guarantees that the key has no current row, so readers can skip
        looking for one.
        """
        flags = (F.lit(is_new).alias("is_new"), F.lit(False).alias("is_removed"))
        changes = df.select(*column_names(self.schema), *flags)
        if remove is not None:
            flags = (F.lit(False).alias("is_new"), F.lit(True).alias("is_removed"))
            tombstones = remove.select(*self.key, *flags)
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if self.dated_by:
            changes = changes.withColumn("day", utc_date(self.dated_by))
        spark = df.sparkSession
        batch_count = self._batch_count(spark)
        batch_id = batch_count if batch_id is None else batch_id
        for skipped_id in range(batch_count, batch_id):
            HadoopPath(spark, self.changes.batch_path(skipped_id)).make_folder()
        written = self.changes.publish(changes, batch_id)
        for span in self._whole_spans(max(batch_count, batch_id + 1)):
            self._merge(spark, span)
        return written

    def insert_new(self, df: DataFrame) -> None:
        """Insert rows whose key has never been in the table. Deleted keys are not reinserted."""
        self.upsert(
            df.join(self._versions_near(df), list(self.key), "left_anti"), is_new=True
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current rows, without shuffling them unless many have been superseded."""
        spans = self._current_spans(spark)
        versions = self._versions(spark, spans)
        if len(spans) <= 1:
            return self._present(versions)
        updates = self._versions(spark, spans[1:]).where(~F.col("is_new"))
        latest = updates.groupBy(*self.key).agg(F.max("batch").alias("last_batch"))
        joined = versions.join(
            broadcast_if_small(latest, updates.count()), [*self.key], "left"
        )
        return self._present(
            joined.where(F.col("batch") >= F.coalesce("last_batch", F.lit(0)))
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for the given keys. Evaluates ``keys`` twice."""
        versions = self._versions_near(keys).join(keys, list(self.key), "left_semi")
        return self._present(self._newest(versions))

    def _batch_count(self, spark: SparkSession) -> int:
        """Find the first unused batch id by exponential search. Batch ids are contiguous."""

        def is_unused(batch_id: int) -> bool:
            return not self.changes.has_batch(spark, batch_id)

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_unused)

    def _whole_spans(self, batches: int) -> list[_BatchRange]:
        """Split a batch count into the fewest spans whose lengths are powers of ``fanout``."""
        spans, length = [], 1
        while batches:
            if batches % (length * self.fanout):
                batches -= length
                spans.append(_BatchRange(batches, length))
            else:
                length *= self.fanout
        return spans[::-1]

    def _stored_parts(
        self, spark: SparkSession, span: _BatchRange
    ) -> list[_BatchRange]:
        """Return the span itself, or its stored sub-spans if it has not been compacted yet."""
        if span.length == 1 or self._folder(span.length).has_batch(spark, span.last):
            return [span]
        length = span.length // self.fanout
        children = (
            _BatchRange(first, length)
            for first in range(span.first, span.last + 1, length)
        )
        return [part for child in children for part in self._stored_parts(spark, child)]

    def _current_spans(self, spark: SparkSession) -> list[_BatchRange]:
        top_level_spans = self._whole_spans(self._batch_count(spark))
        return [
            part for span in top_level_spans for part in self._stored_parts(spark, span)
        ]

    def _merge(self, spark: SparkSession, span: _BatchRange) -> None:
        if len(parts := self._stored_parts(spark, span)) > 1:
            self._folder(span.length).publish(
                self._newest(self._versions(spark, parts)), span.last
            )

    def _folder(self, length: int) -> BatchFolder:
        """Return the folder that stores spans of this length, each under its last batch id."""
        compacted = replace(self.changes, path=f"{self.path}/_merged/{length}")
        return compacted if length > 1 else self.changes

    def _versions(self, spark: SparkSession, spans: Sequence[_BatchRange]) -> DataFrame:
        last_ids = {length: [] for length in {span.length for span in spans} or [1]}
        for span in spans:
            last_ids[span.length].append(span.last)
        dfs = (
            self._folder(length).read_numbered(spark, ids)
            for length, ids in last_ids.items()
        )
        return reduce(DataFrame.unionByName, dfs)

    def _newest(self, versions: DataFrame) -> DataFrame:
        """Return the latest version of each key, with ``is_new`` from its earliest version."""
        value_cols = versions.drop(*self.key, "is_new", "batch").columns
        latest = (F.max_by(name, "batch").alias(name) for name in value_cols)
        return versions.groupBy(*self.key).agg(
            *latest, F.min_by("is_new", "batch").alias("is_new")
        )

    def _versions_near(self, keys: DataFrame) -> DataFrame:
        """Read row versions from all current folders, pruned to the dates in ``keys``."""
        spark = keys.sparkSession
        versions = self._versions(spark, self._current_spans(spark))
        if not self.dated_by:
            return versions
        days = keys.agg(F.collect_set(utc_date(self.dated_by))).scalar()
        return versions.where(F.array_contains(days, F.col("day")))

    def _present(self, versions: DataFrame) -> DataFrame:
        return versions.where(~F.col("is_removed")).select(column_names(self.schema))
