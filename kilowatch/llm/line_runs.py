"""LSM-style sorted runs that store the document count for each line hash."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.filesystem import HadoopPath
from kilowatch.session import get_shuffle_partitions

_RUN_NAME_PATTERN = re.compile(
    r"level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-threshold(\d+)"
)


class SortedRun(NamedTuple):
    """An immutable folder of counts for a range of batches, bucketed and sorted by hash."""

    level: int
    first: int
    last: int
    buckets: int
    threshold: int

    @property
    def name(self) -> str:
        return "level{}-batches{}to{}-buckets{}-threshold{}".format(*self)


class LineRunStore:
    """A folder of sorted runs. Batches must be added one at a time, in ascending order.

    A sort-merge anti join removes already common hashes from each batch, and the remaining counts
    are written as a level 0 run. When a level has ``fanout`` runs, they are compacted into one run
    at the next level, so the run count and write amplification grow logarithmically. All runs use
    the same bucketing, so reading them needs no shuffle.

    A run is committed with a single rename and supersedes the runs whose batches it covers. Those
    are no longer read, and the caller must expire them. A failed ``add`` is safe to retry.

    Args:
        threshold: Minimum document count for a hash to be common. Fixed by the first run.
        buckets: Number of buckets, and so tasks, per run. Fixed by the first run. Defaults to the
            session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: int = 10,
        fanout: int = 3,
        buckets: int | None = None,
    ) -> None:
        if threshold < 1 or fanout < 2:
            raise ValueError(
                "the threshold must be 1 or more, and the fanout 2 or more"
            )
        self._spark, self._folder = spark, folder
        self._threshold, self._fanout = threshold, fanout
        runs = self.live()
        self._buckets = (
            runs[0].buckets if runs else buckets or get_shuffle_partitions(spark)
        )
        if runs and runs[0].threshold != threshold:
            raise ValueError(
                f"the runs in {folder} count only up to {runs[0].threshold}"
            )

    def live(self) -> list[SortedRun]:
        """Return the runs that have not been superseded, oldest first."""
        matches = map(
            _RUN_NAME_PATTERN.fullmatch,
            HadoopPath(self._spark, self._folder).child_names(),
        )
        stored_runs = [
            SortedRun(*map(int, match.groups())) for match in matches if match
        ]
        live_runs: list[SortedRun] = []
        for run in sorted(stored_runs, key=lambda run: (run.first, -run.level)):
            if not live_runs or run.first > live_runs[-1].last:
                live_runs.append(run)
        return live_runs

    def add(self, batch_id: int, counts: DataFrame) -> None:
        """Add a batch's ``documents`` count per ``hash``, unless it or a later batch is stored."""
        runs = self.live()
        if not runs or batch_id > runs[-1].last:
            counts = counts.repartition(self._buckets, "hash")
            if runs:
                counts = counts.join(self.common().hint("merge"), "hash", "left_anti")
            self._write(
                SortedRun(0, batch_id, batch_id, self._buckets, self._threshold), counts
            )
        self._compact()

    def common(self) -> DataFrame:
        """Return each common ``hash`` and its ``documents`` count.

        Counting stops after the batch in which the hash reached the threshold.
        """
        if not (runs := self.live()):
            return self._spark.createDataFrame([], "hash BINARY, documents BIGINT")
        return self._merged(runs).where(F.col("documents") >= self._threshold)

    def _compact(self) -> None:
        while True:
            latest_runs = self.live()[-self._fanout :]
            if (
                len(latest_runs) < self._fanout
                or latest_runs[0].level != latest_runs[-1].level
            ):
                return
            merged = latest_runs[0]._replace(
                level=latest_runs[0].level + 1, last=latest_runs[-1].last
            )
            self._write(merged, self._merged(latest_runs))

    def _merged(self, runs: Sequence[SortedRun]) -> DataFrame:
        # The filter forces a row-based union. Spark 4.1 plans a union of bare columnar scans as if
        # it preserved bucketing but does not execute it that way, leaving partial sums per hash.
        counts = reduce(
            DataFrame.union, (self._read(run).where("documents > 0") for run in runs)
        )
        return counts.groupBy("hash").agg(F.sum("documents").alias("documents"))

    def _read(self, run: SortedRun) -> DataFrame:
        with self._table(f"{self._folder}/{run.name}") as table_name:
            return self._spark.table(table_name)

    def _write(self, run: SortedRun, counts: DataFrame) -> None:
        staging_dir = HadoopPath(self._spark, f"{self._folder}/draft-{uuid4().hex}")
        staging_dir.make_folder()
        with self._table(staging_dir.path) as table_name:
            counts.select("hash", "documents").write.insertInto(table_name)
        staging_dir.move_to(HadoopPath(self._spark, f"{self._folder}/{run.name}"))

    @contextmanager
    def _table(self, path: str) -> Iterator[str]:
        """Temporarily register a table, since Spark only reads bucket specs from the catalog."""
        table_name = f"line_run_{uuid4().hex}"
        location = (
            HadoopPath(self._spark, path)
            .uri()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self._spark.sql(
            f"CREATE TABLE {table_name} (hash BINARY, documents BIGINT) USING parquet "
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self._buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            # The table is external, so dropping it does not delete its files.
            self._spark.sql(f"DROP TABLE {table_name}")
