"""Sink tests: CSV round trips, atomic batch publishing, upserts and scratch storage."""

from __future__ import annotations

import math
from pathlib import Path
from random import Random
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kilowatch import schemas, workspace
from kilowatch.filesystem import HadoopPath
from kilowatch.operators import joins
from kilowatch.sinks.batch_folder import BatchFolder, drafting
from kilowatch.sinks.formats import CSV, HEADERLESS_CSV, csv_format
from kilowatch.sinks.upsert_table import UpsertTable
from tests.awkward_tables import EDGE_CASE_IDS
from tests.rig import Crash, crash_after_writes
from tests.rows import utc_time, make_df, make_readings, collect_sorted

NAME_NUMBER_SCHEMA = "name STRING, number BIGINT"
READING_KEY = ("household_id", "event_time")
edge_case_text = (
    st.text(st.sampled_from(' \t,"\\\n\r#\x00\ufeffNé'), max_size=5)
    | st.text()
    | st.none()
)


@pytest.mark.parametrize(
    "file_format", [CSV, HEADERLESS_CSV], ids=["header", "headerless"]
)
@settings(max_examples=6, deadline=None, database=None)
@given(names=st.lists(edge_case_text, min_size=40, max_size=80))
@example(
    names=["\ufeffH1", *EDGE_CASE_IDS, None, "null", "\\N", '""', "#H1", "x" * 10_000]
)
def test_csv_round_trip_preserves_strings(spark, tmp_path_factory, file_format, names):
    path = str(tmp_path_factory.mktemp("csv") / "rows")
    df = make_df(
        spark, NAME_NUMBER_SCHEMA, [(name, number) for number, name in enumerate(names)]
    )
    file_format.write(df, path)
    assert collect_sorted(
        file_format.read(spark, path, NAME_NUMBER_SCHEMA)
    ) == collect_sorted(df)


def test_csv_round_trip_preserves_doubles(spark, tmp_path):
    numbers = [0.1 + 0.2, 1e-300, math.inf, -math.inf, math.nan, None]
    df = make_df(
        spark, schemas.APPLIANCE_AVERAGE_SCHEMA, [(None, number) for number in numbers]
    )
    HEADERLESS_CSV.write(df, f"{tmp_path}/rows")
    result = HEADERLESS_CSV.read(
        spark, f"{tmp_path}/rows", schemas.APPLIANCE_AVERAGE_SCHEMA
    )
    assert sorted(repr(row.avg_consumption) for row in result.collect()) == sorted(
        map(repr, numbers)
    )


@pytest.mark.parametrize(
    ("pattern", "text"),
    [
        (None, "2025-02-10T10:15:00.000Z"),
        ("yyyy-MM-dd HH:mm:ss", "2025-02-10 10:15:00"),
    ],
)
def test_csv_has_header_and_utc_timestamps(spark, tmp_path, pattern, text):
    row = ("H1", utc_time("10:15"), 2.5)
    folder = BatchFolder(
        str(tmp_path), schemas.READING_SCHEMA, csv_format(timestamp_format=pattern)
    )
    folder.append(make_readings(spark, row))
    [csv_file] = tmp_path.glob("batch=0/*.csv")
    assert (
        csv_file.read_text() == f"household_id,event_time,energy_kwh\nH1,{text},2.5\n"
    )
    assert collect_sorted(folder.read(spark)) == [row]


def test_batch_publish_is_idempotent(spark, tmp_path):
    folder = BatchFolder(str(tmp_path), NAME_NUMBER_SCHEMA)
    assert collect_sorted(folder.read(spark)) == []
    assert folder.publish(make_df(spark, NAME_NUMBER_SCHEMA, [("first", 1)]), 2)
    assert not folder.publish(make_df(spark, NAME_NUMBER_SCHEMA, [("again", 1)]), 2)
    assert folder.publish(make_df(spark, NAME_NUMBER_SCHEMA, [("later", 2)]), 10)
    assert collect_sorted(folder.read_numbered(spark)) == [
        ("first", 1, 2),
        ("later", 2, 10),
    ]
    assert collect_sorted(folder.read_latest(spark)) == [("later", 2)]
    assert collect_sorted(folder.read_previous(spark, 10)) == [("first", 1)]


def test_failed_write_is_not_visible_to_parquet_reader(spark, tmp_path):
    folder = BatchFolder(str(tmp_path), "id BIGINT")
    folder.append(spark.range(1))
    failing_df = spark.range(8).select(
        F.when(F.col("id") < 7, 1).otherwise(F.raise_error("lost"))
    )
    with pytest.raises(PySparkException, match="lost"):
        folder.append(failing_df.toDF("id"))
    assert collect_sorted(spark.read.parquet(str(tmp_path)), "id") == [(0,)]
    assert folder.next_batch_id(spark) == 1


@pytest.mark.parametrize("dated_by", [None, "event_time"])
def test_upsert_inserts_updates_and_deletes_rows(spark, tmp_path, dated_by):
    table = UpsertTable(str(tmp_path), schemas.READING_SCHEMA, READING_KEY, dated_by)
    a, b, c, d = (("H1", utc_time("10:00", day)) for day in range(4))
    table.upsert(make_readings(spark, (*a, 1.0), (*b, 1.0), (*c, 1.0)))
    table.upsert(
        make_readings(spark, (*b, 2.0), (*d, 2.0)),
        remove=make_readings(spark, (*c, None)),
    )
    table.upsert(make_readings(spark, (*d, None)))
    assert not table.upsert(make_readings(spark, (*a, 9.0)), batch_id=1)
    table.insert_new(make_readings(spark, (*a, 9.0), (*c, 9.0)))

    assert collect_sorted(table.read(spark)) == [(*a, 1.0), (*b, 2.0), (*d, None)]
    assert collect_sorted(table.lookup(make_readings(spark, (*b, 0.0), (*c, 0.0)))) == [
        (*b, 2.0)
    ]


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_reads_return_latest_state_after_random_changes(spark, tmp_path, max_broadcast):
    table = UpsertTable(
        str(tmp_path), schemas.READING_SCHEMA, READING_KEY, "event_time", fanout=2
    )
    keys = [
        (household, utc_time("10:00", day)) for household in "abcd" for day in range(3)
    ]
    rng, state = Random(11), {}
    for step in range(7):
        *upserted_keys, deleted_key = rng.sample(keys, 5)
        rows = [(*key, float(step), int(key not in state)) for key in upserted_keys]
        table.upsert(
            make_df(spark, f"{schemas.READING_SCHEMA}, absent INT", rows),
            remove=make_readings(spark, (*deleted_key, None)),
            is_new=F.col("absent") == 1,
        )
        state |= dict.fromkeys(upserted_keys, step)
        state.pop(deleted_key, None)

    expected = sorted((*key, energy) for key, energy in state.items())
    with mock.patch.object(joins, "MAX_BROADCAST_KEYS", max_broadcast):
        assert collect_sorted(table.read(spark)) == expected
    assert (
        collect_sorted(
            table.lookup(make_readings(spark, *((*key, None) for key in keys)))
        )
        == expected
    )


def test_original_batches_are_not_read_after_compaction(spark, tmp_path):
    table = UpsertTable(str(tmp_path), NAME_NUMBER_SCHEMA, ("name",), fanout=2)
    table.upsert(make_df(spark, NAME_NUMBER_SCHEMA, [("kept", 1), ("removed", 1)]))
    table.upsert(
        make_df(spark, NAME_NUMBER_SCHEMA, [("kept", 2)]),
        remove=make_df(spark, NAME_NUMBER_SCHEMA, [("removed", 0)]),
    )
    for file in tmp_path.glob("batch=*/*.parquet"):
        # Corrupt the file so that reading it fails the test.
        file.write_bytes(b"not a Parquet file")
    table.insert_new(
        make_df(spark, NAME_NUMBER_SCHEMA, [("kept", 3), ("removed", 3), ("new", 3)])
    )
    assert collect_sorted(table.read(spark)) == [("kept", 2), ("new", 3)]


def test_table_avoids_listing_and_limits_read_amplification_as_history_grows(
    spark, tmp_path
):
    table = UpsertTable(str(tmp_path), NAME_NUMBER_SCHEMA, ("name",))
    folder_counts = {}
    batch = pa.table(
        {"name": ["a"], "number": [0], "is_new": [False], "is_removed": [False]}
    )
    for batch_id in range(301):
        if batch_id not in (30, 300):
            # Write the batch directly, which is much faster than an upsert.
            Path(table.changes.batch_path(batch_id)).mkdir()
            pq.write_table(batch, f"{table.changes.batch_path(batch_id)}/rows.parquet")
            continue
        with mock.patch.object(HadoopPath, "child_names", side_effect=AssertionError):
            table.upsert(
                make_df(spark, NAME_NUMBER_SCHEMA, [("a", batch_id)]), batch_id
            )
            result = table.lookup(make_df(spark, NAME_NUMBER_SCHEMA, [("a", None)]))
        assert collect_sorted(result) == [("a", batch_id)]
        folder_counts[batch_id] = len(
            {Path(file).parent for file in result.inputFiles()}
        )
    assert folder_counts == {30: 10, 300: 14}


def test_batch_id_gaps_and_crash_before_compaction_preserve_rows(spark, tmp_path):
    table = UpsertTable(str(tmp_path), NAME_NUMBER_SCHEMA, ("name",), fanout=2)
    table.upsert(make_df(spark, NAME_NUMBER_SCHEMA, [("a", 1), ("b", 1)]), batch_id=2)
    with crash_after_writes(1), pytest.raises(Crash):
        table.upsert(make_df(spark, NAME_NUMBER_SCHEMA, [("b", 2)]), batch_id=7)
    assert collect_sorted(table.read(spark)) == [("a", 1), ("b", 2)]
    assert not table.upsert(make_df(spark, NAME_NUMBER_SCHEMA, [("b", 2)]), batch_id=7)
    assert collect_sorted(table.read(spark)) == [("a", 1), ("b", 2)]
    assert len({Path(file).parent for file in table.read(spark).inputFiles()}) == 1


def test_lookup_prunes_date_partitions(spark, tmp_path):
    table = UpsertTable(
        str(tmp_path), schemas.READING_SCHEMA, READING_KEY, "event_time"
    )
    target_row = ("H1", utc_time("10:00"), 1.0)
    table.upsert(make_readings(spark, target_row, ("H1", utc_time("10:00", 1), 2.0)))
    [other_day_file] = tmp_path.glob("*/day=2025-02-11/*.parquet")
    # Corrupt the file so that reading it fails the test.
    other_day_file.write_bytes(b"not a Parquet file")
    assert collect_sorted(table.lookup(make_readings(spark, target_row))) == [
        target_row
    ]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.create_scratch_folder(
        spark, "test"
    )


def test_materialize_checkpoints_to_shared_storage(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert workspace.materialize(spark.range(5)).count() == 5
    assert set(checkpoint_dir.glob("*/rdd-*")) > existing_checkpoints


def test_library_is_distributed_once_via_shared_storage(spark):
    for _ in range(2):
        workspace.distribute_library(spark)
    [archive] = spark.sparkContext.listFiles
    assert spark.conf.get("spark.checkpoint.dir") in archive


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)


@pytest.mark.parametrize(
    ("target", "parent"),
    [("out", ""), ("a/out/", "a/"), ("/out", "/"), ("file:///a", "file:///")],
)
def test_staging_path_is_sibling_of_target_for_any_path_format(spark, target, parent):
    with mock.patch.object(HadoopPath, "move_to"), drafting(
        spark, target
    ) as staging_path:
        assert staging_path.partition("_draft-")[0] == parent
