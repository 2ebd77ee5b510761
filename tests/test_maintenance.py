"""Tests that the maintenance jobs are idempotent and recover from interruptions."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest

from kilowatch import schemas
from kilowatch.maintenance.archive import (
    get_archive_table,
    create_archive,
    merge_messages,
)
from kilowatch.maintenance.compaction import (
    get_alert_table,
    compact_outputs,
    compact_usage,
    compute_daily_control_totals,
    get_usage_table,
)
from kilowatch.maintenance.intake import (
    PowerStore,
    get_message_quarantine,
    quarantine_messages,
)
from kilowatch.maintenance.rebuild import rebuild_usage
from kilowatch.maintenance.repair import repair_usage
from kilowatch.operators.usage import aggregate_usage
from kilowatch.streaming.household import (
    HouseholdOutput,
    read_alerts,
    read_usage,
    start_household_job,
    start_usage_job,
)
from tests.awkward_tables import EDGE_CASE_IDS
from tests.rig import Crash, crash_after_writes
from tests.rows import (
    utc_time,
    make_df,
    messages,
    meter_payload,
    make_readings,
    collect_sorted,
)

TOTAL_COLUMNS = ("household_id", "total_energy_kwh")


@pytest.mark.parametrize(
    "start",
    [start_household_job, partial(start_household_job, flat=True), start_usage_job],
    ids=["batches", "flat", "file sink"],
)
def test_all_readers_see_only_rebuilt_rows_after_rebuild(spark, rig, start):
    def compact_and_collect() -> list[list[tuple]]:
        compact_outputs(spark, HouseholdOutput.found(spark, rig.output), rig.output)
        tables = get_usage_table(rig.output), get_alert_table(rig.output)
        return [collect_sorted(table.read(spark), *TOTAL_COLUMNS) for table in tables]

    rig.run(start, meter_payload("old", "10:00", 3), meter_payload("open", "11:00", 9))
    assert compact_and_collect()[0] == [("old", 3)]
    retained_df = messages(
        spark, meter_payload("H1", "10:00", 1), meter_payload("H2", "10:00", 4)
    )
    with crash_after_writes(1), pytest.raises(Crash):
        rebuild_usage(retained_df, rig.output)
    assert collect_sorted(read_usage(spark, rig.output), *TOTAL_COLUMNS) == [("old", 3)]

    for _ in range(2):
        rebuild_usage(retained_df, rig.output)
    expected = [[("H1", 1), ("H2", 4)], [("H2", 4)]]
    output_dfs = read_usage(spark, rig.output), read_alerts(spark, rig.output)
    assert [collect_sorted(df, *TOTAL_COLUMNS) for df in output_dfs] == expected
    assert compact_and_collect() == expected
    backup_files = Path(rig.output).glob("_rebuilds/*/replaced/**/*.csv")
    assert any("\nold," in file.read_text() for file in backup_files)


def test_archive_merge_is_idempotent(spark, tmp_path):
    ten_am = utc_time("10:00")
    existing_df = make_readings(
        spark,
        ("a", ten_am, 1.0),
        ("a", ten_am, 2.0),
        ("b", ten_am, 1.0),
        ("c", ten_am, 1.0),
    )
    incoming_df = messages(
        spark,
        meter_payload("b", ten_am, 1),
        meter_payload("c", ten_am, 9),
        meter_payload("c", ten_am, 5),
        meter_payload("d", ten_am, 7),
    )
    archive = get_archive_table(str(tmp_path))
    for _ in range(2):
        create_archive(existing_df, archive)
        merge_messages(incoming_df, archive)
        assert collect_sorted(
            archive.read(spark), "household_id", "energy_kwh", "outcome"
        ) == [
            ("a", 2, "KEPT"),
            ("b", 1, "KEPT"),
            ("c", 5, "UPDATED"),
            ("d", 7, "INSERTED"),
        ]
    assert archive.changes.read_latest(spark).isEmpty()


def test_compaction_writes_one_file_per_date_without_duplicates(spark, tmp_path):
    rows = [
        (household, utc_time("23:50", day), 1.0)
        for household in EDGE_CASE_IDS
        for day in (0, 1)
    ]
    usage_df = aggregate_usage(make_readings(spark, *rows))
    usage_output = HouseholdOutput(str(tmp_path)).usage
    usage_output.append(usage_df.repartition(8))
    usage_output.append(usage_df.where("false"))
    for _ in range(2):
        compact_usage(spark, usage_output.path, str(tmp_path))

    table = get_usage_table(str(tmp_path))
    assert collect_sorted(table.read(spark)) == collect_sorted(usage_df)
    partitions = sorted(
        file.parent.name for file in Path(table.path).glob("*/*/*.parquet")
    )
    assert partitions == ["day=2025-02-10", "day=2025-02-11"]


def test_control_totals_count_rows_households_energy_and_readings_per_date(spark):
    rows = [
        ("a", utc_time("23:59"), 0.1),
        ("a", utc_time("23:58"), 0.2),
        ("a", utc_time("00:00"), 1.0),
    ]
    rows += [("A", utc_time("12:00"), 2.0), ("a", utc_time("00:00", 1), -1.0)]
    assert collect_sorted(
        compute_daily_control_totals(aggregate_usage(make_readings(spark, *rows)))
    ) == [
        (utc_time("00:00").date(), 3, 2, 3.3, 4),
        (utc_time("00:00", 1).date(), 1, 1, -1, 1),
    ]


def test_compaction_reads_only_new_batches(spark, tmp_path):
    output = HouseholdOutput(str(tmp_path))
    for household in ("H1", "H2"):
        output.usage.append(
            aggregate_usage(make_readings(spark, (household, utc_time("10:00"), 1.0)))
        )
        compact_outputs(spark, output, str(tmp_path))
        for file in Path(output.usage.path).glob("*/*.csv"):
            # Corrupt the processed file so the test fails if it is read again.
            file.write_text("not a usage file")
    assert collect_sorted(
        get_usage_table(str(tmp_path)).read(spark), *TOTAL_COLUMNS
    ) == [("H1", 1), ("H2", 1)]


@pytest.mark.parametrize("start", [start_household_job, start_usage_job])
def test_compacts_output_of_household_and_usage_jobs(spark, rig, start):
    rig.run(start, meter_payload("H1", "10:00", 1), meter_payload("open", "11:00", 9))
    compact_outputs(spark, HouseholdOutput(rig.output), rig.output)
    assert collect_sorted(get_usage_table(rig.output).read(spark), *TOTAL_COLUMNS) == [
        ("H1", 1)
    ]


def test_repair_raises_updates_and_withdraws_alerts_exactly_once(spark, rig):
    on_time_kwh = {"raised": 1.5, "withdrawn": 3, "updated": 3, "untouched": 4}
    late_kwh = {"raised": 1, "withdrawn": -1, "updated": 2, "unpublished": 0.5}
    for kwh_by_household in (on_time_kwh, late_kwh):
        payloads = [
            meter_payload(household, "10:00", kwh)
            for household, kwh in kwh_by_household.items()
        ]
        rig.run(start_household_job, *payloads, meter_payload("open", "11:00", 9))
    compact_outputs(spark, HouseholdOutput(rig.output), rig.output)

    with crash_after_writes(1), pytest.raises(Crash):
        repair_usage(rig.topic.replay(spark), rig.output)
    changes_df = repair_usage(rig.topic.replay(spark), rig.output).drop("window_start")
    assert collect_sorted(changes_df) == [
        ("raised", 1.5, 1, 2.5, 2, "RAISED"),
        ("unpublished", None, None, 0.5, 1, "NONE"),
        ("updated", 3, 1, 5, 2, "NONE"),
        ("withdrawn", 3, 1, 2, 2, "WITHDRAWN"),
    ]

    compact_outputs(spark, HouseholdOutput(rig.output), rig.output)
    assert collect_sorted(repair_usage(rig.topic.replay(spark), rig.output)) == []
    expected_alerts = [("raised", 2.5), ("untouched", 4), ("updated", 5)]
    assert (
        collect_sorted(get_alert_table(rig.output).read(spark), *TOTAL_COLUMNS)
        == expected_alerts
    )
    expected_usage = sorted([*expected_alerts, ("unpublished", 0.5), ("withdrawn", 2)])
    assert (
        collect_sorted(get_usage_table(rig.output).read(spark), *TOTAL_COLUMNS)
        == expected_usage
    )


def test_quarantine_stores_raw_bytes_once_per_message(spark, tmp_path):
    # The corrupted payloads are synthetic test data.
    payloads = [b"\x9f\xc3(", meter_payload("H1", "10:00", 1), b"\x9f\xc3("]
    quarantine_messages(messages(spark, *payloads), str(tmp_path))
    quarantine_messages(messages(spark, *payloads, b""), str(tmp_path))
    quarantined_df = get_message_quarantine(str(tmp_path)).read(spark)
    assert collect_sorted(quarantined_df, "msg_offset", "value") == [
        (0, b"\x9f\xc3("),
        (2, b"\x9f\xc3("),
        (3, b""),
    ]


def test_upload_is_loaded_exactly_once(spark, tmp_path):
    # The malformed lines are synthetic test data.
    content = "\ufeffdatetime,power_kW,voltage,intensity\r\n2025-02-10 10:00:00, 1.5,?,2\r\n\r\ncut"
    uploads = [(1, "H1", content), (2, None, "noon,1,2,3")]
    store = PowerStore(str(tmp_path))
    with crash_after_writes(1), pytest.raises(Crash):
        store.load(make_df(spark, schemas.POWER_FILE_SCHEMA, uploads))
    for _ in range(2):
        store.load(
            make_df(spark, schemas.POWER_FILE_SCHEMA, [*uploads, (3, "H1", content)])
        )

    sample = ("H1", utc_time("10:00"), 1.5, None, 2)
    assert collect_sorted(store.samples.read(spark)) == [
        (1, 2, *sample),
        (3, 2, *sample),
    ]
    assert collect_sorted(store.rejected_lines.read(spark)) == [
        (1, 4, "H1", "BAD_SHAPE", "cut"),
        (2, 1, None, "BAD_TIME", "noon,1,2,3"),
        (3, 4, "H1", "BAD_SHAPE", "cut"),
    ]
