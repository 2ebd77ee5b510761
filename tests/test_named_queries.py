"""Compare named queries with their reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from kilowatch.plans import (
    alert_history,
    alert_streams,
    appliances,
    backfill,
    consumption,
    household_job,
    learning,
    messages,
    meter_faults,
    power_loggers,
    topic_health,
    upkeep,
    usage_streams,
)
from kilowatch.plans.catalog import get_named_queries
from tests.comparing import assert_same_rows, run_sql

SQL_BY_QUERY = {
    alert_history.alert_causes: alert_history.CAUSES_SQL,
    alert_history.alert_episodes: alert_history.EPISODES_SQL,
    alert_history.alert_threshold_sweep: alert_history.LIMIT_SWEEP_SQL,
    alert_history.household_alert_ranking: alert_history.ALERT_RANKING_SQL,
    alert_streams.alert_cooldown_stream: alert_streams.NOTIFICATIONS_SQL,
    alert_streams.alerts_with_appliances_stream: alert_streams.ALERT_CONTEXT_SQL,
    alert_streams.early_alerts_stream: alert_streams.EARLY_ALERTS_SQL,
    alert_streams.household_limit_alerts_stream: alert_streams.OWN_LIMIT_ALERTS_SQL,
    alert_streams.sliding_alerts_stream: alert_streams.SLIDING_ALERTS_SQL,
    appliances.appliance_average: appliances.APPLIANCE_AVERAGES_SQL,
    appliances.appliance_average_on_trigger: appliances.APPLIANCE_AVERAGES_SQL,
    appliances.appliance_average_restart: appliances.AVERAGES_PER_DELIVERY_SQL,
    appliances.appliance_average_snapshot: appliances.APPLIANCE_AVERAGES_SQL,
    appliances.appliance_average_stream: appliances.APPLIANCE_AVERAGES_SQL,
    appliances.appliance_daily_ranking: appliances.DAILY_RANKING_SQL,
    appliances.appliance_outliers: appliances.OUTLIERS_SQL,
    appliances.appliance_window_average_stream: appliances.CLOSED_APPLIANCE_WINDOWS_SQL,
    backfill.archive_alerts_export: backfill.ARCHIVE_ALERTS_SQL,
    backfill.archive_complete_readings: backfill.COMPLETE_READINGS_SQL,
    backfill.archive_high_usage_alerts: backfill.ARCHIVE_ALERTS_SQL,
    backfill.archive_reading_windows: backfill.READING_WINDOWS_SQL,
    backfill.archive_usage_export: backfill.ARCHIVE_USAGE_SQL,
    backfill.archive_usage_over_limit: backfill.USAGE_OVER_LIMIT_SQL,
    backfill.archive_usage_windows: backfill.ARCHIVE_USAGE_SQL,
    backfill.archive_window_counts: backfill.WINDOW_COUNTS_SQL,
    backfill.archive_window_energy: backfill.WINDOW_ENERGY_SQL,
    consumption.fleet_peak_contributors: consumption.PEAK_CONTRIBUTORS_SQL,
    consumption.household_daily_summary: consumption.DAILY_SUMMARY_SQL,
    consumption.household_load_profile: consumption.LOAD_PROFILE_SQL,
    consumption.interval_energy_allocation: consumption.ALLOCATED_ENERGY_SQL,
    consumption.top_consumers_daily: consumption.TOP_CONSUMERS_SQL,
    consumption.usage_gap_fill: consumption.FILLED_USAGE_SQL,
    consumption.usage_rollup: consumption.ROLLUP_SQL,
    household_job.high_usage_alerts: household_job.HIGH_USAGE_ALERTS_SQL,
    household_job.high_usage_alerts_stream: household_job.CLOSED_ALERTS_SQL,
    household_job.hourly_usage_stream: household_job.CLOSED_HOURLY_USAGE_SQL,
    household_job.household_usage: household_job.HOUSEHOLD_USAGE_SQL,
    household_job.household_usage_stream: household_job.CLOSED_USAGE_SQL,
    household_job.late_readings_dropped: household_job.LATE_READINGS_SQL,
    household_job.live_broker_run: household_job.LIVE_OUTPUTS_SQL,
    household_job.open_windows_stream: household_job.OPEN_WINDOWS_SQL,
    household_job.published_output_folders: household_job.PUBLISHED_RECORDS_SQL,
    household_job.stream_delivery_progress: household_job.DELIVERY_AUDIT_SQL,
    household_job.usage_and_alerts_job: household_job.USAGE_AND_ALERT_FOLDERS_SQL,
    household_job.usage_and_alerts_restart: household_job.RESTARTED_USAGE_AND_ALERTS_SQL,
    household_job.usage_restart: household_job.RESTARTED_USAGE_SQL,
    household_job.usage_stream_from_latest: household_job.USAGE_AFTER_BACKLOG_SQL,
    learning.baseline_anomalies: learning.ANOMALIES_SQL,
    learning.clipped_usage_baseline: learning.CLIPPED_BASELINES_SQL,
    learning.usage_level_shifts: learning.LEVEL_SHIFTS_SQL,
    messages.appliance_message_decode: messages.DECODED_APPLIANCE_MESSAGES_SQL,
    messages.appliance_payload_fields: messages.APPLIANCE_PAYLOAD_FIELDS_SQL,
    messages.appliance_topic_replay: messages.READABLE_APPLIANCE_MESSAGES_SQL,
    messages.meter_event_times: messages.METER_EVENT_TIMES_SQL,
    messages.meter_message_decode: messages.DECODED_METER_MESSAGES_SQL,
    messages.meter_message_quarantine: messages.REJECTED_MESSAGES_SQL,
    messages.meter_payload_fields: messages.METER_PAYLOAD_FIELDS_SQL,
    messages.published_usage: messages.PUBLISHED_USAGE_SQL,
    messages.roster_test_load: messages.ROSTER_TEST_LOAD_SQL,
    messages.topic_mirror_stream: messages.READABLE_METER_MESSAGES_SQL,
    messages.topic_replay: messages.READABLE_METER_MESSAGES_SQL,
    meter_faults.linked_household_ids: meter_faults.LINKED_IDS_SQL,
    meter_faults.repeated_readings: meter_faults.DUPLICATE_READINGS_SQL,
    meter_faults.reporting_gaps: meter_faults.OUTAGES_SQL,
    meter_faults.stuck_meter_runs: meter_faults.STUCK_RUNS_SQL,
    power_loggers.circuit_usage: power_loggers.CIRCUIT_USAGE_SQL,
    power_loggers.power_file_ingest: power_loggers.POWER_FILE_LINES_SQL,
    power_loggers.power_meter_reconciliation: power_loggers.METER_LOGGER_RECONCILIATION_SQL,
    power_loggers.power_to_usage: power_loggers.LOGGER_USAGE_SQL,
    power_loggers.voltage_excursions: power_loggers.EXCURSIONS_SQL,
    topic_health.meter_clock_skew: topic_health.CLOCK_SKEW_SQL,
    topic_health.offset_gaps: topic_health.OFFSET_GAPS_SQL,
    topic_health.retained_partitions: topic_health.RETAINED_PARTITIONS_SQL,
    topic_health.roster_coverage: topic_health.ROSTER_COVERAGE_SQL,
    topic_health.topic_health_hourly: topic_health.HOURLY_HEALTH_SQL,
    topic_health.watermark_delay_tradeoff: topic_health.DELAY_LOSSES_SQL,
    upkeep.archive_merge: upkeep.MERGED_ARCHIVE_SQL,
    upkeep.late_usage_repair: upkeep.USAGE_CORRECTIONS_SQL,
    upkeep.usage_rebuild: upkeep.REBUILT_USAGE_SQL,
    usage_streams.fleet_load_stream: usage_streams.CLOSED_FLEET_LOAD_SQL,
    usage_streams.household_status_stream: usage_streams.HOUSEHOLD_STATUS_SQL,
    usage_streams.usage_clock_guard_stream: usage_streams.CLOCK_GUARDED_USAGE_SQL,
    usage_streams.usage_dedup_stream: usage_streams.DISTINCT_USAGE_SQL,
    usage_streams.usage_upsert_stream: usage_streams.CURRENT_USAGE_SQL,
}
QUERIES_WITHOUT_SQL = [
    query for query in get_named_queries().values() if query not in SQL_BY_QUERY
]


def name_of(query) -> str:
    return query.__name__


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since a single query leaves most cores idle."""
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["query"], case["tables"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_query_matches_reference_sql(request, results, query, tables):
    expected = run_sql(SQL_BY_QUERY[query], request.getfixturevalue(tables))
    assert expected.num_rows > 0 or tables == "empty_dir"
    assert_same_rows(results[query, tables].result(), expected)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL, ids=name_of)
def test_query_without_sql_is_empty_only_for_empty_input(results, query, tables):
    assert (results[query, tables].result().num_rows == 0) == (tables == "empty_dir")
