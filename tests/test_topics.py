"""Test folder-backed topics, Kafka connector options and synthetic load generation."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest

from kilowatch.operators.messages import decode_valid_readings
from kilowatch.reports.topics import find_offset_gaps
from kilowatch.sources import synthetic
from kilowatch.sources.topics import FolderTopic, KafkaTopic, Subscription, topic_at
from kilowatch.streaming.publisher import publish_readings
from tests.rows import utc_time, make_df, messages, make_readings, collect_sorted

# The broker address is a placeholder; no test connects to it.
KAFKA_TOPIC = KafkaTopic("broker:9092", "energy_usage")
CONNECTION_OPTIONS = {"format": "kafka", "kafka.bootstrap.servers": "broker:9092"}
READER_OPTIONS = {
    **CONNECTION_OPTIONS,
    "subscribe": "energy_usage",
    "maxRecordsPerPartition": "2000000",
}
KAFKA_RECORD_SCHEMA = (
    "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
)


def test_address_resolves_to_kafka_or_folder_topic():
    assert topic_at("kafka://broker:9092") == KAFKA_TOPIC
    assert topic_at("kafka://a:1,b:2/other") == KafkaTopic("a:1,b:2", "other")
    ssl_topic = KafkaTopic("b:1", "energy_usage", {"kafka.security.protocol": "SSL"})
    assert topic_at("kafka://b:1?kafka.security.protocol=SSL") == ssl_topic
    assert topic_at("hdfs:///topics/meters/") == FolderTopic("hdfs:///topics/meters")
    with pytest.raises(ValueError):
        topic_at("kafka:///other")


@pytest.mark.parametrize(
    ("subscription", "options"),
    [
        (
            Subscription("unused"),
            {"startingOffsets": "latest", "failOnDataLoss": "true"},
        ),
        (
            Subscription(
                "unused", from_latest=False, tolerate_loss=True, batch_limit=50
            ),
            {
                "startingOffsets": "earliest",
                "failOnDataLoss": "false",
                "maxOffsetsPerTrigger": "50",
            },
        ),
    ],
)
def test_kafka_subscribe_passes_options_to_stream_reader(spark, subscription, options):
    mock_spark = mock.Mock()
    record = (None, b"x", 3, 9, utc_time("10:00"))
    mock_spark.readStream.load.return_value = make_df(
        spark, KAFKA_RECORD_SCHEMA, [record]
    )
    assert collect_sorted(KAFKA_TOPIC.subscribe(mock_spark, subscription)) == [
        (3, 9, utc_time("10:00"), b"x")
    ]
    mock_spark.readStream.load.assert_called_once_with(**READER_OPTIONS, **options)


def test_kafka_replay_reads_from_earliest_to_latest_offset(spark):
    mock_spark = mock.Mock()
    mock_spark.read.load.return_value = make_df(spark, KAFKA_RECORD_SCHEMA, [])
    assert KAFKA_TOPIC.replay(mock_spark).dtypes == messages(spark).dtypes
    mock_spark.read.load.assert_called_once_with(
        **READER_OPTIONS, startingOffsets="earliest", endingOffsets="latest"
    )


def test_kafka_send_writes_unkeyed_messages_with_gzip_and_retries():
    mock_df = mock.Mock()
    KafkaTopic("broker:9092", "energy_usage", {"kafka.security.protocol": "SSL"}).send(
        mock_df
    )
    mock_df.select.assert_called_once_with("value")
    assert mock_df.select().write.save.call_args.kwargs == {
        **CONNECTION_OPTIONS,
        "mode": "append",
        "topic": "energy_usage",
        "kafka.retries": "5",
        "kafka.request.timeout.ms": "30000",
        "kafka.max.request.size": "10485760",
        "kafka.compression.type": "gzip",
        "kafka.security.protocol": "SSL",
    }


def test_folder_topic_stores_gzipped_messages_with_contiguous_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    rows = [("H1", utc_time("10:00"), float(kwh)) for kwh in range(20)]
    for _ in range(2):
        publish_readings(make_readings(spark, *rows, ("H1", None, 1.0)), topic)

    stored_messages = topic.replay(spark)
    decoded_rows = collect_sorted(
        decode_valid_readings(stored_messages),
        "household_id",
        "event_time",
        "energy_kwh",
    )
    assert decoded_rows == sorted(rows * 2)
    assert len(set(collect_sorted(stored_messages, "partition_id", "msg_offset"))) == 40
    assert find_offset_gaps(stored_messages, messages(spark)).isEmpty()
    file_metadata = [pq.read_metadata(path) for path in tmp_path.glob("*/*.parquet")]
    assert {
        metadata.row_group(0).column(3).compression for metadata in file_metadata
    } == {"GZIP"}


@pytest.mark.parametrize("profile", synthetic.PROFILES.values(), ids=synthetic.PROFILES)
def test_generated_readings_follow_their_profile(spark, profile):
    ticks = synthetic.generate_ticks(spark, 20_000, utc_time("00:00"))
    households, times, energies = zip(
        *collect_sorted(synthetic.generate_readings(ticks, profile=profile))
    )

    assert sorted(times) == [
        utc_time("00:00") + timedelta(seconds=15 * tick) for tick in range(20_000)
    ]
    assert Counter(households) == pytest.approx(
        {f"H00{n}": 2500 for n in range(1, 9)}, rel=0.08
    )
    spikes = [
        kwh for kwh in energies if profile.spike_kwh[0] <= kwh <= profile.spike_kwh[1]
    ]
    normal_values = [
        kwh for kwh in energies if profile.normal_kwh[0] <= kwh <= profile.normal_kwh[1]
    ]
    assert len(spikes) + len(normal_values) == 20_000
    assert len(spikes) / 20_000 == pytest.approx(profile.spike_chance, rel=0.1)
    assert all(round(kwh, profile.decimals) == kwh for kwh in energies)


def test_generated_readings_depend_on_the_seed_but_not_on_partitioning(spark):
    ticks = synthetic.generate_ticks(spark, 500, utc_time("00:00"))
    baseline_rows = collect_sorted(synthetic.generate_readings(ticks, households=5000))
    assert baseline_rows == collect_sorted(
        synthetic.generate_readings(ticks.repartition(3), households=5000)
    )
    assert baseline_rows != collect_sorted(
        synthetic.generate_readings(ticks, households=5000, seed=1)
    )
    assert max(int(household[1:]) for household, _, _ in baseline_rows) > 4900
