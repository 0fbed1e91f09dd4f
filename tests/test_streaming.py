"""Check that streaming results are independent of micro-batch boundaries, stops and restarts."""

import json
import time

import pytest
from pyspark.sql import functions as F

from clickmill.functions.times import MINUTE, SECOND
from clickmill.model import CLICKS, CONVERSIONS, REGISTRATIONS
from clickmill.plans.maintenance import import_history
from clickmill.sources.dataset import Dataset
from clickmill.sources.topics import KafkaTopics, from_kafka, rejected_topic, to_kafka
from clickmill.streaming import (
    alerts,
    analytics,
    deduplication,
    enrich,
    sessions,
    signups,
)
from clickmill.streaming.job import END_OF_TIME, StreamJob
from tests.builders import (
    NOW,
    at,
    click,
    conversion,
    frame,
    message,
    payload,
    registration,
    uuid,
)
from tests.support import assert_matches_statement, rows_of, collect_sorted_tuples


@pytest.mark.parametrize(
    ("name", "start", "table"),
    [
        (
            "stream_session_windows",
            sessions.start_session_windows,
            sessions.SESSION_WINDOWS,
        ),
        (
            "stream_baseline_alerts",
            alerts.start_baseline_alerts,
            alerts.BASELINE_ALERTS,
        ),
        (
            "stream_signup_conversions",
            signups.start_signup_conversions,
            signups.SIGNUP_CONVERSIONS,
        ),
    ],
)
def test_append_streams_recover_from_crash(
    spark, feed, warehouse, awkward_dir, name, start, table
):
    alerts.store_baselines(warehouse, Dataset(spark, awkward_dir).clicks, NOW)
    feed.replay(awkward_dir, start, warehouse)
    assert_matches_statement(
        warehouse.read(table).select(*table.columns), name, awkward_dir
    )


def test_deduplication_recovers_from_crash(feed, warehouse, awkward_dir):
    feed.replay(awkward_dir, deduplication.start_deduplicated_counts, warehouse)
    assert_matches_statement(
        deduplication.deduplicated_counts(warehouse),
        "stream_deduplicated_counts",
        awkward_dir,
    )


def test_future_timestamp_does_not_make_other_clicks_late_and_drops_are_reported(
    feed, warehouse
):
    feed.send(
        CLICKS,
        message(1, payload(click(1, ts=at(days=30)))),
        message(2, payload(click(2, ts=at(hours=-1)))),
    )
    feed.run(deduplication.start_deduplicated_counts, warehouse)
    feed.send(
        CLICKS,
        message(3, payload(click(1, event_id=uuid(1).upper()))),
        message(4, payload(click(2))),
    )
    feed.run(deduplication.start_deduplicated_counts, warehouse)
    assert collect_sorted_tuples(deduplication.deduplicated_counts(warehouse)) == [
        (NOW, 1, 1, 1),
        (at(days=30), 1, 1, 1),
    ]
    assert collect_sorted_tuples(
        warehouse.read(deduplication.DROPPED_CLICKS).drop("delivery")
    ) == [(0, 1, 1), (1, 0, 1)]


def test_conversion_joins_signup_arriving_a_year_late_and_replay_is_idempotent(
    spark, feed, warehouse
):
    feed.send(CONVERSIONS, message(1, payload(conversion(1, "a", ts=at(seconds=600)))))
    feed.run(signups.start_signup_conversions, warehouse)
    feed.send(
        REGISTRATIONS, message(1, payload(registration("a", site_id=5)), at(days=365))
    )
    feed.run(signups.start_signup_conversions, warehouse)
    with StreamJob(spark, feed.topics, f"{feed.checkpoints}-anew") as job:
        signups.start_signup_conversions(job, warehouse)
    assert collect_sorted_tuples(
        warehouse.read(signups.SIGNUP_CONVERSIONS).select("site_id", "elapsed_seconds")
    ) == [(5, 600)]


def test_spike_detection_handles_slightly_out_of_order_clicks(feed):
    rule = alerts.SpikeRule(5 * MINUTE, medium=1, high=2)
    for offset, seconds in enumerate([0, 50, 20, 319, 2000]):
        feed.send(CLICKS, message(offset, payload(click(offset)), at(seconds=seconds)))
        feed.run(alerts.start_traffic_spikes, feed.topics, rule)
    alerts_df = alerts.read_alerts(feed.topics).select(
        "log_offset", "event_count", "severity"
    )
    assert collect_sorted_tuples(alerts_df) == [
        (1, 3, "high"),
        (2, 2, "medium"),
        (3, 3, "high"),
    ]


def test_graceful_shutdown_writes_pending_rows(feed):
    feed.send(CLICKS, message(1, "{}"))
    batch_sizes = []

    def write_batch(batch_df, _):
        job.request_stop()
        time.sleep(2)
        batch_sizes.append(batch_df.count())

    with feed.job(interval=SECOND) as job:
        job.start("counting", job.messages(CLICKS), write_batch)
    assert batch_sizes == [1]
    with feed.job() as job:
        job.start("counting", job.messages(CLICKS), write_batch)
    assert batch_sizes == [1]


def test_published_records_preserve_unknown_fields_and_serialize_distributions_as_objects(
    feed,
):
    input_payload = payload(
        click(1, user_agent="ExampleBot", country="Aland"),
        extra='{"deep": [1.50, null]}',
    )
    feed.send(CLICKS, message(1, input_payload), message(2, "[]"))
    feed.job().advance_clock(END_OF_TIME)
    feed.run(analytics.start_analytics, feed.topics)

    def read_single_payload(topic):
        (record,) = rows_of(feed.topics.read(topic))
        return json.loads(record["payload"])

    enriched = read_single_payload(enrich.PROCESSED_TOPICS[CLICKS])
    assert enriched.pop("processed_at")
    assert enriched == {
        **json.loads(input_payload),
        "is_bot": True,
        "session_length_category": "quick_visit",
    }
    assert read_single_payload(rejected_topic(CLICKS.topic)) == {
        "log_offset": 2,
        "reason": "unreadable",
        "payload": "[]",
    }
    summary = read_single_payload("metrics-hourly")
    assert (summary["device_type_distribution"], summary["country_distribution"]) == (
        {"unknown": 1},
        {"Aland": 1},
    )
    assert summary["processed_at"]


def test_kafka_rows_convert_to_messages_with_unique_offsets_across_partitions(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages_df = from_kafka(
        frame(spark, [(b"7", b"{}", 0, 1, NOW), (None, None, 1, 1, NOW)], schema)
    )
    assert collect_sorted_tuples(messages_df) == [
        (4096, NOW, "7", "{}"),
        (4097, NOW, None, None),
    ]
    records_df = messages_df.withColumns(
        {"topic": F.lit("any"), "partition_no": F.lit(3)}
    )
    assert to_kafka(records_df).columns == ["topic", "key", "value", "partition"]


def test_kafka_reader_options_include_per_topic_offsets_batch_limit_and_credentials(
    spark,
):
    starting_offsets = json.dumps({CLICKS.topic: {"0": 7}, "elsewhere": {"0": 1}})
    # Dummy password, used only in this test.
    topics = KafkaTopics(
        spark,
        "broker:9092",
        {"kafka.ssl.key.password": "made-up"},
        starting_offsets,
        batch_limit=500,
    )
    options = topics.reader_options(CLICKS)
    assert json.loads(options["startingOffsets"]) == {CLICKS.topic: {"0": 7}}
    assert (options["maxOffsetsPerTrigger"], options["kafka.ssl.key.password"]) == (
        "500",
        "made-up",
    )
    assert topics.reader_options(CONVERSIONS)["startingOffsets"] == "latest"
    assert "made-up" not in repr(topics)
