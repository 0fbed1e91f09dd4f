"""Test that messages are not lost or miscounted across micro-batch boundaries."""

import pytest
from clickmill.model import CLICKS
from clickmill.sources.replay import BATCH_LIMIT_SETTING
from clickmill.sources.tables import SESSION_WINDOWS
from clickmill.streaming import alerts, sessions
from clickmill.streaming.job import StreamJob
from tests.builders import at, click, message, payload
from tests.support import collect_sorted_tuples


def send(feed, first_offset, seconds):
    offset_times = enumerate(seconds, first_offset)
    feed.send(
        CLICKS,
        *(
            message(offset, payload(click(offset)), at(seconds=second))
            for offset, second in offset_times
        )
    )


def test_late_clicks_merge_and_reopen_closed_sessions(feed, warehouse):
    def ingest_and_read_sessions(first_offset, seconds, **options):
        send(feed, first_offset, seconds)
        feed.run(sessions.start_session_windows, warehouse, **options)
        return collect_sorted_tuples(
            warehouse.read(SESSION_WINDOWS)["duration_seconds", "events"]
        )

    assert ingest_and_read_sessions(0, [0, 3600, 7200]) == [(0.0, 1), (0.0, 1)]
    assert ingest_and_read_sessions(3, [1800]) == [(3600.0, 3)]
    assert ingest_and_read_sessions(4, [5400]) == []
    assert ingest_and_read_sessions(5, [7201], close=True) == [(7201.0, 6)]


def test_replay_emits_bounded_batches_in_offset_order(spark, configure, awkward_dir):
    configure({BATCH_LIMIT_SETTING: "150"})
    batches = []
    with StreamJob.replay(spark, awkward_dir) as job:
        job.start(
            "offsets",
            job.messages(CLICKS).select("log_offset"),
            lambda df, _: batches.append(collect_sorted_tuples(df)),
        )
    offsets = sum(batches, [])
    assert len(batches) >= 5 and max(map(len, batches)) <= 150
    assert len(offsets) == 700 and offsets == sorted(offsets)
