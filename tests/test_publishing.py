import json
import math
import time
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest

from clickmill.model import CLICKS, CONVERSIONS, EVENT_KINDS, REGISTRATIONS
from clickmill.plans import publishing
from clickmill.sources.dataset import Dataset
from clickmill.sources.topics import FolderTopics
from clickmill.statements import load_statement
from tests.support import connect, parse_json_object, rows_of, collect_sorted_tuples

COLUMN_DEFAULTS = {
    CLICKS: {"bounce": False},
    REGISTRATIONS: {
        "social_handles": {},
        "consent_marketing": False,
        "consent_data": True,
        "kyc_completed": False,
        "verification_tier": "basic",
    },
    CONVERSIONS: {"previous_visits": 0},
}


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_published_records_round_trip_to_source_rows(spark, data_dir):
    published = rows_of(publishing.run_publish_keyed_topics(spark, data_dir))
    records = {(record["topic"], record["record_id"]): record for record in published}
    assert len(records) == len(published)
    for kind in EVENT_KINDS:
        partition_by_site = {}
        for row in rows_of(Dataset(spark, data_dir).events(kind).drop("created_at")):
            record = records.pop((kind.topic, row[kind.id_column]))
            assert record["message_key"] == str(row["site_id"])
            assert record["partition_no"] == partition_by_site.setdefault(
                row["site_id"], record["partition_no"]
            )
            payload = json.loads(record["payload"], parse_float=Decimal)
            payload["ts"] = datetime.fromisoformat(payload.pop("timestamp"))
            assert payload.keys() == row.keys()
            for name, value in row.items():
                if isinstance(value, float):
                    assert (
                        float(payload[name]) == value
                        or math.isnan(value)
                        and math.isnan(float(payload[name]))
                    )
                else:
                    assert payload[name] == (
                        parse_json_object(value) if name == "social_handles" else value
                    )
        assert set(partition_by_site.values()) <= set(
            range(publishing.TOPIC_PARTITIONS[kind])
        )
    assert not records


def test_segment_publish_is_idempotent_and_writes_partition_directories(
    spark, awkward_dir, tmp_path
):
    dataset = Dataset(spark, awkward_dir)
    topics = FolderTopics(spark, str(tmp_path))
    for _ in range(2):
        publishing.publish_events(dataset, topics, "history")
    assert topics.read(CLICKS.topic).count() == dataset.clicks.count()
    assert list(Path(tmp_path, CLICKS.topic, "history").glob("partition=*"))
    assert not list(tmp_path.glob("_staging*"))


def test_task_opens_all_partition_writers_before_input_is_exhausted(spark, tmp_path):
    num_partitions = publishing.TOPIC_PARTITIONS[CLICKS]
    batch_size = 10_000

    def generate_batches(_):
        def make_batch(indices, payload):
            return pa.RecordBatch.from_pylist(
                [
                    {
                        "topic": "any",
                        "partition_no": i % num_partitions,
                        "payload": payload,
                    }
                    for i in indices
                ]
            )

        def count_output_files():
            return len(list(tmp_path.rglob("part-*.parquet")))

        yield from [make_batch(range(batch_size), "earlier")] * 3
        deadline = time.monotonic() + 30
        while count_output_files() < num_partitions and time.monotonic() < deadline:
            time.sleep(0.1)
        yield make_batch([0], f"{count_output_files()} files begun")

    topics = FolderTopics(spark, str(tmp_path))
    source_df = spark.range(1, numPartitions=1).mapInArrow(
        generate_batches, "topic string, partition_no long, payload string"
    )
    topics.publish(
        source_df.selectExpr("topic", "int(partition_no) AS partition_no", "payload"),
        "history",
    )
    payload_counts = collect_sorted_tuples(
        topics.read("any").groupBy("payload").count()
    )
    assert payload_counts == [
        (f"{num_partitions} files begun", 1),
        ("earlier", 3 * batch_size),
    ]


def test_schema_upgrade_preserves_values_and_adds_missing_fields(spark, data_dir):
    source_messages = (
        connect(data_dir)
        .sql(load_statement("checked_messages"))
        .filter("well_formed")
        .to_arrow_table()
        .to_pylist()
    )
    upgraded = rows_of(publishing.run_upgrade_message_schemas(spark, data_dir))
    by_offset = {(row["topic"], row["log_offset"]): row for row in upgraded}
    assert len(upgraded) == len(source_messages)
    for message in source_messages:
        (kind,) = (kind for kind in EVENT_KINDS if kind.topic == message["topic"])
        row, original = by_offset[kind.topic, message["log_offset"]], json.loads(
            message["payload"]
        )
        defaults = {"schema_version": "1.0", **COLUMN_DEFAULTS[kind]}
        expected = {
            field.key: original.get(field.key, defaults.get(field.key))
            for field in kind.message_fields
        }
        assert json.dumps(json.loads(row["payload"]), sort_keys=True) == json.dumps(
            expected, sort_keys=True
        )
        assert row["schema_version"] == expected["schema_version"]
        assert row["added_keys"] == len(expected.keys() - original.keys())
        assert row["defaulted_keys"] == ",".join(
            sorted(defaults.keys() - original.keys())
        )


@pytest.mark.parametrize("kind", EVENT_KINDS, ids=lambda kind: kind.topic)
def test_schema_upgrade_is_idempotent(spark, awkward_dir, kind):
    first_pass_df = publishing.upgrade_messages(
        Dataset(spark, awkward_dir).messages(kind), kind
    ).select("log_offset", "payload")
    second_pass_df = (
        publishing.upgrade_messages(first_pass_df, kind)
        .filter("added_keys = 0")
        .select("log_offset", "payload")
    )
    assert collect_sorted_tuples(second_pass_df) == collect_sorted_tuples(first_pass_df)
