"""Serialization for binary topics: each frame is a zero magic byte, a four-byte schema id and an Avro record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.avro import decode_record, encode_record, encoding_errors
from clickmill.functions.formats import blank_to_null
from clickmill.functions.json_text import to_json_record
from clickmill.model import CLICKS, CONVERSIONS, REGISTRATIONS, EventKind
from clickmill.plans.schemas import SCHEMA_IDS, to_avro_values, get_avro_fields
from clickmill.plans.scores import conversion_value_score
from clickmill.sources.dataset import Dataset
from clickmill.sources.folders import materialize
from clickmill.sources.tables import QUARANTINED_FRAMES
from clickmill.sources.topics import FolderTopics, TopicSink, rejected_topic
from clickmill.sources.warehouse import Warehouse

_MAGIC_BYTE = b"\x00"


def _frame_header(kind: EventKind) -> bytes:
    return _MAGIC_BYTE + SCHEMA_IDS[kind].to_bytes(4, "big")


def frame_topic(kind: EventKind) -> str:
    return f"{kind.topic}-avro"


def encode_events(events: DataFrame, kind: EventKind) -> DataFrame:
    """Encode batch or streaming events, returning each id with its Avro ``frame`` or a rejection ``reason``."""
    schema = get_avro_fields(kind)
    missing_fields = [
        field for field in schema if field.nullable and field.name not in events.columns
    ]
    records = to_avro_values(events, schema).withColumns(
        {
            "schema_version": F.lit("1.0"),
            **{
                field.name: F.lit(None).cast(field.sql_type) for field in missing_fields
            },
        }
    )
    validated = records.withColumn("reason", blank_to_null(encoding_errors(schema)))
    frame = F.when(
        F.col("reason").isNull(),
        F.concat(F.lit(_frame_header(kind)), encode_record(schema)),
    )
    return validated.select(kind.id_column, "reason", frame.alias("frame"))


def publish_frames(
    events: DataFrame, kind: EventKind, sink: TopicSink, segment: str
) -> None:
    """Publish events as Avro frames keyed by id, routing schema violations to the dead-letter topic."""
    topic = frame_topic(kind)
    records = encode_events(events, kind).select(
        F.when(F.col("reason").isNull(), topic)
        .otherwise(rejected_topic(topic))
        .alias("topic"),
        F.col(kind.id_column).alias("message_key"),
        F.coalesce(
            "frame", to_json_record(kind.id_column, "reason").cast("binary")
        ).alias("payload"),
    )
    sink.publish(records, segment)


def _publish_and_read_frames(events: DataFrame, kind: EventKind) -> DataFrame:
    topics = FolderTopics.temporary(events.sparkSession)
    topic = frame_topic(kind)
    publish_frames(events, kind, topics, "history")
    is_valid = F.col("topic") == topic
    return topics.read(topic, rejected_topic(topic), payload_type="binary").select(
        F.col("message_key").alias(kind.id_column),
        F.when(is_valid, "ok").otherwise("rejected").alias("status"),
        F.when(is_valid, F.lower(F.hex("payload"))).alias("frame_hex"),
    )


def run_avro_encode_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored clicks as Avro frames, and return each one's status and frame in hex."""
    return _publish_and_read_frames(
        Dataset(spark, data_dir, spread=True).clicks, CLICKS
    )


def run_avro_encode_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored registrations as Avro frames, and return each one's status and frame in hex."""
    return _publish_and_read_frames(
        Dataset(spark, data_dir, spread=True).registrations, REGISTRATIONS
    )


def run_avro_encode_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored conversions and their value scores as Avro frames; return each one's status and frame."""
    data = Dataset(spark, data_dir)
    scores = conversion_value_score(data.conversions, data.registrations)
    scored = data.conversions.join(
        scores.select("conversion_id", "conversion_value_score"),
        "conversion_id",
        "left",
    )
    return _publish_and_read_frames(scored, CONVERSIONS)


def decode_frames(frames: DataFrame, kind: EventKind) -> DataFrame:
    """Decode batch or streaming frames, adding a ``status`` and the record fields (null unless it is ``ok``)."""
    frame = F.col("frame")
    header = _frame_header(kind)
    has_known_schema = F.substring(frame, 1, len(header)) == F.lit(header)
    has_valid_header = (F.length(frame) >= len(header)) & (
        F.substring(frame, 1, 1) == F.lit(_MAGIC_BYTE)
    )
    body = F.when(has_known_schema, F.substr(frame, F.lit(len(header) + 1)))
    decoded = frames.withColumn("record", decode_record(body, get_avro_fields(kind)))
    status = (
        F.when(F.col("record").isNotNull(), "ok")
        .when(has_known_schema, "bad_body")
        .when(has_valid_header, "unknown_schema")
        .otherwise("bad_header")
    )
    flattened = decoded.select(*frames.columns, status.alias("status"), "record.*")
    return flattened.withColumnRenamed("timestamp", "timestamp_text")


def decode_click_archive(frames: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Deduplicate and decode the binary click topic's archive, and quarantine invalid frames."""
    decoded = decode_frames(frames.select("log_offset", "frame").distinct(), CLICKS)
    is_invalid = F.col("status") != "ok"
    materialized = materialize(
        decoded.withColumn("frame", F.when(is_invalid, F.col("frame")))
    )
    warehouse.insert_new(QUARANTINED_FRAMES, materialized.filter(is_invalid))
    return materialized.drop("frame")


def run_avro_decode_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the Avro click archive into typed rows, with an error status for frames that fail to decode."""
    return decode_click_archive(
        Dataset(spark, data_dir).click_frames, Warehouse.temporary(spark)
    )
