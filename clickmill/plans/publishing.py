"""JSON message publishing: replaying stored events to topics and upgrading message schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.json_text import to_json_record, parse_object
from clickmill.model import (
    CLICKS,
    CONVERSIONS,
    EVENT_KINDS,
    REGISTRATIONS,
    EventKind,
    Field,
)
from clickmill.operators.joins import union_all
from clickmill.plans.quality import check_all_topics
from clickmill.sources.dataset import Dataset, EventTables
from clickmill.sources.messages import well_formed
from clickmill.sources.topics import FolderTopics, TopicSink

TOPIC_PARTITIONS = {CLICKS: 12, REGISTRATIONS: 6, CONVERSIONS: 6}


def to_keyed_records(
    events: DataFrame, kind: EventKind, key_col: str = "site_id"
) -> DataFrame:
    """Serialize events as JSON topic records, assigning topic partitions by the hash of ``key_col``."""

    def to_payload_column(field: Field) -> Column:
        value = F.col(field.name)
        return (parse_object(value) if field.format == "object" else value).alias(
            field.key
        )

    message_key = F.col(key_col).cast("string")
    return events.select(
        F.lit(kind.topic).alias("topic"),
        message_key.alias("message_key"),
        F.pmod(F.hash(message_key), F.lit(TOPIC_PARTITIONS[kind])).alias(
            "partition_no"
        ),
        to_json_record(*map(to_payload_column, kind.fields)).alias("payload"),
    )


def publish_events(tables: EventTables, sink: TopicSink, segment: str) -> None:
    """Replay all stored events. Records are written without a shuffle, so skewed sites are not a bottleneck."""
    sink.publish(
        union_all(to_keyed_records(tables.events(kind), kind) for kind in EVENT_KINDS),
        segment,
    )


def run_publish_keyed_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored events to their topics, keyed by site, and return the published records."""
    topics = FolderTopics.temporary(spark)
    publish_events(Dataset(spark, data_dir, spread=True), topics, "history")
    return union_all(
        topics.read(kind.topic).select(
            "topic",
            F.get_json_object("payload", f"$.{kind.id_column}").alias("record_id"),
            "message_key",
            "partition_no",
            "payload",
        )
        for kind in EVENT_KINDS
    )


def _json_number_member_sql(key: str) -> str:
    """Build SQL that serializes a numeric field as ``"key":number,``, preserving its original representation.

    Spark serializes 2.0 as 2, so the decimal point is restored. Numbers that do not fit a decimal are parsed
    as doubles and may overflow to infinity, so their original literal is extracted from the payload.
    """
    variant_type = f"schema_of_variant(sent.{key})"
    value = f"CAST(sent.{key} AS double)"
    literals = (
        rf"""regexp_extract_all(payload, r'"{key}"\s*:\s*(-?[0-9][-+.0-9eE]*)')"""
    )
    raw_literal = f"try_element_at(filter({literals}, text -> try_cast(text AS double) = {value}), -1)"
    serialized = f"""regexp_replace(to_json(sent.{key}), '"(-?)Infinity"', '$11e999')"""
    serialized += f" || IF({variant_type} LIKE 'DECIMAL%,0)', '.0', '')"
    return f"""'"{key}":' || coalesce(IF({variant_type} = 'DOUBLE', {raw_literal}, NULL), {serialized}, 'null') || ','"""


def upgrade_messages(messages: DataFrame, kind: EventKind) -> DataFrame:
    """Upgrade well-formed messages to the current schema, reporting the added key count and defaulted keys.

    Missing keys are filled with their default or null. Existing values, including explicit nulls, are
    preserved. Unknown keys are dropped.
    """
    fields = kind.message_fields
    defaults = kind.message_defaults
    value_exprs = {
        field.key: f"sent.{field.key}" for field in fields if not field.is_fractional
    }
    value_exprs |= {
        key: f"coalesce(sent.{key}, parse_json('{default}'))"
        for key, default in defaults.items()
    }
    fractional_members = (
        F.expr(_json_number_member_sql(field.key))
        for field in fields
        if field.is_fractional
    )
    other_fields_json = to_json_record(
        *(F.expr(f"{expr} AS {key}") for key, expr in value_exprs.items())
    )
    missing_keys = F.array_except(
        F.lit([field.key for field in fields]), F.json_object_keys("payload")
    )
    return (
        well_formed(messages, kind)
        .withColumn("added", missing_keys)
        .select(
            "log_offset",
            F.expr(value_exprs["schema_version"])
            .cast("string")
            .alias("schema_version"),
            F.size("added").alias("added_keys"),
            F.array_join(
                F.array_intersect(F.lit(sorted(defaults)), "added"), ","
            ).alias("defaulted_keys"),
            F.concat(
                F.lit("{"), *fractional_members, F.substr(other_fields_json, F.lit(2))
            ).alias("payload"),
        )
    )


def run_upgrade_message_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrade messages with mixed schema versions to the current schema."""
    return check_all_topics(Dataset(spark, data_dir), upgrade_messages)
