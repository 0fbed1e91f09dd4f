"""Stream enrichment: forward each valid message in full, with derived fields added."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions import labels
from clickmill.functions.json_text import to_json_record, upsert_json_fields
from clickmill.functions.numbers import null_to_zero
from clickmill.model import CLICKS, CONVERSIONS, EVENT_KINDS, REGISTRATIONS, EventKind
from clickmill.sources.messages import decode, rejection_reason
from clickmill.sources.topics import FolderTopics, TopicSink, rejected_topic
from clickmill.streaming.job import StreamJob

PROCESSED_TOPICS = {
    CLICKS: "processed-clickstream",
    REGISTRATIONS: "processed-registrations",
    CONVERSIONS: "processed-conversions",
}


def _click_fields() -> dict[str, Column]:
    return {
        "is_bot": labels.is_bot(F.col("user_agent")),
        "session_length_category": labels.session_length_category(
            F.col("session_duration")
        ),
    }


def _registration_fields() -> dict[str, Column]:
    domain = labels.email_domain(F.col("email"))
    return {
        "email_domain": domain,
        "is_corporate_email": labels.is_corporate_domain(domain),
    }


def _conversion_fields() -> dict[str, Column]:
    # Use the raw amount: rounding to cents first could push it across a threshold.
    amount = F.col("sent.amount_usd").try_cast("double")
    return {
        "conversion_category": labels.amount_size(null_to_zero(amount)),
        "requires_review": labels.requires_review(amount),
    }


_DERIVED_FIELDS = {
    CLICKS: _click_fields,
    REGISTRATIONS: _registration_fields,
    CONVERSIONS: _conversion_fields,
}


def enriched_records(
    messages: DataFrame, kind: EventKind, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one record per batch or streaming message, keyed by site and routed to the processed or rejected topic.

    ``keep`` lists additional decoded columns to include in the output.
    """
    decoded_df = decode(messages, kind).withColumn("reason", rejection_reason(kind))
    is_valid = F.col("reason").isNull()
    enriched_payload = upsert_json_fields(
        F.col("payload"),
        {**_DERIVED_FIELDS[kind](), "processed_at": F.current_timestamp()},
    )
    return decoded_df.select(
        F.when(is_valid, PROCESSED_TOPICS[kind])
        .otherwise(rejected_topic(kind.topic))
        .alias("topic"),
        "log_offset",
        F.col("site_id").cast("string").alias("message_key"),
        F.when(is_valid, enriched_payload)
        .otherwise(to_json_record("log_offset", "reason", "payload"))
        .alias("payload"),
        *keep,
    )


def start_enrichment(
    job: StreamJob, topics: TopicSink, kinds: Iterable[EventKind] = EVENT_KINDS
) -> None:
    """Publish enriched messages for ``kinds``, routing invalid ones to a dead-letter topic with their reason."""
    for kind in kinds:
        job.publish(
            f"enrich-{kind.topic}", enriched_records(job.messages(kind), kind), topics
        )


def _enrich_and_read_records(
    spark: SparkSession, data_dir: str, kind: EventKind, schema: str
) -> DataFrame:
    topics = FolderTopics.temporary(spark)
    with StreamJob.replay(spark, data_dir) as job:
        start_enrichment(job, topics, [kind])
    records_df = topics.read(PROCESSED_TOPICS[kind])
    return records_df.withColumn("record", F.from_json("payload", schema)).select(
        "log_offset", "record.*"
    )


def run_enrich_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a bot flag and session length category to streamed clicks, and return the published records."""
    schema = "event_id string, session_id string, site_id bigint, is_bot boolean, session_length_category string"
    return _enrich_and_read_records(spark, data_dir, CLICKS, schema)


def run_enrich_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the email domain and a corporate email flag to streamed registrations, and return the published records."""
    schema = "user_id string, site_id bigint, email_domain string, is_corporate_email boolean"
    return _enrich_and_read_records(spark, data_dir, REGISTRATIONS, schema)


def run_enrich_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an amount category and manual review flag to streamed conversions, and return the published records."""
    schema = """conversion_id string, user_id string, amount_usd double,
        conversion_category string, requires_review boolean"""
    return _enrich_and_read_records(spark, data_dir, CONVERSIONS, schema)
