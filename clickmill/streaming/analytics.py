"""End-to-end streaming pipeline with three input topics and seven output topics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.numbers import null_to_zero
from clickmill.model import CLICKS, CONVERSIONS, REGISTRATIONS
from clickmill.operators.joins import union_all
from clickmill.session import run_in_parallel
from clickmill.sources.folders import staged
from clickmill.sources.topics import FolderTopics, TopicSink
from clickmill.streaming.alerts import ANOMALY_TOPIC, read_alerts, make_spike_writer
from clickmill.streaming.enrich import (
    PROCESSED_TOPICS,
    enriched_records,
    start_enrichment,
)
from clickmill.streaming.job import StreamJob
from clickmill.streaming.windows import (
    SUMMARIZED,
    metrics_topic,
    read_summaries,
    summary_writer,
)


def start_analytics(job: StreamJob, topics: TopicSink) -> None:
    """Publish enriched messages for all three topics, plus window summaries and spike alerts for clicks.

    Each click is decoded once and reused for all three outputs.
    """
    query_name = "click-analytics"
    writers = summary_writer(job, f"{query_name}-summaries", topics), make_spike_writer(
        job, f"{query_name}-spikes", topics
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as records_df:
            clicks_df = records_df.filter(
                F.col("topic") == PROCESSED_TOPICS[CLICKS]
            ).withColumn("site_id", null_to_zero("site_id"))
            run_in_parallel(
                job.spark,
                [
                    partial(
                        topics.publish,
                        records_df.drop(*SUMMARIZED),
                        job.delivery(query_name, batch_id),
                    ),
                    *(partial(writer, clicks_df, batch_id) for writer in writers),
                ],
            )

    job.start_clocked(
        query_name,
        enriched_records(job.messages(CLICKS), CLICKS, keep=SUMMARIZED),
        write_batch,
    )
    start_enrichment(job, topics, [REGISTRATIONS, CONVERSIONS])


def count_records_per_site(topics: FolderTopics) -> DataFrame:
    """Count records per output topic and site, excluding superseded revisions.

    Records without a site ID are counted under site 0.
    """
    records_df = union_all(
        [
            topics.read(*PROCESSED_TOPICS.values()).selectExpr(
                "topic", "coalesce(bigint(message_key), 0) AS site_id"
            ),
            read_summaries(topics).select(metrics_topic(), "site_id"),
            read_alerts(topics).select(F.lit(ANOMALY_TOPIC).alias("topic"), "site_id"),
        ]
    )
    return records_df.groupBy("topic", "site_id").agg(F.count("*").alias("records"))


def run_stream_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all topics through the streaming pipeline and count the published records per topic and site."""
    topics = FolderTopics.temporary(spark)
    with StreamJob.replay(spark, data_dir) as job:
        start_analytics(job, topics)
    return count_records_per_site(topics)
