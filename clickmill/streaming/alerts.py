"""Streaming alerts for click spikes and per-minute traffic far above a site's baseline."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.json_text import LOSSLESS_JSON_OPTIONS, to_json_record
from clickmill.functions.numbers import to_wide_decimal
from clickmill.functions.times import MINUTE, to_micros
from clickmill.model import CLICKS
from clickmill.operators.filters import before, filter_since
from clickmill.operators.joins import first_per_key
from clickmill.operators.timelines import with_trailing_counts
from clickmill.plans.alerts import (
    BASELINE_MINUTES,
    SPIKE_WINDOW,
    filter_above_baseline,
    baseline_statistics,
)
from clickmill.plans.windows import counts_per_minute
from clickmill.sources.dataset import EXPORT_TIME, Dataset
from clickmill.sources.messages import accepted
from clickmill.sources.tables import ANALYTICS, Table
from clickmill.sources.topics import FolderTopics, TopicSink
from clickmill.sources.warehouse import Warehouse
from clickmill.streaming.job import BatchWriter, StreamJob
from clickmill.streaming.settling import ARRIVAL, Turn, settling
from clickmill.streaming.windows import start_minute_counts

ANOMALY_TOPIC = "anomalies"
ALERT_SCHEMA = """log_offset bigint, alert_time timestamp, alert_type string, site_id bigint, event_count bigint,
    window_minutes double, severity string, revision bigint"""

_MAX_LISTED_SITES = 1000

BASELINES = Table(
    ANALYTICS,
    "traffic_baselines",
    "site_id bigint, total bigint, squares decimal(38,0), baseline_mean double, baseline_std double",
    ("site_id",),
)
BASELINE_ALERTS = Table(
    ANALYTICS,
    "baseline_alerts",
    "site_id bigint, minute_start timestamp, events bigint, baseline_mean double, baseline_std double",
    ("site_id", "minute_start"),
)


@dataclass(frozen=True)
class SpikeRule:
    """Click counts that a site must exceed within ``window`` for a ``medium`` or ``high`` severity spike."""

    window: timedelta = SPIKE_WINDOW
    medium: int = 1000
    high: int = 2000

    def alerts(self, clicks_df: DataFrame) -> DataFrame:
        """Return the clicks received during a spike on their site, with alert columns added.

        ``late_count`` is the number of clicks in the alert's window that are flagged ``late``.
        """
        event_count = F.col("event_count")
        counts_df = with_trailing_counts(
            clicks_df,
            "site_id",
            "received_at",
            "log_offset",
            self.window,
            flags=["late"],
        )
        return counts_df.filter(event_count > self.medium).withColumns(
            {
                "alert_time": F.col("received_at"),
                "alert_type": F.lit("high_traffic_spike"),
                "window_minutes": F.lit(self.window / MINUTE),
                "severity": F.when(event_count > self.high, "high").otherwise("medium"),
            }
        )


def make_spike_writer(
    job: StreamJob, name: str, topics: TopicSink, rule: SpikeRule = SpikeRule()
) -> BatchWriter:
    """Build a spike alert writer for accepted clicks. Alerts updated by late clicks get a higher ``revision``."""
    alert_columns = [field.split()[0] for field in ALERT_SCHEMA.split(",")]

    def publish_alerts(batch: Turn) -> None:
        time_ranges = (
            [(batch.before - to_micros(rule.window), batch.now + 1)]
            if batch.now > batch.before
            else []
        )
        if batch.entry.oldest <= batch.before:
            time_ranges += batch.journal.spans_around(
                batch.entry.rows.filter(batch.is_past(ARRIVAL)), MINUTE, rule.window
            )
        history_df = batch.history(time_ranges)
        # Skip trailing counts for sites whose total across these time ranges does not exceed the threshold.
        candidate_sites = (
            history_df.groupBy("site_id")
            .count()
            .filter(F.col("count") > rule.medium)
            .take(_MAX_LISTED_SITES)
        )
        if not candidate_sites:
            return
        if len(candidate_sites) < _MAX_LISTED_SITES:
            history_df = history_df.filter(
                F.col("site_id").isin([site_id for site_id, _ in candidate_sites])
            )
        alerts_df = rule.alerts(
            history_df.withColumn(
                "late", (F.col("batch") == batch.number) & batch.is_past(ARRIVAL)
            )
        )
        pending_df = alerts_df.filter(
            batch.is_due(ARRIVAL) | batch.is_past(ARRIVAL) & (F.col("late_count") > 0)
        )
        records_df = pending_df.withColumn("revision", F.lit(batch.number)).select(
            F.lit(ANOMALY_TOPIC).alias("topic"),
            "log_offset",
            F.col("site_id").cast("string").alias("message_key"),
            to_json_record(*alert_columns).alias("payload"),
        )
        topics.publish(records_df, job.delivery(name, batch.number))

    write_batch = settling(
        job,
        name,
        lambda df: df.select("log_offset", ARRIVAL, "site_id", "batch"),
        publish_alerts,
    )
    return lambda df, batch_id: write_batch(
        df.withColumn("batch", F.lit(batch_id).cast("long")), batch_id
    )


def start_traffic_spikes(
    job: StreamJob, topics: TopicSink, rule: SpikeRule = SpikeRule()
) -> None:
    """Publish an alert for every click received during a spike on its site."""
    query_name = "traffic-spikes"
    clicks_df = accepted(job.messages(CLICKS), CLICKS).select(
        "log_offset", ARRIVAL, "site_id"
    )
    job.start_clocked(
        query_name, clicks_df, make_spike_writer(job, query_name, topics, rule)
    )


def read_alerts(topics: FolderTopics) -> DataFrame:
    """Return the latest revision of each published spike alert."""
    records_df = topics.read(ANOMALY_TOPIC).select(
        F.from_json("payload", ALERT_SCHEMA, LOSSLESS_JSON_OPTIONS).alias("it")
    )
    return first_per_key(
        records_df.select("it.*"), ["log_offset"], [F.desc("revision")]
    ).drop("revision")


def run_stream_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return an alert for each click received while its site exceeds 1,000 clicks in five minutes."""
    topics = FolderTopics.temporary(spark)
    with StreamJob.replay(spark, data_dir) as job:
        start_traffic_spikes(job, topics)
    return read_alerts(topics)


def store_baselines(
    warehouse: Warehouse, clicks_df: DataFrame, as_of: datetime
) -> None:
    """Store each site's clicks-per-minute baseline, using the 24 hours of complete minutes before ``as_of``."""
    window_end = as_of.replace(second=0, microsecond=0)
    counts_df = counts_per_minute(
        before(
            filter_since(clicks_df, window_end - BASELINE_MINUTES * MINUTE), window_end
        ),
        "ts",
    )
    baselines_df = counts_df.groupBy("site_id").agg(
        F.sum("events").alias("total"),
        F.sum(to_wide_decimal("events") * F.col("events")).alias("squares"),
    )
    warehouse.replace(
        BASELINES, baselines_df.select("*", *baseline_statistics(BASELINE_MINUTES))
    )


def start_baseline_alerts(
    job: StreamJob, warehouse: Warehouse, sigmas: int = 3
) -> None:
    """Store an alert for each completed minute in which a site is ``sigmas`` standard deviations above baseline."""

    def detect_anomalies(counts_df: DataFrame) -> DataFrame:
        return filter_above_baseline(
            counts_df.join(warehouse.read(BASELINES), "site_id"),
            BASELINE_MINUTES,
            sigmas,
        )

    start_minute_counts(
        job, "baseline-alerts", warehouse, BASELINE_ALERTS, detect_anomalies
    )


def run_stream_baseline_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Fit baselines from historical clicks and return the streamed per-minute counts far above them."""
    warehouse = Warehouse.temporary(spark)
    store_baselines(warehouse, Dataset(spark, data_dir).clicks, as_of)
    with StreamJob.replay(spark, data_dir) as job:
        start_baseline_alerts(job, warehouse)
    return warehouse.read(BASELINE_ALERTS)
