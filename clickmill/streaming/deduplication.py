"""Streaming click counts by event time, excluding duplicates and clicks beyond the allowed lateness."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.formats import ascii_lower
from clickmill.functions.labels import is_page_view
from clickmill.functions.times import MINUTE, period_start
from clickmill.model import CLICKS
from clickmill.operators.joins import semi_join_stored
from clickmill.session import cached, run_in_parallel
from clickmill.sources.messages import MAX_LATENESS, is_late, well_formed
from clickmill.sources.tables import ANALYTICS, PROCESSED, Table
from clickmill.sources.warehouse import Warehouse
from clickmill.streaming.job import StreamJob
from clickmill.streaming.key_index import KeyIndexBatch, KeyIndex

DROPPED_CLICKS = Table(
    ANALYTICS,
    "dropped_clicks",
    "delivery string, late bigint, repeated bigint, kept bigint",
    ("delivery",),
)

# Event IDs have no length limit here, so their SHA-256 digest is used as the deduplication key.
_SEEN_EVENTS = Table(PROCESSED, "seen_events", "digest binary", ("digest",))
_COUNT_INCREMENTS = Table(
    ANALYTICS,
    "click_count_increments",
    "delivery string, window_start timestamp, site_id bigint, events bigint, page_views bigint",
    key=("delivery", "window_start", "site_id"),
    partition="event_date",
    time="window_start",
)


def count_batch(
    warehouse: Warehouse, batch: KeyIndexBatch, delivery_id: str, is_retry: bool
) -> None:
    """Count new, on-time clicks and record how many were dropped as late or duplicate.

    A watermark is unsuitable: one clock running ahead would make all other clicks late, and duplicates can
    arrive after any delay. Events are marked as seen last, so a retried batch counts the same events.
    """
    total_count, late_count = batch.messages.agg(
        F.count("*"), F.count_if("late")
    ).first()
    with cached(
        semi_join_stored(
            batch.messages,
            batch.first_offsets(total_count),
            ["log_offset"],
            total_count,
        )
    ) as new_df:
        new_count = new_df.count()
        metrics = {
            "delivery": delivery_id,
            "late": late_count,
            "repeated": total_count - late_count - new_count,
            "kept": new_count,
        }
        increments_df = new_df.groupBy(
            F.lit(delivery_id).alias("delivery"), "window_start", "site_id"
        ).agg(F.count("*").alias("events"), F.count_if("viewed").alias("page_views"))
        insert_rows = (
            warehouse.insert_new
            if is_retry
            else partial(warehouse.append, batch_size=new_count)
        )
        run_in_parallel(
            warehouse.spark,
            [
                partial(insert_rows, _COUNT_INCREMENTS, increments_df),
                partial(warehouse.insert_row, DROPPED_CLICKS, metrics),
            ],
        )
        warehouse.append(_SEEN_EVENTS, new_df, batch_size=new_count)


def start_deduplicated_counts(
    job: StreamJob,
    warehouse: Warehouse,
    window: timedelta = 5 * MINUTE,
    lateness: timedelta = MAX_LATENESS,
) -> None:
    """Count deduplicated clicks per site and event-time ``window``."""
    query_name = "deduplicated-counts"
    decoded_df = well_formed(job.messages(CLICKS), CLICKS)
    clicks_df = decoded_df.filter(
        "event_id != '' AND site_id IS NOT NULL AND ts IS NOT NULL"
    ).select(
        "log_offset",
        "site_id",
        F.unhex(F.sha2(ascii_lower(F.col("event_id")), 256)).alias("digest"),
        period_start("ts", window).alias("window_start"),
        is_page_view().alias("viewed"),
        is_late(lateness).alias("late"),
    )

    def write_batch(batch: KeyIndexBatch) -> None:
        count_batch(
            warehouse,
            batch,
            job.delivery(query_name, batch.batch_id),
            job.is_redone(query_name, batch.batch_id),
        )

    KeyIndex(job, warehouse, _SEEN_EVENTS, claim=~F.col("late")).start(
        query_name, CLICKS, clicks_df, write_batch
    )


def deduplicated_counts(warehouse: Warehouse) -> DataFrame:
    """Return the current event and page view totals per window and site."""
    grouped = warehouse.read(_COUNT_INCREMENTS).groupBy("window_start", "site_id")
    return grouped.agg(
        F.sum("events").alias("events"), F.sum("page_views").alias("page_views")
    )


def run_stream_deduplicated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop late and duplicate clicks from the stream and return the counts per five-minute window."""
    warehouse = Warehouse.temporary(spark)
    with StreamJob.replay(spark, data_dir) as job:
        start_deduplicated_counts(job, warehouse)
    return deduplicated_counts(warehouse)
